-- Vacancies per exact experience name.
SELECT experience.name AS keyword, count(*) AS count
FROM vacancies WHERE experience IS NOT NULL AND experience.name IS NOT NULL
GROUP BY 1
