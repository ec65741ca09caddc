-- Vacancies per exact schedule name.
SELECT schedule.name AS keyword, count(*) AS count
FROM vacancies WHERE schedule IS NOT NULL AND schedule.name IS NOT NULL
GROUP BY 1
