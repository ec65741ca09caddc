-- Mentions per exact skill name.
SELECT e.name AS keyword, count(*) AS mentions
FROM vacancies, unnest(key_skills) AS t(e)
WHERE e IS NOT NULL AND e.name IS NOT NULL GROUP BY 1
