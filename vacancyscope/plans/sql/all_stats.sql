-- The three statistics tagged by name, counts as doubles.
WITH lists AS (SELECT key_skills FROM vacancies WHERE key_skills IS NOT NULL),
base AS (SELECT count(*) AS d FROM lists),
mentions AS (
  SELECT e.name AS keyword, count(*) AS n
  FROM lists, unnest(key_skills) AS t(e)
  WHERE e IS NOT NULL AND e.name IS NOT NULL GROUP BY 1)
SELECT 'skill' AS stat, keyword, (n::DOUBLE / d) * 100 AS count FROM mentions, base
UNION ALL
SELECT 'schedule', schedule.name, count(*)::DOUBLE
FROM vacancies WHERE schedule IS NOT NULL AND schedule.name IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'experience', experience.name, count(*)::DOUBLE
FROM vacancies WHERE experience IS NOT NULL AND experience.name IS NOT NULL GROUP BY 2
