-- Skill demand: mentions per 100 vacancies that carry a skill list.
WITH lists AS (SELECT key_skills FROM vacancies WHERE key_skills IS NOT NULL),
base AS (SELECT count(*) AS d FROM lists),
mentions AS (
  SELECT e.name AS keyword, count(*) AS n
  FROM lists, unnest(key_skills) AS t(e)
  WHERE e IS NOT NULL AND e.name IS NOT NULL
  GROUP BY 1)
SELECT keyword, (n::DOUBLE / d) * 100 AS count FROM mentions, base
