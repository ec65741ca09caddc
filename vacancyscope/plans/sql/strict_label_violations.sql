-- Present labels without a name.
SELECT id, 'schedule' AS field, CAST(NULL AS INTEGER) AS position FROM vacancies
WHERE schedule IS NOT NULL AND schedule.name IS NULL
UNION ALL
SELECT id, 'experience', CAST(NULL AS INTEGER) FROM vacancies
WHERE experience IS NOT NULL AND experience.name IS NULL
UNION ALL
SELECT id, 'key_skills', CAST(pos - 1 AS INTEGER)
FROM (SELECT id, key_skills, unnest(range(1, len(key_skills) + 1)) AS pos
      FROM vacancies WHERE key_skills IS NOT NULL)
WHERE key_skills[pos] IS NULL OR key_skills[pos].name IS NULL
