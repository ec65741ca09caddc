-- One row per named skill element with its zero-based list position.
SELECT id, CAST(pos - 1 AS INTEGER) AS position, key_skills[pos].name AS skill
FROM (SELECT id, key_skills, unnest(range(1, len(key_skills) + 1)) AS pos
      FROM vacancies WHERE key_skills IS NOT NULL)
WHERE key_skills[pos] IS NOT NULL AND key_skills[pos].name IS NOT NULL
