-- The 50 most frequent experience names, ties by keyword.
WITH stat AS (
  SELECT experience.name AS keyword, count(*) AS count
  FROM vacancies WHERE experience IS NOT NULL AND experience.name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword) AS INTEGER) AS rank, keyword, count
FROM stat ORDER BY rank LIMIT 50
