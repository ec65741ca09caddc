-- The 50 most frequent schedule names, ties by keyword.
WITH stat AS (
  SELECT schedule.name AS keyword, count(*) AS count
  FROM vacancies WHERE schedule IS NOT NULL AND schedule.name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword) AS INTEGER) AS rank, keyword, count
FROM stat ORDER BY rank LIMIT 50
