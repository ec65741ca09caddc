-- The experience report with each row's share of the reported total.
WITH stat AS (
  SELECT experience.name AS keyword, count(*) AS count
  FROM vacancies WHERE experience IS NOT NULL AND experience.name IS NOT NULL GROUP BY 1),
report AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword) AS INTEGER) AS rank, keyword, count
  FROM stat ORDER BY rank LIMIT 50)
SELECT rank, keyword, count, (count::DOUBLE / sum(count) OVER ()) * 100 AS share FROM report
