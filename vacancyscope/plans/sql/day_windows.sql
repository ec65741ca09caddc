-- The days each load searches, with the next day.
SELECT load_id, CAST(d AS DATE) AS date_from, CAST(d + INTERVAL 1 DAY AS DATE) AS date_to
FROM (SELECT load_id, unnest(generate_series(as_of - INTERVAL 1 MONTH, as_of - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM loads)
