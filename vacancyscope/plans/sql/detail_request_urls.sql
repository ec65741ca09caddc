-- Detail request address of each distinct listed id.
WITH windows AS (
  SELECT load_id, CAST(unnest(generate_series(as_of - INTERVAL 1 MONTH, as_of - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM loads),
pages AS (SELECT DISTINCT load_id, day, page, body FROM search_pages),
decoded AS (
  SELECT load_id, day, page,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN json_extract(body, '$.items') END AS items,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN json_extract_string(body, '$.pages') END AS pages_text
  FROM pages),
usable AS (
  SELECT d.load_id, d.day, d.page, d.items,
    CASE WHEN regexp_full_match(d.pages_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(d.pages_text) AS INTEGER) END AS p
  FROM decoded d JOIN windows w ON d.load_id = w.load_id AND d.day = w.day
  WHERE json_type(d.items) = 'ARRAY' AND json_array_length(d.items) > 0 AND d.page >= 0),
ordered AS (
  SELECT *,
    count(*) OVER (PARTITION BY load_id, day ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    max(CASE WHEN page = 0 THEN p END) OVER (PARTITION BY load_id, day) AS last_page
  FROM usable),
kept AS (
  SELECT load_id, day, page, items FROM ordered
  WHERE page = before AND page <= greatest(coalesce(last_page, 0), 0)),
listed AS (
  SELECT load_id, day, page, CAST(pos AS INTEGER) AS position,
    CASE WHEN regexp_full_match(json_extract_string(items, '$[' || pos || '].id'), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(json_extract_string(items, '$[' || pos || '].id')) AS BIGINT) END AS request_id
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM kept))
SELECT DISTINCT load_id, request_id, 'https://api.example.org/vacancies/' || CAST(request_id AS VARCHAR) AS url
FROM listed WHERE request_id IS NOT NULL
