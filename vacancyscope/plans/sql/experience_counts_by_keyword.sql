-- Vacancies per experience level for each search keyword over its most recent load.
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
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM kept)),
details_once AS (SELECT DISTINCT fetch_seq, load_id, request_id, body FROM details),
detail_ids AS (
  SELECT *,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN
      CASE WHEN regexp_full_match(json_extract_string(body, '$.id'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END END AS body_id
  FROM details_once),
snap AS (
  SELECT load_id, body_id AS id, body FROM detail_ids d
  WHERE body_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM listed l WHERE l.load_id = d.load_id AND l.request_id = d.request_id)
  QUALIFY row_number() OVER (PARTITION BY load_id, body_id ORDER BY fetch_seq DESC) = 1),
lists AS (
  SELECT load_id, id, json_extract(body, '$.key_skills') AS ks FROM snap
  WHERE json_type(json_extract(body, '$.key_skills')) = 'ARRAY'),
bases AS (SELECT load_id, count(*) AS d FROM lists GROUP BY 1),
mentions AS (
  SELECT load_id, keyword, count(*) AS n FROM (
    SELECT load_id, json_extract_string(ks, '$[' || i || '].name') AS keyword
    FROM (SELECT load_id, ks, unnest(range(CAST(json_array_length(ks) AS BIGINT))) AS i FROM lists))
  WHERE keyword IS NOT NULL GROUP BY 1, 2),
demand AS (SELECT m.load_id, keyword, (n::DOUBLE / d) * 100 AS count FROM mentions m JOIN bases USING (load_id)),
labels AS (
  SELECT load_id,
    CASE WHEN json_type(json_extract(body, '$.schedule')) = 'OBJECT' THEN json_extract_string(body, '$.schedule.name') END AS schedule_name,
    CASE WHEN json_type(json_extract(body, '$.experience')) = 'OBJECT' THEN json_extract_string(body, '$.experience.name') END AS experience_name
  FROM snap),
latest AS (
  SELECT load_id, keyword AS search_keyword FROM loads
  QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY requested_at DESC, load_id DESC) = 1),
newest AS (SELECT load_id FROM loads ORDER BY requested_at DESC, load_id DESC LIMIT 1)
SELECT search_keyword, experience_name AS keyword, count(*) AS count FROM labels JOIN latest USING (load_id)
WHERE experience_name IS NOT NULL GROUP BY 1, 2
