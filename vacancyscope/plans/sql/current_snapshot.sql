-- The snapshot of the most recently requested load run.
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
details_once AS (SELECT DISTINCT fetch_seq, load_id, request_id, fetched_at, body FROM details),
detail_ids AS (
  SELECT *,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN
      CASE WHEN regexp_full_match(json_extract_string(body, '$.id'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END END AS body_id
  FROM details_once),
records AS (
  SELECT fetch_seq, load_id, request_id, body_id AS id,
  json_extract_string(body, '$.name') AS name,
  CASE WHEN coalesce(json_type(json_extract(body, '$.salary')) = 'OBJECT', false) THEN struct_pack("from" := CASE WHEN regexp_full_match(json_extract_string(body, '$.salary.from'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.salary.from')) AS BIGINT) END, "to" := CASE WHEN regexp_full_match(json_extract_string(body, '$.salary.to'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.salary.to')) AS BIGINT) END, currency := json_extract_string(body, '$.salary.currency')) END AS salary,
  CASE WHEN coalesce(json_type(json_extract(body, '$.area')) = 'OBJECT', false) THEN struct_pack(id := json_extract_string(body, '$.area.id'), name := json_extract_string(body, '$.area.name'), url := json_extract_string(body, '$.area.url')) END AS area,
  CASE WHEN coalesce(json_type(json_extract(body, '$.experience')) = 'OBJECT', false) THEN struct_pack(id := json_extract_string(body, '$.experience.id'), name := json_extract_string(body, '$.experience.name')) END AS experience,
  CASE WHEN coalesce(json_type(json_extract(body, '$.schedule')) = 'OBJECT', false) THEN struct_pack(id := json_extract_string(body, '$.schedule.id'), name := json_extract_string(body, '$.schedule.name')) END AS schedule,
  CASE WHEN coalesce(json_type(json_extract(body, '$.employment')) = 'OBJECT', false) THEN struct_pack(id := json_extract_string(body, '$.employment.id'), name := json_extract_string(body, '$.employment.name')) END AS employment,
  json_extract_string(body, '$.description') AS description,
  CASE WHEN coalesce(json_type(json_extract(body, '$.key_skills')) = 'ARRAY', false) THEN
    list_transform(range(CAST(json_array_length(json_extract(body, '$.key_skills')) AS BIGINT)), lambda i:
      CASE WHEN coalesce(json_type(json_extract(body, '$.key_skills[' || i || ']')) = 'OBJECT', false)
           THEN struct_pack(name := json_extract_string(body, '$.key_skills[' || i || '].name')) END)
  END AS key_skills,
  CASE WHEN coalesce(json_type(json_extract(body, '$.employer')) = 'OBJECT', false) THEN struct_pack(id := json_extract_string(body, '$.employer.id'), name := json_extract_string(body, '$.employer.name'), url := json_extract_string(body, '$.employer.url')) END AS employer,
  json_extract_string(body, '$.created_at') AS created_at
  FROM detail_ids WHERE body_id IS NOT NULL),
newest AS (SELECT load_id FROM loads ORDER BY requested_at DESC, load_id DESC LIMIT 1)
SELECT id, name, salary, area, experience, schedule, employment, description, key_skills, employer, created_at FROM records r
WHERE r.load_id = (SELECT load_id FROM newest)
  AND EXISTS (SELECT 1 FROM listed l WHERE l.load_id = r.load_id AND l.request_id = r.request_id)
QUALIFY row_number() OVER (PARTITION BY load_id, id ORDER BY fetch_seq DESC) = 1
