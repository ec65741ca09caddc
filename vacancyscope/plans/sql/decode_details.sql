-- Usable detail responses decoded into typed vacancy records.
WITH details_once AS (SELECT DISTINCT fetch_seq, load_id, request_id, fetched_at, body FROM details),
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
  FROM detail_ids WHERE body_id IS NOT NULL)
SELECT fetch_seq, load_id, request_id, id, name, salary, area, experience, schedule, employment, description, key_skills, employer, created_at FROM records
