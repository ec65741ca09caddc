-- Usable detail responses whose record id differs from the id requested.
WITH details_once AS (SELECT DISTINCT fetch_seq, load_id, request_id, fetched_at, body FROM details),
detail_ids AS (
  SELECT *,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN
      CASE WHEN regexp_full_match(json_extract_string(body, '$.id'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END END AS body_id
  FROM details_once)
SELECT fetch_seq, load_id, request_id, body_id FROM detail_ids WHERE body_id IS NOT NULL AND body_id <> request_id
