-- Detail responses that cannot become snapshot rows, once per fetch_seq, with a reason.
WITH details_once AS (SELECT DISTINCT fetch_seq, load_id, request_id, body FROM details),
detail_ids AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN
      CASE WHEN regexp_full_match(json_extract_string(body, '$.id'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END END AS body_id
  FROM details_once)
SELECT fetch_seq, load_id, request_id,
  CASE WHEN body IS NULL THEN 'null' WHEN NOT is_object THEN 'undecodable' ELSE 'no_id' END AS reason
FROM detail_ids WHERE body_id IS NULL
