-- Landed search responses with no body or no decodable items array.
SELECT DISTINCT load_id, day, page,
  CASE WHEN body IS NULL THEN 'null' ELSE 'undecodable' END AS reason
FROM search_pages
WHERE body IS NULL
   OR CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
           THEN json_type(json_extract(body, '$.items')) END IS DISTINCT FROM 'ARRAY'
