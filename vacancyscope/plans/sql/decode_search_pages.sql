-- Every distinct landed search response decoded into page count, result count and item ids.
WITH pages AS (SELECT DISTINCT load_id, day, page, body FROM search_pages),
objects AS (
  SELECT load_id, day, page, body,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS decoded
  FROM pages),
fields AS (
  SELECT load_id, day, page, decoded,
    CASE WHEN decoded THEN json_extract_string(body, '$.pages') END AS pages_text,
    CASE WHEN decoded THEN json_extract_string(body, '$.found') END AS found_text,
    CASE WHEN decoded THEN json_extract(body, '$.items') END AS items
  FROM objects)
SELECT load_id, day, page, decoded,
  CASE WHEN regexp_full_match(pages_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(pages_text) AS INTEGER) END AS pages,
  CASE WHEN regexp_full_match(found_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(found_text) AS INTEGER) END AS found,
  CASE WHEN json_type(items) = 'ARRAY' THEN
    list_transform(range(CAST(json_array_length(items) AS BIGINT)), lambda i:
      CASE WHEN regexp_full_match(json_extract_string(items, '$[' || i || '].id'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(items, '$[' || i || '].id')) AS BIGINT) END)
  END AS item_ids
FROM fields
