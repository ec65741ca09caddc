-- Search request address of every landed page on a window day, keyword form-encoded.
WITH windows AS (
  SELECT load_id, keyword,
    CAST(unnest(generate_series(as_of - INTERVAL 1 MONTH, as_of - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM loads)
SELECT DISTINCT p.load_id, p.day, p.page,
  'https://api.example.org/vacancies?text='
  || replace(replace(replace(url_encode(w.keyword), '%20', '+'), '%2A', '*'), '~', '%7E')
  || '&date_from=' || strftime(p.day, '%Y-%m-%d')
  || '&date_to=' || strftime(CAST(p.day + INTERVAL 1 DAY AS DATE), '%Y-%m-%d')
  || '&page=' || CAST(p.page AS VARCHAR) || '&per_page=100' AS url
FROM search_pages p JOIN windows w ON p.load_id = w.load_id AND p.day = w.day
