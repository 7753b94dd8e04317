-- Pages, reports and next offset over the used landed report files.
WITH files AS (
    SELECT 'report_pages' AS source, path, landed_at, body,
           regexp_extract(regexp_extract(path, '[^/]*$'), '^batch_([0-9]+)\.json$', 1) AS num
    FROM report_pages
    UNION ALL
    SELECT 'label_pages' AS source, path, landed_at, body,
           regexp_extract(regexp_extract(path, '[^/]*$'), '^label_([0-9]+)\.json$', 1) AS num
    FROM label_pages
), checked AS (
    SELECT source, path, landed_at, body,
           CASE WHEN num <> '' THEN CAST(num AS BIGINT) END AS page_offset,
           CASE
               WHEN num = '' THEN 'name'
               WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'json'
               WHEN coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'no_results'
           END AS reason
    FROM files
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, page_offset ORDER BY landed_at DESC, path DESC) AS rk
    FROM checked WHERE reason IS NULL
)
, status AS (
    SELECT source, path, landed_at, page_offset, body, reason FROM checked WHERE reason IS NOT NULL
    UNION ALL
    SELECT source, path, landed_at, page_offset, body, CASE WHEN rk > 1 THEN 'superseded' END FROM ranked
)
SELECT count(DISTINCT page_offset)::BIGINT AS pages,
       coalesce(sum(json_array_length(body, '$.results')), 0)::BIGINT AS reports,
       coalesce(max(page_offset) + 300, 0)::BIGINT AS next_offset
FROM status WHERE source = 'report_pages' AND reason IS NULL
