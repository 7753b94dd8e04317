-- One row per report element of every usable landed report file, superseded included.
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
, usable AS (
    SELECT path, page_offset, json_extract(body, '$.results[*]') AS els
    FROM status WHERE source = 'report_pages' AND coalesce(reason, 'superseded') = 'superseded'
), elements AS (
    SELECT path, page_offset, unnest(els) AS el, unnest(generate_series(0, len(els) - 1)) AS pos
    FROM usable
)
SELECT path, page_offset, pos::INT AS position, (page_offset + pos)::BIGINT AS report_id,
       json_extract_string(el, '$.safetyreportid') AS safetyreportid,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(el, '$.safetyreportversion'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(json_extract_string(el, '$.safetyreportversion'), '^\s+|\s+$', '', 'g') AS INT) END AS safetyreportversion,
       coalesce(json_array_length(el, '$.patient.drug'), 0)::INT AS drug_entries,
       coalesce(json_array_length(el, '$.patient.reaction'), 0)::INT AS reaction_entries
FROM elements
