-- Whole archived pages in offset order until 10000 rows are reached or an empty page appears.
WITH one AS (
    SELECT report_id, any_value(page_offset) AS page_offset FROM reports GROUP BY report_id
), pages AS (
    SELECT page_offset, count(*) AS reports FROM one GROUP BY page_offset
), run AS (
    SELECT page_offset, reports,
           coalesce(sum(reports) OVER (ORDER BY page_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before
    FROM pages
), first_empty AS (
    SELECT min(page_offset) AS e FROM pages WHERE reports = 0
)
SELECT page_offset::BIGINT AS page_offset, reports::BIGINT AS reports, rows_before::BIGINT AS rows_before
FROM run, first_empty
WHERE rows_before < 10000 AND (e IS NULL OR page_offset <= e)
