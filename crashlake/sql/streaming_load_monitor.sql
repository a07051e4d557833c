-- Per file with at least one record: records read, loaded and skipped (ragged
-- or invalid). The streaming job's final answer equals this one whatever the
-- arrival order or batch boundaries.
WITH records AS (
    SELECT file_id FROM crash_cells
    UNION ALL
    SELECT file_id FROM party_cells
    UNION ALL
    SELECT file_id FROM person_cells
),
invalid AS (
@reject_invalid_rows@
),
ragged AS (
@reject_ragged_rows@
),
skipped AS (
    SELECT file_id, count(*) AS n
    FROM (SELECT file_id FROM invalid UNION ALL SELECT file_id FROM ragged)
    GROUP BY file_id
),
read_counts AS (
    SELECT file_id, count(*) AS n FROM records GROUP BY file_id
)
SELECT
    r.file_id,
    r.n AS rows_read,
    r.n - coalesce(s.n, 0) AS rows_loaded,
    coalesce(s.n, 0) AS rows_skipped
FROM read_counts AS r
LEFT JOIN skipped AS s USING (file_id)
