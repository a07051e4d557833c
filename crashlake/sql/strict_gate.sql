-- The first defect in load order: kind (crashes, parties, people), then the
-- year in the file name (files without one last), then path and record number.
WITH ragged AS (
@reject_ragged_rows@
),
invalid AS (
@reject_invalid_rows@
),
child AS (
@reject_child_groups@
),
sources AS (
    SELECT 'crashes' AS table_name, file_id, record_no, source_file FROM crash_cells
    UNION ALL
    SELECT 'parties', file_id, record_no, source_file FROM party_cells
    UNION ALL
    SELECT 'injured_witness_passengers', file_id, record_no, source_file FROM person_cells
),
defects AS (
    SELECT table_name, file_id, record_no, 'ragged' AS scope, 'field_count' AS reason FROM ragged
    UNION ALL
    SELECT table_name, file_id, record_no, 'row', reason FROM invalid
    UNION ALL
    SELECT 'parties', file_id, record_no, 'vehicles', reason FROM child
),
located AS (
    SELECT
        d.table_name,
        s.source_file,
        d.record_no,
        d.scope,
        d.reason,
        CASE d.table_name WHEN 'crashes' THEN 0 WHEN 'parties' THEN 1 ELSE 2 END AS kind_order,
        TRY_CAST(nullif(regexp_extract(regexp_extract(s.source_file, '[^/]*$'), '^[^.]*_([0-9]{4})[.]', 1), '') AS INTEGER) AS file_year
    FROM defects AS d
    JOIN sources AS s USING (table_name, file_id, record_no)
)
SELECT table_name, source_file, record_no, scope, reason
FROM located
ORDER BY kind_order, file_year NULLS LAST, source_file, record_no, scope, reason
LIMIT 1
