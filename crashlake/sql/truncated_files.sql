-- Files whose last record (largest record_no) has fewer fields than the header
-- width of its kind: 74 for crashes, 48 for parties, 21 for people.
WITH records AS (
    SELECT 'crashes' AS table_name, 74 AS expected_fields, file_id, source_file, record_no, field_count
    FROM crash_cells
    UNION ALL
    SELECT 'parties', 48, file_id, source_file, record_no, field_count
    FROM party_cells
    UNION ALL
    SELECT 'injured_witness_passengers', 21, file_id, source_file, record_no, field_count
    FROM person_cells
),
last_records AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY record_no DESC) AS position_from_end
    FROM records
)
SELECT
    table_name,
    file_id,
    source_file,
    record_no,
    CAST(field_count AS INTEGER) AS field_count,
    CAST(expected_fields AS INTEGER) AS expected_fields
FROM last_records
WHERE position_from_end = 1 AND field_count < expected_fields
