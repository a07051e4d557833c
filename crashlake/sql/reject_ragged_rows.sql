-- Records whose field count differs from the header width of their kind.
WITH records AS (
    SELECT 'crashes' AS table_name, 74 AS expected_fields, file_id, record_no, field_count
    FROM crash_cells
    UNION ALL
    SELECT 'parties', 48, file_id, record_no, field_count
    FROM party_cells
    UNION ALL
    SELECT 'injured_witness_passengers', 21, file_id, record_no, field_count
    FROM person_cells
)
SELECT
    table_name,
    file_id,
    record_no,
    CAST(field_count AS INTEGER) AS field_count,
    CAST(expected_fields AS INTEGER) AS expected_fields
FROM records
WHERE field_count <> expected_fields
