-- All defects of a load: ragged records, invalid records and dropped vehicles.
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
    SELECT DISTINCT 'crashes' AS table_name, file_id, source_file FROM crash_cells
    UNION ALL
    SELECT DISTINCT 'parties', file_id, source_file FROM party_cells
    UNION ALL
    SELECT DISTINCT 'injured_witness_passengers', file_id, source_file FROM person_cells
),
defects AS (
    SELECT table_name, file_id, record_no, 'ragged' AS scope, NULL AS column_name, NULL AS vehicle_number, 'field_count' AS reason, NULL AS raw_value
    FROM ragged
    UNION ALL
    SELECT table_name, file_id, record_no, 'row', column_name, NULL, reason, raw_value FROM invalid
    UNION ALL
    SELECT 'parties', file_id, record_no, 'vehicles', column_name, vehicle_number, reason, raw_value FROM child
)
SELECT table_name, file_id, record_no, source_file, scope, column_name, vehicle_number, reason, raw_value
FROM defects
JOIN sources USING (table_name, file_id)
