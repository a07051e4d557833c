-- Values that differ between a crash record and the version before it.
WITH crashes AS (
@build_crashes@
),
texts AS (
    SELECT
        file_id, record_no, collision_id,
        row_number() OVER (
            PARTITION BY collision_id
            ORDER BY report_version NULLS FIRST, modified_date NULLS FIRST, file_id, record_no
        ) AS version,
        COLUMNS(* EXCLUDE (file_id, record_no, collision_id))::VARCHAR
    FROM crashes
),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, record_no, collision_id, version))))
)
SELECT
    new.collision_id, new.file_id, new.record_no, old.file_id AS previous_file_id, old.record_no AS previous_record_no,
    column_name, old.value AS old_value, new.value AS new_value
FROM cells AS new
JOIN cells AS old USING (collision_id, column_name)
WHERE new.version = old.version + 1 AND new.value IS DISTINCT FROM old.value
