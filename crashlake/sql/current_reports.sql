-- The record to keep of each crash: the highest version, then the latest
-- modification, file and record; NULL ranks below any value.
WITH crashes AS (
@build_crashes@
),
ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY collision_id) AS records,
        row_number() OVER (
            PARTITION BY collision_id
            ORDER BY report_version DESC NULLS LAST, modified_date DESC NULLS LAST, file_id DESC, record_no DESC
        ) AS place
    FROM crashes
)
SELECT collision_id, file_id, record_no, report_version, modified_date, records
FROM ranked
WHERE place = 1
