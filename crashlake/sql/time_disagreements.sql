-- Crashes whose resolved time differs from the merged datetime's time (or
-- exactly one of them is NULL), labelled by how the time was resolved.
WITH crashes AS (
@build_crashes@
),
classified AS (
    SELECT
        *,
        CASE
            WHEN crash_time IS NULL THEN 'no_time'
            WHEN valid AND crash_time_merged IS NOT NULL
                AND substr(crash_time_merged, 1, 5) = substr(crash_time_description, 1, 2) || ':' || substr(crash_time_description, 3, 2) THEN 'agree'
            WHEN valid AND (crash_time_merged IS NULL OR crash_time_merged = '00:00:00') AND crash_time_description <> '0000' THEN 'placeholder'
            WHEN valid AND crash_time_merged <> '00:00:00' THEN 'conflict'
            WHEN NOT valid AND crash_time_merged <> '00:00:00' THEN 'fallback'
        END AS label
    FROM (
        SELECT
            *,
            coalesce(
                regexp_full_match(crash_time_description, '[0-9]{4}')
                AND TRY_CAST(substr(crash_time_description, 1, 2) AS INTEGER) <= 23
                AND TRY_CAST(substr(crash_time_description, 3, 2) AS INTEGER) <= 59,
                false
            ) AS valid
        FROM crashes
    )
)
SELECT file_id, record_no, collision_id, crash_time, crash_time_merged, crash_time_description, label
FROM classified
WHERE crash_time IS DISTINCT FROM crash_time_merged
