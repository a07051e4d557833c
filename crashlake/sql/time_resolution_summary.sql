-- Crashes by how their time of day was resolved, per year of crash date and
-- over all years (year NULL); a crash without a date counts only in the
-- all-years rows, so (year, time_case) stays unique. The clock is valid when it is four ASCII digits
-- with hour <= 23 and minute <= 59.
WITH crashes AS (
@build_crashes@
),
classified AS (
    SELECT
        year(crash_date) AS year,
        CASE
            WHEN crash_time IS NULL THEN 'no_time'
            WHEN valid AND crash_time_merged IS NOT NULL
                AND substr(crash_time_merged, 1, 5) = substr(clock, 1, 2) || ':' || substr(clock, 3, 2) THEN 'agree'
            WHEN valid AND (crash_time_merged IS NULL OR crash_time_merged = '00:00:00') AND clock <> '0000' THEN 'placeholder'
            WHEN valid AND crash_time_merged <> '00:00:00' THEN 'conflict'
            WHEN NOT valid AND crash_time_merged <> '00:00:00' THEN 'fallback'
        END AS time_case
    FROM (
        SELECT
            *,
            crash_time_description AS clock,
            coalesce(
                regexp_full_match(crash_time_description, '[0-9]{4}')
                AND TRY_CAST(substr(crash_time_description, 1, 2) AS INTEGER) <= 23
                AND TRY_CAST(substr(crash_time_description, 3, 2) AS INTEGER) <= 59,
                false
            ) AS valid
        FROM crashes
    )
)
SELECT CAST(year AS INTEGER) AS year, time_case, count(*) AS crashes
FROM classified
WHERE time_case IS NOT NULL AND year IS NOT NULL
GROUP BY year, time_case
UNION ALL
SELECT CAST(NULL AS INTEGER), time_case, count(*)
FROM classified
WHERE time_case IS NOT NULL
GROUP BY time_case
