-- Accepted crashes per calendar month of crash date: distinct collision ids,
-- and the people killed in the first record (by file and record number) of
-- each id in that month. The streaming job's final answer equals this one.
WITH crashes AS (
@build_crashes@
),
firsts AS (
    SELECT
        date_trunc('month', crash_date) AS month,
        collision_id,
        arg_min(number_killed, (file_id, record_no)) AS killed
    FROM crashes
    GROUP BY date_trunc('month', crash_date), collision_id
)
SELECT CAST(month AS DATE) AS month, count(*) AS crashes, sum(killed) AS killed
FROM firsts
GROUP BY month
