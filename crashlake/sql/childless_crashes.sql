-- Crashes that no accepted party row carries, with the (smallest) crash date.
WITH crashes AS (
@build_crashes@
),
parties AS (
@build_parties@
)
SELECT collision_id, min(crash_date) AS crash_date
FROM crashes
WHERE collision_id NOT IN (SELECT collision_id FROM parties WHERE collision_id IS NOT NULL)
GROUP BY collision_id
