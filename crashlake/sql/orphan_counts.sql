-- Per child table, rows whose collision id names no accepted crash of any year
-- (rows without a collision id never count); zero counts are kept.
WITH crashes AS (
@build_crashes@
),
parties AS (
@build_parties@
),
vehicles AS (
@unpivot_vehicles@
),
people AS (
@build_people@
),
parents AS (
    SELECT DISTINCT collision_id FROM crashes
)
SELECT 'parties' AS table_name, count(*) FILTER (WHERE collision_id NOT IN (SELECT collision_id FROM parents)) AS orphan_rows
FROM parties
WHERE collision_id IS NOT NULL
UNION ALL
SELECT 'vehicles', count(*) FILTER (WHERE collision_id NOT IN (SELECT collision_id FROM parents))
FROM vehicles
WHERE collision_id IS NOT NULL
UNION ALL
SELECT 'injured_witness_passengers', count(*) FILTER (WHERE collision_id NOT IN (SELECT collision_id FROM parents))
FROM people
WHERE collision_id IS NOT NULL
