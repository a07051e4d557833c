-- One row per crash: facts of its current report, and its distinct parties,
-- vehicles and people.
WITH kept AS (
@current_reports@
),
crashes AS (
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
facts AS (
    SELECT DISTINCT k.collision_id, c.crash_date, c.crash_time, c.number_injured, c.number_killed
    FROM kept AS k
    JOIN crashes AS c USING (collision_id, file_id, record_no)
),
party_counts AS (
    SELECT collision_id, count(DISTINCT party_id) AS parties, count(DISTINCT party_id) FILTER (WHERE is_at_fault) AS at_fault_parties
    FROM parties
    GROUP BY collision_id
),
vehicle_counts AS (
    SELECT collision_id, count(DISTINCT (party_id, vehicle_number)) AS vehicles
    FROM vehicles
    GROUP BY collision_id
),
people_counts AS (
    SELECT
        collision_id,
        count(DISTINCT injured_witness_passenger_id) AS people,
        count(DISTINCT injured_witness_passenger_id) FILTER (WHERE is_witness_only) AS witnesses
    FROM people
    GROUP BY collision_id
)
SELECT
    f.*,
    coalesce(parties, 0) AS parties,
    coalesce(at_fault_parties, 0) AS at_fault_parties,
    coalesce(vehicles, 0) AS vehicles,
    coalesce(people, 0) AS people,
    coalesce(witnesses, 0) AS witnesses
FROM facts AS f
LEFT JOIN party_counts USING (collision_id)
LEFT JOIN vehicle_counts USING (collision_id)
LEFT JOIN people_counts USING (collision_id)
