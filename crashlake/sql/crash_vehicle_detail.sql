-- Parties with their crash's date and resolved time and their vehicles' number,
-- maker and colour, keeping parties without a crash or without vehicles;
-- repeated parent keys multiply rows as a plain join would.
WITH parties AS (
@build_parties@
),
crashes AS (
@build_crashes@
),
vehicles AS (
@build_vehicles@
)
SELECT
    p.party_id,
    p.collision_id,
    p.party_number,
    c.crash_date,
    c.crash_time,
    v.vehicle_number,
    v.make,
    v.color
FROM parties AS p
LEFT JOIN crashes AS c ON c.collision_id = p.collision_id
LEFT JOIN vehicles AS v ON v.party_id = p.party_id
