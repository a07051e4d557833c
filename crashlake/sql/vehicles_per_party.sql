-- Accepted parties by their number of vehicle rows, and how many of them have a
-- gap in their vehicle numbering (largest number above the count).
WITH parties AS (
@build_parties@
),
vehicles AS (
@unpivot_vehicles@
),
per_party AS (
    SELECT
        p.party_id,
        p.file_id,
        p.record_no,
        (SELECT count(*) FROM vehicles AS v WHERE v.party_id = p.party_id) AS n,
        coalesce((SELECT max(vehicle_number) FROM vehicles AS v WHERE v.party_id = p.party_id), 0) AS top
    FROM parties AS p
)
SELECT
    n AS vehicles,
    count(*) AS parties,
    count(*) FILTER (WHERE top > n) AS gapped
FROM per_party
GROUP BY n
