-- Collision and party-number pairs held by more than one accepted party, with
-- the ids of those parties in ascending order (repeats kept).
WITH parties AS (
@build_parties@
)
SELECT
    collision_id,
    party_number,
    count(*) AS parties,
    list_sort(list(party_id)) AS party_ids
FROM parties
WHERE collision_id IS NOT NULL AND party_number IS NOT NULL
GROUP BY collision_id, party_number
HAVING count(*) > 1
