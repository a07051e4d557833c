-- Vehicle rows of accepted parties whose two groups both type cleanly: one row
-- per group with content, numbered by its position, with the party's ids.
WITH parties AS (
@build_parties@
),
groups AS (
@type_vehicle_groups@
),
clean_parties AS (
    SELECT p.*
    FROM parties AS p
    ANTI JOIN (SELECT file_id, record_no FROM groups WHERE group_error IS NOT NULL) AS bad
        ON bad.file_id = p.file_id AND bad.record_no = p.record_no
)
SELECT
    p.party_id,
    p.collision_id,
    g.vehicle_number,
    g.type_id,
    g.type_description,
    g.year,
    g.make_raw,
    g.model,
    g.color_raw,
    g.is_towed
FROM clean_parties AS p
JOIN groups AS g ON g.file_id = p.file_id AND g.record_no = p.record_no
WHERE g.has_content
