-- Accepted parties with a bad vehicle cell in either group (group 1 checked
-- first), once per party: they keep their party row but get no vehicles.
WITH parties AS (
@build_parties@
),
groups AS (
@type_vehicle_groups@
),
first_bad AS (
    SELECT
        file_id,
        record_no,
        arg_min(vehicle_number, vehicle_number) AS vehicle_number,
        arg_min(group_error, vehicle_number) AS group_error
    FROM groups
    WHERE group_error IS NOT NULL
    GROUP BY file_id, record_no
),
raw_cells AS (
    SELECT file_id, record_no, 1 AS vehicle_number, vehicle1_type_id AS type_id, vehicle1_year AS year, v1_is_vehicle_towed AS is_towed
    FROM party_cells
    UNION ALL
    SELECT file_id, record_no, 2, vehicle2_type_id, vehicle2_year, v2_is_vehicle_towed
    FROM party_cells
)
SELECT
    p.file_id,
    p.record_no,
    p.party_id,
    CAST(b.vehicle_number AS BIGINT) AS vehicle_number,
    split_part(b.group_error, ': ', 1) AS column_name,
    split_part(b.group_error, ': ', 2) AS reason,
    regexp_replace(
        CASE split_part(b.group_error, ': ', 1) WHEN 'type_id' THEN r.type_id WHEN 'year' THEN r.year ELSE r.is_towed END,
        '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
        '', 'g'
    ) AS raw_value
FROM parties AS p
JOIN first_bad AS b ON b.file_id = p.file_id AND b.record_no = p.record_no
JOIN raw_cells AS r ON r.file_id = b.file_id AND r.record_no = b.record_no AND r.vehicle_number = b.vehicle_number
