-- Both vehicle groups of every full-width party record, typed: type id and year
-- as integers, the towed flag as a boolean, the rest as stripped text.
-- has_content is true when any of the seven cells is non-blank; group_error
-- names the first failing cell in column order.
WITH groups AS (
    SELECT
        file_id,
        record_no,
        1 AS vehicle_number,
        nullif(regexp_replace(vehicle1_type_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS type_id,
        nullif(regexp_replace(vehicle1_type_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS type_description,
        nullif(regexp_replace(vehicle1_year, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS year,
        nullif(regexp_replace(vehicle1_make, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS make_raw,
        nullif(regexp_replace(vehicle1_model, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS model,
        nullif(regexp_replace(vehicle1_color, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS color_raw,
        nullif(regexp_replace(v1_is_vehicle_towed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_towed
    FROM party_cells
    WHERE field_count = 48
    UNION ALL
    SELECT
        file_id,
        record_no,
        2 AS vehicle_number,
        nullif(regexp_replace(vehicle2_type_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS type_id,
        nullif(regexp_replace(vehicle2_type_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS type_description,
        nullif(regexp_replace(vehicle2_year, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS year,
        nullif(regexp_replace(vehicle2_make, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS make_raw,
        nullif(regexp_replace(vehicle2_model, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS model,
        nullif(regexp_replace(vehicle2_color, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS color_raw,
        nullif(regexp_replace(v2_is_vehicle_towed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_towed
    FROM party_cells
    WHERE field_count = 48
),
checked AS (
    SELECT
        *,
        CASE WHEN type_id IS NULL THEN NULL WHEN NOT regexp_full_match(type_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(type_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS type_id_error,
        CASE WHEN year IS NULL THEN NULL WHEN NOT regexp_full_match(year, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(year AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS year_error,
        CASE WHEN is_towed IS NOT NULL AND lower(is_towed) NOT IN ('true', 'false') THEN 'not_a_boolean' END AS is_towed_error
    FROM groups
)
SELECT
    file_id,
    record_no,
    CAST(vehicle_number AS BIGINT) AS vehicle_number,
    CASE WHEN type_id_error IS NULL THEN TRY_CAST(TRY_CAST(type_id AS HUGEINT) AS BIGINT) END AS type_id,
    type_description,
    CASE WHEN year_error IS NULL THEN TRY_CAST(TRY_CAST(year AS HUGEINT) AS BIGINT) END AS year,
    make_raw,
    model,
    color_raw,
    CASE lower(is_towed) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_towed,
    type_id IS NOT NULL OR type_description IS NOT NULL OR year IS NOT NULL OR make_raw IS NOT NULL OR model IS NOT NULL OR color_raw IS NOT NULL OR is_towed IS NOT NULL AS has_content,
    CASE
        WHEN type_id_error IS NOT NULL THEN 'type_id: ' || type_id_error
        WHEN year_error IS NOT NULL THEN 'year: ' || year_error
        WHEN is_towed_error IS NOT NULL THEN 'is_towed: ' || is_towed_error
    END AS group_error
FROM checked
