-- Accepted person records, typed: full width (21 fields), every integer and
-- boolean cell well formed, and a non-blank person id. Text cells are stripped
-- (blank is NULL); integers take an optional sign and ASCII digits within 64
-- bits; booleans are true or false in any case.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        field_count,
        nullif(regexp_replace(injured_wit_pass_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS injured_witness_passenger_id,
        nullif(regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_id,
        nullif(regexp_replace(party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_number,
        nullif(regexp_replace(stated_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS stated_age,
        nullif(regexp_replace(gender, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gender_code,
        nullif(regexp_replace(gender_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gender_description,
        nullif(regexp_replace(race, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS race_code,
        nullif(regexp_replace(race_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS race_description,
        nullif(regexp_replace(is_witness_only, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_witness_only,
        nullif(regexp_replace(is_passenger_only, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_passenger_only,
        nullif(regexp_replace(extent_of_injury_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS extent_of_injury_code,
        nullif(regexp_replace(injured_person_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS injured_person_type,
        nullif(regexp_replace(seat_position, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS seat_position,
        nullif(regexp_replace(seat_position_other, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS seat_position_other,
        nullif(regexp_replace(seat_position_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS seat_position_description,
        nullif(regexp_replace(air_bag_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS airbag_code,
        nullif(regexp_replace(air_bag_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS airbag_description,
        nullif(regexp_replace(safety_equipment_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS safety_equipment_code,
        nullif(regexp_replace(safety_equipment_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS safety_equipment_description,
        nullif(regexp_replace(ejected, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS ejected,
        nullif(regexp_replace(is_vovc_notified, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_vovc_notified
    FROM person_cells
),
typed AS (
    SELECT
        file_id,
        record_no,
        field_count,
        CASE WHEN regexp_full_match(injured_witness_passenger_id, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(injured_witness_passenger_id AS HUGEINT) AS BIGINT) END AS injured_witness_passenger_id,
        injured_witness_passenger_id IS NULL OR TRY_CAST(TRY_CAST(injured_witness_passenger_id AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(injured_witness_passenger_id, '[+-]?[0-9]+') AS injured_witness_passenger_id_ok,
        CASE WHEN regexp_full_match(collision_id, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) END AS collision_id,
        collision_id IS NULL OR TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(collision_id, '[+-]?[0-9]+') AS collision_id_ok,
        CASE WHEN regexp_full_match(party_number, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) END AS party_number,
        party_number IS NULL OR TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(party_number, '[+-]?[0-9]+') AS party_number_ok,
        CASE WHEN regexp_full_match(stated_age, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) END AS stated_age,
        stated_age IS NULL OR TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(stated_age, '[+-]?[0-9]+') AS stated_age_ok,
        gender_code,
        gender_description,
        race_code,
        race_description,
        CASE lower(is_witness_only) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_witness_only,
        is_witness_only IS NULL OR lower(is_witness_only) IN ('true', 'false') AS is_witness_only_ok,
        CASE lower(is_passenger_only) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_passenger_only,
        is_passenger_only IS NULL OR lower(is_passenger_only) IN ('true', 'false') AS is_passenger_only_ok,
        extent_of_injury_code,
        injured_person_type,
        seat_position,
        seat_position_other,
        seat_position_description,
        airbag_code,
        airbag_description,
        safety_equipment_code,
        safety_equipment_description,
        ejected,
        CASE lower(is_vovc_notified) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_vovc_notified,
        is_vovc_notified IS NULL OR lower(is_vovc_notified) IN ('true', 'false') AS is_vovc_notified_ok
    FROM stripped
)
SELECT
    file_id,
    record_no,
    injured_witness_passenger_id,
    collision_id,
    party_number,
    stated_age,
    gender_code,
    gender_description,
    race_code,
    race_description,
    is_witness_only,
    is_passenger_only,
    extent_of_injury_code,
    injured_person_type,
    seat_position,
    seat_position_other,
    seat_position_description,
    airbag_code,
    airbag_description,
    safety_equipment_code,
    safety_equipment_description,
    ejected,
    is_vovc_notified
FROM typed
WHERE field_count = 21
    AND injured_witness_passenger_id IS NOT NULL
    AND injured_witness_passenger_id_ok
    AND collision_id_ok
    AND party_number_ok
    AND stated_age_ok
    AND is_witness_only_ok
    AND is_passenger_only_ok
    AND is_vovc_notified_ok
