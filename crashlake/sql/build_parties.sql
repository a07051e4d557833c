-- Accepted party records, typed, without the two vehicle groups: full width
-- (48 fields), every integer and boolean party cell well formed, and a
-- non-blank party id. A bad vehicle cell never rejects the party. Text cells
-- are stripped (blank is NULL); integers take an optional sign and ASCII digits
-- within 64 bits; booleans are true or false in any case.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        field_count,
        nullif(regexp_replace(party_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_id,
        nullif(regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_id,
        nullif(regexp_replace(party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_number,
        nullif(regexp_replace(party_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_type,
        nullif(regexp_replace(is_at_fault, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_at_fault,
        nullif(regexp_replace(is_on_duty_emergency_vehicle, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_on_duty_emergency_vehicle,
        nullif(regexp_replace(is_hit_and_run, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_hit_and_run,
        nullif(regexp_replace(airbag_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS airbag_code,
        nullif(regexp_replace(airbag_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS airbag_description,
        nullif(regexp_replace(safety_equipment_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS safety_equipment_code,
        nullif(regexp_replace(safety_equipment_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS safety_equipment_description,
        nullif(regexp_replace(special_information, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS special_information,
        nullif(regexp_replace(other_associate_factor, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS other_associate_factor,
        nullif(regexp_replace(inattention, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS inattention,
        nullif(regexp_replace(direction_of_travel, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS direction_of_travel,
        nullif(regexp_replace(street_or_highway_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS street_or_highway_name,
        nullif(regexp_replace(speed_limit, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS speed_limit,
        nullif(regexp_replace(movement_prec_coll_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS movement_preceding_collision_code,
        nullif(regexp_replace(movement_prec_coll_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS movement_preceding_collision_description,
        nullif(regexp_replace(sobriety_drug_physical_code1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sobriety_drug_physical_code_1,
        nullif(regexp_replace(sobriety_drug_physical_description1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sobriety_drug_physical_description_1,
        nullif(regexp_replace(sobriety_drug_physical_code2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sobriety_drug_physical_code_2,
        nullif(regexp_replace(sobriety_drug_physical_description2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sobriety_drug_physical_description_2,
        nullif(regexp_replace(gender_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gender_code,
        nullif(regexp_replace(gender_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gender_description,
        nullif(regexp_replace(stated_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS stated_age,
        nullif(regexp_replace(driver_license_class, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS driver_license_class,
        nullif(regexp_replace(driver_license_state_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS driver_license_state_code,
        nullif(regexp_replace(race_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS race_code,
        nullif(regexp_replace(race_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS race_description,
        nullif(regexp_replace(lane, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS lane,
        nullif(regexp_replace(thru_lanes, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS thru_lanes,
        nullif(regexp_replace(total_lanes, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS total_lanes,
        nullif(regexp_replace(is_dre_conducted, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_dre_conducted
    FROM party_cells
),
typed AS (
    SELECT
        file_id,
        record_no,
        field_count,
        CASE WHEN regexp_full_match(party_id, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) END AS party_id,
        party_id IS NULL OR TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(party_id, '[+-]?[0-9]+') AS party_id_ok,
        CASE WHEN regexp_full_match(collision_id, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) END AS collision_id,
        collision_id IS NULL OR TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(collision_id, '[+-]?[0-9]+') AS collision_id_ok,
        CASE WHEN regexp_full_match(party_number, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) END AS party_number,
        party_number IS NULL OR TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(party_number, '[+-]?[0-9]+') AS party_number_ok,
        party_type,
        CASE lower(is_at_fault) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_at_fault,
        is_at_fault IS NULL OR lower(is_at_fault) IN ('true', 'false') AS is_at_fault_ok,
        CASE lower(is_on_duty_emergency_vehicle) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_on_duty_emergency_vehicle,
        is_on_duty_emergency_vehicle IS NULL OR lower(is_on_duty_emergency_vehicle) IN ('true', 'false') AS is_on_duty_emergency_vehicle_ok,
        CASE lower(is_hit_and_run) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_hit_and_run,
        is_hit_and_run IS NULL OR lower(is_hit_and_run) IN ('true', 'false') AS is_hit_and_run_ok,
        airbag_code,
        airbag_description,
        safety_equipment_code,
        safety_equipment_description,
        special_information,
        other_associate_factor,
        inattention,
        direction_of_travel,
        street_or_highway_name,
        CASE WHEN regexp_full_match(speed_limit, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) END AS speed_limit,
        speed_limit IS NULL OR TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(speed_limit, '[+-]?[0-9]+') AS speed_limit_ok,
        movement_preceding_collision_code,
        movement_preceding_collision_description,
        sobriety_drug_physical_code_1,
        sobriety_drug_physical_description_1,
        sobriety_drug_physical_code_2,
        sobriety_drug_physical_description_2,
        gender_code,
        gender_description,
        CASE WHEN regexp_full_match(stated_age, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) END AS stated_age,
        stated_age IS NULL OR TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(stated_age, '[+-]?[0-9]+') AS stated_age_ok,
        driver_license_class,
        driver_license_state_code,
        race_code,
        race_description,
        lane,
        CASE WHEN regexp_full_match(thru_lanes, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) END AS thru_lanes,
        thru_lanes IS NULL OR TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(thru_lanes, '[+-]?[0-9]+') AS thru_lanes_ok,
        CASE WHEN regexp_full_match(total_lanes, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) END AS total_lanes,
        total_lanes IS NULL OR TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) IS NOT NULL AND regexp_full_match(total_lanes, '[+-]?[0-9]+') AS total_lanes_ok,
        CASE lower(is_dre_conducted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_dre_conducted,
        is_dre_conducted IS NULL OR lower(is_dre_conducted) IN ('true', 'false') AS is_dre_conducted_ok
    FROM stripped
)
SELECT
    file_id,
    record_no,
    party_id,
    collision_id,
    party_number,
    party_type,
    is_at_fault,
    is_on_duty_emergency_vehicle,
    is_hit_and_run,
    airbag_code,
    airbag_description,
    safety_equipment_code,
    safety_equipment_description,
    special_information,
    other_associate_factor,
    inattention,
    direction_of_travel,
    street_or_highway_name,
    speed_limit,
    movement_preceding_collision_code,
    movement_preceding_collision_description,
    sobriety_drug_physical_code_1,
    sobriety_drug_physical_description_1,
    sobriety_drug_physical_code_2,
    sobriety_drug_physical_description_2,
    gender_code,
    gender_description,
    stated_age,
    driver_license_class,
    driver_license_state_code,
    race_code,
    race_description,
    lane,
    thru_lanes,
    total_lanes,
    is_dre_conducted
FROM typed
WHERE field_count = 48
    AND party_id IS NOT NULL
    AND party_id_ok
    AND collision_id_ok
    AND party_number_ok
    AND is_at_fault_ok
    AND is_on_duty_emergency_vehicle_ok
    AND is_hit_and_run_ok
    AND speed_limit_ok
    AND stated_age_ok
    AND thru_lanes_ok
    AND total_lanes_ok
    AND is_dre_conducted_ok
