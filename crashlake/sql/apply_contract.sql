-- A fifteen-column party contract applied to every full-width party record:
-- integers and booleans typed (a failing cell gives NULL), text stripped, and
-- row_error naming the first failing column and its error. No row is dropped.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        nullif(regexp_replace(party_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_id,
        nullif(regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_id,
        nullif(regexp_replace(party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_number,
        nullif(regexp_replace(party_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS party_type,
        nullif(regexp_replace(is_at_fault, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_at_fault,
        nullif(regexp_replace(is_on_duty_emergency_vehicle, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_on_duty_emergency_vehicle,
        nullif(regexp_replace(is_hit_and_run, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_hit_and_run,
        nullif(regexp_replace(speed_limit, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS speed_limit,
        nullif(regexp_replace(stated_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS stated_age,
        nullif(regexp_replace(gender_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gender_code,
        nullif(regexp_replace(race_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS race_code,
        nullif(regexp_replace(lane, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS lane,
        nullif(regexp_replace(thru_lanes, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS thru_lanes,
        nullif(regexp_replace(total_lanes, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS total_lanes,
        nullif(regexp_replace(is_dre_conducted, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_dre_conducted
    FROM party_cells
    WHERE field_count = 48
),
checked AS (
    SELECT
        *,
        CASE WHEN party_id IS NULL THEN NULL WHEN NOT regexp_full_match(party_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS party_id__error,
        CASE WHEN collision_id IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS collision_id__error,
        CASE WHEN party_number IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS party_number__error,
        CASE WHEN is_at_fault IS NOT NULL AND lower(is_at_fault) NOT IN ('true', 'false') THEN 'not_a_boolean' END AS is_at_fault__error,
        CASE WHEN is_on_duty_emergency_vehicle IS NOT NULL AND lower(is_on_duty_emergency_vehicle) NOT IN ('true', 'false') THEN 'not_a_boolean' END AS is_on_duty_emergency_vehicle__error,
        CASE WHEN is_hit_and_run IS NOT NULL AND lower(is_hit_and_run) NOT IN ('true', 'false') THEN 'not_a_boolean' END AS is_hit_and_run__error,
        CASE WHEN speed_limit IS NULL THEN NULL WHEN NOT regexp_full_match(speed_limit, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS speed_limit__error,
        CASE WHEN stated_age IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS stated_age__error,
        CASE WHEN thru_lanes IS NULL THEN NULL WHEN NOT regexp_full_match(thru_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS thru_lanes__error,
        CASE WHEN total_lanes IS NULL THEN NULL WHEN NOT regexp_full_match(total_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END AS total_lanes__error,
        CASE WHEN is_dre_conducted IS NOT NULL AND lower(is_dre_conducted) NOT IN ('true', 'false') THEN 'not_a_boolean' END AS is_dre_conducted__error
    FROM stripped
)
SELECT
    file_id,
    record_no,
    CASE WHEN party_id__error IS NULL THEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) END AS party_id,
    CASE WHEN collision_id__error IS NULL THEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) END AS collision_id,
    CASE WHEN party_number__error IS NULL THEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) END AS party_number,
    party_type,
    CASE lower(is_at_fault) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_at_fault,
    CASE lower(is_on_duty_emergency_vehicle) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_on_duty_emergency_vehicle,
    CASE lower(is_hit_and_run) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_hit_and_run,
    CASE WHEN speed_limit__error IS NULL THEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) END AS speed_limit,
    CASE WHEN stated_age__error IS NULL THEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) END AS stated_age,
    gender_code,
    race_code,
    lane,
    CASE WHEN thru_lanes__error IS NULL THEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) END AS thru_lanes,
    CASE WHEN total_lanes__error IS NULL THEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) END AS total_lanes,
    CASE lower(is_dre_conducted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_dre_conducted,
    CASE
        WHEN party_id__error IS NOT NULL THEN 'party_id: ' || party_id__error
        WHEN collision_id__error IS NOT NULL THEN 'collision_id: ' || collision_id__error
        WHEN party_number__error IS NOT NULL THEN 'party_number: ' || party_number__error
        WHEN is_at_fault__error IS NOT NULL THEN 'is_at_fault: ' || is_at_fault__error
        WHEN is_on_duty_emergency_vehicle__error IS NOT NULL THEN 'is_on_duty_emergency_vehicle: ' || is_on_duty_emergency_vehicle__error
        WHEN is_hit_and_run__error IS NOT NULL THEN 'is_hit_and_run: ' || is_hit_and_run__error
        WHEN speed_limit__error IS NOT NULL THEN 'speed_limit: ' || speed_limit__error
        WHEN stated_age__error IS NOT NULL THEN 'stated_age: ' || stated_age__error
        WHEN thru_lanes__error IS NOT NULL THEN 'thru_lanes: ' || thru_lanes__error
        WHEN total_lanes__error IS NOT NULL THEN 'total_lanes: ' || total_lanes__error
        WHEN is_dre_conducted__error IS NOT NULL THEN 'is_dre_conducted: ' || is_dre_conducted__error
    END AS row_error
FROM checked
