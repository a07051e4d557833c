-- Full-width records that fail to type or have a blank key, one row each: the
-- first failing column of the typed table in output order, the error word
-- ('empty_key' for a blank key when no earlier column failed) and the stripped
-- cell. Vehicle cells of parties never count here.
WITH failures AS (
    SELECT
        'crashes' AS table_name,
        file_id,
        record_no,
        CASE WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'collision_id' WHEN nullif(collision_id, '') IS NULL THEN 'collision_id' WHEN (CASE WHEN nullif(report_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(report_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(report_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'report_version' WHEN (CASE WHEN nullif(is_preliminary, '') IS NOT NULL AND lower(is_preliminary) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_preliminary' WHEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'crash_date' WHEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'crash_time_merged' WHEN (CASE WHEN nullif(city_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(city_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(city_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'city_id' WHEN (CASE WHEN nullif(county_code, '') IS NULL THEN NULL WHEN NOT regexp_full_match(county_code, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(county_code AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'county_code' WHEN (CASE WHEN nullif(city_is_active, '') IS NOT NULL AND lower(city_is_active) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'city_is_active' WHEN (CASE WHEN nullif(city_is_incorporated, '') IS NOT NULL AND lower(city_is_incorporated) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'city_is_incorporated' WHEN (CASE WHEN nullif(has_photographs, '') IS NOT NULL AND lower(has_photographs) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'has_photographs' WHEN (CASE WHEN nullif(is_attachments_mailed, '') IS NOT NULL AND lower(is_attachments_mailed) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_attachments_mailed' WHEN (CASE WHEN nullif(is_deleted, '') IS NOT NULL AND lower(is_deleted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_deleted' WHEN (CASE WHEN nullif(is_highway_related, '') IS NOT NULL AND lower(is_highway_related) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_highway_related' WHEN (CASE WHEN nullif(is_tow_away, '') IS NOT NULL AND lower(is_tow_away) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_tow_away' WHEN (CASE WHEN nullif(number_injured, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_injured, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_injured AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'number_injured' WHEN (CASE WHEN nullif(number_killed, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_killed, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_killed AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'number_killed' WHEN (CASE WHEN nullif(latitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(latitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(latitude AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN 'latitude' WHEN (CASE WHEN nullif(longitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(longitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(longitude AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN 'longitude' WHEN (CASE WHEN nullif(milepost_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(milepost_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(milepost_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(milepost_distance AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN 'milepost_distance' WHEN (CASE WHEN nullif(prepared_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'prepared_date' WHEN (CASE WHEN nullif(primary_collision_factor_is_cited, '') IS NOT NULL AND lower(primary_collision_factor_is_cited) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'primary_collision_factor_is_cited' WHEN (CASE WHEN nullif(primary_collision_party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(primary_collision_party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(primary_collision_party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'primary_collision_party_number' WHEN (CASE WHEN nullif(reviewed_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'reviewed_date' WHEN (CASE WHEN nullif(secondary_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(secondary_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(secondary_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(secondary_distance AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN 'secondary_distance' WHEN (CASE WHEN nullif(created_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'created_date' WHEN (CASE WHEN nullif(modified_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'modified_date' WHEN (CASE WHEN nullif(is_county_road, '') IS NOT NULL AND lower(is_county_road) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_county_road' WHEN (CASE WHEN nullif(is_freeway, '') IS NOT NULL AND lower(is_freeway) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_freeway' WHEN (CASE WHEN nullif(chp555_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(chp555_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(chp555_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'chp_555_version' WHEN (CASE WHEN nullif(is_additonal_object_struck, '') IS NOT NULL AND lower(is_additonal_object_struck) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_additional_object_struck' WHEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'notification_date' WHEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN 'notification_time_merged' WHEN (CASE WHEN nullif(has_digital_media_files, '') IS NOT NULL AND lower(has_digital_media_files) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'has_digital_media_files' WHEN (CASE WHEN nullif(is_location_refer_to_narrative, '') IS NOT NULL AND lower(is_location_refer_to_narrative) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_location_refer_to_narrative' WHEN (CASE WHEN nullif(is_aoi_one_same_as_location, '') IS NOT NULL AND lower(is_aoi_one_same_as_location) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_aoi_one_same_as_location' END AS column_name,
        CASE WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN nullif(collision_id, '') IS NULL THEN 'empty_key' WHEN (CASE WHEN nullif(report_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(report_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(report_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(report_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(report_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(report_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(is_preliminary, '') IS NOT NULL AND lower(is_preliminary) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_preliminary, '') IS NOT NULL AND lower(is_preliminary) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(city_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(city_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(city_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(city_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(city_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(city_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(county_code, '') IS NULL THEN NULL WHEN NOT regexp_full_match(county_code, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(county_code AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(county_code, '') IS NULL THEN NULL WHEN NOT regexp_full_match(county_code, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(county_code AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(city_is_active, '') IS NOT NULL AND lower(city_is_active) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(city_is_active, '') IS NOT NULL AND lower(city_is_active) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(city_is_incorporated, '') IS NOT NULL AND lower(city_is_incorporated) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(city_is_incorporated, '') IS NOT NULL AND lower(city_is_incorporated) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(has_photographs, '') IS NOT NULL AND lower(has_photographs) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(has_photographs, '') IS NOT NULL AND lower(has_photographs) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_attachments_mailed, '') IS NOT NULL AND lower(is_attachments_mailed) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_attachments_mailed, '') IS NOT NULL AND lower(is_attachments_mailed) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_deleted, '') IS NOT NULL AND lower(is_deleted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_deleted, '') IS NOT NULL AND lower(is_deleted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_highway_related, '') IS NOT NULL AND lower(is_highway_related) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_highway_related, '') IS NOT NULL AND lower(is_highway_related) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_tow_away, '') IS NOT NULL AND lower(is_tow_away) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_tow_away, '') IS NOT NULL AND lower(is_tow_away) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(number_injured, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_injured, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_injured AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(number_injured, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_injured, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_injured AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(number_killed, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_killed, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_killed AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(number_killed, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_killed, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_killed AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(latitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(latitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(latitude AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN (CASE WHEN nullif(latitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(latitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(latitude AS DOUBLE)), false) THEN 'not_finite' END) WHEN (CASE WHEN nullif(longitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(longitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(longitude AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN (CASE WHEN nullif(longitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(longitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(longitude AS DOUBLE)), false) THEN 'not_finite' END) WHEN (CASE WHEN nullif(milepost_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(milepost_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(milepost_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(milepost_distance AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN (CASE WHEN nullif(milepost_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(milepost_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(milepost_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(milepost_distance AS DOUBLE)), false) THEN 'not_finite' END) WHEN (CASE WHEN nullif(prepared_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(prepared_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(primary_collision_factor_is_cited, '') IS NOT NULL AND lower(primary_collision_factor_is_cited) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(primary_collision_factor_is_cited, '') IS NOT NULL AND lower(primary_collision_factor_is_cited) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(primary_collision_party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(primary_collision_party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(primary_collision_party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(primary_collision_party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(primary_collision_party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(primary_collision_party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(reviewed_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(reviewed_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(secondary_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(secondary_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(secondary_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(secondary_distance AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN (CASE WHEN nullif(secondary_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(secondary_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(secondary_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(secondary_distance AS DOUBLE)), false) THEN 'not_finite' END) WHEN (CASE WHEN nullif(created_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(created_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(modified_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(modified_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(is_county_road, '') IS NOT NULL AND lower(is_county_road) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_county_road, '') IS NOT NULL AND lower(is_county_road) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_freeway, '') IS NOT NULL AND lower(is_freeway) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_freeway, '') IS NOT NULL AND lower(is_freeway) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(chp555_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(chp555_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(chp555_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(chp555_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(chp555_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(chp555_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(is_additonal_object_struck, '') IS NOT NULL AND lower(is_additonal_object_struck) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_additonal_object_struck, '') IS NOT NULL AND lower(is_additonal_object_struck) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) WHEN (CASE WHEN nullif(has_digital_media_files, '') IS NOT NULL AND lower(has_digital_media_files) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(has_digital_media_files, '') IS NOT NULL AND lower(has_digital_media_files) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_location_refer_to_narrative, '') IS NOT NULL AND lower(is_location_refer_to_narrative) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_location_refer_to_narrative, '') IS NOT NULL AND lower(is_location_refer_to_narrative) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_aoi_one_same_as_location, '') IS NOT NULL AND lower(is_aoi_one_same_as_location) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_aoi_one_same_as_location, '') IS NOT NULL AND lower(is_aoi_one_same_as_location) NOT IN ('true', 'false') THEN 'not_a_boolean' END) END AS reason,
        CASE WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN collision_id WHEN nullif(collision_id, '') IS NULL THEN collision_id WHEN (CASE WHEN nullif(report_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(report_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(report_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN report_version WHEN (CASE WHEN nullif(is_preliminary, '') IS NOT NULL AND lower(is_preliminary) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_preliminary WHEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN crash_date_time WHEN (CASE WHEN nullif(crash_date_time, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN crash_date_time WHEN (CASE WHEN nullif(city_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(city_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(city_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN city_id WHEN (CASE WHEN nullif(county_code, '') IS NULL THEN NULL WHEN NOT regexp_full_match(county_code, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(county_code AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN county_code WHEN (CASE WHEN nullif(city_is_active, '') IS NOT NULL AND lower(city_is_active) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN city_is_active WHEN (CASE WHEN nullif(city_is_incorporated, '') IS NOT NULL AND lower(city_is_incorporated) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN city_is_incorporated WHEN (CASE WHEN nullif(has_photographs, '') IS NOT NULL AND lower(has_photographs) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN has_photographs WHEN (CASE WHEN nullif(is_attachments_mailed, '') IS NOT NULL AND lower(is_attachments_mailed) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_attachments_mailed WHEN (CASE WHEN nullif(is_deleted, '') IS NOT NULL AND lower(is_deleted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_deleted WHEN (CASE WHEN nullif(is_highway_related, '') IS NOT NULL AND lower(is_highway_related) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_highway_related WHEN (CASE WHEN nullif(is_tow_away, '') IS NOT NULL AND lower(is_tow_away) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_tow_away WHEN (CASE WHEN nullif(number_injured, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_injured, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_injured AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN number_injured WHEN (CASE WHEN nullif(number_killed, '') IS NULL THEN NULL WHEN NOT regexp_full_match(number_killed, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(number_killed AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN number_killed WHEN (CASE WHEN nullif(latitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(latitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(latitude AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN latitude WHEN (CASE WHEN nullif(longitude, '') IS NULL THEN NULL WHEN regexp_full_match(lower(longitude), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(longitude AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN longitude WHEN (CASE WHEN nullif(milepost_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(milepost_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(milepost_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(milepost_distance AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN milepost_distance WHEN (CASE WHEN nullif(prepared_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN prepared_date WHEN (CASE WHEN nullif(primary_collision_factor_is_cited, '') IS NOT NULL AND lower(primary_collision_factor_is_cited) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN primary_collision_factor_is_cited WHEN (CASE WHEN nullif(primary_collision_party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(primary_collision_party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(primary_collision_party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN primary_collision_party_number WHEN (CASE WHEN nullif(reviewed_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN reviewed_date WHEN (CASE WHEN nullif(secondary_distance, '') IS NULL THEN NULL WHEN regexp_full_match(lower(secondary_distance), '[+-]?(nan|inf|infinity)') THEN 'not_finite' WHEN NOT regexp_full_match(secondary_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number' WHEN NOT coalesce(isfinite(TRY_CAST(secondary_distance AS DOUBLE)), false) THEN 'not_finite' END) IS NOT NULL THEN secondary_distance WHEN (CASE WHEN nullif(created_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN created_date WHEN (CASE WHEN nullif(modified_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN modified_date WHEN (CASE WHEN nullif(is_county_road, '') IS NOT NULL AND lower(is_county_road) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_county_road WHEN (CASE WHEN nullif(is_freeway, '') IS NOT NULL AND lower(is_freeway) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_freeway WHEN (CASE WHEN nullif(chp555_version, '') IS NULL THEN NULL WHEN NOT regexp_full_match(chp555_version, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(chp555_version AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN chp555_version WHEN (CASE WHEN nullif(is_additonal_object_struck, '') IS NOT NULL AND lower(is_additonal_object_struck) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_additonal_object_struck WHEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN notification_date WHEN (CASE WHEN nullif(notification_date, '') IS NOT NULL AND NOT coalesce(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER) >= 1 AND TRY_CAST(trim(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).y AS INTEGER), 1), TRY_CAST(regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y']).m AS INTEGER), 1))), false) THEN 'not_a_datetime' END) IS NOT NULL THEN notification_date WHEN (CASE WHEN nullif(has_digital_media_files, '') IS NOT NULL AND lower(has_digital_media_files) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN has_digital_media_files WHEN (CASE WHEN nullif(is_location_refer_to_narrative, '') IS NOT NULL AND lower(is_location_refer_to_narrative) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_location_refer_to_narrative WHEN (CASE WHEN nullif(is_aoi_one_same_as_location, '') IS NOT NULL AND lower(is_aoi_one_same_as_location) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_aoi_one_same_as_location END AS raw_value
    FROM (
        SELECT
            file_id,
            record_no,
            regexp_replace(beat, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS beat,
            regexp_replace(chp555_version, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS chp555_version,
            regexp_replace(city_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city_code,
            regexp_replace(city_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city_id,
            regexp_replace(city_is_active, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city_is_active,
            regexp_replace(city_is_incorporated, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city_is_incorporated,
            regexp_replace(city_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city_name,
            regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS collision_id,
            regexp_replace(collision_type_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS collision_type_code,
            regexp_replace(collision_type_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS collision_type_description,
            regexp_replace(collision_type_other_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS collision_type_other_desc,
            regexp_replace(county_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS county_code,
            regexp_replace(crash_date_time, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS crash_date_time,
            regexp_replace(crash_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS crash_time_description,
            regexp_replace(created_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS created_date,
            regexp_replace(day_of_week, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS day_of_week,
            regexp_replace(dispatch_notified, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS dispatch_notified,
            regexp_replace(evidence_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS evidence_number,
            regexp_replace(has_digital_media_files, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS has_digital_media_files,
            regexp_replace(has_photographs, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS has_photographs,
            regexp_replace(hit_run, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS hit_run,
            regexp_replace(is_additonal_object_struck, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_additonal_object_struck,
            regexp_replace(is_aoi_one_same_as_location, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_aoi_one_same_as_location,
            regexp_replace(is_attachments_mailed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_attachments_mailed,
            regexp_replace(is_county_road, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_county_road,
            regexp_replace(is_deleted, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_deleted,
            regexp_replace(is_freeway, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_freeway,
            regexp_replace(is_highway_related, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_highway_related,
            regexp_replace(is_location_refer_to_narrative, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_location_refer_to_narrative,
            regexp_replace(is_preliminary, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_preliminary,
            regexp_replace(is_tow_away, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_tow_away,
            regexp_replace(judicial_district, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS judicial_district,
            regexp_replace(latitude, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS latitude,
            regexp_replace(lighting_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lighting_code,
            regexp_replace(lighting_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lighting_description,
            regexp_replace(longitude, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS longitude,
            regexp_replace(milepost_direction, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS milepost_direction,
            regexp_replace(milepost_distance, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS milepost_distance,
            regexp_replace(milepost_marker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS milepost_marker,
            regexp_replace(milepost_unit_of_measure, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS milepost_unit_of_measure,
            regexp_replace(modified_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS modified_date,
            regexp_replace(motor_vehicle_involved_with_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS motor_vehicle_involved_with_code,
            regexp_replace(motor_vehicle_involved_with_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS motor_vehicle_involved_with_desc,
            regexp_replace(motor_vehicle_involved_with_other_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS motor_vehicle_involved_with_other_desc,
            regexp_replace(ncic_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ncic_code,
            regexp_replace(notification_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS notification_date,
            regexp_replace(notification_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS notification_time_description,
            regexp_replace(number_injured, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS number_injured,
            regexp_replace(number_killed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS number_killed,
            regexp_replace(pedestrian_action_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS pedestrian_action_code,
            regexp_replace(pedestrian_action_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS pedestrian_action_desc,
            regexp_replace(prepared_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS prepared_date,
            regexp_replace(primary_collision_factor_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS primary_collision_factor_code,
            regexp_replace(primary_collision_factor_is_cited, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS primary_collision_factor_is_cited,
            regexp_replace(primary_collision_factor_violation, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS primary_collision_factor_violation,
            regexp_replace(primary_collision_party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS primary_collision_party_number,
            regexp_replace(primary_road, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS primary_road,
            regexp_replace(report_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS report_number,
            regexp_replace(report_version, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS report_version,
            regexp_replace(reporting_district, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS reporting_district,
            regexp_replace(reporting_district_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS reporting_district_code,
            regexp_replace(reviewed_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS reviewed_date,
            regexp_replace(road_condition_1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS road_condition_1,
            regexp_replace(road_condition_2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS road_condition_2,
            regexp_replace(roadway_surface_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS roadway_surface_code,
            regexp_replace(secondary_direction, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS secondary_direction,
            regexp_replace(secondary_distance, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS secondary_distance,
            regexp_replace(secondary_road, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS secondary_road,
            regexp_replace(secondary_unit_of_measure, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS secondary_unit_of_measure,
            regexp_replace(sketch_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sketch_desc,
            regexp_replace(special_condition, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS special_condition,
            regexp_replace(traffic_control_device_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS traffic_control_device_code,
            regexp_replace(weather_1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS weather_1,
            regexp_replace(weather_2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS weather_2
        FROM crash_cells
        WHERE field_count = 74
    )
    UNION ALL
    SELECT
        'parties' AS table_name,
        file_id,
        record_no,
        CASE WHEN (CASE WHEN nullif(party_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'party_id' WHEN nullif(party_id, '') IS NULL THEN 'party_id' WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'collision_id' WHEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'party_number' WHEN (CASE WHEN nullif(is_at_fault, '') IS NOT NULL AND lower(is_at_fault) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_at_fault' WHEN (CASE WHEN nullif(is_on_duty_emergency_vehicle, '') IS NOT NULL AND lower(is_on_duty_emergency_vehicle) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_on_duty_emergency_vehicle' WHEN (CASE WHEN nullif(is_hit_and_run, '') IS NOT NULL AND lower(is_hit_and_run) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_hit_and_run' WHEN (CASE WHEN nullif(speed_limit, '') IS NULL THEN NULL WHEN NOT regexp_full_match(speed_limit, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'speed_limit' WHEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'stated_age' WHEN (CASE WHEN nullif(thru_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(thru_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'thru_lanes' WHEN (CASE WHEN nullif(total_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(total_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'total_lanes' WHEN (CASE WHEN nullif(is_dre_conducted, '') IS NOT NULL AND lower(is_dre_conducted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_dre_conducted' END AS column_name,
        CASE WHEN (CASE WHEN nullif(party_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(party_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN nullif(party_id, '') IS NULL THEN 'empty_key' WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(is_at_fault, '') IS NOT NULL AND lower(is_at_fault) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_at_fault, '') IS NOT NULL AND lower(is_at_fault) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_on_duty_emergency_vehicle, '') IS NOT NULL AND lower(is_on_duty_emergency_vehicle) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_on_duty_emergency_vehicle, '') IS NOT NULL AND lower(is_on_duty_emergency_vehicle) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_hit_and_run, '') IS NOT NULL AND lower(is_hit_and_run) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_hit_and_run, '') IS NOT NULL AND lower(is_hit_and_run) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(speed_limit, '') IS NULL THEN NULL WHEN NOT regexp_full_match(speed_limit, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(speed_limit, '') IS NULL THEN NULL WHEN NOT regexp_full_match(speed_limit, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(thru_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(thru_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(thru_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(thru_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(total_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(total_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(total_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(total_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(is_dre_conducted, '') IS NOT NULL AND lower(is_dre_conducted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_dre_conducted, '') IS NOT NULL AND lower(is_dre_conducted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) END AS reason,
        CASE WHEN (CASE WHEN nullif(party_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN party_id WHEN nullif(party_id, '') IS NULL THEN party_id WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN collision_id WHEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN party_number WHEN (CASE WHEN nullif(is_at_fault, '') IS NOT NULL AND lower(is_at_fault) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_at_fault WHEN (CASE WHEN nullif(is_on_duty_emergency_vehicle, '') IS NOT NULL AND lower(is_on_duty_emergency_vehicle) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_on_duty_emergency_vehicle WHEN (CASE WHEN nullif(is_hit_and_run, '') IS NOT NULL AND lower(is_hit_and_run) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_hit_and_run WHEN (CASE WHEN nullif(speed_limit, '') IS NULL THEN NULL WHEN NOT regexp_full_match(speed_limit, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(speed_limit AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN speed_limit WHEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN stated_age WHEN (CASE WHEN nullif(thru_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(thru_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(thru_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN thru_lanes WHEN (CASE WHEN nullif(total_lanes, '') IS NULL THEN NULL WHEN NOT regexp_full_match(total_lanes, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(total_lanes AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN total_lanes WHEN (CASE WHEN nullif(is_dre_conducted, '') IS NOT NULL AND lower(is_dre_conducted) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_dre_conducted END AS raw_value
    FROM (
        SELECT
            file_id,
            record_no,
            regexp_replace(airbag_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS airbag_code,
            regexp_replace(airbag_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS airbag_description,
            regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS collision_id,
            regexp_replace(direction_of_travel, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS direction_of_travel,
            regexp_replace(driver_license_class, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS driver_license_class,
            regexp_replace(driver_license_state_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS driver_license_state_code,
            regexp_replace(gender_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS gender_code,
            regexp_replace(gender_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS gender_description,
            regexp_replace(inattention, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS inattention,
            regexp_replace(is_at_fault, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_at_fault,
            regexp_replace(is_dre_conducted, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_dre_conducted,
            regexp_replace(is_hit_and_run, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_hit_and_run,
            regexp_replace(is_on_duty_emergency_vehicle, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_on_duty_emergency_vehicle,
            regexp_replace(lane, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lane,
            regexp_replace(movement_prec_coll_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS movement_prec_coll_code,
            regexp_replace(movement_prec_coll_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS movement_prec_coll_description,
            regexp_replace(other_associate_factor, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS other_associate_factor,
            regexp_replace(party_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS party_id,
            regexp_replace(party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS party_number,
            regexp_replace(party_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS party_type,
            regexp_replace(race_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS race_code,
            regexp_replace(race_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS race_desc,
            regexp_replace(safety_equipment_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS safety_equipment_code,
            regexp_replace(safety_equipment_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS safety_equipment_description,
            regexp_replace(sobriety_drug_physical_code1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sobriety_drug_physical_code1,
            regexp_replace(sobriety_drug_physical_code2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sobriety_drug_physical_code2,
            regexp_replace(sobriety_drug_physical_description1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sobriety_drug_physical_description1,
            regexp_replace(sobriety_drug_physical_description2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sobriety_drug_physical_description2,
            regexp_replace(special_information, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS special_information,
            regexp_replace(speed_limit, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS speed_limit,
            regexp_replace(stated_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stated_age,
            regexp_replace(street_or_highway_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS street_or_highway_name,
            regexp_replace(thru_lanes, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS thru_lanes,
            regexp_replace(total_lanes, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS total_lanes
        FROM party_cells
        WHERE field_count = 48
    )
    UNION ALL
    SELECT
        'injured_witness_passengers' AS table_name,
        file_id,
        record_no,
        CASE WHEN (CASE WHEN nullif(injured_wit_pass_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(injured_wit_pass_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(injured_wit_pass_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'injured_witness_passenger_id' WHEN nullif(injured_wit_pass_id, '') IS NULL THEN 'injured_witness_passenger_id' WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'collision_id' WHEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'party_number' WHEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN 'stated_age' WHEN (CASE WHEN nullif(is_witness_only, '') IS NOT NULL AND lower(is_witness_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_witness_only' WHEN (CASE WHEN nullif(is_passenger_only, '') IS NOT NULL AND lower(is_passenger_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_passenger_only' WHEN (CASE WHEN nullif(is_vovc_notified, '') IS NOT NULL AND lower(is_vovc_notified) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN 'is_vovc_notified' END AS column_name,
        CASE WHEN (CASE WHEN nullif(injured_wit_pass_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(injured_wit_pass_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(injured_wit_pass_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(injured_wit_pass_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(injured_wit_pass_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(injured_wit_pass_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN nullif(injured_wit_pass_id, '') IS NULL THEN 'empty_key' WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) WHEN (CASE WHEN nullif(is_witness_only, '') IS NOT NULL AND lower(is_witness_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_witness_only, '') IS NOT NULL AND lower(is_witness_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_passenger_only, '') IS NOT NULL AND lower(is_passenger_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_passenger_only, '') IS NOT NULL AND lower(is_passenger_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) WHEN (CASE WHEN nullif(is_vovc_notified, '') IS NOT NULL AND lower(is_vovc_notified) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN (CASE WHEN nullif(is_vovc_notified, '') IS NOT NULL AND lower(is_vovc_notified) NOT IN ('true', 'false') THEN 'not_a_boolean' END) END AS reason,
        CASE WHEN (CASE WHEN nullif(injured_wit_pass_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(injured_wit_pass_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(injured_wit_pass_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN injured_wit_pass_id WHEN nullif(injured_wit_pass_id, '') IS NULL THEN injured_wit_pass_id WHEN (CASE WHEN nullif(collision_id, '') IS NULL THEN NULL WHEN NOT regexp_full_match(collision_id, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN collision_id WHEN (CASE WHEN nullif(party_number, '') IS NULL THEN NULL WHEN NOT regexp_full_match(party_number, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(party_number AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN party_number WHEN (CASE WHEN nullif(stated_age, '') IS NULL THEN NULL WHEN NOT regexp_full_match(stated_age, '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(TRY_CAST(stated_age AS HUGEINT) AS BIGINT) IS NULL THEN 'out_of_range' END) IS NOT NULL THEN stated_age WHEN (CASE WHEN nullif(is_witness_only, '') IS NOT NULL AND lower(is_witness_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_witness_only WHEN (CASE WHEN nullif(is_passenger_only, '') IS NOT NULL AND lower(is_passenger_only) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_passenger_only WHEN (CASE WHEN nullif(is_vovc_notified, '') IS NOT NULL AND lower(is_vovc_notified) NOT IN ('true', 'false') THEN 'not_a_boolean' END) IS NOT NULL THEN is_vovc_notified END AS raw_value
    FROM (
        SELECT
            file_id,
            record_no,
            regexp_replace(air_bag_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS air_bag_code,
            regexp_replace(air_bag_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS air_bag_description,
            regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS collision_id,
            regexp_replace(ejected, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ejected,
            regexp_replace(extent_of_injury_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS extent_of_injury_code,
            regexp_replace(gender, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS gender,
            regexp_replace(gender_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS gender_desc,
            regexp_replace(injured_person_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS injured_person_type,
            regexp_replace(injured_wit_pass_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS injured_wit_pass_id,
            regexp_replace(is_passenger_only, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_passenger_only,
            regexp_replace(is_vovc_notified, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_vovc_notified,
            regexp_replace(is_witness_only, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS is_witness_only,
            regexp_replace(party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS party_number,
            regexp_replace(race, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS race,
            regexp_replace(race_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS race_desc,
            regexp_replace(safety_equipment_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS safety_equipment_code,
            regexp_replace(safety_equipment_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS safety_equipment_description,
            regexp_replace(seat_position, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS seat_position,
            regexp_replace(seat_position_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS seat_position_description,
            regexp_replace(seat_position_other, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS seat_position_other,
            regexp_replace(stated_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stated_age
        FROM person_cells
        WHERE field_count = 21
    )
)
SELECT table_name, file_id, record_no, column_name, reason, raw_value
FROM failures
WHERE column_name IS NOT NULL
