-- Accepted crash records, typed into 78 columns: full width (74 fields), every
-- integer, real, boolean and datetime cell well formed, and a non-blank
-- collision id. Each datetime cell gives a wall-clock timestamp, or a date and
-- an HH:MM:SS time; clock text is normalized to HHMM; the resolved time is the
-- clock time when it is a valid HHMM, else the merged time unless midnight.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        field_count,
        nullif(regexp_replace(beat, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS beat,
        nullif(regexp_replace(chp555_version, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS chp555_version,
        nullif(regexp_replace(city_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS city_code,
        nullif(regexp_replace(city_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS city_id,
        nullif(regexp_replace(city_is_active, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS city_is_active,
        nullif(regexp_replace(city_is_incorporated, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS city_is_incorporated,
        nullif(regexp_replace(city_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS city_name,
        nullif(regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_id,
        nullif(regexp_replace(collision_type_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_type_code,
        nullif(regexp_replace(collision_type_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_type_description,
        nullif(regexp_replace(collision_type_other_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS collision_type_other_desc,
        nullif(regexp_replace(county_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS county_code,
        nullif(regexp_replace(crash_date_time, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS crash_date_time,
        nullif(regexp_replace(crash_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS crash_time_description,
        nullif(regexp_replace(created_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS created_date,
        nullif(regexp_replace(day_of_week, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS day_of_week,
        nullif(regexp_replace(dispatch_notified, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS dispatch_notified,
        nullif(regexp_replace(evidence_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS evidence_number,
        nullif(regexp_replace(has_digital_media_files, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS has_digital_media_files,
        nullif(regexp_replace(has_photographs, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS has_photographs,
        nullif(regexp_replace(hit_run, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS hit_run,
        nullif(regexp_replace(is_additonal_object_struck, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_additonal_object_struck,
        nullif(regexp_replace(is_aoi_one_same_as_location, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_aoi_one_same_as_location,
        nullif(regexp_replace(is_attachments_mailed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_attachments_mailed,
        nullif(regexp_replace(is_county_road, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_county_road,
        nullif(regexp_replace(is_deleted, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_deleted,
        nullif(regexp_replace(is_freeway, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_freeway,
        nullif(regexp_replace(is_highway_related, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_highway_related,
        nullif(regexp_replace(is_location_refer_to_narrative, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_location_refer_to_narrative,
        nullif(regexp_replace(is_preliminary, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_preliminary,
        nullif(regexp_replace(is_tow_away, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS is_tow_away,
        nullif(regexp_replace(judicial_district, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS judicial_district,
        nullif(regexp_replace(latitude, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS latitude,
        nullif(regexp_replace(lighting_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS lighting_code,
        nullif(regexp_replace(lighting_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS lighting_description,
        nullif(regexp_replace(longitude, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS longitude,
        nullif(regexp_replace(milepost_direction, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS milepost_direction,
        nullif(regexp_replace(milepost_distance, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS milepost_distance,
        nullif(regexp_replace(milepost_marker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS milepost_marker,
        nullif(regexp_replace(milepost_unit_of_measure, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS milepost_unit_of_measure,
        nullif(regexp_replace(modified_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS modified_date,
        nullif(regexp_replace(motor_vehicle_involved_with_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS motor_vehicle_involved_with_code,
        nullif(regexp_replace(motor_vehicle_involved_with_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS motor_vehicle_involved_with_desc,
        nullif(regexp_replace(motor_vehicle_involved_with_other_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS motor_vehicle_involved_with_other_desc,
        nullif(regexp_replace(ncic_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS ncic_code,
        nullif(regexp_replace(notification_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS notification_date,
        nullif(regexp_replace(notification_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS notification_time_description,
        nullif(regexp_replace(number_injured, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS number_injured,
        nullif(regexp_replace(number_killed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS number_killed,
        nullif(regexp_replace(pedestrian_action_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS pedestrian_action_code,
        nullif(regexp_replace(pedestrian_action_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS pedestrian_action_desc,
        nullif(regexp_replace(prepared_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS prepared_date,
        nullif(regexp_replace(primary_collision_factor_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS primary_collision_factor_code,
        nullif(regexp_replace(primary_collision_factor_is_cited, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS primary_collision_factor_is_cited,
        nullif(regexp_replace(primary_collision_factor_violation, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS primary_collision_factor_violation,
        nullif(regexp_replace(primary_collision_party_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS primary_collision_party_number,
        nullif(regexp_replace(primary_road, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS primary_road,
        nullif(regexp_replace(report_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS report_number,
        nullif(regexp_replace(report_version, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS report_version,
        nullif(regexp_replace(reporting_district, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS reporting_district,
        nullif(regexp_replace(reporting_district_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS reporting_district_code,
        nullif(regexp_replace(reviewed_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS reviewed_date,
        nullif(regexp_replace(road_condition_1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS road_condition_1,
        nullif(regexp_replace(road_condition_2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS road_condition_2,
        nullif(regexp_replace(roadway_surface_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS roadway_surface_code,
        nullif(regexp_replace(secondary_direction, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS secondary_direction,
        nullif(regexp_replace(secondary_distance, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS secondary_distance,
        nullif(regexp_replace(secondary_road, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS secondary_road,
        nullif(regexp_replace(secondary_unit_of_measure, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS secondary_unit_of_measure,
        nullif(regexp_replace(sketch_desc, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sketch_desc,
        nullif(regexp_replace(special_condition, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS special_condition,
        nullif(regexp_replace(traffic_control_device_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS traffic_control_device_code,
        nullif(regexp_replace(weather_1, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS weather_1,
        nullif(regexp_replace(weather_2, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS weather_2
    FROM crash_cells
),
parsed AS (
    SELECT
        *,
        regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS crash_date_time__p,
        regexp_extract(created_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS created_date__p,
        regexp_extract(modified_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS modified_date__p,
        regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS notification_date__p,
        regexp_extract(prepared_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS prepared_date__p,
        regexp_extract(reviewed_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS reviewed_date__p,
        CASE WHEN regexp_full_match(crash_time_description, '[0-9]{1,4}') THEN lpad(crash_time_description, 4, '0') WHEN regexp_full_match(crash_time_description, '[0-9]{1,2}:[0-9]{1,2}') THEN lpad(split_part(crash_time_description, ':', 1), 2, '0') || lpad(split_part(crash_time_description, ':', 2), 2, '0') ELSE crash_time_description END AS crash_time_description__clock,
        CASE WHEN regexp_full_match(notification_time_description, '[0-9]{1,4}') THEN lpad(notification_time_description, 4, '0') WHEN regexp_full_match(notification_time_description, '[0-9]{1,2}:[0-9]{1,2}') THEN lpad(split_part(notification_time_description, ':', 1), 2, '0') || lpad(split_part(notification_time_description, ':', 2), 2, '0') ELSE notification_time_description END AS notification_time_description__clock
    FROM stripped
),
stamped AS (
    SELECT
        *,
        CASE WHEN TRY_CAST(crash_date_time__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(crash_date_time__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(crash_date_time__p.y AS INTEGER), 1), TRY_CAST(crash_date_time__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(crash_date_time__p.y AS INTEGER), TRY_CAST(crash_date_time__p.m AS INTEGER), TRY_CAST(trim(crash_date_time__p.d) AS INTEGER), (TRY_CAST(crash_date_time__p.h AS INTEGER) % 12 + CASE WHEN upper(crash_date_time__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(crash_date_time__p.mi AS INTEGER), TRY_CAST(crash_date_time__p.s AS INTEGER)) END AS crash_date_time__ts,
        CASE WHEN TRY_CAST(created_date__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(created_date__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(created_date__p.y AS INTEGER), 1), TRY_CAST(created_date__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(created_date__p.y AS INTEGER), TRY_CAST(created_date__p.m AS INTEGER), TRY_CAST(trim(created_date__p.d) AS INTEGER), (TRY_CAST(created_date__p.h AS INTEGER) % 12 + CASE WHEN upper(created_date__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(created_date__p.mi AS INTEGER), TRY_CAST(created_date__p.s AS INTEGER)) END AS created_date__ts,
        CASE WHEN TRY_CAST(modified_date__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(modified_date__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(modified_date__p.y AS INTEGER), 1), TRY_CAST(modified_date__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(modified_date__p.y AS INTEGER), TRY_CAST(modified_date__p.m AS INTEGER), TRY_CAST(trim(modified_date__p.d) AS INTEGER), (TRY_CAST(modified_date__p.h AS INTEGER) % 12 + CASE WHEN upper(modified_date__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(modified_date__p.mi AS INTEGER), TRY_CAST(modified_date__p.s AS INTEGER)) END AS modified_date__ts,
        CASE WHEN TRY_CAST(notification_date__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(notification_date__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(notification_date__p.y AS INTEGER), 1), TRY_CAST(notification_date__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(notification_date__p.y AS INTEGER), TRY_CAST(notification_date__p.m AS INTEGER), TRY_CAST(trim(notification_date__p.d) AS INTEGER), (TRY_CAST(notification_date__p.h AS INTEGER) % 12 + CASE WHEN upper(notification_date__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(notification_date__p.mi AS INTEGER), TRY_CAST(notification_date__p.s AS INTEGER)) END AS notification_date__ts,
        CASE WHEN TRY_CAST(prepared_date__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(prepared_date__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(prepared_date__p.y AS INTEGER), 1), TRY_CAST(prepared_date__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(prepared_date__p.y AS INTEGER), TRY_CAST(prepared_date__p.m AS INTEGER), TRY_CAST(trim(prepared_date__p.d) AS INTEGER), (TRY_CAST(prepared_date__p.h AS INTEGER) % 12 + CASE WHEN upper(prepared_date__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(prepared_date__p.mi AS INTEGER), TRY_CAST(prepared_date__p.s AS INTEGER)) END AS prepared_date__ts,
        CASE WHEN TRY_CAST(reviewed_date__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(reviewed_date__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(reviewed_date__p.y AS INTEGER), 1), TRY_CAST(reviewed_date__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(reviewed_date__p.y AS INTEGER), TRY_CAST(reviewed_date__p.m AS INTEGER), TRY_CAST(trim(reviewed_date__p.d) AS INTEGER), (TRY_CAST(reviewed_date__p.h AS INTEGER) % 12 + CASE WHEN upper(reviewed_date__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(reviewed_date__p.mi AS INTEGER), TRY_CAST(reviewed_date__p.s AS INTEGER)) END AS reviewed_date__ts
    FROM parsed
),
typed AS (
    SELECT
        file_id,
        record_no,
        field_count,
        CASE WHEN regexp_full_match(collision_id, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) END AS collision_id,
        report_number AS report_number,
        CASE WHEN regexp_full_match(report_version, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(report_version AS HUGEINT) AS BIGINT) END AS report_version,
        CASE lower(is_preliminary) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_preliminary,
        ncic_code AS ncic_code,
        CAST(crash_date_time__ts AS DATE) AS crash_date,
        CASE WHEN coalesce(regexp_full_match(crash_time_description__clock, '[0-9]{4}') AND TRY_CAST(substr(crash_time_description__clock, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(crash_time_description__clock, 3, 2) AS INTEGER) <= 59, false) THEN substr(crash_time_description__clock, 1, 2) || ':' || substr(crash_time_description__clock, 3, 2) || ':00' WHEN strftime(crash_date_time__ts, '%H:%M:%S') <> '00:00:00' THEN strftime(crash_date_time__ts, '%H:%M:%S') END AS crash_time,
        crash_time_description__clock AS crash_time_description,
        strftime(crash_date_time__ts, '%H:%M:%S') AS crash_time_merged,
        beat AS beat,
        CASE WHEN regexp_full_match(city_id, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(city_id AS HUGEINT) AS BIGINT) END AS city_id,
        city_code AS city_code,
        city_name AS city_name,
        CASE WHEN regexp_full_match(county_code, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(county_code AS HUGEINT) AS BIGINT) END AS county_code,
        CASE lower(city_is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS city_is_active,
        CASE lower(city_is_incorporated) WHEN 'true' THEN true WHEN 'false' THEN false END AS city_is_incorporated,
        collision_type_code AS collision_type_code,
        collision_type_description AS collision_type_description,
        collision_type_other_desc AS collision_type_other_description,
        day_of_week AS day_of_week,
        dispatch_notified AS dispatch_notified,
        CASE lower(has_photographs) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_photographs,
        hit_run AS hit_run,
        CASE lower(is_attachments_mailed) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_attachments_mailed,
        CASE lower(is_deleted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
        CASE lower(is_highway_related) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_highway_related,
        CASE lower(is_tow_away) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_tow_away,
        judicial_district AS judicial_district,
        motor_vehicle_involved_with_code AS motor_vehicle_involved_with_code,
        motor_vehicle_involved_with_desc AS motor_vehicle_involved_with_description,
        motor_vehicle_involved_with_other_desc AS motor_vehicle_involved_with_other_description,
        CASE WHEN regexp_full_match(number_injured, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(number_injured AS HUGEINT) AS BIGINT) END AS number_injured,
        CASE WHEN regexp_full_match(number_killed, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(number_killed AS HUGEINT) AS BIGINT) END AS number_killed,
        weather_1 AS weather_1,
        weather_2 AS weather_2,
        road_condition_1 AS road_condition_1,
        road_condition_2 AS road_condition_2,
        special_condition AS special_condition,
        lighting_code AS lighting_code,
        lighting_description AS lighting_description,
        CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(latitude AS DOUBLE)) THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(longitude AS DOUBLE)) THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
        milepost_direction AS milepost_direction,
        CASE WHEN regexp_full_match(milepost_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(milepost_distance AS DOUBLE)) THEN TRY_CAST(milepost_distance AS DOUBLE) END AS milepost_distance,
        milepost_marker AS milepost_marker,
        milepost_unit_of_measure AS milepost_unit_of_measure,
        pedestrian_action_code AS pedestrian_action_code,
        pedestrian_action_desc AS pedestrian_action_description,
        prepared_date__ts AS prepared_date,
        primary_collision_factor_code AS primary_collision_factor_code,
        primary_collision_factor_violation AS primary_collision_factor_violation,
        CASE lower(primary_collision_factor_is_cited) WHEN 'true' THEN true WHEN 'false' THEN false END AS primary_collision_factor_is_cited,
        CASE WHEN regexp_full_match(primary_collision_party_number, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(primary_collision_party_number AS HUGEINT) AS BIGINT) END AS primary_collision_party_number,
        primary_road AS primary_road,
        reporting_district AS reporting_district,
        reporting_district_code AS reporting_district_code,
        reviewed_date__ts AS reviewed_date,
        roadway_surface_code AS roadway_surface_code,
        secondary_direction AS secondary_direction,
        CASE WHEN regexp_full_match(secondary_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(secondary_distance AS DOUBLE)) THEN TRY_CAST(secondary_distance AS DOUBLE) END AS secondary_distance,
        secondary_road AS secondary_road,
        secondary_unit_of_measure AS secondary_unit_of_measure,
        sketch_desc AS sketch_description,
        traffic_control_device_code AS traffic_control_device_code,
        created_date__ts AS created_date,
        modified_date__ts AS modified_date,
        CASE lower(is_county_road) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_county_road,
        CASE lower(is_freeway) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_freeway,
        CASE WHEN regexp_full_match(chp555_version, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST(chp555_version AS HUGEINT) AS BIGINT) END AS chp_555_version,
        CASE lower(is_additonal_object_struck) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_additional_object_struck,
        CAST(notification_date__ts AS DATE) AS notification_date,
        CASE WHEN coalesce(regexp_full_match(notification_time_description__clock, '[0-9]{4}') AND TRY_CAST(substr(notification_time_description__clock, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(notification_time_description__clock, 3, 2) AS INTEGER) <= 59, false) THEN substr(notification_time_description__clock, 1, 2) || ':' || substr(notification_time_description__clock, 3, 2) || ':00' WHEN strftime(notification_date__ts, '%H:%M:%S') <> '00:00:00' THEN strftime(notification_date__ts, '%H:%M:%S') END AS notification_time,
        notification_time_description__clock AS notification_time_description,
        strftime(notification_date__ts, '%H:%M:%S') AS notification_time_merged,
        CASE lower(has_digital_media_files) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_digital_media_files,
        evidence_number AS evidence_number,
        CASE lower(is_location_refer_to_narrative) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_location_refer_to_narrative,
        CASE lower(is_aoi_one_same_as_location) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_aoi_one_same_as_location
    FROM stamped
    WHERE field_count = 74
        AND (chp555_version IS NULL OR regexp_full_match(chp555_version, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(chp555_version AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (city_id IS NULL OR regexp_full_match(city_id, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(city_id AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (city_is_active IS NULL OR lower(city_is_active) IN ('true', 'false'))
        AND (city_is_incorporated IS NULL OR lower(city_is_incorporated) IN ('true', 'false'))
        AND (collision_id IS NULL OR regexp_full_match(collision_id, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(collision_id AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (county_code IS NULL OR regexp_full_match(county_code, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(county_code AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (crash_date_time IS NULL OR crash_date_time__ts IS NOT NULL)
        AND (created_date IS NULL OR created_date__ts IS NOT NULL)
        AND (has_digital_media_files IS NULL OR lower(has_digital_media_files) IN ('true', 'false'))
        AND (has_photographs IS NULL OR lower(has_photographs) IN ('true', 'false'))
        AND (is_additonal_object_struck IS NULL OR lower(is_additonal_object_struck) IN ('true', 'false'))
        AND (is_aoi_one_same_as_location IS NULL OR lower(is_aoi_one_same_as_location) IN ('true', 'false'))
        AND (is_attachments_mailed IS NULL OR lower(is_attachments_mailed) IN ('true', 'false'))
        AND (is_county_road IS NULL OR lower(is_county_road) IN ('true', 'false'))
        AND (is_deleted IS NULL OR lower(is_deleted) IN ('true', 'false'))
        AND (is_freeway IS NULL OR lower(is_freeway) IN ('true', 'false'))
        AND (is_highway_related IS NULL OR lower(is_highway_related) IN ('true', 'false'))
        AND (is_location_refer_to_narrative IS NULL OR lower(is_location_refer_to_narrative) IN ('true', 'false'))
        AND (is_preliminary IS NULL OR lower(is_preliminary) IN ('true', 'false'))
        AND (is_tow_away IS NULL OR lower(is_tow_away) IN ('true', 'false'))
        AND (latitude IS NULL OR regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(latitude AS DOUBLE)), false))
        AND (longitude IS NULL OR regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(longitude AS DOUBLE)), false))
        AND (milepost_distance IS NULL OR regexp_full_match(milepost_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(milepost_distance AS DOUBLE)), false))
        AND (modified_date IS NULL OR modified_date__ts IS NOT NULL)
        AND (notification_date IS NULL OR notification_date__ts IS NOT NULL)
        AND (number_injured IS NULL OR regexp_full_match(number_injured, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(number_injured AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (number_killed IS NULL OR regexp_full_match(number_killed, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(number_killed AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (prepared_date IS NULL OR prepared_date__ts IS NOT NULL)
        AND (primary_collision_factor_is_cited IS NULL OR lower(primary_collision_factor_is_cited) IN ('true', 'false'))
        AND (primary_collision_party_number IS NULL OR regexp_full_match(primary_collision_party_number, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(primary_collision_party_number AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (report_version IS NULL OR regexp_full_match(report_version, '[+-]?[0-9]+') AND TRY_CAST(TRY_CAST(report_version AS HUGEINT) AS BIGINT) IS NOT NULL)
        AND (reviewed_date IS NULL OR reviewed_date__ts IS NOT NULL)
        AND (secondary_distance IS NULL OR regexp_full_match(secondary_distance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(secondary_distance AS DOUBLE)), false))
)
SELECT
    file_id,
    record_no,
    collision_id,
    report_number,
    report_version,
    is_preliminary,
    ncic_code,
    crash_date,
    crash_time,
    crash_time_description,
    crash_time_merged,
    beat,
    city_id,
    city_code,
    city_name,
    county_code,
    city_is_active,
    city_is_incorporated,
    collision_type_code,
    collision_type_description,
    collision_type_other_description,
    day_of_week,
    dispatch_notified,
    has_photographs,
    hit_run,
    is_attachments_mailed,
    is_deleted,
    is_highway_related,
    is_tow_away,
    judicial_district,
    motor_vehicle_involved_with_code,
    motor_vehicle_involved_with_description,
    motor_vehicle_involved_with_other_description,
    number_injured,
    number_killed,
    weather_1,
    weather_2,
    road_condition_1,
    road_condition_2,
    special_condition,
    lighting_code,
    lighting_description,
    latitude,
    longitude,
    milepost_direction,
    milepost_distance,
    milepost_marker,
    milepost_unit_of_measure,
    pedestrian_action_code,
    pedestrian_action_description,
    prepared_date,
    primary_collision_factor_code,
    primary_collision_factor_violation,
    primary_collision_factor_is_cited,
    primary_collision_party_number,
    primary_road,
    reporting_district,
    reporting_district_code,
    reviewed_date,
    roadway_surface_code,
    secondary_direction,
    secondary_distance,
    secondary_road,
    secondary_unit_of_measure,
    sketch_description,
    traffic_control_device_code,
    created_date,
    modified_date,
    is_county_road,
    is_freeway,
    chp_555_version,
    is_additional_object_struck,
    notification_date,
    notification_time,
    notification_time_description,
    notification_time_merged,
    has_digital_media_files,
    evidence_number,
    is_location_refer_to_narrative,
    is_aoi_one_same_as_location
FROM typed
WHERE collision_id IS NOT NULL
