-- Profile of every column of the typed crashes table: rows, NULLs, NULL rate,
-- distinct non-NULL values, whether it is constant, and the shortest and
-- longest text form (in characters) of its non-NULL values. Both engines
-- write a double the same way between 1e-3 and 1e7, the range of coordinates
-- and distances; outside it Spark switches to exponent notation.
WITH crashes AS (
@build_crashes@
),
as_text AS (
    SELECT
        CAST(collision_id AS VARCHAR) AS collision_id,
        CAST(report_number AS VARCHAR) AS report_number,
        CAST(report_version AS VARCHAR) AS report_version,
        CAST(is_preliminary AS VARCHAR) AS is_preliminary,
        CAST(ncic_code AS VARCHAR) AS ncic_code,
        CAST(crash_date AS VARCHAR) AS crash_date,
        CAST(crash_time AS VARCHAR) AS crash_time,
        CAST(crash_time_description AS VARCHAR) AS crash_time_description,
        CAST(crash_time_merged AS VARCHAR) AS crash_time_merged,
        CAST(beat AS VARCHAR) AS beat,
        CAST(city_id AS VARCHAR) AS city_id,
        CAST(city_code AS VARCHAR) AS city_code,
        CAST(city_name AS VARCHAR) AS city_name,
        CAST(county_code AS VARCHAR) AS county_code,
        CAST(city_is_active AS VARCHAR) AS city_is_active,
        CAST(city_is_incorporated AS VARCHAR) AS city_is_incorporated,
        CAST(collision_type_code AS VARCHAR) AS collision_type_code,
        CAST(collision_type_description AS VARCHAR) AS collision_type_description,
        CAST(collision_type_other_description AS VARCHAR) AS collision_type_other_description,
        CAST(day_of_week AS VARCHAR) AS day_of_week,
        CAST(dispatch_notified AS VARCHAR) AS dispatch_notified,
        CAST(has_photographs AS VARCHAR) AS has_photographs,
        CAST(hit_run AS VARCHAR) AS hit_run,
        CAST(is_attachments_mailed AS VARCHAR) AS is_attachments_mailed,
        CAST(is_deleted AS VARCHAR) AS is_deleted,
        CAST(is_highway_related AS VARCHAR) AS is_highway_related,
        CAST(is_tow_away AS VARCHAR) AS is_tow_away,
        CAST(judicial_district AS VARCHAR) AS judicial_district,
        CAST(motor_vehicle_involved_with_code AS VARCHAR) AS motor_vehicle_involved_with_code,
        CAST(motor_vehicle_involved_with_description AS VARCHAR) AS motor_vehicle_involved_with_description,
        CAST(motor_vehicle_involved_with_other_description AS VARCHAR) AS motor_vehicle_involved_with_other_description,
        CAST(number_injured AS VARCHAR) AS number_injured,
        CAST(number_killed AS VARCHAR) AS number_killed,
        CAST(weather_1 AS VARCHAR) AS weather_1,
        CAST(weather_2 AS VARCHAR) AS weather_2,
        CAST(road_condition_1 AS VARCHAR) AS road_condition_1,
        CAST(road_condition_2 AS VARCHAR) AS road_condition_2,
        CAST(special_condition AS VARCHAR) AS special_condition,
        CAST(lighting_code AS VARCHAR) AS lighting_code,
        CAST(lighting_description AS VARCHAR) AS lighting_description,
        CAST(latitude AS VARCHAR) AS latitude,
        CAST(longitude AS VARCHAR) AS longitude,
        CAST(milepost_direction AS VARCHAR) AS milepost_direction,
        CAST(milepost_distance AS VARCHAR) AS milepost_distance,
        CAST(milepost_marker AS VARCHAR) AS milepost_marker,
        CAST(milepost_unit_of_measure AS VARCHAR) AS milepost_unit_of_measure,
        CAST(pedestrian_action_code AS VARCHAR) AS pedestrian_action_code,
        CAST(pedestrian_action_description AS VARCHAR) AS pedestrian_action_description,
        CAST(prepared_date AS VARCHAR) AS prepared_date,
        CAST(primary_collision_factor_code AS VARCHAR) AS primary_collision_factor_code,
        CAST(primary_collision_factor_violation AS VARCHAR) AS primary_collision_factor_violation,
        CAST(primary_collision_factor_is_cited AS VARCHAR) AS primary_collision_factor_is_cited,
        CAST(primary_collision_party_number AS VARCHAR) AS primary_collision_party_number,
        CAST(primary_road AS VARCHAR) AS primary_road,
        CAST(reporting_district AS VARCHAR) AS reporting_district,
        CAST(reporting_district_code AS VARCHAR) AS reporting_district_code,
        CAST(reviewed_date AS VARCHAR) AS reviewed_date,
        CAST(roadway_surface_code AS VARCHAR) AS roadway_surface_code,
        CAST(secondary_direction AS VARCHAR) AS secondary_direction,
        CAST(secondary_distance AS VARCHAR) AS secondary_distance,
        CAST(secondary_road AS VARCHAR) AS secondary_road,
        CAST(secondary_unit_of_measure AS VARCHAR) AS secondary_unit_of_measure,
        CAST(sketch_description AS VARCHAR) AS sketch_description,
        CAST(traffic_control_device_code AS VARCHAR) AS traffic_control_device_code,
        CAST(created_date AS VARCHAR) AS created_date,
        CAST(modified_date AS VARCHAR) AS modified_date,
        CAST(is_county_road AS VARCHAR) AS is_county_road,
        CAST(is_freeway AS VARCHAR) AS is_freeway,
        CAST(chp_555_version AS VARCHAR) AS chp_555_version,
        CAST(is_additional_object_struck AS VARCHAR) AS is_additional_object_struck,
        CAST(notification_date AS VARCHAR) AS notification_date,
        CAST(notification_time AS VARCHAR) AS notification_time,
        CAST(notification_time_description AS VARCHAR) AS notification_time_description,
        CAST(notification_time_merged AS VARCHAR) AS notification_time_merged,
        CAST(has_digital_media_files AS VARCHAR) AS has_digital_media_files,
        CAST(evidence_number AS VARCHAR) AS evidence_number,
        CAST(is_location_refer_to_narrative AS VARCHAR) AS is_location_refer_to_narrative,
        CAST(is_aoi_one_same_as_location AS VARCHAR) AS is_aoi_one_same_as_location
    FROM crashes
),
cells AS (
    SELECT column_name, value
    FROM as_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (collision_id, report_number, report_version, is_preliminary, ncic_code, crash_date, crash_time, crash_time_description, crash_time_merged, beat, city_id, city_code, city_name, county_code, city_is_active, city_is_incorporated, collision_type_code, collision_type_description, collision_type_other_description, day_of_week, dispatch_notified, has_photographs, hit_run, is_attachments_mailed, is_deleted, is_highway_related, is_tow_away, judicial_district, motor_vehicle_involved_with_code, motor_vehicle_involved_with_description, motor_vehicle_involved_with_other_description, number_injured, number_killed, weather_1, weather_2, road_condition_1, road_condition_2, special_condition, lighting_code, lighting_description, latitude, longitude, milepost_direction, milepost_distance, milepost_marker, milepost_unit_of_measure, pedestrian_action_code, pedestrian_action_description, prepared_date, primary_collision_factor_code, primary_collision_factor_violation, primary_collision_factor_is_cited, primary_collision_party_number, primary_road, reporting_district, reporting_district_code, reviewed_date, roadway_surface_code, secondary_direction, secondary_distance, secondary_road, secondary_unit_of_measure, sketch_description, traffic_control_device_code, created_date, modified_date, is_county_road, is_freeway, chp_555_version, is_additional_object_struck, notification_date, notification_time, notification_time_description, notification_time_merged, has_digital_media_files, evidence_number, is_location_refer_to_narrative, is_aoi_one_same_as_location))
)
SELECT
    column_name,
    count(*) AS rows,
    count(*) - count(value) AS nulls,
    (count(*) - count(value)) / count(*) AS null_rate,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT value) <= 1 AS is_constant,
    CAST(min(length(value)) AS INTEGER) AS min_length,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells
GROUP BY column_name
