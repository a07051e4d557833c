-- Sets of circumstances that at least one in fifty crashes share, with the
-- fatal share of such crashes over that of all.
WITH kept AS (
@current_reports@
),
crashes AS (
@build_crashes@
),
facts AS (
    SELECT DISTINCT
        c.collision_id, weather_1, road_condition_1, roadway_surface_code, lighting_description, collision_type_description,
        motor_vehicle_involved_with_description, primary_collision_factor_code, pedestrian_action_code,
        traffic_control_device_code, hit_run, coalesce(number_killed > 0, false) AS fatal
    FROM kept AS k
    JOIN crashes AS c USING (collision_id, file_id, record_no)
),
sets AS (
    SELECT
        weather_1, road_condition_1, roadway_surface_code, lighting_description, collision_type_description,
        motor_vehicle_involved_with_description, primary_collision_factor_code, pedestrian_action_code,
        traffic_control_device_code, hit_run,
        count(*) AS crashes,
        count(*) FILTER (WHERE fatal) AS fatal_crashes,
        -- Columns that are part of the set, and those of them that hold a value.
        10 - bit_count(grouping(
            weather_1, road_condition_1, roadway_surface_code, lighting_description, collision_type_description,
            motor_vehicle_involved_with_description, primary_collision_factor_code, pedestrian_action_code,
            traffic_control_device_code, hit_run
        )) AS members,
        len(list_filter([
            weather_1, road_condition_1, roadway_surface_code, lighting_description, collision_type_description,
            motor_vehicle_involved_with_description, primary_collision_factor_code, pedestrian_action_code,
            traffic_control_device_code, hit_run
        ], lambda x: x IS NOT NULL)) AS present
    FROM facts
    GROUP BY CUBE (
        weather_1, road_condition_1, roadway_surface_code, lighting_description, collision_type_description,
        motor_vehicle_involved_with_description, primary_collision_factor_code, pedestrian_action_code,
        traffic_control_device_code, hit_run
    )
)
SELECT
    sets.* EXCLUDE (members, present),
    (fatal_crashes / crashes) / nullif((SELECT count(*) FILTER (WHERE fatal) / count(*) FROM facts), 0) AS fatal_ratio
FROM sets
WHERE members > 0 AND members = present AND crashes * 50 >= (SELECT count(*) FROM facts)
