-- Raw records of every kind whose stripped collision id is one of the ids
-- 1044031, 1004368 and 1066794 (entries that are not all digits are skipped),
-- in any year, ragged ones included, each with its cells as written: its fields
-- joined with commas (a NULL cell is an empty field), quoted as CSV where they hold a comma, quote or
-- line break, then any overflow text.
WITH ids AS (
    SELECT unnest(['1044031', '1004368', '1066794']) AS id
),
records AS (
    SELECT
        'crashes' AS table_name,
        file_id,
        record_no,
        collision_id,
        concat_ws(',',
            CASE WHEN field_count >= 1 THEN coalesce(CASE WHEN regexp_matches(collision_id, '[,"\r\n]') THEN '"' || replace(collision_id, '"', '""') || '"' ELSE collision_id END, '') END,
            CASE WHEN field_count >= 2 THEN coalesce(CASE WHEN regexp_matches(report_number, '[,"\r\n]') THEN '"' || replace(report_number, '"', '""') || '"' ELSE report_number END, '') END,
            CASE WHEN field_count >= 3 THEN coalesce(CASE WHEN regexp_matches(report_version, '[,"\r\n]') THEN '"' || replace(report_version, '"', '""') || '"' ELSE report_version END, '') END,
            CASE WHEN field_count >= 4 THEN coalesce(CASE WHEN regexp_matches(is_preliminary, '[,"\r\n]') THEN '"' || replace(is_preliminary, '"', '""') || '"' ELSE is_preliminary END, '') END,
            CASE WHEN field_count >= 5 THEN coalesce(CASE WHEN regexp_matches(ncic_code, '[,"\r\n]') THEN '"' || replace(ncic_code, '"', '""') || '"' ELSE ncic_code END, '') END,
            CASE WHEN field_count >= 6 THEN coalesce(CASE WHEN regexp_matches(crash_date_time, '[,"\r\n]') THEN '"' || replace(crash_date_time, '"', '""') || '"' ELSE crash_date_time END, '') END,
            CASE WHEN field_count >= 7 THEN coalesce(CASE WHEN regexp_matches(crash_time_description, '[,"\r\n]') THEN '"' || replace(crash_time_description, '"', '""') || '"' ELSE crash_time_description END, '') END,
            CASE WHEN field_count >= 8 THEN coalesce(CASE WHEN regexp_matches(beat, '[,"\r\n]') THEN '"' || replace(beat, '"', '""') || '"' ELSE beat END, '') END,
            CASE WHEN field_count >= 9 THEN coalesce(CASE WHEN regexp_matches(city_id, '[,"\r\n]') THEN '"' || replace(city_id, '"', '""') || '"' ELSE city_id END, '') END,
            CASE WHEN field_count >= 10 THEN coalesce(CASE WHEN regexp_matches(city_code, '[,"\r\n]') THEN '"' || replace(city_code, '"', '""') || '"' ELSE city_code END, '') END,
            CASE WHEN field_count >= 11 THEN coalesce(CASE WHEN regexp_matches(city_name, '[,"\r\n]') THEN '"' || replace(city_name, '"', '""') || '"' ELSE city_name END, '') END,
            CASE WHEN field_count >= 12 THEN coalesce(CASE WHEN regexp_matches(county_code, '[,"\r\n]') THEN '"' || replace(county_code, '"', '""') || '"' ELSE county_code END, '') END,
            CASE WHEN field_count >= 13 THEN coalesce(CASE WHEN regexp_matches(city_is_active, '[,"\r\n]') THEN '"' || replace(city_is_active, '"', '""') || '"' ELSE city_is_active END, '') END,
            CASE WHEN field_count >= 14 THEN coalesce(CASE WHEN regexp_matches(city_is_incorporated, '[,"\r\n]') THEN '"' || replace(city_is_incorporated, '"', '""') || '"' ELSE city_is_incorporated END, '') END,
            CASE WHEN field_count >= 15 THEN coalesce(CASE WHEN regexp_matches(collision_type_code, '[,"\r\n]') THEN '"' || replace(collision_type_code, '"', '""') || '"' ELSE collision_type_code END, '') END,
            CASE WHEN field_count >= 16 THEN coalesce(CASE WHEN regexp_matches(collision_type_description, '[,"\r\n]') THEN '"' || replace(collision_type_description, '"', '""') || '"' ELSE collision_type_description END, '') END,
            CASE WHEN field_count >= 17 THEN coalesce(CASE WHEN regexp_matches(collision_type_other_desc, '[,"\r\n]') THEN '"' || replace(collision_type_other_desc, '"', '""') || '"' ELSE collision_type_other_desc END, '') END,
            CASE WHEN field_count >= 18 THEN coalesce(CASE WHEN regexp_matches(day_of_week, '[,"\r\n]') THEN '"' || replace(day_of_week, '"', '""') || '"' ELSE day_of_week END, '') END,
            CASE WHEN field_count >= 19 THEN coalesce(CASE WHEN regexp_matches(dispatch_notified, '[,"\r\n]') THEN '"' || replace(dispatch_notified, '"', '""') || '"' ELSE dispatch_notified END, '') END,
            CASE WHEN field_count >= 20 THEN coalesce(CASE WHEN regexp_matches(has_photographs, '[,"\r\n]') THEN '"' || replace(has_photographs, '"', '""') || '"' ELSE has_photographs END, '') END,
            CASE WHEN field_count >= 21 THEN coalesce(CASE WHEN regexp_matches(hit_run, '[,"\r\n]') THEN '"' || replace(hit_run, '"', '""') || '"' ELSE hit_run END, '') END,
            CASE WHEN field_count >= 22 THEN coalesce(CASE WHEN regexp_matches(is_attachments_mailed, '[,"\r\n]') THEN '"' || replace(is_attachments_mailed, '"', '""') || '"' ELSE is_attachments_mailed END, '') END,
            CASE WHEN field_count >= 23 THEN coalesce(CASE WHEN regexp_matches(is_deleted, '[,"\r\n]') THEN '"' || replace(is_deleted, '"', '""') || '"' ELSE is_deleted END, '') END,
            CASE WHEN field_count >= 24 THEN coalesce(CASE WHEN regexp_matches(is_highway_related, '[,"\r\n]') THEN '"' || replace(is_highway_related, '"', '""') || '"' ELSE is_highway_related END, '') END,
            CASE WHEN field_count >= 25 THEN coalesce(CASE WHEN regexp_matches(is_tow_away, '[,"\r\n]') THEN '"' || replace(is_tow_away, '"', '""') || '"' ELSE is_tow_away END, '') END,
            CASE WHEN field_count >= 26 THEN coalesce(CASE WHEN regexp_matches(judicial_district, '[,"\r\n]') THEN '"' || replace(judicial_district, '"', '""') || '"' ELSE judicial_district END, '') END,
            CASE WHEN field_count >= 27 THEN coalesce(CASE WHEN regexp_matches(motor_vehicle_involved_with_code, '[,"\r\n]') THEN '"' || replace(motor_vehicle_involved_with_code, '"', '""') || '"' ELSE motor_vehicle_involved_with_code END, '') END,
            CASE WHEN field_count >= 28 THEN coalesce(CASE WHEN regexp_matches(motor_vehicle_involved_with_desc, '[,"\r\n]') THEN '"' || replace(motor_vehicle_involved_with_desc, '"', '""') || '"' ELSE motor_vehicle_involved_with_desc END, '') END,
            CASE WHEN field_count >= 29 THEN coalesce(CASE WHEN regexp_matches(motor_vehicle_involved_with_other_desc, '[,"\r\n]') THEN '"' || replace(motor_vehicle_involved_with_other_desc, '"', '""') || '"' ELSE motor_vehicle_involved_with_other_desc END, '') END,
            CASE WHEN field_count >= 30 THEN coalesce(CASE WHEN regexp_matches(number_injured, '[,"\r\n]') THEN '"' || replace(number_injured, '"', '""') || '"' ELSE number_injured END, '') END,
            CASE WHEN field_count >= 31 THEN coalesce(CASE WHEN regexp_matches(number_killed, '[,"\r\n]') THEN '"' || replace(number_killed, '"', '""') || '"' ELSE number_killed END, '') END,
            CASE WHEN field_count >= 32 THEN coalesce(CASE WHEN regexp_matches(weather_1, '[,"\r\n]') THEN '"' || replace(weather_1, '"', '""') || '"' ELSE weather_1 END, '') END,
            CASE WHEN field_count >= 33 THEN coalesce(CASE WHEN regexp_matches(weather_2, '[,"\r\n]') THEN '"' || replace(weather_2, '"', '""') || '"' ELSE weather_2 END, '') END,
            CASE WHEN field_count >= 34 THEN coalesce(CASE WHEN regexp_matches(road_condition_1, '[,"\r\n]') THEN '"' || replace(road_condition_1, '"', '""') || '"' ELSE road_condition_1 END, '') END,
            CASE WHEN field_count >= 35 THEN coalesce(CASE WHEN regexp_matches(road_condition_2, '[,"\r\n]') THEN '"' || replace(road_condition_2, '"', '""') || '"' ELSE road_condition_2 END, '') END,
            CASE WHEN field_count >= 36 THEN coalesce(CASE WHEN regexp_matches(special_condition, '[,"\r\n]') THEN '"' || replace(special_condition, '"', '""') || '"' ELSE special_condition END, '') END,
            CASE WHEN field_count >= 37 THEN coalesce(CASE WHEN regexp_matches(lighting_code, '[,"\r\n]') THEN '"' || replace(lighting_code, '"', '""') || '"' ELSE lighting_code END, '') END,
            CASE WHEN field_count >= 38 THEN coalesce(CASE WHEN regexp_matches(lighting_description, '[,"\r\n]') THEN '"' || replace(lighting_description, '"', '""') || '"' ELSE lighting_description END, '') END,
            CASE WHEN field_count >= 39 THEN coalesce(CASE WHEN regexp_matches(latitude, '[,"\r\n]') THEN '"' || replace(latitude, '"', '""') || '"' ELSE latitude END, '') END,
            CASE WHEN field_count >= 40 THEN coalesce(CASE WHEN regexp_matches(longitude, '[,"\r\n]') THEN '"' || replace(longitude, '"', '""') || '"' ELSE longitude END, '') END,
            CASE WHEN field_count >= 41 THEN coalesce(CASE WHEN regexp_matches(milepost_direction, '[,"\r\n]') THEN '"' || replace(milepost_direction, '"', '""') || '"' ELSE milepost_direction END, '') END,
            CASE WHEN field_count >= 42 THEN coalesce(CASE WHEN regexp_matches(milepost_distance, '[,"\r\n]') THEN '"' || replace(milepost_distance, '"', '""') || '"' ELSE milepost_distance END, '') END,
            CASE WHEN field_count >= 43 THEN coalesce(CASE WHEN regexp_matches(milepost_marker, '[,"\r\n]') THEN '"' || replace(milepost_marker, '"', '""') || '"' ELSE milepost_marker END, '') END,
            CASE WHEN field_count >= 44 THEN coalesce(CASE WHEN regexp_matches(milepost_unit_of_measure, '[,"\r\n]') THEN '"' || replace(milepost_unit_of_measure, '"', '""') || '"' ELSE milepost_unit_of_measure END, '') END,
            CASE WHEN field_count >= 45 THEN coalesce(CASE WHEN regexp_matches(pedestrian_action_code, '[,"\r\n]') THEN '"' || replace(pedestrian_action_code, '"', '""') || '"' ELSE pedestrian_action_code END, '') END,
            CASE WHEN field_count >= 46 THEN coalesce(CASE WHEN regexp_matches(pedestrian_action_desc, '[,"\r\n]') THEN '"' || replace(pedestrian_action_desc, '"', '""') || '"' ELSE pedestrian_action_desc END, '') END,
            CASE WHEN field_count >= 47 THEN coalesce(CASE WHEN regexp_matches(prepared_date, '[,"\r\n]') THEN '"' || replace(prepared_date, '"', '""') || '"' ELSE prepared_date END, '') END,
            CASE WHEN field_count >= 48 THEN coalesce(CASE WHEN regexp_matches(primary_collision_factor_code, '[,"\r\n]') THEN '"' || replace(primary_collision_factor_code, '"', '""') || '"' ELSE primary_collision_factor_code END, '') END,
            CASE WHEN field_count >= 49 THEN coalesce(CASE WHEN regexp_matches(primary_collision_factor_violation, '[,"\r\n]') THEN '"' || replace(primary_collision_factor_violation, '"', '""') || '"' ELSE primary_collision_factor_violation END, '') END,
            CASE WHEN field_count >= 50 THEN coalesce(CASE WHEN regexp_matches(primary_collision_factor_is_cited, '[,"\r\n]') THEN '"' || replace(primary_collision_factor_is_cited, '"', '""') || '"' ELSE primary_collision_factor_is_cited END, '') END,
            CASE WHEN field_count >= 51 THEN coalesce(CASE WHEN regexp_matches(primary_collision_party_number, '[,"\r\n]') THEN '"' || replace(primary_collision_party_number, '"', '""') || '"' ELSE primary_collision_party_number END, '') END,
            CASE WHEN field_count >= 52 THEN coalesce(CASE WHEN regexp_matches(primary_road, '[,"\r\n]') THEN '"' || replace(primary_road, '"', '""') || '"' ELSE primary_road END, '') END,
            CASE WHEN field_count >= 53 THEN coalesce(CASE WHEN regexp_matches(reporting_district, '[,"\r\n]') THEN '"' || replace(reporting_district, '"', '""') || '"' ELSE reporting_district END, '') END,
            CASE WHEN field_count >= 54 THEN coalesce(CASE WHEN regexp_matches(reporting_district_code, '[,"\r\n]') THEN '"' || replace(reporting_district_code, '"', '""') || '"' ELSE reporting_district_code END, '') END,
            CASE WHEN field_count >= 55 THEN coalesce(CASE WHEN regexp_matches(reviewed_date, '[,"\r\n]') THEN '"' || replace(reviewed_date, '"', '""') || '"' ELSE reviewed_date END, '') END,
            CASE WHEN field_count >= 56 THEN coalesce(CASE WHEN regexp_matches(roadway_surface_code, '[,"\r\n]') THEN '"' || replace(roadway_surface_code, '"', '""') || '"' ELSE roadway_surface_code END, '') END,
            CASE WHEN field_count >= 57 THEN coalesce(CASE WHEN regexp_matches(secondary_direction, '[,"\r\n]') THEN '"' || replace(secondary_direction, '"', '""') || '"' ELSE secondary_direction END, '') END,
            CASE WHEN field_count >= 58 THEN coalesce(CASE WHEN regexp_matches(secondary_distance, '[,"\r\n]') THEN '"' || replace(secondary_distance, '"', '""') || '"' ELSE secondary_distance END, '') END,
            CASE WHEN field_count >= 59 THEN coalesce(CASE WHEN regexp_matches(secondary_road, '[,"\r\n]') THEN '"' || replace(secondary_road, '"', '""') || '"' ELSE secondary_road END, '') END,
            CASE WHEN field_count >= 60 THEN coalesce(CASE WHEN regexp_matches(secondary_unit_of_measure, '[,"\r\n]') THEN '"' || replace(secondary_unit_of_measure, '"', '""') || '"' ELSE secondary_unit_of_measure END, '') END,
            CASE WHEN field_count >= 61 THEN coalesce(CASE WHEN regexp_matches(sketch_desc, '[,"\r\n]') THEN '"' || replace(sketch_desc, '"', '""') || '"' ELSE sketch_desc END, '') END,
            CASE WHEN field_count >= 62 THEN coalesce(CASE WHEN regexp_matches(traffic_control_device_code, '[,"\r\n]') THEN '"' || replace(traffic_control_device_code, '"', '""') || '"' ELSE traffic_control_device_code END, '') END,
            CASE WHEN field_count >= 63 THEN coalesce(CASE WHEN regexp_matches(created_date, '[,"\r\n]') THEN '"' || replace(created_date, '"', '""') || '"' ELSE created_date END, '') END,
            CASE WHEN field_count >= 64 THEN coalesce(CASE WHEN regexp_matches(modified_date, '[,"\r\n]') THEN '"' || replace(modified_date, '"', '""') || '"' ELSE modified_date END, '') END,
            CASE WHEN field_count >= 65 THEN coalesce(CASE WHEN regexp_matches(is_county_road, '[,"\r\n]') THEN '"' || replace(is_county_road, '"', '""') || '"' ELSE is_county_road END, '') END,
            CASE WHEN field_count >= 66 THEN coalesce(CASE WHEN regexp_matches(is_freeway, '[,"\r\n]') THEN '"' || replace(is_freeway, '"', '""') || '"' ELSE is_freeway END, '') END,
            CASE WHEN field_count >= 67 THEN coalesce(CASE WHEN regexp_matches(chp555_version, '[,"\r\n]') THEN '"' || replace(chp555_version, '"', '""') || '"' ELSE chp555_version END, '') END,
            CASE WHEN field_count >= 68 THEN coalesce(CASE WHEN regexp_matches(is_additonal_object_struck, '[,"\r\n]') THEN '"' || replace(is_additonal_object_struck, '"', '""') || '"' ELSE is_additonal_object_struck END, '') END,
            CASE WHEN field_count >= 69 THEN coalesce(CASE WHEN regexp_matches(notification_date, '[,"\r\n]') THEN '"' || replace(notification_date, '"', '""') || '"' ELSE notification_date END, '') END,
            CASE WHEN field_count >= 70 THEN coalesce(CASE WHEN regexp_matches(notification_time_description, '[,"\r\n]') THEN '"' || replace(notification_time_description, '"', '""') || '"' ELSE notification_time_description END, '') END,
            CASE WHEN field_count >= 71 THEN coalesce(CASE WHEN regexp_matches(has_digital_media_files, '[,"\r\n]') THEN '"' || replace(has_digital_media_files, '"', '""') || '"' ELSE has_digital_media_files END, '') END,
            CASE WHEN field_count >= 72 THEN coalesce(CASE WHEN regexp_matches(evidence_number, '[,"\r\n]') THEN '"' || replace(evidence_number, '"', '""') || '"' ELSE evidence_number END, '') END,
            CASE WHEN field_count >= 73 THEN coalesce(CASE WHEN regexp_matches(is_location_refer_to_narrative, '[,"\r\n]') THEN '"' || replace(is_location_refer_to_narrative, '"', '""') || '"' ELSE is_location_refer_to_narrative END, '') END,
            CASE WHEN field_count >= 74 THEN coalesce(CASE WHEN regexp_matches(is_aoi_one_same_as_location, '[,"\r\n]') THEN '"' || replace(is_aoi_one_same_as_location, '"', '""') || '"' ELSE is_aoi_one_same_as_location END, '') END
        ) AS body,
        overflow_cells
    FROM crash_cells
    WHERE regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN (SELECT id FROM ids)
    UNION ALL
    SELECT
        'parties' AS table_name,
        file_id,
        record_no,
        collision_id,
        concat_ws(',',
            CASE WHEN field_count >= 1 THEN coalesce(CASE WHEN regexp_matches(party_id, '[,"\r\n]') THEN '"' || replace(party_id, '"', '""') || '"' ELSE party_id END, '') END,
            CASE WHEN field_count >= 2 THEN coalesce(CASE WHEN regexp_matches(collision_id, '[,"\r\n]') THEN '"' || replace(collision_id, '"', '""') || '"' ELSE collision_id END, '') END,
            CASE WHEN field_count >= 3 THEN coalesce(CASE WHEN regexp_matches(party_number, '[,"\r\n]') THEN '"' || replace(party_number, '"', '""') || '"' ELSE party_number END, '') END,
            CASE WHEN field_count >= 4 THEN coalesce(CASE WHEN regexp_matches(party_type, '[,"\r\n]') THEN '"' || replace(party_type, '"', '""') || '"' ELSE party_type END, '') END,
            CASE WHEN field_count >= 5 THEN coalesce(CASE WHEN regexp_matches(is_at_fault, '[,"\r\n]') THEN '"' || replace(is_at_fault, '"', '""') || '"' ELSE is_at_fault END, '') END,
            CASE WHEN field_count >= 6 THEN coalesce(CASE WHEN regexp_matches(is_on_duty_emergency_vehicle, '[,"\r\n]') THEN '"' || replace(is_on_duty_emergency_vehicle, '"', '""') || '"' ELSE is_on_duty_emergency_vehicle END, '') END,
            CASE WHEN field_count >= 7 THEN coalesce(CASE WHEN regexp_matches(is_hit_and_run, '[,"\r\n]') THEN '"' || replace(is_hit_and_run, '"', '""') || '"' ELSE is_hit_and_run END, '') END,
            CASE WHEN field_count >= 8 THEN coalesce(CASE WHEN regexp_matches(airbag_code, '[,"\r\n]') THEN '"' || replace(airbag_code, '"', '""') || '"' ELSE airbag_code END, '') END,
            CASE WHEN field_count >= 9 THEN coalesce(CASE WHEN regexp_matches(airbag_description, '[,"\r\n]') THEN '"' || replace(airbag_description, '"', '""') || '"' ELSE airbag_description END, '') END,
            CASE WHEN field_count >= 10 THEN coalesce(CASE WHEN regexp_matches(safety_equipment_code, '[,"\r\n]') THEN '"' || replace(safety_equipment_code, '"', '""') || '"' ELSE safety_equipment_code END, '') END,
            CASE WHEN field_count >= 11 THEN coalesce(CASE WHEN regexp_matches(safety_equipment_description, '[,"\r\n]') THEN '"' || replace(safety_equipment_description, '"', '""') || '"' ELSE safety_equipment_description END, '') END,
            CASE WHEN field_count >= 12 THEN coalesce(CASE WHEN regexp_matches(special_information, '[,"\r\n]') THEN '"' || replace(special_information, '"', '""') || '"' ELSE special_information END, '') END,
            CASE WHEN field_count >= 13 THEN coalesce(CASE WHEN regexp_matches(other_associate_factor, '[,"\r\n]') THEN '"' || replace(other_associate_factor, '"', '""') || '"' ELSE other_associate_factor END, '') END,
            CASE WHEN field_count >= 14 THEN coalesce(CASE WHEN regexp_matches(inattention, '[,"\r\n]') THEN '"' || replace(inattention, '"', '""') || '"' ELSE inattention END, '') END,
            CASE WHEN field_count >= 15 THEN coalesce(CASE WHEN regexp_matches(direction_of_travel, '[,"\r\n]') THEN '"' || replace(direction_of_travel, '"', '""') || '"' ELSE direction_of_travel END, '') END,
            CASE WHEN field_count >= 16 THEN coalesce(CASE WHEN regexp_matches(street_or_highway_name, '[,"\r\n]') THEN '"' || replace(street_or_highway_name, '"', '""') || '"' ELSE street_or_highway_name END, '') END,
            CASE WHEN field_count >= 17 THEN coalesce(CASE WHEN regexp_matches(speed_limit, '[,"\r\n]') THEN '"' || replace(speed_limit, '"', '""') || '"' ELSE speed_limit END, '') END,
            CASE WHEN field_count >= 18 THEN coalesce(CASE WHEN regexp_matches(movement_prec_coll_code, '[,"\r\n]') THEN '"' || replace(movement_prec_coll_code, '"', '""') || '"' ELSE movement_prec_coll_code END, '') END,
            CASE WHEN field_count >= 19 THEN coalesce(CASE WHEN regexp_matches(movement_prec_coll_description, '[,"\r\n]') THEN '"' || replace(movement_prec_coll_description, '"', '""') || '"' ELSE movement_prec_coll_description END, '') END,
            CASE WHEN field_count >= 20 THEN coalesce(CASE WHEN regexp_matches(sobriety_drug_physical_code1, '[,"\r\n]') THEN '"' || replace(sobriety_drug_physical_code1, '"', '""') || '"' ELSE sobriety_drug_physical_code1 END, '') END,
            CASE WHEN field_count >= 21 THEN coalesce(CASE WHEN regexp_matches(sobriety_drug_physical_description1, '[,"\r\n]') THEN '"' || replace(sobriety_drug_physical_description1, '"', '""') || '"' ELSE sobriety_drug_physical_description1 END, '') END,
            CASE WHEN field_count >= 22 THEN coalesce(CASE WHEN regexp_matches(sobriety_drug_physical_code2, '[,"\r\n]') THEN '"' || replace(sobriety_drug_physical_code2, '"', '""') || '"' ELSE sobriety_drug_physical_code2 END, '') END,
            CASE WHEN field_count >= 23 THEN coalesce(CASE WHEN regexp_matches(sobriety_drug_physical_description2, '[,"\r\n]') THEN '"' || replace(sobriety_drug_physical_description2, '"', '""') || '"' ELSE sobriety_drug_physical_description2 END, '') END,
            CASE WHEN field_count >= 24 THEN coalesce(CASE WHEN regexp_matches(gender_code, '[,"\r\n]') THEN '"' || replace(gender_code, '"', '""') || '"' ELSE gender_code END, '') END,
            CASE WHEN field_count >= 25 THEN coalesce(CASE WHEN regexp_matches(gender_description, '[,"\r\n]') THEN '"' || replace(gender_description, '"', '""') || '"' ELSE gender_description END, '') END,
            CASE WHEN field_count >= 26 THEN coalesce(CASE WHEN regexp_matches(stated_age, '[,"\r\n]') THEN '"' || replace(stated_age, '"', '""') || '"' ELSE stated_age END, '') END,
            CASE WHEN field_count >= 27 THEN coalesce(CASE WHEN regexp_matches(driver_license_class, '[,"\r\n]') THEN '"' || replace(driver_license_class, '"', '""') || '"' ELSE driver_license_class END, '') END,
            CASE WHEN field_count >= 28 THEN coalesce(CASE WHEN regexp_matches(driver_license_state_code, '[,"\r\n]') THEN '"' || replace(driver_license_state_code, '"', '""') || '"' ELSE driver_license_state_code END, '') END,
            CASE WHEN field_count >= 29 THEN coalesce(CASE WHEN regexp_matches(race_code, '[,"\r\n]') THEN '"' || replace(race_code, '"', '""') || '"' ELSE race_code END, '') END,
            CASE WHEN field_count >= 30 THEN coalesce(CASE WHEN regexp_matches(race_desc, '[,"\r\n]') THEN '"' || replace(race_desc, '"', '""') || '"' ELSE race_desc END, '') END,
            CASE WHEN field_count >= 31 THEN coalesce(CASE WHEN regexp_matches(vehicle1_type_id, '[,"\r\n]') THEN '"' || replace(vehicle1_type_id, '"', '""') || '"' ELSE vehicle1_type_id END, '') END,
            CASE WHEN field_count >= 32 THEN coalesce(CASE WHEN regexp_matches(vehicle1_type_desc, '[,"\r\n]') THEN '"' || replace(vehicle1_type_desc, '"', '""') || '"' ELSE vehicle1_type_desc END, '') END,
            CASE WHEN field_count >= 33 THEN coalesce(CASE WHEN regexp_matches(vehicle1_year, '[,"\r\n]') THEN '"' || replace(vehicle1_year, '"', '""') || '"' ELSE vehicle1_year END, '') END,
            CASE WHEN field_count >= 34 THEN coalesce(CASE WHEN regexp_matches(vehicle1_make, '[,"\r\n]') THEN '"' || replace(vehicle1_make, '"', '""') || '"' ELSE vehicle1_make END, '') END,
            CASE WHEN field_count >= 35 THEN coalesce(CASE WHEN regexp_matches(vehicle1_model, '[,"\r\n]') THEN '"' || replace(vehicle1_model, '"', '""') || '"' ELSE vehicle1_model END, '') END,
            CASE WHEN field_count >= 36 THEN coalesce(CASE WHEN regexp_matches(vehicle1_color, '[,"\r\n]') THEN '"' || replace(vehicle1_color, '"', '""') || '"' ELSE vehicle1_color END, '') END,
            CASE WHEN field_count >= 37 THEN coalesce(CASE WHEN regexp_matches(v1_is_vehicle_towed, '[,"\r\n]') THEN '"' || replace(v1_is_vehicle_towed, '"', '""') || '"' ELSE v1_is_vehicle_towed END, '') END,
            CASE WHEN field_count >= 38 THEN coalesce(CASE WHEN regexp_matches(vehicle2_type_id, '[,"\r\n]') THEN '"' || replace(vehicle2_type_id, '"', '""') || '"' ELSE vehicle2_type_id END, '') END,
            CASE WHEN field_count >= 39 THEN coalesce(CASE WHEN regexp_matches(vehicle2_type_desc, '[,"\r\n]') THEN '"' || replace(vehicle2_type_desc, '"', '""') || '"' ELSE vehicle2_type_desc END, '') END,
            CASE WHEN field_count >= 40 THEN coalesce(CASE WHEN regexp_matches(vehicle2_year, '[,"\r\n]') THEN '"' || replace(vehicle2_year, '"', '""') || '"' ELSE vehicle2_year END, '') END,
            CASE WHEN field_count >= 41 THEN coalesce(CASE WHEN regexp_matches(vehicle2_make, '[,"\r\n]') THEN '"' || replace(vehicle2_make, '"', '""') || '"' ELSE vehicle2_make END, '') END,
            CASE WHEN field_count >= 42 THEN coalesce(CASE WHEN regexp_matches(vehicle2_model, '[,"\r\n]') THEN '"' || replace(vehicle2_model, '"', '""') || '"' ELSE vehicle2_model END, '') END,
            CASE WHEN field_count >= 43 THEN coalesce(CASE WHEN regexp_matches(vehicle2_color, '[,"\r\n]') THEN '"' || replace(vehicle2_color, '"', '""') || '"' ELSE vehicle2_color END, '') END,
            CASE WHEN field_count >= 44 THEN coalesce(CASE WHEN regexp_matches(v2_is_vehicle_towed, '[,"\r\n]') THEN '"' || replace(v2_is_vehicle_towed, '"', '""') || '"' ELSE v2_is_vehicle_towed END, '') END,
            CASE WHEN field_count >= 45 THEN coalesce(CASE WHEN regexp_matches(lane, '[,"\r\n]') THEN '"' || replace(lane, '"', '""') || '"' ELSE lane END, '') END,
            CASE WHEN field_count >= 46 THEN coalesce(CASE WHEN regexp_matches(thru_lanes, '[,"\r\n]') THEN '"' || replace(thru_lanes, '"', '""') || '"' ELSE thru_lanes END, '') END,
            CASE WHEN field_count >= 47 THEN coalesce(CASE WHEN regexp_matches(total_lanes, '[,"\r\n]') THEN '"' || replace(total_lanes, '"', '""') || '"' ELSE total_lanes END, '') END,
            CASE WHEN field_count >= 48 THEN coalesce(CASE WHEN regexp_matches(is_dre_conducted, '[,"\r\n]') THEN '"' || replace(is_dre_conducted, '"', '""') || '"' ELSE is_dre_conducted END, '') END
        ) AS body,
        overflow_cells
    FROM party_cells
    WHERE regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN (SELECT id FROM ids)
    UNION ALL
    SELECT
        'injured_witness_passengers' AS table_name,
        file_id,
        record_no,
        collision_id,
        concat_ws(',',
            CASE WHEN field_count >= 1 THEN coalesce(CASE WHEN regexp_matches(collision_id, '[,"\r\n]') THEN '"' || replace(collision_id, '"', '""') || '"' ELSE collision_id END, '') END,
            CASE WHEN field_count >= 2 THEN coalesce(CASE WHEN regexp_matches(injured_wit_pass_id, '[,"\r\n]') THEN '"' || replace(injured_wit_pass_id, '"', '""') || '"' ELSE injured_wit_pass_id END, '') END,
            CASE WHEN field_count >= 3 THEN coalesce(CASE WHEN regexp_matches(stated_age, '[,"\r\n]') THEN '"' || replace(stated_age, '"', '""') || '"' ELSE stated_age END, '') END,
            CASE WHEN field_count >= 4 THEN coalesce(CASE WHEN regexp_matches(gender, '[,"\r\n]') THEN '"' || replace(gender, '"', '""') || '"' ELSE gender END, '') END,
            CASE WHEN field_count >= 5 THEN coalesce(CASE WHEN regexp_matches(gender_desc, '[,"\r\n]') THEN '"' || replace(gender_desc, '"', '""') || '"' ELSE gender_desc END, '') END,
            CASE WHEN field_count >= 6 THEN coalesce(CASE WHEN regexp_matches(race, '[,"\r\n]') THEN '"' || replace(race, '"', '""') || '"' ELSE race END, '') END,
            CASE WHEN field_count >= 7 THEN coalesce(CASE WHEN regexp_matches(race_desc, '[,"\r\n]') THEN '"' || replace(race_desc, '"', '""') || '"' ELSE race_desc END, '') END,
            CASE WHEN field_count >= 8 THEN coalesce(CASE WHEN regexp_matches(is_witness_only, '[,"\r\n]') THEN '"' || replace(is_witness_only, '"', '""') || '"' ELSE is_witness_only END, '') END,
            CASE WHEN field_count >= 9 THEN coalesce(CASE WHEN regexp_matches(is_passenger_only, '[,"\r\n]') THEN '"' || replace(is_passenger_only, '"', '""') || '"' ELSE is_passenger_only END, '') END,
            CASE WHEN field_count >= 10 THEN coalesce(CASE WHEN regexp_matches(extent_of_injury_code, '[,"\r\n]') THEN '"' || replace(extent_of_injury_code, '"', '""') || '"' ELSE extent_of_injury_code END, '') END,
            CASE WHEN field_count >= 11 THEN coalesce(CASE WHEN regexp_matches(injured_person_type, '[,"\r\n]') THEN '"' || replace(injured_person_type, '"', '""') || '"' ELSE injured_person_type END, '') END,
            CASE WHEN field_count >= 12 THEN coalesce(CASE WHEN regexp_matches(seat_position, '[,"\r\n]') THEN '"' || replace(seat_position, '"', '""') || '"' ELSE seat_position END, '') END,
            CASE WHEN field_count >= 13 THEN coalesce(CASE WHEN regexp_matches(seat_position_other, '[,"\r\n]') THEN '"' || replace(seat_position_other, '"', '""') || '"' ELSE seat_position_other END, '') END,
            CASE WHEN field_count >= 14 THEN coalesce(CASE WHEN regexp_matches(air_bag_code, '[,"\r\n]') THEN '"' || replace(air_bag_code, '"', '""') || '"' ELSE air_bag_code END, '') END,
            CASE WHEN field_count >= 15 THEN coalesce(CASE WHEN regexp_matches(air_bag_description, '[,"\r\n]') THEN '"' || replace(air_bag_description, '"', '""') || '"' ELSE air_bag_description END, '') END,
            CASE WHEN field_count >= 16 THEN coalesce(CASE WHEN regexp_matches(safety_equipment_code, '[,"\r\n]') THEN '"' || replace(safety_equipment_code, '"', '""') || '"' ELSE safety_equipment_code END, '') END,
            CASE WHEN field_count >= 17 THEN coalesce(CASE WHEN regexp_matches(safety_equipment_description, '[,"\r\n]') THEN '"' || replace(safety_equipment_description, '"', '""') || '"' ELSE safety_equipment_description END, '') END,
            CASE WHEN field_count >= 18 THEN coalesce(CASE WHEN regexp_matches(ejected, '[,"\r\n]') THEN '"' || replace(ejected, '"', '""') || '"' ELSE ejected END, '') END,
            CASE WHEN field_count >= 19 THEN coalesce(CASE WHEN regexp_matches(is_vovc_notified, '[,"\r\n]') THEN '"' || replace(is_vovc_notified, '"', '""') || '"' ELSE is_vovc_notified END, '') END,
            CASE WHEN field_count >= 20 THEN coalesce(CASE WHEN regexp_matches(party_number, '[,"\r\n]') THEN '"' || replace(party_number, '"', '""') || '"' ELSE party_number END, '') END,
            CASE WHEN field_count >= 21 THEN coalesce(CASE WHEN regexp_matches(seat_position_description, '[,"\r\n]') THEN '"' || replace(seat_position_description, '"', '""') || '"' ELSE seat_position_description END, '') END
        ) AS body,
        overflow_cells
    FROM person_cells
    WHERE regexp_replace(collision_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN (SELECT id FROM ids)
)
SELECT
    table_name,
    file_id,
    record_no,
    collision_id,
    CASE WHEN overflow_cells IS NOT NULL THEN body || ',' || overflow_cells ELSE body END AS record_text
FROM records
