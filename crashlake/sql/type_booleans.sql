-- Boolean cells of crashes, one row per record and column: stripped 'true' or
-- 'false' in any case; any other non-blank text is the error not_a_boolean.
WITH cells AS (
    SELECT file_id, record_no, column_name, cell
    FROM crash_cells
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (is_preliminary, city_is_active, city_is_incorporated, has_photographs, is_attachments_mailed, is_deleted, is_highway_related, is_tow_away, primary_collision_factor_is_cited, is_county_road, is_freeway, is_additonal_object_struck, has_digital_media_files, is_location_refer_to_narrative, is_aoi_one_same_as_location))
),
stripped AS (
    SELECT file_id, record_no, column_name, lower(nullif(regexp_replace(cell, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS v
    FROM cells
)
SELECT
    file_id,
    record_no,
    column_name,
    CASE v WHEN 'true' THEN true WHEN 'false' THEN false END AS value,
    CASE WHEN v IS NOT NULL AND v NOT IN ('true', 'false') THEN 'not_a_boolean' END AS error
FROM stripped
