-- Primary keys held by more than one accepted row, within or across files, with
-- how many rows hold them and the files they came from. Vehicles are keyed by
-- party id and vehicle number and come from their party's file.
WITH crashes AS (
@build_crashes@
),
parties AS (
@build_parties@
),
people AS (
@build_people@
),
groups AS (
@type_vehicle_groups@
),
clean_parties AS (
    SELECT p.*
    FROM parties AS p
    ANTI JOIN (SELECT file_id, record_no FROM groups WHERE group_error IS NOT NULL) AS bad
        ON bad.file_id = p.file_id AND bad.record_no = p.record_no
),
keyed AS (
    SELECT 'crashes' AS table_name, CAST(c.collision_id AS VARCHAR) AS key_value, s.source_file
    FROM crashes AS c JOIN crash_cells AS s USING (file_id, record_no)
    UNION ALL
    SELECT 'parties', CAST(p.party_id AS VARCHAR), s.source_file
    FROM parties AS p JOIN party_cells AS s USING (file_id, record_no)
    UNION ALL
    SELECT 'injured_witness_passengers', CAST(p.injured_witness_passenger_id AS VARCHAR), s.source_file
    FROM people AS p JOIN person_cells AS s USING (file_id, record_no)
    UNION ALL
    SELECT 'vehicles', CAST(p.party_id AS VARCHAR) || '/' || CAST(g.vehicle_number AS VARCHAR), s.source_file
    FROM clean_parties AS p
    JOIN groups AS g ON g.file_id = p.file_id AND g.record_no = p.record_no AND g.has_content
    JOIN party_cells AS s ON s.file_id = p.file_id AND s.record_no = p.record_no
)
SELECT table_name, key_value, count(*) AS rows, list_sort(list(DISTINCT source_file)) AS files
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1
