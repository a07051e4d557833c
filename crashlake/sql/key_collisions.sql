-- Accepted crashes of the files of year 2025 whose collision id is already held
-- by an accepted crash of a file of year 2024 or earlier, with the first such
-- loaded file and the least and greatest collision id of that file.
WITH crashes AS (
@build_crashes@
),
manifest AS (
@source_manifest@
),
located AS (
    SELECT c.file_id, c.record_no, c.collision_id, s.source_file, m.year
    FROM crashes AS c
    JOIN crash_cells AS s USING (file_id, record_no)
    JOIN manifest AS m USING (file_id)
),
loaded AS (
    SELECT * FROM located WHERE year <= 2024
),
spans AS (
    SELECT source_file, min(collision_id) AS loaded_min, max(collision_id) AS loaded_max
    FROM loaded
    GROUP BY source_file
),
first_files AS (
    SELECT collision_id, min(source_file) AS loaded_file
    FROM loaded
    GROUP BY collision_id
)
SELECT i.file_id, i.record_no, i.collision_id, f.loaded_file, s.loaded_min, s.loaded_max
FROM located AS i
JOIN first_files AS f USING (collision_id)
JOIN spans AS s ON s.source_file = f.loaded_file
WHERE i.year = 2025
