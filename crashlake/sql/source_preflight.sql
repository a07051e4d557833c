-- Preflight of every landed path, every folder holding a landed file, and a
-- crashes_1999.csv that no folder holds: 'ok' for a non-empty file, 'empty'
-- for a zero-byte one, 'directory' for a folder, else 'missing'; kind and year
-- from the base name when it is an extract name (the year from '_YYYY' just
-- before the first dot, whatever the kind).
WITH requested AS (
    SELECT DISTINCT path FROM (
        SELECT file_path AS path FROM landed_files
        UNION ALL
        SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) FROM landed_files
        UNION ALL
        SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) || '/crashes_1999.csv' FROM landed_files
    )
),
statuses AS (
    SELECT
        r.path,
        CASE
            WHEN f.size_bytes > 0 THEN 'ok'
            WHEN f.size_bytes IS NOT NULL THEN 'empty'
            WHEN EXISTS (SELECT 1 FROM landed_files AS l WHERE starts_with(l.file_path, r.path || '/')) THEN 'directory'
            ELSE 'missing'
        END AS status,
        regexp_extract(r.path, '[^/]*$') AS base_name
    FROM requested AS r
    LEFT JOIN landed_files AS f ON f.file_path = r.path
)
SELECT
    path,
    status,
    CASE WHEN regexp_full_match(lower(base_name), '(crashes|parties|injuredwitnesspassengers)_[0-9]{4}[.]csv([.]gz)?')
        THEN regexp_extract(lower(base_name), '^([a-z]+)_', 1) END AS kind,
    TRY_CAST(nullif(regexp_extract(base_name, '^[^.]*_([0-9]{4})[.]', 1), '') AS INTEGER) AS year
FROM statuses
