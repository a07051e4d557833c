-- Per extract file of a complete folder-year (header-only files included):
-- records read, loaded and skipped (ragged or invalid), and for party files the
-- vehicle rows written and the parties that lost their vehicles.
WITH manifest AS (
@source_manifest@
),
years AS (
@complete_years@
),
files AS (
    SELECT m.file_id, m.file_path, m.kind
    FROM manifest AS m
    JOIN years AS y ON y.folder = regexp_extract(m.file_path, '^(.*)/[^/]*$', 1) AND y.year = m.year
    WHERE y.complete
),
records AS (
    SELECT file_id FROM crash_cells
    UNION ALL
    SELECT file_id FROM party_cells
    UNION ALL
    SELECT file_id FROM person_cells
),
invalid AS (
@reject_invalid_rows@
),
ragged AS (
@reject_ragged_rows@
),
skipped AS (
    SELECT file_id FROM invalid
    UNION ALL
    SELECT file_id FROM ragged
),
parties AS (
@build_parties@
),
groups AS (
@type_vehicle_groups@
),
vehicle_rows AS (
    SELECT p.file_id
    FROM parties AS p
    ANTI JOIN (SELECT file_id, record_no FROM groups WHERE group_error IS NOT NULL) AS bad
        ON bad.file_id = p.file_id AND bad.record_no = p.record_no
    JOIN groups AS g ON g.file_id = p.file_id AND g.record_no = p.record_no AND g.has_content
),
child_rejects AS (
@reject_child_groups@
),
read_counts AS (SELECT file_id, count(*) AS n FROM records GROUP BY file_id),
skip_counts AS (SELECT file_id, count(*) AS n FROM skipped GROUP BY file_id),
vehicle_counts AS (SELECT file_id, count(*) AS n FROM vehicle_rows GROUP BY file_id),
child_counts AS (SELECT file_id, count(*) AS n FROM child_rejects GROUP BY file_id)
SELECT
    f.file_id,
    f.file_path AS source_file,
    f.kind,
    coalesce(r.n, 0) AS rows_read,
    coalesce(r.n, 0) - coalesce(s.n, 0) AS rows_loaded,
    coalesce(s.n, 0) AS rows_skipped,
    coalesce(v.n, 0) AS vehicles_written,
    coalesce(c.n, 0) AS parties_without_vehicles
FROM files AS f
LEFT JOIN read_counts AS r USING (file_id)
LEFT JOIN skip_counts AS s USING (file_id)
LEFT JOIN vehicle_counts AS v USING (file_id)
LEFT JOIN child_counts AS c USING (file_id)
