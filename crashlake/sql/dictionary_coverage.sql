-- Share of vehicle makes and colours that map to a canonical name, per crash
-- year of the vehicle's collision (the year of its earliest crash date; NULL
-- when no crash matches) with scope 'year', and over all rows with scope 'all'.
WITH vehicles AS (
@build_vehicles@
),
crashes AS (
@build_crashes@
),
crash_years AS (
    SELECT collision_id, year(min(crash_date)) AS crash_year
    FROM crashes
    GROUP BY collision_id
),
stacked AS (
    SELECT y.crash_year AS year, 'make' AS field, v.make_raw AS raw, v.make AS canonical
    FROM vehicles AS v LEFT JOIN crash_years AS y USING (collision_id)
    UNION ALL
    SELECT y.crash_year, 'color', v.color_raw, v.color
    FROM vehicles AS v LEFT JOIN crash_years AS y USING (collision_id)
),
grouped AS (
    SELECT field, 'year' AS scope, year, count(*) AS rows, count(raw) AS non_empty, count(canonical) AS mapped, count(DISTINCT raw) AS distinct_raw
    FROM stacked
    GROUP BY field, year
    UNION ALL
    SELECT field, 'all', NULL, count(*), count(raw), count(canonical), count(DISTINCT raw)
    FROM stacked
    GROUP BY field
)
SELECT
    field,
    scope,
    CAST(year AS INTEGER) AS year,
    rows,
    non_empty,
    mapped,
    mapped / rows AS share_all,
    CASE WHEN non_empty > 0 THEN mapped / non_empty END AS share_non_empty,
    distinct_raw
FROM grouped
