-- A position for each crash: its own, with a missing minus sign mended, or the
-- median of the located crashes at the same city and pair of roads.
WITH kept AS (
@current_reports@
),
crashes AS (
@build_crashes@
),
places AS (
    SELECT DISTINCT
        c.collision_id,
        latitude,
        longitude,
        CASE
            WHEN latitude BETWEEN 32.5 AND 42 AND longitude BETWEEN -124.5 AND -114 THEN 'stated'
            WHEN latitude BETWEEN 32.5 AND 42 AND -longitude BETWEEN -124.5 AND -114 THEN 'flipped'
        END AS source,
        CASE WHEN city_name IS NOT NULL AND primary_road IS NOT NULL AND secondary_road IS NOT NULL
            THEN [upper(city_name)] || list_sort([upper(primary_road), upper(secondary_road)])
        END AS crossing
    FROM kept AS k
    JOIN crashes AS c USING (collision_id, file_id, record_no)
),
medians AS (
    SELECT crossing, median(latitude) AS latitude, median(-abs(longitude)) AS longitude, count(*) AS donors
    FROM places
    WHERE source IS NOT NULL AND crossing IS NOT NULL
    GROUP BY crossing
)
SELECT
    collision_id,
    CASE WHEN source IS NULL THEN m.latitude ELSE p.latitude END AS latitude,
    CASE WHEN source IS NULL THEN m.longitude ELSE -abs(p.longitude) END AS longitude,
    coalesce(source, CASE WHEN donors > 0 THEN 'intersection' ELSE 'none' END) AS source,
    CASE WHEN source IS NULL AND donors > 0 THEN donors ELSE 0 END AS donors
FROM places AS p
LEFT JOIN medians AS m USING (crossing)
