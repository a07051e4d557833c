-- Coordinates per year of crash date: missing, sign-flipped (longitude positive
-- and the negated point inside the box) and outside the box, for the box
-- latitude 32.5 to 42.0 and longitude -124.5 to -114.0, inclusive.
WITH crashes AS (
@build_crashes@
),
flags AS (
    SELECT
        year(crash_date) AS year,
        latitude IS NULL OR longitude IS NULL AS missing,
        latitude IS NOT NULL AND longitude IS NOT NULL AND longitude > 0
            AND latitude BETWEEN 32.5 AND 42.0 AND -longitude BETWEEN -124.5 AND -114.0 AS sign_flipped,
        latitude BETWEEN 32.5 AND 42.0 AND longitude BETWEEN -124.5 AND -114.0 AS inside
    FROM crashes
)
SELECT
    CAST(year AS INTEGER) AS year,
    count(*) AS crashes,
    count(*) FILTER (WHERE missing) AS missing,
    count(*) FILTER (WHERE sign_flipped) AS sign_flipped,
    count(*) FILTER (WHERE NOT missing AND NOT sign_flipped AND NOT inside) AS outside
FROM flags
GROUP BY year
