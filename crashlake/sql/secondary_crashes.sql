-- Each crash with the first one of its chain: on one road of a county, every
-- crash at most two hours after the one before it.
WITH kept AS (
@current_reports@
),
crashes AS (
@build_crashes@
),
road_crashes AS (
    SELECT DISTINCT c.collision_id, county_code, upper(primary_road) AS road, epoch(crash_date + crash_time::TIME)::BIGINT AS moment
    FROM kept AS k
    JOIN crashes AS c USING (collision_id, file_id, record_no)
    WHERE crash_date IS NOT NULL AND crash_time IS NOT NULL AND county_code IS NOT NULL AND primary_road IS NOT NULL
),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY county_code, road ORDER BY moment, collision_id) AS gap
    FROM road_crashes
),
chains AS (
    SELECT
        *,
        count(*) FILTER (WHERE gap IS NULL OR gap > 7200) OVER (PARTITION BY county_code, road ORDER BY moment, collision_id) AS chain
    FROM gaps
)
SELECT
    collision_id,
    first_value(collision_id) OVER steps AS first_collision_id,
    row_number() OVER steps AS position,
    CASE WHEN gap <= 7200 THEN gap END AS seconds_after_previous
FROM chains
WINDOW steps AS (PARTITION BY county_code, road, chain ORDER BY moment, collision_id)
