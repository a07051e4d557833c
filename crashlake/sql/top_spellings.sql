-- The 20 commonest raw make spellings of the vehicles table (ties by spelling,
-- in code-point order), with their maker, share of all non-blank spellings and
-- running share.
WITH vehicles AS (
@build_vehicles@
),
counted AS (
    SELECT make_raw, max(make) AS make, count(*) AS vehicles
    FROM vehicles
    WHERE make_raw IS NOT NULL
    GROUP BY make_raw
),
ranked AS (
    SELECT
        CAST(row_number() OVER (ORDER BY vehicles DESC, make_raw) AS INTEGER) AS rank,
        make_raw,
        make,
        vehicles,
        vehicles / (SELECT sum(vehicles) FROM counted) AS share
    FROM counted
)
SELECT
    rank,
    make_raw,
    make,
    vehicles,
    share,
    sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM ranked
WHERE rank <= 20
