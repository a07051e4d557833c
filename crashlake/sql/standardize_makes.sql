-- Each distinct non-blank raw make of the vehicle rows with its maker: the make
-- of the alias equal to the upper-cased spelling (the first owner in ascending
-- order when an alias has two), NULL when none; and its number of vehicles.
WITH vehicles AS (
@unpivot_vehicles@
),
aliases AS (
    SELECT alias, min(make) AS make FROM make_aliases GROUP BY alias
)
SELECT v.make_raw, a.make, count(*) AS vehicles
FROM vehicles AS v
LEFT JOIN aliases AS a ON a.alias = upper(v.make_raw)
WHERE v.make_raw IS NOT NULL
GROUP BY v.make_raw, a.make
