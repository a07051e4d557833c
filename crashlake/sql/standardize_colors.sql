-- Each distinct non-blank raw colour of the vehicle rows with up to two colours:
-- the upper-cased text is split on '/', '\' or AND/& between whitespace, each
-- stripped part is looked up among the aliases (first owner in ascending order),
-- misses and repeats are dropped and the first two survivors kept in order.
WITH vehicles AS (
@unpivot_vehicles@
),
aliases AS (
    SELECT alias, min(color) AS color FROM color_aliases GROUP BY alias
),
spellings AS (
    SELECT color_raw, count(*) AS vehicles
    FROM vehicles
    WHERE color_raw IS NOT NULL
    GROUP BY color_raw
),
parts AS (
    SELECT
        color_raw,
        unnest(split_parts) AS part,
        generate_subscripts(split_parts, 1) AS position
    FROM (
        SELECT color_raw, regexp_split_to_array(upper(color_raw), '/|\\|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(AND|&)[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS split_parts
        FROM spellings
    )
),
hits AS (
    SELECT p.color_raw, a.color, min(p.position) AS position
    FROM parts AS p
    JOIN aliases AS a ON a.alias = regexp_replace(p.part, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
    GROUP BY p.color_raw, a.color
),
ranked AS (
    SELECT color_raw, list(color ORDER BY position) AS colors
    FROM hits
    GROUP BY color_raw
)
SELECT
    s.color_raw,
    r.colors[1] AS color,
    r.colors[2] AS color_secondary,
    s.vehicles
FROM spellings AS s
LEFT JOIN ranked AS r USING (color_raw)
