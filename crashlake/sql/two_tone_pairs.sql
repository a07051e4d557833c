-- Two-tone vehicles by unordered colour pair, counting each order separately.
WITH vehicles AS (
@build_vehicles@
)
SELECT
    least(color, color_secondary) AS first,
    greatest(color, color_secondary) AS second,
    count(*) FILTER (WHERE color < color_secondary) AS first_then_second,
    count(*) FILTER (WHERE color > color_secondary) AS second_then_first
FROM vehicles
WHERE color IS NOT NULL AND color_secondary IS NOT NULL
GROUP BY least(color, color_secondary), greatest(color, color_secondary)
