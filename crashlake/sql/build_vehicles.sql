-- The vehicle rows with their standardized maker and up to two colours; lookups
-- never add or drop rows.
WITH vehicles AS (
@unpivot_vehicles@
),
makes AS (
@standardize_makes@
),
colors AS (
@standardize_colors@
)
SELECT
    v.party_id,
    v.collision_id,
    v.vehicle_number,
    v.type_id,
    v.type_description,
    v.year,
    v.make_raw,
    m.make,
    v.model,
    v.color_raw,
    c.color,
    c.color_secondary,
    v.is_towed
FROM vehicles AS v
LEFT JOIN makes AS m ON m.make_raw = v.make_raw
LEFT JOIN colors AS c ON c.color_raw = v.color_raw
