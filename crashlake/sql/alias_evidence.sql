-- For each raw make spelling among the vehicles with a model, its three commonest models
-- (ties by model), its commonest vehicle type (ties to the smallest) and
-- whether the spelling maps to a maker.
WITH vehicles AS (
@build_vehicles@
),
models AS (
    SELECT make_raw, model, count(*) AS vehicles
    FROM vehicles
    WHERE make_raw IS NOT NULL AND model IS NOT NULL
    GROUP BY make_raw, model
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY make_raw ORDER BY vehicles DESC, model) AS INTEGER) AS rank
    FROM models
),
types AS (
    SELECT make_raw, type_description, count(*) AS n
    FROM vehicles
    WHERE make_raw IS NOT NULL AND model IS NOT NULL AND type_description IS NOT NULL
    GROUP BY make_raw, type_description
),
top_types AS (
    SELECT make_raw, arg_min(type_description, (-n, type_description)) AS top_type
    FROM types
    GROUP BY make_raw
),
mapped AS (
    SELECT make_raw, bool_or(make IS NOT NULL) AS mapped
    FROM vehicles
    WHERE make_raw IS NOT NULL AND model IS NOT NULL
    GROUP BY make_raw
)
SELECT r.make_raw, r.rank, r.model, r.vehicles, t.top_type, m.mapped
FROM ranked AS r
LEFT JOIN top_types AS t USING (make_raw)
LEFT JOIN mapped AS m USING (make_raw)
WHERE r.rank <= 3
