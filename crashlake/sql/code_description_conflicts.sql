-- Codes of the crashes table seen with more than one description, for four
-- code and description column pairs; descriptions ascending, with counts.
WITH crashes AS (
@build_crashes@
),
pairs AS (
    SELECT 'collision_type_code' AS code_column, collision_type_code AS code, collision_type_description AS description FROM crashes
    UNION ALL
    SELECT 'lighting_code', lighting_code, lighting_description FROM crashes
    UNION ALL
    SELECT 'primary_collision_factor_code', primary_collision_factor_code, primary_collision_factor_violation FROM crashes
    UNION ALL
    SELECT 'pedestrian_action_code', pedestrian_action_code, pedestrian_action_description FROM crashes
),
counted AS (
    SELECT code_column, code, description, count(*) AS n
    FROM pairs
    WHERE code IS NOT NULL AND description IS NOT NULL
    GROUP BY code_column, code, description
)
SELECT
    code_column,
    code,
    list(description ORDER BY description) AS descriptions,
    list(n ORDER BY description) AS counts
FROM counted
GROUP BY code_column, code
HAVING count(*) > 1
