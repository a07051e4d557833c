-- Real cells of crashes, one row per record and column: decimal or exponent
-- notation giving a finite double; nan, inf, infinity and overflowing values
-- are not_finite, anything else not_a_number.
WITH cells AS (
    SELECT file_id, record_no, column_name, cell
    FROM crash_cells
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (latitude, longitude, milepost_distance, secondary_distance))
),
stripped AS (
    SELECT file_id, record_no, column_name, nullif(regexp_replace(cell, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS v
    FROM cells
),
parsed AS (
    SELECT
        *,
        regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS real_shape,
        regexp_full_match(lower(v), '[+-]?(nan|inf|infinity)') AS non_finite_word,
        TRY_CAST(v AS DOUBLE) AS parsed
    FROM stripped
)
SELECT
    file_id,
    record_no,
    column_name,
    CASE WHEN real_shape AND parsed IS NOT NULL AND isfinite(parsed) THEN parsed END AS value,
    CASE
        WHEN v IS NULL THEN NULL
        WHEN non_finite_word THEN 'not_finite'
        WHEN NOT real_shape THEN 'not_a_number'
        WHEN parsed IS NULL OR NOT isfinite(parsed) THEN 'not_finite'
    END AS error
FROM parsed
