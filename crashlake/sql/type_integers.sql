-- Integer cells of parties, one row per record and column: an optional sign and
-- ASCII digits within 64 bits; other shapes are not_an_integer, too large
-- values out_of_range.
WITH cells AS (
    SELECT file_id, record_no, column_name, cell
    FROM party_cells
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (party_id, collision_id, party_number, speed_limit, stated_age, thru_lanes, total_lanes))
),
stripped AS (
    SELECT file_id, record_no, column_name, nullif(regexp_replace(cell, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS v
    FROM cells
),
parsed AS (
    SELECT
        *,
        regexp_full_match(v, '[+-]?[0-9]+') AS integer_shape,
        TRY_CAST(TRY_CAST(v AS HUGEINT) AS BIGINT) AS parsed
    FROM stripped
)
SELECT
    file_id,
    record_no,
    column_name,
    CASE WHEN integer_shape THEN parsed END AS value,
    CASE
        WHEN v IS NULL THEN NULL
        WHEN NOT integer_shape THEN 'not_an_integer'
        WHEN parsed IS NULL THEN 'out_of_range'
    END AS error
FROM parsed
