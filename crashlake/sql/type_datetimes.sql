-- Datetime cells of crashes, one row per record and column, in the form
-- M/D/YYYY h:MM:SS AM (month, day and hour with or without a leading zero, the
-- day also with a leading space) as wall-clock timestamps; 12 AM is hour 0.
-- Other text, and dates that do not exist, are the error not_a_datetime.
WITH cells AS (
    SELECT file_id, record_no, column_name, cell
    FROM crash_cells
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (crash_date_time, prepared_date, reviewed_date, created_date, modified_date))
),
stripped AS (
    SELECT file_id, record_no, column_name, nullif(regexp_replace(cell, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS v
    FROM cells
),
parts AS (
    SELECT
        *,
        regexp_extract(
            v,
            '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$',
            ['month', 'day', 'year', 'hour', 'minute', 'second', 'half']
        ) AS p
    FROM stripped
),
numbers AS (
    SELECT
        file_id,
        record_no,
        column_name,
        v,
        TRY_CAST(p.month AS INTEGER) AS m,
        TRY_CAST(trim(p.day) AS INTEGER) AS d,
        TRY_CAST(p.year AS INTEGER) AS y,
        TRY_CAST(p.hour AS INTEGER) % 12 + CASE WHEN upper(p.half) = 'PM' THEN 12 ELSE 0 END AS h,
        TRY_CAST(p.minute AS INTEGER) AS mi,
        TRY_CAST(p.second AS INTEGER) AS s
    FROM parts
),
checked AS (
    SELECT
        *,
        y >= 1 AND d <= day(last_day(make_date(greatest(y, 1), m, 1))) AS valid
    FROM numbers
)
SELECT
    file_id,
    record_no,
    column_name,
    CASE WHEN valid THEN make_timestamp(y, m, d, h, mi, s) END AS value,
    CASE WHEN v IS NOT NULL AND NOT coalesce(valid, false) THEN 'not_a_datetime' END AS error
FROM checked
