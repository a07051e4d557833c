-- Each crash record's crash and notification datetime cells as a calendar date
-- and an HH:MM:SS time of day (midnight kept); error is not_a_datetime when
-- either non-blank cell fails to parse.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        nullif(regexp_replace(crash_date_time, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS crash_date_time,
        nullif(regexp_replace(notification_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS notification_date
    FROM crash_cells
),
parsed AS (
    SELECT
        *,
        regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS crash_date_time__p,
        regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS notification_date__p
    FROM stripped
),
stamped AS (
    SELECT
        *,
        CASE WHEN TRY_CAST(crash_date_time__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(crash_date_time__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(crash_date_time__p.y AS INTEGER), 1), TRY_CAST(crash_date_time__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(crash_date_time__p.y AS INTEGER), TRY_CAST(crash_date_time__p.m AS INTEGER), TRY_CAST(trim(crash_date_time__p.d) AS INTEGER), (TRY_CAST(crash_date_time__p.h AS INTEGER) % 12 + CASE WHEN upper(crash_date_time__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(crash_date_time__p.mi AS INTEGER), TRY_CAST(crash_date_time__p.s AS INTEGER)) END AS crash_date_time__ts,
        CASE WHEN TRY_CAST(notification_date__p.y AS INTEGER) >= 1 AND TRY_CAST(trim(notification_date__p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(notification_date__p.y AS INTEGER), 1), TRY_CAST(notification_date__p.m AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(notification_date__p.y AS INTEGER), TRY_CAST(notification_date__p.m AS INTEGER), TRY_CAST(trim(notification_date__p.d) AS INTEGER), (TRY_CAST(notification_date__p.h AS INTEGER) % 12 + CASE WHEN upper(notification_date__p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(notification_date__p.mi AS INTEGER), TRY_CAST(notification_date__p.s AS INTEGER)) END AS notification_date__ts
    FROM parsed
)
SELECT
    file_id,
    record_no,
    CAST(crash_date_time__ts AS DATE) AS crash_date,
    strftime(crash_date_time__ts, '%H:%M:%S') AS crash_time_merged,
    CAST(notification_date__ts AS DATE) AS notification_date,
    strftime(notification_date__ts, '%H:%M:%S') AS notification_time_merged,
    CASE WHEN (crash_date_time IS NOT NULL AND crash_date_time__ts IS NULL) OR (notification_date IS NOT NULL AND notification_date__ts IS NULL) THEN 'not_a_datetime' END AS error
FROM stamped
