-- Time of day of each crash record, for the crash and the notification: the
-- clock text as HH:MM:00 when it is a valid four-digit HHMM ('0000' is a real
-- midnight), else the merged datetime's time unless it is midnight, else NULL.
-- The normalized clock text and the merged time are returned beside it.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        nullif(regexp_replace(crash_date_time, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS crash_date_time,
        nullif(regexp_replace(crash_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS crash_time_description,
        nullif(regexp_replace(notification_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS notification_date,
        nullif(regexp_replace(notification_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS notification_time_description
    FROM crash_cells
),
parsed AS (
    SELECT
        file_id,
        record_no,
        CASE WHEN regexp_full_match(crash_time_description, '[0-9]{1,4}') THEN lpad(crash_time_description, 4, '0') WHEN regexp_full_match(crash_time_description, '[0-9]{1,2}:[0-9]{1,2}') THEN lpad(split_part(crash_time_description, ':', 1), 2, '0') || lpad(split_part(crash_time_description, ':', 2), 2, '0') ELSE crash_time_description END AS crash_clock,
        regexp_extract(crash_date_time, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS crash_p,
        CASE WHEN regexp_full_match(notification_time_description, '[0-9]{1,4}') THEN lpad(notification_time_description, 4, '0') WHEN regexp_full_match(notification_time_description, '[0-9]{1,2}:[0-9]{1,2}') THEN lpad(split_part(notification_time_description, ':', 1), 2, '0') || lpad(split_part(notification_time_description, ':', 2), 2, '0') ELSE notification_time_description END AS notification_clock,
        regexp_extract(notification_date, '^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/([0-9]{4})[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(1[0-2]|0?[1-9]):([0-5][0-9]):([0-5][0-9])[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([AaPp][Mm])$', ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS notification_p
    FROM stripped
),
merged AS (
    SELECT
        *,
        CASE WHEN TRY_CAST(crash_p.y AS INTEGER) >= 1 AND TRY_CAST(trim(crash_p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(crash_p.y AS INTEGER), 1), TRY_CAST(crash_p.m AS INTEGER), 1))) THEN strftime(make_timestamp(TRY_CAST(crash_p.y AS INTEGER), TRY_CAST(crash_p.m AS INTEGER), TRY_CAST(trim(crash_p.d) AS INTEGER), (TRY_CAST(crash_p.h AS INTEGER) % 12 + CASE WHEN upper(crash_p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(crash_p.mi AS INTEGER), TRY_CAST(crash_p.s AS INTEGER)), '%H:%M:%S') END AS crash_merged,
        CASE WHEN TRY_CAST(notification_p.y AS INTEGER) >= 1 AND TRY_CAST(trim(notification_p.d) AS INTEGER) <= day(last_day(make_date(greatest(TRY_CAST(notification_p.y AS INTEGER), 1), TRY_CAST(notification_p.m AS INTEGER), 1))) THEN strftime(make_timestamp(TRY_CAST(notification_p.y AS INTEGER), TRY_CAST(notification_p.m AS INTEGER), TRY_CAST(trim(notification_p.d) AS INTEGER), (TRY_CAST(notification_p.h AS INTEGER) % 12 + CASE WHEN upper(notification_p.half) = 'PM' THEN 12 ELSE 0 END), TRY_CAST(notification_p.mi AS INTEGER), TRY_CAST(notification_p.s AS INTEGER)), '%H:%M:%S') END AS notification_merged
    FROM parsed
)
SELECT
    file_id,
    record_no,
    crash_clock AS crash_time_description,
    crash_merged AS crash_time_merged,
    CASE WHEN coalesce(regexp_full_match(crash_clock, '[0-9]{4}') AND TRY_CAST(substr(crash_clock, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(crash_clock, 3, 2) AS INTEGER) <= 59, false) THEN substr(crash_clock, 1, 2) || ':' || substr(crash_clock, 3, 2) || ':00' WHEN crash_merged <> '00:00:00' THEN crash_merged END AS crash_time,
    notification_clock AS notification_time_description,
    notification_merged AS notification_time_merged,
    CASE WHEN coalesce(regexp_full_match(notification_clock, '[0-9]{4}') AND TRY_CAST(substr(notification_clock, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(notification_clock, 3, 2) AS INTEGER) <= 59, false) THEN substr(notification_clock, 1, 2) || ':' || substr(notification_clock, 3, 2) || ':00' WHEN notification_merged <> '00:00:00' THEN notification_merged END AS notification_time
FROM merged
