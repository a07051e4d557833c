-- Clock text as four-digit HHMM: digit runs of one to four are left-padded,
-- H:M pads each half to two; anything else passes through stripped.
WITH stripped AS (
    SELECT
        file_id,
        record_no,
        nullif(regexp_replace(crash_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS crash_clock,
        nullif(regexp_replace(notification_time_description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS notification_clock
    FROM crash_cells
)
SELECT
    file_id,
    record_no,
    CASE
        WHEN regexp_full_match(crash_clock, '[0-9]{1,4}') THEN lpad(crash_clock, 4, '0')
        WHEN regexp_full_match(crash_clock, '[0-9]{1,2}:[0-9]{1,2}')
            THEN lpad(split_part(crash_clock, ':', 1), 2, '0') || lpad(split_part(crash_clock, ':', 2), 2, '0')
        ELSE crash_clock
    END AS crash_time_description,
    CASE
        WHEN regexp_full_match(notification_clock, '[0-9]{1,4}') THEN lpad(notification_clock, 4, '0')
        WHEN regexp_full_match(notification_clock, '[0-9]{1,2}:[0-9]{1,2}')
            THEN lpad(split_part(notification_clock, ':', 1), 2, '0') || lpad(split_part(notification_clock, ':', 2), 2, '0')
        ELSE notification_clock
    END AS notification_time_description
FROM stripped
