-- Each crash's distinct special conditions, split at slashes and commas, with
-- their first place among the non-blank parts.
WITH crashes AS (
@build_crashes@
),
parts AS (
    SELECT
        collision_id,
        list_filter(
            list_transform(
                string_split_regex(special_condition, '[/,]'),
                lambda x: regexp_replace(x, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
            ),
            lambda x: x <> ''
        ) AS kept
    FROM crashes
    WHERE special_condition IS NOT NULL
),
listed AS (
    SELECT collision_id, unnest(kept) AS condition, unnest(range(1, len(kept) + 1)) AS position
    FROM parts
)
SELECT collision_id, condition, CAST(min(position) AS INTEGER) AS position
FROM listed
GROUP BY collision_id, condition
