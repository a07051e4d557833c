-- Defects of the make and colour alias dictionaries: aliases with two targets,
-- aliases not stored stripped and upper-cased, targets outside the vocabulary,
-- canonical names that are not an alias of themselves, and pairs stored twice.
WITH entries AS (
    SELECT 'make' AS dictionary, alias, make AS target FROM make_aliases
    UNION ALL
    SELECT 'color', alias, color FROM color_aliases
),
vocabulary AS (
    SELECT vocabulary AS dictionary, name FROM canonical_names
),
defects AS (
    SELECT dictionary, 'two_owners' AS defect, alias AS value
    FROM entries
    GROUP BY dictionary, alias
    HAVING count(DISTINCT target) > 1
    UNION ALL
    SELECT dictionary, 'not_normalized', alias
    FROM entries
    WHERE alias <> upper(regexp_replace(alias, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
    UNION ALL
    SELECT e.dictionary, 'unknown_target', e.target
    FROM entries AS e
    ANTI JOIN vocabulary AS v ON v.dictionary = e.dictionary AND v.name = e.target
    UNION ALL
    SELECT v.dictionary, 'no_self_alias', v.name
    FROM vocabulary AS v
    ANTI JOIN entries AS e ON e.dictionary = v.dictionary AND e.alias = v.name AND e.target = v.name
    WHERE v.dictionary IN ('make', 'color')
    UNION ALL
    SELECT dictionary, 'repeated_pair', alias
    FROM entries
    GROUP BY dictionary, alias, target
    HAVING count(*) > 1
)
SELECT DISTINCT dictionary, defect, value
FROM defects
