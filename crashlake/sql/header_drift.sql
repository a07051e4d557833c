-- Extract files whose header row differs from the header set most files of
-- their kind share. Headers are compared after collapsing whitespace runs to
-- one space, stripping and lower-casing; the first problem wins: empty_file,
-- repeated_header, unknown_headers, missing_headers.
WITH manifest AS (
    SELECT
        file_id,
        file_path,
        size_bytes,
        header_line,
        lower(regexp_extract(file_path, '[^/]*$')) AS base_name,
        regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS folder_name
    FROM landed_files
),
extracts AS (
    SELECT
        file_id,
        file_path,
        regexp_extract(base_name, '^([a-z]+)_', 1) AS kind,
        size_bytes = 0 OR header_line IS NULL AS empty
    FROM manifest
    WHERE regexp_full_match(base_name, '(crashes|parties|injuredwitnesspassengers)_[0-9]{4}[.]csv([.]gz)?')
        AND folder_name LIKE 'drop-%'
),
headers AS (
    SELECT
        m.file_id,
        lower(trim(regexp_replace(h.cell, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS header
    FROM manifest AS m, unnest(string_split(m.header_line, ',')) AS h(cell)
    WHERE m.file_id IN (SELECT file_id FROM extracts WHERE NOT empty)
),
file_sets AS (
    SELECT
        file_id,
        list_sort(list_distinct(list(header))) AS header_set,
        list_sort(list_distinct(list_filter(list(header), lambda x: len(list_filter(list(header), lambda y: y = x)) > 1))) AS repeated
    FROM headers
    GROUP BY file_id
),
set_counts AS (
    SELECT e.kind, f.header_set, count(*) AS files
    FROM file_sets AS f
    JOIN extracts AS e USING (file_id)
    GROUP BY e.kind, f.header_set
),
declared AS (
    SELECT kind, arg_max(header_set, files) AS declared_set
    FROM set_counts
    GROUP BY kind
),
problems AS (
    SELECT
        e.file_id,
        e.file_path,
        e.kind,
        e.empty,
        f.repeated,
        list_sort(list_filter(f.header_set, lambda x: NOT list_contains(d.declared_set, x))) AS unknown,
        list_sort(list_filter(d.declared_set, lambda x: NOT list_contains(f.header_set, x))) AS missing
    FROM extracts AS e
    LEFT JOIN file_sets AS f USING (file_id)
    LEFT JOIN declared AS d USING (kind)
)
SELECT
    file_id,
    file_path,
    kind,
    CASE
        WHEN empty THEN 'empty_file'
        WHEN len(repeated) > 0 THEN 'repeated_header'
        WHEN len(unknown) > 0 THEN 'unknown_headers'
        ELSE 'missing_headers'
    END AS problem,
    CASE
        WHEN empty THEN []
        WHEN len(repeated) > 0 THEN repeated
        WHEN len(unknown) > 0 THEN unknown
        ELSE missing
    END AS detail
FROM problems
WHERE empty OR len(repeated) > 0 OR len(unknown) > 0 OR len(missing) > 0
