-- People by the make of the vehicle they were in and their extent of injury. A
-- person who matches several parties counts as a part of one for each.
WITH people AS (
@build_people@
),
parties AS (
@build_parties@
),
vehicles AS (
@type_vehicle_groups@
),
dropped AS (
@reject_child_groups@
),
makes AS (
@standardize_makes@
),
first_vehicle AS (
    SELECT file_id, record_no, make_raw
    FROM vehicles
    WHERE has_content AND (file_id, record_no) NOT IN (SELECT (file_id, record_no) FROM dropped)
    QUALIFY row_number() OVER (PARTITION BY file_id, record_no ORDER BY vehicle_number) = 1
),
party_makes AS (
    SELECT p.collision_id, p.party_number, m.make
    FROM parties AS p
    LEFT JOIN first_vehicle AS v USING (file_id, record_no)
    LEFT JOIN makes AS m USING (make_raw)
),
matched AS (
    SELECT
        h.extent_of_injury_code,
        q.make,
        count(*) OVER (PARTITION BY h.person) AS matches,
        row_number() OVER (PARTITION BY h.person) AS place
    FROM (SELECT *, row_number() OVER () AS person FROM people) AS h
    JOIN party_makes AS q USING (collision_id, party_number)
)
SELECT
    make,
    extent_of_injury_code,
    sum(CAST(1 AS DOUBLE) / matches) AS people,
    count(*) FILTER (WHERE matches = 1) AS certain_people
FROM matched
GROUP BY make, extent_of_injury_code
