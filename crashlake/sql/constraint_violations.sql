-- Rows of the published tables that break a declared rule, one row per rule
-- with zero counts kept: NOT NULL keys of crashes, parties, people and
-- vehicles, the unique vehicle key (rows in a repeated pair), and the NOT NULL
-- and record-type rules of the metadata rows (file loads, including the
-- vehicles row of each party file, and orphan counts).
WITH crashes AS (
@build_crashes@
),
parties AS (
@build_parties@
),
people AS (
@build_people@
),
vehicles AS (
@build_vehicles@
),
report AS (
@load_report@
),
orphans AS (
@orphan_counts@
),
metadata AS (
    SELECT
        'file_load' AS record_type,
        CASE kind WHEN 'crashes' THEN 'crashes' WHEN 'parties' THEN 'parties' ELSE 'injured_witness_passengers' END AS table_name,
        '2' AS converter_version,
        TIMESTAMP '2026-07-03 00:00:00' AS loaded_at_utc
    FROM report
    UNION ALL
    SELECT 'file_load', 'vehicles', '2', TIMESTAMP '2026-07-03 00:00:00'
    FROM report
    WHERE kind = 'parties'
    UNION ALL
    SELECT 'orphan_count', table_name, '2', TIMESTAMP '2026-07-03 00:00:00'
    FROM orphans
),
vehicle_keys AS (
    SELECT party_id, vehicle_number, count(*) AS n
    FROM vehicles
    GROUP BY party_id, vehicle_number
)
SELECT 'crashes' AS table_name, 'not_null:collision_id' AS rule, count(*) FILTER (WHERE collision_id IS NULL) AS violations FROM crashes
UNION ALL
SELECT 'parties', 'not_null:party_id', count(*) FILTER (WHERE party_id IS NULL) FROM parties
UNION ALL
SELECT 'injured_witness_passengers', 'not_null:injured_witness_passenger_id', count(*) FILTER (WHERE injured_witness_passenger_id IS NULL) FROM people
UNION ALL
SELECT 'vehicles', 'not_null:party_id', count(*) FILTER (WHERE party_id IS NULL) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null:vehicle_number', count(*) FILTER (WHERE vehicle_number IS NULL) FROM vehicles
UNION ALL
SELECT 'vehicles', 'unique:party_id,vehicle_number', coalesce(sum(n) FILTER (WHERE n > 1 AND party_id IS NOT NULL AND vehicle_number IS NOT NULL), 0) FROM vehicle_keys
UNION ALL
SELECT 'metadata', 'not_null:record_type', count(*) FILTER (WHERE record_type IS NULL) FROM metadata
UNION ALL
SELECT 'metadata', 'not_null:table_name', count(*) FILTER (WHERE table_name IS NULL) FROM metadata
UNION ALL
SELECT 'metadata', 'not_null:converter_version', count(*) FILTER (WHERE converter_version IS NULL) FROM metadata
UNION ALL
SELECT 'metadata', 'not_null:loaded_at_utc', count(*) FILTER (WHERE loaded_at_utc IS NULL) FROM metadata
UNION ALL
SELECT 'metadata', 'check:record_type', count(*) FILTER (WHERE record_type NOT IN ('file_load', 'orphan_count')) FROM metadata
