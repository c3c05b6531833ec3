"""DuckDB reference SQL for the silver queries."""

from curblake.queries.common_sql import EVENTS, MERGED, SILVER

SILVER_BUILD = f"WITH {SILVER} SELECT * FROM silver"

SINGLE_DAY_EVENTS = f"""
WITH {SILVER}
SELECT * EXCLUDE (ingest_date, source_file) FROM silver WHERE event_date = DATE '2024-01-16'"""

TYPED_EVENT_PAYLOADS = f"""
WITH {EVENTS}
SELECT event_id, event_type, pickup_location_id, driver_id, lat, lon, trip_distance,
       dropoff_location_id, total_amount
FROM events"""

SILVER_LATE_MERGE = f"""
WITH {MERGED}
SELECT event_id, trip_id, event_type, event_timestamp, ingest_timestamp, event_date,
       CASE WHEN line_id IS NULL THEN 'unchanged'
            WHEN event_id IN (SELECT event_id FROM bronze_events) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM winners"""

SILVER_BACKFILL_AFTER_COMPACTION = f"""
WITH {SILVER},
first_load AS (
    SELECT *, event_timestamp::DATE AS event_date FROM bronze_events
    WHERE ingest_date >= DATE '2024-02-01'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_timestamp) = 1)
SELECT event_date,
       count(*) FILTER (stage = 1) AS rows_before,
       count(*) FILTER (stage = 2) AS rows_after,
       count(*) FILTER (stage = 2 AND ingest_date > event_date) AS late_rows
FROM (SELECT *, 1 AS stage FROM first_load UNION ALL SELECT *, 2 FROM silver)
GROUP BY event_date"""

SILVER_PARTITION_REPAIR = """
WITH kept AS (
    SELECT * RENAME (event_date AS old_event_date),
           count(*) OVER (PARTITION BY event_id) - 1 AS copies_removed
    FROM silver_fragments
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingest_timestamp, event_date, file_name) = 1)
SELECT event_id, trip_id, event_type, event_timestamp, event_timestamp::DATE AS event_date,
       old_event_date, event_date IS DISTINCT FROM old_event_date AS moved, copies_removed
FROM kept"""
