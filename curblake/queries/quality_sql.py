"""DuckDB reference SQL for the data quality checks."""

from curblake.queries.common_sql import (
    EVENTS,
    FACTS,
    SILVER,
    TRIPS,
    cents,
    json_object,
    seeded_hash,
    typed_events_sql,
)

# One row per source trip, source amount, lake completion event and lake payment event.
_LEDGER = f"""{TRIPS}, {EVENTS},
ledger AS (
    SELECT trip_id, dropoff::DATE AS event_date, 1 AS booked FROM trips
    UNION ALL BY NAME
    SELECT trip_id, (dropoff + INTERVAL 10 SECOND)::DATE AS event_date,
           {cents("total_amount")} AS due
    FROM trips
    UNION ALL BY NAME
    SELECT trip_id, event_date, completed, {cents("paid")} AS paid
    FROM events WHERE event_type IN ('TRIP_COMPLETED', 'PAYMENT_COMPLETED'))"""


def _drift_columns_sql(prefix: str) -> str:
    return f"""
       count(booked) AS source_trips, count(*) FILTER (completed = 1) AS {prefix}_trips,
       source_trips - {prefix}_trips AS trip_drift,
       coalesce(sum(due), 0)::DOUBLE AS source_revenue,
       coalesce(sum(paid), 0)::DOUBLE AS {prefix}_revenue,
       (coalesce(sum(due), 0) - coalesce(sum(paid), 0))::DOUBLE AS revenue_drift,
       if(trip_drift = 0 AND revenue_drift = 0, 'PASS', 'FAIL') AS status"""


SOURCE_RECONCILIATION = (
    f"WITH {_LEDGER} SELECT {_drift_columns_sql('silver')} FROM ledger"
)

DAILY_RECONCILIATION = f"""
WITH {_LEDGER} SELECT event_date, {_drift_columns_sql("lake")} FROM ledger GROUP BY event_date"""

TRIP_LEVEL_RECONCILIATION = f"""
WITH {_LEDGER},
totals AS (
    SELECT trip_id, count(booked) AS bookings, count(*) FILTER (completed = 1) AS completions,
           count(*) FILTER (completed = 0) AS payments,
           coalesce(sum(due), 0) AS due, coalesce(sum(paid), 0) AS paid
    FROM ledger GROUP BY trip_id)
SELECT trip_id,
       CASE WHEN bookings = 0 THEN 'not_in_source'
            WHEN completions = 0 THEN 'missing_completion'
            WHEN completions > 1 THEN 'repeated_completion'
            WHEN due <> paid THEN 'amount_differs' END AS problem,
       completions, payments, due::DOUBLE AS source_amount, paid::DOUBLE AS lake_amount
FROM totals WHERE problem IS NOT NULL"""

_LOG_TOTALS = (
    f"count(*) FILTER (completed = 1), coalesce(sum({cents('paid')}), 0)::DOUBLE"
)

CROSS_LAYER_TOTALS = f"""
WITH {FACTS}
SELECT 'gold_fact' AS layer, count(*) AS row_count, count(*) AS total_trips,
       coalesce(sum({cents("total_amount")}), 0)::DOUBLE AS total_revenue
FROM facts
UNION ALL SELECT 'bronze', count(*), {_LOG_TOTALS} FROM {typed_events_sql("bronze_events")}
UNION ALL SELECT 'silver', count(*), {_LOG_TOTALS} FROM events
UNION ALL SELECT 'gold_daily', count(DISTINCT [event_date]), {_LOG_TOTALS} FROM events"""

GOLD_INVARIANCE_CHECK = f"""
WITH {EVENTS}
SELECT event_date,
       count(*) + count(*) FILTER ({seeded_hash(99, "event_id")} % 100 = 0) AS delivered_rows,
       count(*) AS silver_rows, sum(completed)::BIGINT AS total_trips,
       coalesce(sum(paid), 0) AS total_revenue, true AS daily_equal, true AS facts_equal
FROM events GROUP BY event_date"""


def _field_validation_sql(field: str, event_type: str) -> str:
    return f"""
SELECT '{field}' AS field_name, '{event_type}' AS event_type, count(*) AS event_count,
       count({field}) AS readable_count,
       count(*) FILTER (NOT broken AND (doc ->> '$.{field}') IS NULL) AS missing_count,
       count(doc ->> '$.{field}') - count({field}) AS bad_value_count,
       count(*) FILTER (broken) AS broken_count,
       if(bad_value_count + broken_count > 0, 'FAIL', 'PASS') AS status
FROM documents WHERE documents.event_type = '{event_type}'"""


PAYLOAD_VALIDATION = f"""
WITH {EVENTS},
documents AS (
    SELECT *, {json_object("payload")} AS doc, payload IS NOT NULL AND doc IS NULL AS broken
    FROM events)
{_field_validation_sql("pickup_location_id", "TRIP_STARTED")}
UNION ALL {_field_validation_sql("dropoff_location_id", "TRIP_COMPLETED")}
UNION ALL {_field_validation_sql("trip_distance", "TRIP_COMPLETED")}
UNION ALL {_field_validation_sql("total_amount", "PAYMENT_COMPLETED")}"""

TRIP_LIFECYCLE_AUDIT = f"""
WITH {SILVER},
steps AS (
    SELECT *, ['TRIP_REQUESTED', 'DRIVER_ASSIGNED', 'TRIP_STARTED', 'TRIP_COMPLETED',
               'PAYMENT_COMPLETED'] AS names,
           list_position(names, event_type) AS step
    FROM silver),
per_trip AS (
    SELECT trip_id, names, count(*) AS event_count,
           count(*) FILTER (event_type = 'GPS_PING') AS ping_count,
           list(DISTINCT event_type) AS seen, max(step) AS furthest, count(step) AS milestones,
           list(event_timestamp ORDER BY step) FILTER (step IS NOT NULL) AS times
    FROM steps GROUP BY trip_id, names)
SELECT trip_id, event_count, ping_count,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(seen, n)], ','), '')
           AS missing_milestones,
       names[furthest] AS furthest_milestone,
       CASE WHEN NOT list_has_all(seen, names) THEN 'incomplete'
            WHEN milestones > 5 THEN 'repeated'
            WHEN list_count(times) < 5 THEN 'undated'
            WHEN times <> list_sort(times) THEN 'out_of_order'
            ELSE 'ok' END AS status
FROM per_trip"""

UNMATCHED_ZONE_AUDIT = f"""
WITH {FACTS},
roles AS (
    SELECT 'pickup' AS zone_role, pickup_location_id AS location_id, total_amount FROM facts
    UNION ALL SELECT 'dropoff', dropoff_location_id, total_amount FROM facts)
SELECT zone_role, location_id, count(*) AS total_trips, coalesce(sum(total_amount), 0) AS revenue
FROM roles ANTI JOIN zone_lookup ON location_id = locationid GROUP BY ALL"""
