"""DuckDB SQL equivalents of the streaming queries' final results."""

from curblake.queries.common_sql import (
    DELAY_HOURS,
    LINES,
    MERGED,
    SILVER,
    TRIPS,
    cents,
    daily_metrics_sql,
    trip_facts_sql,
    typed_events_sql,
)
from curblake.queries.gold_sql import GOLD_DAILY_METRICS, GOLD_FACT_TRIPS

STREAM_BRONZE_INGEST = f"WITH {LINES} SELECT * EXCLUDE (payload) FROM landed"

STREAM_SILVER_ROUTING = (
    f"WITH {SILVER} SELECT * EXCLUDE (payload, ingest_date) FROM silver"
)

STREAM_DAILY_METRICS = GOLD_DAILY_METRICS

STREAM_PROVISIONAL_METRICS = f"""
WITH timely AS (
    SELECT *, event_timestamp::DATE AS event_date FROM bronze_events
    WHERE ingest_timestamp <= event_timestamp + INTERVAL 49 HOUR
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_timestamp) = 1)
FROM {daily_metrics_sql(typed_events_sql("timely"))}"""

STREAM_FACT_TRIPS = GOLD_FACT_TRIPS

STREAM_UNPAID_TRIPS = f"""
WITH {SILVER},
completions AS (
    SELECT event_id, trip_id, event_timestamp AS completed_at FROM silver
    WHERE event_type = 'TRIP_COMPLETED' AND event_timestamp IS NOT NULL)
SELECT * FROM completions
WHERE NOT EXISTS (
    FROM silver
    WHERE silver.trip_id = completions.trip_id AND event_type = 'PAYMENT_COMPLETED'
      AND event_timestamp BETWEEN completed_at AND completed_at + INTERVAL 10 MINUTE)"""

STREAM_ZONE_DEMAND = f"""
WITH requests AS (
    SELECT event_id, locationid, zone_name,
           time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM {typed_events_sql("bronze_events")} JOIN zone_lookup ON pickup_location_id = locationid
    WHERE event_type = 'TRIP_REQUESTED' AND event_timestamp IS NOT NULL)
SELECT window_start, locationid, zone_name, count(DISTINCT event_id) AS request_count
FROM requests GROUP BY ALL"""

STREAM_PING_SESSIONS = """
WITH pings AS (
    SELECT DISTINCT trip_id, event_id, event_timestamp AS moment FROM bronze_events
    WHERE event_type = 'GPS_PING' AND event_timestamp IS NOT NULL),
breaks AS (
    SELECT *, moment - INTERVAL 150 SECOND > lag(moment) OVER (PARTITION BY trip_id ORDER BY moment)
                  AS broke
    FROM pings),
numbered AS (
    SELECT *, count(*) FILTER (broke) OVER (PARTITION BY trip_id ORDER BY moment) AS n FROM breaks)
SELECT trip_id, min(moment) AS first_ping, max(moment) AS last_ping, count(*) AS ping_count
FROM numbered GROUP BY trip_id, n"""

STREAM_LATENESS_MONITOR = f"""
SELECT date_trunc('hour', ingest_timestamp) AS ingest_hour, count(*) AS delivery_count,
       count(*) FILTER (delay = 0) AS instant_count,
       count(*) FILTER (delay BETWEEN 1 AND 6) AS late_count,
       count(*) FILTER (delay BETWEEN 12 AND 48) AS very_late_count,
       delivery_count - instant_count - late_count - very_late_count AS unexpected_count,
       max(delay) AS max_delay_hours
FROM (SELECT *, {DELAY_HOURS} AS delay FROM bronze_events) GROUP BY ingest_hour"""

STREAM_LAKEHOUSE_UPDATE = f"""
WITH {TRIPS}, {MERGED},
layers(layer, lake_trips, revenue) AS (
    SELECT 'silver', count(*) FILTER (completed = 1), sum({cents("paid")}) FROM merged
    UNION ALL
    SELECT 'daily_metrics', coalesce(sum(total_trips), 0)::BIGINT,
           sum({cents("round(total_revenue, 6)")})
    FROM {daily_metrics_sql("merged")}
    UNION ALL
    SELECT 'fact_trips', count(*), sum({cents("total_amount")}) FROM {trip_facts_sql("merged")}),
sides AS (
    SELECT layer, (SELECT count(*) FROM trips) AS source_trips, lake_trips,
           (SELECT coalesce(sum({cents("total_amount")}), 0) FROM trips) AS due,
           coalesce(revenue, 0) AS paid
    FROM layers)
SELECT layer, source_trips, lake_trips, source_trips - lake_trips AS trip_drift,
       due::DOUBLE AS source_revenue, paid::DOUBLE AS lake_revenue,
       (due - paid)::DOUBLE AS revenue_drift,
       if(trip_drift = 0 AND due = paid, 'PASS', 'FAIL') AS status
FROM sides"""
