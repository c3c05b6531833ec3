"""DuckDB reference SQL for the gold queries."""

from curblake.queries.common_sql import (
    DAILY,
    FACT_TYPES,
    FACTS,
    MERGED,
    TRIP_MINUTES,
    TRIPS,
    cents,
    daily_metrics_sql,
    trip_facts_sql,
    seconds,
    typed_events_sql,
)

GOLD_DAILY_METRICS = f"WITH {DAILY} SELECT * FROM daily ORDER BY event_date NULLS FIRST"

GOLD_FACT_TRIPS = f"WITH {FACTS} SELECT * FROM facts"

TRIP_STAR_TABLE = f"""
WITH {FACTS}
SELECT trip_id, start_time, {seconds("request_time", "start_time")} / 60 AS wait_minutes,
       origin.zone_name AS pickup_zone, origin.borough AS pickup_borough,
       goal.zone_name AS dropoff_zone, goal.borough AS dropoff_borough,
       trip_distance, total_amount
FROM facts
LEFT JOIN zone_lookup origin ON pickup_location_id = origin.locationid
LEFT JOIN zone_lookup goal ON dropoff_location_id = goal.locationid"""

GOLD_DAILY_REFRESH = f"""
WITH {DAILY}, {MERGED}, rebuilt AS {daily_metrics_sql("merged")}
SELECT coalesce(daily.event_date, rebuilt.event_date) AS event_date,
       daily.total_trips AS trips_before, daily.total_revenue AS revenue_before,
       rebuilt.total_trips, rebuilt.total_revenue
FROM daily FULL JOIN rebuilt ON daily.event_date IS NOT DISTINCT FROM rebuilt.event_date"""

GOLD_FACT_UPSERT = f"""
WITH {FACTS}, {MERGED}, rebuilt AS {trip_facts_sql("merged")}
SELECT *, CASE WHEN trip_id NOT IN (SELECT trip_id FROM facts) THEN 'inserted'
               WHEN trip_id IN (SELECT trip_id FROM (FROM rebuilt EXCEPT FROM facts)) THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM rebuilt"""

LAKEHOUSE_END_TO_END = f"""
WITH {TRIPS}, taken AS (FROM trips WHERE dropoff IS NOT NULL),
moments(moment, completed, paid) AS (
    SELECT pickup - to_seconds(unnest([30, 15, 0])), 0, NULL::DOUBLE FROM taken
    UNION ALL SELECT pickup + to_minutes(unnest(range({TRIP_MINUTES}))), 0, NULL FROM taken
    UNION ALL SELECT dropoff, 1, NULL FROM taken
    UNION ALL SELECT dropoff + INTERVAL 10 SECOND, 0, total_amount FROM taken)
SELECT moment::DATE AS event_date, sum(completed)::BIGINT AS total_trips,
       coalesce(sum(paid) FILTER (isfinite(paid)), 0) AS total_revenue
FROM moments GROUP BY event_date"""

LAKEHOUSE_CATCH_UP = f"""
WITH {TRIPS}, {MERGED},
lake AS (
    SELECT count(*) AS silver_rows,
           count(DISTINCT trip_id) FILTER (event_type IN {FACT_TYPES}) AS fact_rows,
           count(*) FILTER (completed = 1) AS total_trips,
           coalesce(sum({cents("paid")}), 0) AS revenue
    FROM merged),
drifts AS (
    SELECT *, (SELECT count(*) FROM trips) - total_trips AS trip_drift,
           (SELECT coalesce(sum({cents("total_amount")}), 0) FROM trips) - revenue AS drift
    FROM lake)
SELECT (SELECT count(*) FROM landed) AS landed_lines,
       (SELECT count(reason) FROM lines) AS rejected_lines,
       (SELECT count(*) FROM landed) + (SELECT count(*) FROM bronze_events) AS bronze_rows,
       silver_rows, fact_rows, total_trips, revenue::DOUBLE AS total_revenue, trip_drift,
       drift::DOUBLE AS revenue_drift, if(trip_drift = 0 AND drift = 0, 'PASS', 'FAIL') AS status
FROM drifts"""

_IS_FIRST_DELIVERY = (
    "row_number() OVER (PARTITION BY event_id ORDER BY ingest_timestamp) = 1"
)


def _daily_layer_summary_sql(bronze_sql: str) -> str:
    return f"""(
    WITH bronze AS ({bronze_sql}),
    silver AS (SELECT *, event_timestamp::DATE AS event_date FROM bronze QUALIFY {_IS_FIRST_DELIVERY}),
    events AS {typed_events_sql("silver")}
    SELECT 'bronze' AS layer, ingest_date AS layer_date, count(*) AS row_count,
           NULL::BIGINT AS trips, NULL::DOUBLE AS revenue
    FROM bronze GROUP BY ingest_date
    UNION ALL SELECT 'silver', event_date, count(*), NULL, NULL FROM silver GROUP BY event_date
    UNION ALL SELECT 'gold_daily', event_date, 1, total_trips, total_revenue
    FROM {daily_metrics_sql("events")}
    UNION ALL SELECT 'gold_fact', start_time::DATE, count(*), count(*), sum(total_amount)
    FROM {trip_facts_sql("events")} GROUP BY start_time::DATE)"""


LAKEHOUSE_LOAD_ROLLBACK = f"""
SELECT layer, layer_date,
       coalesce(sum(row_count) FILTER (NOT is_after), 0)::BIGINT AS rows_before,
       coalesce(sum(row_count) FILTER (is_after), 0)::BIGINT AS rows_after,
       if(layer LIKE 'gold%', coalesce(sum(trips) FILTER (is_after), 0), NULL)::BIGINT
           AS trips_after,
       if(layer LIKE 'gold%', coalesce(sum(revenue) FILTER (is_after), 0), NULL) AS revenue_after
FROM (SELECT *, false AS is_after FROM {_daily_layer_summary_sql("FROM bronze_events")}
      UNION ALL
      SELECT *, true FROM {_daily_layer_summary_sql("FROM bronze_events WHERE ingest_date <> '2024-01-09'")})
GROUP BY layer, layer_date"""
