"""Reference DuckDB SQL for the arrival queries."""

from curblake.queries.common_sql import DELAY_HOURS, EVENTS, SILVER, seconds

_EARLIER_ARRIVALS_WINDOW = "ORDER BY epoch_us(ingest_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

LATENESS_HISTOGRAM = f"""
WITH {SILVER},
buckets(label, least_hours, most_hours) AS (
    VALUES ('0. Instant (< 1 hr)', 0, 0), ('1. Late (1-6 hrs)', 1, 6),
           ('2. Very Late (12-48 hrs)', 12, 48)),
counts AS (
    SELECT coalesce(label, '3. Unexpected Delay') AS delay_bucket, count(*) AS event_count,
           (SELECT count(*) FROM silver) AS total
    FROM silver LEFT JOIN buckets ON {DELAY_HOURS} BETWEEN least_hours AND most_hours
    GROUP BY label)
SELECT delay_bucket, event_count, (20000 * event_count + total) // (2 * total) / 100 AS percentage
FROM counts ORDER BY delay_bucket"""

RETRIED_EVENTS = """
SELECT event_id, count(*) AS delivery_count, count(DISTINCT ingest_timestamp) AS arrival_count,
       min(ingest_timestamp) AS first_arrival, max(ingest_timestamp) AS last_arrival,
       count(DISTINCT (ingest_date, source_file)) AS file_count,
       count(DISTINCT (trip_id, event_type, event_timestamp, payload)) AS version_count
FROM bronze_events GROUP BY event_id HAVING count(*) > 1"""

ARRIVAL_COMPLETENESS = f"""
WITH {SILVER},
lags AS (
    SELECT event_date, (ingest_timestamp::DATE - event_date)::INT AS lag_days,
           count(*) AS event_count
    FROM silver WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT *,
       sum(event_count) OVER (PARTITION BY event_date ORDER BY lag_days)::BIGINT AS arrived_so_far,
       arrived_so_far / sum(event_count) OVER (PARTITION BY event_date) AS share_complete
FROM lags"""

DAILY_METRICS_AS_OF = f"""
WITH {EVENTS},
views AS (
    SELECT *, ingest_timestamp::DATE <= event_date + days_after AS known
    FROM (SELECT *, unnest([0, 1, 2, 7]) AS days_after FROM events WHERE event_date IS NOT NULL))
SELECT event_date, days_after,
       count(*) FILTER (known AND completed = 1) AS known_trips,
       coalesce(sum(paid) FILTER (known), 0) AS known_revenue,
       count(*) FILTER (completed = 1) AS final_trips, coalesce(sum(paid), 0) AS final_revenue
FROM views GROUP BY event_date, days_after"""

WATERMARK_LOSS_REPORT = f"""
WITH {EVENTS},
marked AS (
    SELECT *, max(event_timestamp) OVER ({_EARLIER_ARRIVALS_WINDOW}) AS high_mark
    FROM events WHERE event_timestamp IS NOT NULL)
SELECT allowance_hours, (SELECT count(*) FROM marked) AS total_events,
       count(event_id) AS lost_events, count(*) FILTER (completed = 1) AS lost_trips,
       coalesce(sum(paid), 0) AS lost_revenue
FROM (SELECT unnest([1, 6, 24, 49, 168]) AS allowance_hours)
LEFT JOIN marked ON {seconds("event_timestamp", "high_mark")} > allowance_hours * 3600
GROUP BY allowance_hours"""

OUT_OF_ORDER_ARRIVALS = f"""
WITH {SILVER},
marked AS (
    SELECT *, max(event_timestamp) OVER (PARTITION BY trip_id {_EARLIER_ARRIVALS_WINDOW}) AS high_mark
    FROM silver WHERE event_timestamp IS NOT NULL)
SELECT trip_id, count(*) AS event_count,
       count(*) FILTER (high_mark > event_timestamp) AS overtaken_count,
       greatest(0, max({seconds("event_timestamp", "high_mark")})) AS max_setback_seconds
FROM marked GROUP BY trip_id"""
