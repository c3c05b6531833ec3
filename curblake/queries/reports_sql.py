"""DuckDB reference SQL for the report queries."""

from curblake.queries.common_sql import DAILY, FACTS, seconds

_WAIT_SECONDS = seconds("request_time", "start_time")


def _top_zones_sql(role: str) -> str:
    return f"""
WITH {FACTS}
SELECT zone_name AS {role}_zone, count(*) AS total_trips
FROM facts JOIN zone_lookup ON {role}_location_id = locationid
GROUP BY zone_name ORDER BY total_trips DESC, zone_name NULLS LAST LIMIT 10"""


TOP_PICKUP_ZONES = _top_zones_sql("pickup")
TOP_DROPOFF_ZONES = _top_zones_sql("dropoff")

PEAK_HOURS = f"""
WITH {FACTS}
SELECT start_hour, count(*) AS total_trips FROM facts GROUP BY ALL ORDER BY start_hour NULLS LAST"""

REVENUE_BY_BOROUGH = f"""
WITH {FACTS}
SELECT borough, sum(total_amount) AS revenue
FROM facts JOIN zone_lookup ON pickup_location_id = locationid
GROUP BY ALL ORDER BY revenue DESC NULLS LAST, borough NULLS LAST"""

OPERATIONAL_KPIS = f"""
WITH {FACTS}
SELECT avg({_WAIT_SECONDS}) / 60 AS avg_wait_minutes, avg(trip_distance) AS avg_distance FROM facts"""

HEADLINE_TOTALS = f"""
WITH {DAILY}
SELECT coalesce(sum(total_revenue), 0) AS total_revenue,
       coalesce(sum(total_trips), 0)::BIGINT AS total_trips
FROM daily"""

DAILY_REVENUE_TREND = f"""
WITH {DAILY}
SELECT *,
       sum(total_revenue) OVER (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING) / 7
           AS revenue_7d_mean,
       sum(total_revenue) OVER (ORDER BY event_date) AS running_revenue
FROM daily WHERE event_date IS NOT NULL ORDER BY event_date"""

DASHBOARD_REFRESH = f"""
SELECT 'daily_revenue' AS panel, event_date::VARCHAR AS label, total_revenue AS metric_value
FROM (WITH {DAILY} FROM daily)
UNION ALL SELECT 'top_pickup_zones', * FROM ({TOP_PICKUP_ZONES})
UNION ALL SELECT 'top_dropoff_zones', * FROM ({TOP_DROPOFF_ZONES})
UNION ALL SELECT 'peak_hours', start_hour::VARCHAR, total_trips FROM ({PEAK_HOURS})
UNION ALL SELECT 'revenue_by_borough', * FROM ({REVENUE_BY_BOROUGH})
UNION ALL SELECT 'kpi', unnest(['total_revenue', 'total_trips']),
                 unnest([total_revenue, total_trips]) FROM ({HEADLINE_TOTALS})
UNION ALL SELECT 'kpi', unnest(['avg_wait_minutes', 'avg_distance']),
                 unnest([avg_wait_minutes, avg_distance]) FROM ({OPERATIONAL_KPIS})"""

ZONE_FLOW_MATRIX = f"""
WITH {FACTS}
SELECT pickup_location_id, dropoff_location_id, count(*) AS total_trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS share_of_origin,
       row_number() OVER (PARTITION BY pickup_location_id
                          ORDER BY count(*) DESC, dropoff_location_id)::INT AS destination_rank
FROM facts
WHERE pickup_location_id IN (SELECT locationid FROM zone_lookup)
  AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)
GROUP BY pickup_location_id, dropoff_location_id"""

WEEKLY_DEMAND_PROFILE = f"""
WITH {FACTS},
hours AS (SELECT borough, unnest(range(168)) AS n FROM (SELECT DISTINCT borough FROM zone_lookup)),
starts AS (
    SELECT borough, (isodow(start_time) - 1) * 24 + start_hour AS n
    FROM facts JOIN zone_lookup ON pickup_location_id = locationid),
counts AS (
    SELECT hours.borough, (hours.n // 24 + 1)::INT AS day_of_week, hours.n % 24 AS start_hour,
           count(starts.n) AS total_trips
    FROM hours
    LEFT JOIN starts ON hours.n = starts.n AND hours.borough IS NOT DISTINCT FROM starts.borough
    GROUP BY ALL)
SELECT *, total_trips / nullif(sum(total_trips) OVER (PARTITION BY borough), 0) AS share_of_borough
FROM counts"""

REVENUE_ROLLUP = f"""
WITH {FACTS},
named AS (
    SELECT date_trunc('month', start_time)::DATE AS start_month, borough, zone_name, total_amount
    FROM facts LEFT JOIN zone_lookup ON pickup_location_id = locationid)
SELECT CASE grouping(start_month, borough, zone_name)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       start_month, borough, zone_name, count(*) AS total_trips,
       coalesce(sum(total_amount), 0) AS revenue
FROM named GROUP BY ROLLUP (start_month, borough, zone_name)"""

WAIT_TIME_PERCENTILES = f"""
WITH {FACTS},
sorted AS (
    SELECT borough, start_hour, count(*) AS trip_count, list_sort(list({_WAIT_SECONDS})) AS waits
    FROM facts JOIN zone_lookup ON pickup_location_id = locationid
    WHERE {_WAIT_SECONDS} IS NOT NULL GROUP BY borough, start_hour)
SELECT borough, start_hour, trip_count,
       waits[(trip_count * 50 + 99) // 100] AS p50_wait_seconds,
       waits[(trip_count * 90 + 99) // 100] AS p90_wait_seconds,
       waits[(trip_count * 99 + 99) // 100] AS p99_wait_seconds
FROM sorted"""
