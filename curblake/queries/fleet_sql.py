"""Reference DuckDB SQL for the fleet queries."""

from curblake.queries.common_sql import (
    EVENTS,
    FACTS,
    SILVER,
    TRIP_MINUTES,
    TRIPS,
    seconds,
)

_POSITIONS = """positions AS (
    FROM events
    WHERE event_type = 'GPS_PING' AND abs(lat) <= 90 AND abs(lon) <= 180
      AND (lat <> 0 OR lon <> 0))"""

_ASSIGNMENTS = """assignments AS (
    SELECT event_id, trip_id, driver_id, event_timestamp FROM events
    WHERE event_type = 'DRIVER_ASSIGNED' AND event_timestamp IS NOT NULL
      AND driver_id IS NOT NULL)"""

TRIP_TRACK_DISTANCE = f"""
WITH {FACTS}, {_POSITIONS},
pairs AS (
    SELECT trip_id, radians(lat) AS y, radians(lon) AS x,
           radians(lag(lat, 1, lat) OVER track) AS y0, radians(lag(lon, 1, lon) OVER track) AS x0
    FROM positions WHERE event_timestamp IS NOT NULL
    WINDOW track AS (PARTITION BY trip_id ORDER BY event_timestamp, event_id)),
legs AS (
    SELECT trip_id, sin((y - y0) / 2) ** 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ** 2 AS h,
           2 * 3958.8 * asin(least(1, sqrt(h))) AS miles
    FROM pairs)
SELECT trip_id, count(*) AS fix_count, sum(miles) AS track_miles, max(miles) AS longest_leg_miles,
       max(trip_distance) AS metered_miles
FROM legs LEFT JOIN facts USING (trip_id) GROUP BY trip_id"""

PING_GAP_REPORT = f"""
WITH {TRIPS}, {SILVER},
minutes AS (SELECT trip_id, unnest(range({TRIP_MINUTES})) AS n FROM trips),
heard AS (
    SELECT DISTINCT trip_id, floor({seconds("pickup", "event_timestamp")} / 60) AS n, 1 AS covered
    FROM trips JOIN silver USING (trip_id) WHERE event_type = 'GPS_PING'),
silences AS (
    SELECT trip_id, covered,
           n - coalesce(max(n * covered) OVER (PARTITION BY trip_id ORDER BY n), -1) AS silence
    FROM minutes LEFT JOIN heard USING (trip_id, n))
SELECT trip_id, count(*) AS expected_minutes, count(covered) AS covered_minutes,
       max(silence)::BIGINT AS longest_gap_minutes
FROM silences GROUP BY trip_id"""

# Returns only the high-traffic cells; the tests group them into hotspots by flood fill.
BUSY_CELLS = f"""
WITH {EVENTS}, {_POSITIONS}
SELECT floor(lat * 512)::INT AS cell_row, floor(lon * 512)::INT AS cell_column,
       count(DISTINCT trip_id) AS trip_count
FROM positions GROUP BY cell_row, cell_column
HAVING trip_count >= 2 AND 200 * trip_count >= (SELECT count(DISTINCT trip_id) FROM positions)"""

DRIVER_DAILY_EARNINGS = f"""
WITH {FACTS}, {_ASSIGNMENTS},
last_assigned AS (
    SELECT trip_id, arg_max(driver_id, (event_timestamp, event_id)) AS driver_id
    FROM assignments GROUP BY trip_id)
SELECT driver_id, start_time::DATE AS work_date, fleet, count(*) AS total_trips,
       coalesce(sum(trip_distance), 0) AS total_miles, coalesce(sum(total_amount), 0) AS revenue
FROM facts JOIN last_assigned USING (trip_id) LEFT JOIN driver_pool USING (driver_id)
WHERE start_time IS NOT NULL GROUP BY ALL"""

DRIVER_SHIFTS = f"""
WITH {EVENTS}, {_ASSIGNMENTS},
pauses AS (
    SELECT *, event_timestamp - INTERVAL 2 HOUR
              > lag(event_timestamp) OVER (PARTITION BY driver_id ORDER BY event_timestamp)
              AS rested
    FROM assignments),
numbered AS (
    SELECT *,
           1 + count(*) FILTER (rested) OVER (PARTITION BY driver_id ORDER BY event_timestamp) AS n
    FROM pauses)
SELECT driver_id, n::INT AS shift_number, min(event_timestamp) AS first_assignment,
       max(event_timestamp) AS last_assignment, count(*) AS assignment_count,
       count(DISTINCT trip_id) AS trip_count
FROM numbered GROUP BY driver_id, n"""

DAILY_PEAK_CONCURRENCY = f"""
WITH {TRIPS},
ends AS (
    SELECT unnest([pickup, dropoff]) AS instant, unnest([1, -1]) AS change
    FROM trips WHERE dropoff > pickup),
levels AS (SELECT *, sum(change) OVER (ORDER BY instant) AS under_way FROM ends)
SELECT instant::DATE AS pickup_date, count(*) AS pickups, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM levels WHERE change = 1 GROUP BY pickup_date"""
