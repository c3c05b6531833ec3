"""DuckDB reference SQL for the source queries."""

from curblake.queries.common_sql import TRIP_MINUTES, TRIPS, cents, seeded_hash

SOURCE_MANIFEST = f"""
WITH {TRIPS}
SELECT count(*) AS total_trips, coalesce(sum({cents("total_amount")}), 0)::DOUBLE AS total_revenue
FROM trips"""

SOURCE_TRIP_PROFILE = """
SELECT source_file,
       count(*) AS record_count,
       count(*) FILTER (year(tpep_pickup_datetime) IS DISTINCT FROM 2024) AS outside_year,
       count(*) FILTER ((tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE) AS bad_duration,
       count(*) FILTER (isfinite(total_amount) IS NOT TRUE) AS missing_amount,
       count(*) FILTER (isfinite(total_amount) AND total_amount < 0) AS negative_amount,
       count(*) FILTER ((isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE)
           AS bad_distance,
       count(*) FILTER (origin.locationid IS NULL OR goal.locationid IS NULL) AS unknown_zone,
       count(*) - count(DISTINCT (tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                                  dolocationid, trip_distance, total_amount)) AS repeated_records
FROM trip_records
LEFT JOIN zone_lookup origin ON pulocationid = origin.locationid
LEFT JOIN zone_lookup goal ON dolocationid = goal.locationid
GROUP BY source_file"""

DUPLICATE_BOOKINGS = """
SELECT trip_id, min(trip_id) OVER ride AS original_trip_id, count(*) OVER ride AS booking_count,
       source_file, total_amount
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
WINDOW ride AS (PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                             dolocationid, trip_distance, total_amount)
QUALIFY trip_id <> original_trip_id"""

MONTHLY_TRIP_SAMPLE = f"""
WITH {TRIPS}
SELECT trip_id, source_file,
       row_number() OVER (PARTITION BY source_file
                          ORDER BY {seeded_hash(42, "trip_id")}, trip_id) AS draw_rank,
       tpep_pickup_datetime, total_amount
FROM trips QUALIFY draw_rank <= 70000"""

DRIVER_POOL_ASSIGNMENT = f"""
WITH slots AS (SELECT *, row_number() OVER (ORDER BY driver_id) - 1 AS pool_slot FROM driver_pool),
draws AS (
    SELECT trip_id,
           {seeded_hash(42, "trip_id")} % (SELECT nullif(count(*), 0) FROM slots) AS pool_slot
    FROM trip_records)
SELECT trip_id, pool_slot, driver_id, fleet FROM draws LEFT JOIN slots USING (pool_slot)"""

TRIP_MILESTONE_EVENTS = f"""
WITH {TRIPS},
steps(event_type, at_pickup, shift) AS (
    VALUES ('TRIP_REQUESTED', true, -30), ('DRIVER_ASSIGNED', true, -15), ('TRIP_STARTED', true, 0),
           ('TRIP_COMPLETED', false, 0), ('PAYMENT_COMPLETED', false, 10)),
events AS (
    SELECT trip_id || ':' || event_type || ':0' AS event_id, trip_id, event_type,
           if(at_pickup, pickup, dropoff) + to_seconds(shift) AS event_timestamp,
           if(at_pickup, pulocationid, NULL) AS pickup_location_id,
           if(event_type = 'TRIP_COMPLETED', dolocationid, NULL) AS dropoff_location_id,
           if(event_type = 'TRIP_COMPLETED' AND isfinite(trip_distance), trip_distance, NULL)
               AS trip_distance,
           if(event_type = 'PAYMENT_COMPLETED' AND isfinite(total_amount), total_amount, NULL)
               AS total_amount
    FROM (SELECT *, unnest((SELECT list(steps) FROM steps), recursive := true) FROM trips))
SELECT *, '{{' || concat_ws(',', '"pickup_location_id":' || pickup_location_id,
                                '"dropoff_location_id":' || dropoff_location_id,
                                '"trip_distance":' || trip_distance,
                                '"total_amount":' || total_amount) || '}}' AS payload
FROM events"""

TRIP_MINUTE_TICKS = f"""
WITH {TRIPS}
SELECT trip_id, tick_index, trip_id || ':GPS_PING:' || tick_index AS event_id,
       pickup + to_minutes(tick_index) AS tick_timestamp
FROM (SELECT trip_id, pickup, unnest(range({TRIP_MINUTES})) AS tick_index FROM trips)"""
