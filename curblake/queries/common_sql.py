"""DuckDB SQL fragments shared by the reference queries."""

FACT_TYPES = "('TRIP_REQUESTED', 'TRIP_STARTED', 'TRIP_COMPLETED', 'PAYMENT_COMPLETED')"


def seeded_hash(seed: int, key: str) -> str:
    """Return SQL that converts the first 15 hex digits of the MD5 of ``seed:key`` to a BIGINT."""
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 15))::BIGINT"


def cents(amount: str) -> str:
    """Return SQL that rounds a finite amount to two decimal places."""
    return f"TRY_CAST(({amount})::VARCHAR AS DECIMAL(28, 2))"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def json_object(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a single JSON object, and null otherwise."""
    return (
        f"if(json_type(if(json_valid({text}), {text}, NULL)) = 'OBJECT', {text}, NULL)"
    )


def _json_string(key: str) -> str:
    return f"if(json_type(doc, '$.{key}') = 'VARCHAR', nullif(doc ->> '$.{key}', ''), NULL)"


def _json_integer(key: str) -> str:
    text = f"(doc ->> '$.{key}')"
    return rf"if(regexp_full_match({text}, '-?\d+'), TRY_CAST({text} AS BIGINT), NULL)"


def _json_number(key: str) -> str:
    value = f"TRY_CAST(doc ->> '$.{key}' AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def typed_events_sql(events: str) -> str:
    """Return a subquery adding typed payload fields, a 0/1 ``completed`` flag and the ``paid`` amount."""
    return f"""(
    SELECT * EXCLUDE (doc),
           {_json_integer("pickup_location_id")} AS pickup_location_id,
           {_json_string("driver_id")} AS driver_id,
           {_json_number("lat")} AS lat,
           {_json_number("lon")} AS lon,
           {_json_number("trip_distance")} AS trip_distance,
           {_json_integer("dropoff_location_id")} AS dropoff_location_id,
           {_json_number("total_amount")} AS total_amount,
           (event_type = 'TRIP_COMPLETED')::INT AS completed,
           if(event_type = 'PAYMENT_COMPLETED', total_amount, NULL) AS paid
    FROM (SELECT *, {json_object("payload")} AS doc FROM {events}))"""


def daily_metrics_sql(events: str) -> str:
    """Return a subquery that aggregates typed ``events`` into gold daily metrics."""
    return f"""(
    SELECT event_date, sum(completed)::BIGINT AS total_trips,
           coalesce(sum(paid), 0) AS total_revenue
    FROM {events} GROUP BY event_date)"""


def trip_facts_sql(events: str) -> str:
    """Return a subquery that aggregates typed ``events`` into gold trip facts."""
    return f"""(
    SELECT trip_id,
           max(event_timestamp) FILTER (event_type = 'TRIP_REQUESTED') AS request_time,
           max(event_timestamp) FILTER (event_type = 'TRIP_STARTED') AS start_time,
           hour(start_time) AS start_hour,
           max(pickup_location_id) FILTER (event_type = 'TRIP_STARTED') AS pickup_location_id,
           max(dropoff_location_id) FILTER (event_type = 'TRIP_COMPLETED') AS dropoff_location_id,
           max(trip_distance) FILTER (event_type = 'TRIP_COMPLETED') AS trip_distance,
           max(paid) AS total_amount
    FROM {events} WHERE event_type IN {FACT_TYPES} GROUP BY trip_id)"""


TRIPS = """trips AS (
    SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trip_records WHERE year(tpep_pickup_datetime) = 2024)"""

# Trip duration, rounded half-to-even to whole seconds and then up to whole minutes.
TRIP_MINUTES = f"ceil(round_even({seconds('pickup', 'dropoff')}, 0) / 60)::BIGINT"

# Number of hour boundaries crossed between event time and ingestion time.
DELAY_HOURS = """(
    epoch(date_trunc('hour', ingest_timestamp) - date_trunc('hour', event_timestamp)) / 3600
)::BIGINT"""

SILVER = """silver AS (
    SELECT *, event_timestamp::DATE AS event_date FROM bronze_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_timestamp) = 1)"""

EVENTS = f"{SILVER}, events AS {typed_events_sql('silver')}"
DAILY = f"{EVENTS}, daily AS {daily_metrics_sql('events')}"
FACTS = f"{EVENTS}, facts AS {trip_facts_sql('events')}"

LINES = rf"""lines AS (
    SELECT line_id, source_file, received_at, raw_line,
           {_json_string("event_id")} AS event_id,
           {_json_string("trip_id")} AS trip_id,
           {_json_string("event_type")} AS event_type,
           if(regexp_full_match(doc ->> '$.timestamp',
                                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'),
              TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMP), NULL) AS event_timestamp,
           nullif((doc -> '$.payload')::VARCHAR, 'null') AS payload,
           CASE WHEN doc IS NULL THEN 'not_json_object'
                WHEN event_id IS NULL OR trip_id IS NULL OR event_type IS NULL THEN 'missing_field'
                WHEN event_timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, {json_object("raw_line")} AS doc FROM queue_lines)),
landed AS (
    SELECT line_id, event_id, trip_id, event_type, event_timestamp, payload,
           received_at AS ingest_timestamp, received_at::DATE AS ingest_date, source_file
    FROM lines WHERE reason IS NULL)"""

# Deduplicated events from the union of bronze and the queue.
MERGED = f"""{LINES},
winners AS (
    SELECT *, event_timestamp::DATE AS event_date
    FROM (FROM bronze_events UNION ALL BY NAME FROM landed)
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingest_timestamp, line_id NULLS FIRST) = 1),
merged AS {typed_events_sql("winners")}"""
