"""Explicit schemas for the inputs and every layer, so reads never need schema inference.

All timestamps are wall-clock times without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRIPS = schema(
    trip_id=STRING,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    total_amount=DOUBLE,
    source_file=STRING,
)
ZONES = schema(locationid=LONG, borough=STRING, zone_name=STRING, service_zone=STRING)
DRIVERS = schema(driver_id=STRING, fleet=STRING)
FILE_LISTING = schema(file_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)
MANIFEST = schema(
    total_trips=LONG, total_revenue=DecimalType(38, 2), outsized_revenue=DOUBLE
)

EVENTS = schema(
    event_id=STRING,
    trip_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    payload=STRING,
)
PAYLOAD = schema(
    pickup_location_id=LONG,
    driver_id=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    trip_distance=DOUBLE,
    dropoff_location_id=LONG,
    total_amount=DOUBLE,
)

QUEUE_LINES = schema(
    line_id=LONG, source_file=STRING, received_at=TIMESTAMP, raw_line=STRING
)
QUARANTINE = schema(QUEUE_LINES, reason=STRING, ingest_date=DATE)

# line_id is the queue offset of a delivery; it is null for rows ingested without one.
BRONZE = schema(
    EVENTS,
    ingest_timestamp=TIMESTAMP,
    ingest_date=DATE,
    source_file=STRING,
    line_id=LONG,
)
SILVER = schema(BRONZE, event_date=DATE)
FRAGMENTS = schema(
    EVENTS, ingest_timestamp=TIMESTAMP, event_date=DATE, file_name=STRING
)

DAILY_METRICS = schema(event_date=DATE, total_trips=LONG, total_revenue=DOUBLE)
FACT_TRIPS = schema(
    trip_id=STRING,
    request_time=TIMESTAMP,
    start_time=TIMESTAMP,
    start_hour=LONG,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    trip_distance=DOUBLE,
    total_amount=DOUBLE,
)
TRIP_STAR = schema(
    trip_id=STRING,
    start_time=TIMESTAMP,
    wait_minutes=DOUBLE,
    pickup_zone=STRING,
    pickup_borough=STRING,
    dropoff_zone=STRING,
    dropoff_borough=STRING,
    trip_distance=DOUBLE,
    total_amount=DOUBLE,
)
