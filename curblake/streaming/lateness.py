"""Live monitoring of delivery volume and lateness per ingest hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curblake.functions.times import HOUR, floor_time
from curblake.operators.arrivals import (
    DELAY_BUCKETS,
    UNEXPECTED_LABEL,
    delay_hours,
    delay_label,
)
from curblake.plans.lake import Lake
from curblake.schemas import LONG, TIMESTAMP, schema
from curblake.sources.table import Table
from curblake.streaming.runner import upsert_writer, start

_LABEL_BY_COUNT_COLUMN = {
    **{f"{bucket.name}_count": bucket.label for bucket in DELAY_BUCKETS},
    "unexpected_count": UNEXPECTED_LABEL,
}
_LATENESS_SCHEMA = schema(
    ingest_hour=TIMESTAMP,
    delivery_count=LONG,
    **dict.fromkeys(_LABEL_BY_COUNT_COLUMN, LONG),
    max_delay_hours=LONG,
)


def hourly_lateness(deliveries: DataFrame) -> DataFrame:
    """Compute delivery counts by delay bucket and the maximum delay for each ingest hour.

    Accepts a batch or streaming DataFrame.
    """
    bucket = delay_label(F.col("hours"))
    return (
        deliveries.withColumn("hours", delay_hours())
        .groupBy(floor_time("ingest_timestamp", HOUR).alias("ingest_hour"))
        .agg(
            F.count("*").alias("delivery_count"),
            *(
                F.count_if(bucket == label).alias(name)
                for name, label in _LABEL_BY_COUNT_COLUMN.items()
            ),
            F.max("hours").alias("max_delay_hours"),
        )
    )


def monitor_lateness(
    lake: Lake, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the hourly lateness metrics updated by each micro-batch.

    State grows by only one row per hour, so no watermark is needed and no late rows are dropped.
    """
    writer = upsert_writer(
        hourly_lateness(deliveries), _lateness_table(lake), "ingest_hour", lake
    )
    return start(writer, lake.checkpoint("lateness"), every)


def read_lateness(lake: Lake) -> DataFrame:
    """Read the latest published hourly lateness metrics."""
    return _lateness_table(lake).read()


def _lateness_table(lake: Lake) -> Table:
    return lake.table("live/lateness", _LATENESS_SCHEMA, order=["ingest_hour"])
