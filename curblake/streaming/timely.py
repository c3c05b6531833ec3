"""Streaming deduplication of retried deliveries, with state bounded by a lateness limit."""

import logging
from collections.abc import Iterator
from threading import Thread

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curblake import schemas
from curblake.functions.times import HOUR, to_watermark_timestamp, add_seconds
from curblake.plans.lake import Lake
from curblake.session import table_codec
from curblake.sources.files import Folder
from curblake.streaming.runner import start

log = logging.getLogger(__name__)

# The network delays events by up to 48 hours.
LATENESS_LIMIT_HOURS = 49

_OUTPUT_SCHEMA = schemas.schema(schemas.BRONZE, route=schemas.STRING)


def is_timely(limit_hours: int = LATENESS_LIMIT_HOURS) -> Column:
    """Return whether a delivery has an event time and arrived at most ``limit_hours`` after it."""
    within_limit = F.col("ingest_timestamp") <= add_seconds(
        "event_timestamp", limit_hours * HOUR
    )
    return F.coalesce(within_limit, F.lit(False))


def route_deliveries(
    deliveries: DataFrame, limit_hours: int = LATENESS_LIMIT_HOURS
) -> DataFrame:
    """Add a ``route`` column (``timely`` or ``set_aside``) to a stream ordered by ingest time.

    Timely rows are deduplicated by event ID and event time. Rows that are too late or have no
    event time are routed to ``set_aside``.

    A key can be evicted from state once ingest time is more than the limit past its event time.
    An event-time watermark alone would evict it too early when a terminal's clock runs ahead, so
    the ``set_aside`` branch adds an ingest-time watermark, and Spark uses the minimum of the two.
    """
    watermark_delay = f"{limit_hours} hours 1 second"
    watermark_col = F.col("_clock")
    dedup_cols = ["event_id", "event_timestamp"]
    timely_df = (
        _deduplicate_within_batches(
            deliveries.filter(is_timely(limit_hours)), dedup_cols
        )
        .withColumn("_clock", to_watermark_timestamp("event_timestamp"))
        .withWatermark("_clock", watermark_delay)
        .dropDuplicates([*dedup_cols, "_clock"])
        .select(*deliveries.columns, F.lit("timely").alias("route"))
    )
    # Referencing _clock prevents filter pushdown below the watermark, which must see every row.
    set_aside_df = (
        deliveries.withColumn("_clock", to_watermark_timestamp("ingest_timestamp"))
        .withWatermark("_clock", watermark_delay)
        .filter(~is_timely(limit_hours) | watermark_col.isNull())
        .select(*deliveries.columns, F.lit("set_aside").alias("route"))
    )
    return timely_df.unionByName(set_aside_df)


def _deduplicate_within_batches(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch to limit skew from heavily duplicated events.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pa.array(range(batch.num_rows), pa.int32())
            keys = (
                pa.Table.from_batches([batch])
                .select(key_cols)
                .append_column("place", indices)
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks().sort())

    return df.mapInArrow(keep_first_per_key, df.schema)


def start_deduplication_stream(
    lake: Lake,
    deliveries: DataFrame,
    limit_hours: int = LATENESS_LIMIT_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Route a stream ordered by ingest time and write both routes exactly once.

    Each micro-batch reports its ``set_aside`` row count in the ``routes`` observed metrics.
    If the input is out of order, the watermark drops rows. This raises an error or, for a
    long-running query, logs an error and stops the query.
    """
    set_aside_count = F.count_if(F.col("route") == "set_aside").alias("set_aside")
    routed_df = route_deliveries(deliveries, limit_hours).observe(
        "routes", set_aside_count
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("route")
    writer = writer.options(
        path=_output_path(lake), compression=table_codec(lake.spark)
    )
    query = start(writer, lake.checkpoint("timely"), every)
    if every:
        Thread(target=_stop_at_first_drop, args=[query], daemon=True).start()
    else:
        require_no_drops(query)
        log.info(
            "%d deliveries are set aside so far.", read_route(lake, "set_aside").count()
        )
    return query


def require_no_drops(query: StreamingQuery) -> None:
    """Raise if the watermark dropped rows in a recent batch, which implies out-of-order input."""
    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    dropped = sum(op.numRowsDroppedByWatermark for op in operators)
    if dropped:
        raise RuntimeError(
            f"{dropped} timely rows were dropped: the feed is not in arrival order."
        )


def _stop_at_first_drop(query: StreamingQuery) -> None:
    try:
        while not query.awaitTermination(1):
            require_no_drops(query)
    except RuntimeError as error:
        log.error("%s", error)
        query.stop()


def read_route(lake: Lake, route: str) -> DataFrame:
    """Read the rows written so far to the ``timely`` or ``set_aside`` route."""
    reader = lake.spark.read.schema(_OUTPUT_SCHEMA)
    paths = (
        [_output_path(lake)] if Folder(lake.spark, _output_path(lake)).names() else []
    )
    return reader.parquet(*paths).filter(F.col("route") == route).drop("route")


def _output_path(lake: Lake) -> str:
    return f"{lake.root}/live/deliveries"
