"""Helpers for starting streaming queries.

Each stream accepts ``every``, a trigger interval such as ``"1 minute"``. If it is set, the query
runs until stopped. Otherwise, the call blocks until all available data has been processed. In both
cases the query resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curblake.plans.compaction import compact
from curblake.plans.lake import Lake
from curblake.plans.upsert import upsert
from curblake.sources.scratch import temporary_scratch
from curblake.sources.table import Table

# The maintenance interval in micro-batches, and the file count at which a partition is compacted.
BATCHES_PER_TIDYING = 16
FILES_PER_COMPACTION = 32


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with ``checkpoint`` as its checkpoint location."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_writer(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], object], lake: Lake
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` per micro-batch and periodically compacts ``lake``.

    An interrupted batch is replayed on restart, so ``batch_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(batch_df)
        if (batch_id + 1) % BATCHES_PER_TIDYING == 0:
            run_maintenance(lake)

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_writer(
    aggregated_df: DataFrame, table: Table, key: str, lake: Lake
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation's updated rows on each micro-batch."""

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_scratch(lake.spark) as scratch:
            updates_df = scratch.materialize(batch_df)
            upsert(table, updates_df.select(key), updates_df)

    return batch_writer(aggregated_df, upsert_batch, lake).outputMode("update")


def run_maintenance(lake: Lake) -> None:
    """Compact partitioned tables so that long-running streams do not accumulate small files."""
    for table in lake.tables():
        if table.day:
            compact(table, least_files=FILES_PER_COMPACTION)
