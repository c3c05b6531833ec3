"""Streams that keep bronze, silver and gold up to date, with no limit on lateness.

Deduplication relies on the stored tables rather than a state store, which would have to retain
every event ID indefinitely. Each micro-batch runs the same idempotent step as the batch jobs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curblake.plans.bronze import land_lines
from curblake.plans.builds import advance
from curblake.plans.lake import Lake
from curblake.plans.queue_folder import LandingFunction, land_files
from curblake.plans.silver import apply_deliveries
from curblake.plans.views import MaterializedView
from curblake.sources.queue import stream_queue_files
from curblake.streaming.runner import batch_writer, start


def stream_into_bronze(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of queue lines into bronze exactly once, quarantining invalid lines."""
    writer = batch_writer(lines, partial(land_lines, lake), lake)
    return start(writer, lake.checkpoint("bronze"), every)


def stream_queue_folder(
    lake: Lake,
    queue_dir: str,
    land: LandingFunction = land_lines,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new files from a queue directory; runs may alternate with ``land_folder``."""
    files = stream_queue_files(lake.spark, queue_dir)
    writer = batch_writer(files, partial(land_files, lake, land=land), lake)
    return start(writer, lake.checkpoint("queue_folder"), every)


def stream_into_silver(
    lake: Lake,
    deliveries: DataFrame,
    views: Sequence[MaterializedView] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of deliveries, which may be out of order, into silver.

    Each micro-batch also refreshes the affected rows of ``views``, such as the gold tables.
    """
    merge_batch = partial(apply_deliveries, lake.silver, views=views)
    return start(
        batch_writer(deliveries, merge_batch, lake), lake.checkpoint("silver"), every
    )


def stream_through_layers(
    lake: Lake,
    lines: DataFrame,
    views: Sequence[MaterializedView] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Process a stream of queue lines through bronze, silver, both gold tables and ``views``."""
    writer = batch_writer(lines, partial(advance, lake, views=views), lake)
    return start(writer, lake.checkpoint("layers"), every)
