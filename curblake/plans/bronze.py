"""Land events in the bronze table, partitioned by ingest date."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.operators.disturbance import inject_delivery_faults, random_sort_key
from curblake.operators.landing import (
    get_valid_deliveries,
    parse_lines,
    get_rejected_lines,
)
from curblake.plans.lake import Lake
from curblake.session import run_concurrently
from curblake.sources.layout import gather_days_by_count
from curblake.sources.scratch import temporary_scratch
from curblake.sources.table import Table


class LandingResult(NamedTuple):
    """Line counts for one batch, including lines already landed by an earlier run."""

    valid_lines: int
    rejected_lines: int


def land_lines(
    lake: Lake, lines: DataFrame, then: Callable[[DataFrame], None] | None = None
) -> LandingResult:
    """Append valid queue lines to bronze and quarantine the rest, skipping already landed lines.

    The optional ``then`` callback receives the batch's valid deliveries after they are written,
    which avoids parsing them again.
    """
    rejected_raw_line = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    with temporary_scratch(lake.spark) as scratch:
        parsed = scratch.materialize(
            parse_lines(lines).withColumn("raw_line", rejected_raw_line)
        )
        counts, *_ = run_concurrently(
            lake.spark,
            parsed.agg(F.count_if(F.isnull("reason")), F.count("reason")).first,
            lambda: append_new_lines(lake.bronze, get_valid_deliveries(parsed)),
            lambda: append_new_lines(lake.quarantine, get_rejected_lines(parsed)),
        )
        if then:
            then(get_valid_deliveries(parsed))
        return LandingResult(*counts)


def append_new_lines(table: Table, rows: DataFrame) -> None:
    """Append rows whose (``line_id``, ``source_file``) key is not already in the table.

    A line's ingest date never changes, so the anti-join only reads the batch's date partitions
    and, within them, its offset range.
    """
    with table.writing:
        if table.recover().days():
            batch_bounds = rows.agg(
                F.collect_set(table.day), F.min("line_id"), F.max("line_id")
            )
            days, min_line_id, max_line_id = batch_bounds.first()
            existing = table.read(days).filter(
                F.col("line_id").between(min_line_id, max_line_id)
            )
            rows = rows.join(existing, ["line_id", "source_file"], "left_anti")
        table.append(table.arrange(rows, gather=gather_days_by_count))


def load_bronze(lake: Lake, deliveries: DataFrame) -> None:
    """Overwrite bronze with a copy of deliveries stored elsewhere."""
    lake.bronze.replace(lake.bronze.arrange(deliveries, gather=gather_days_by_count))


def land_with_delivery_faults(lake: Lake, events: DataFrame) -> None:
    """Overwrite bronze with ``events``, simulating late, duplicate and out-of-order delivery."""
    lake.bronze.replace(
        lake.bronze.arrange(
            inject_delivery_faults(events), [random_sort_key("event_id")]
        )
    )
