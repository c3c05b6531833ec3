"""Compact silver without stopping concurrent readers and writers."""

from collections import Counter
from collections.abc import Iterable
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.functions.columns import check_status
from curblake.plans.compaction import compact
from curblake.plans.silver import merge_deliveries
from curblake.session import run_concurrently
from curblake.sources.scratch import temporary_scratch
from curblake.sources.table import Day, Table

SECONDS_BETWEEN_READS = 0.5


def compact_while_landing(
    silver: Table,
    batches: Iterable[DataFrame],
    read_every: float = SECONDS_BETWEEN_READS,
    are_stored: bool = False,
) -> DataFrame:
    """Compact silver in one thread while a second merges ``batches`` and a third polls row counts.

    The reader counts rows per partition every ``read_every`` seconds, until after the last swap.
    A count is valid if it matches the partition's initial count or its count after any batch.

    Returns one row per partition: row and file counts before and after, rows landed (net of
    superseded duplicates), the number of ``reads`` and ``wrong_reads``, and a ``status`` that is
    PASS if every read was valid and the final read included every batch.

    Set ``are_stored`` if the batches are backed by immutable files, to skip copying them first.
    """
    expected_counts = [_per_day(silver.recover().read())]
    observed_counts = []
    files_before = _per_day(silver.files())
    writes_done = Event()

    def merge_batches() -> None:
        for batch in batches:
            with silver.writing, temporary_scratch(silver.spark) as scratch:
                change = merge_deliveries(silver, batch, scratch, is_stored=are_stored)
                superseded = change.beaten.groupBy("event_date").sum("copies").collect()
                expected_counts.append(
                    expected_counts[-1]
                    + _per_day(change.winners)
                    - Counter(dict(superseded))
                )

    def run_writers() -> None:
        try:
            run_concurrently(silver.spark, lambda: compact(silver), merge_batches)
        finally:
            writes_done.set()

    def poll_row_counts() -> None:
        is_last_read = False
        while not is_last_read:
            is_last_read = writes_done.wait(read_every)
            with silver.steady:
                observed_counts.append(_per_day(silver.read()))

    run_concurrently(silver.spark, run_writers, poll_row_counts)
    days = list(
        {day for counts in (*expected_counts, *observed_counts) for day in counts}
    )
    valid_counts = {day: {counts[day] for counts in expected_counts} for day in days}
    metrics = {
        "rows_before": expected_counts[0],
        "rows_landed": {
            day: expected_counts[-1][day] - expected_counts[0][day] for day in days
        },
        "rows_after": observed_counts[-1],
        "files_before": files_before,
        "files_after": _per_day(silver.files()),
        "reads": dict.fromkeys(days, len(observed_counts)),
        "wrong_reads": {
            day: sum(counts[day] not in valid_counts[day] for counts in observed_counts)
            for day in days
        },
    }
    columns = {
        name: pa.array([counts[day] for day in days], pa.int64())
        for name, counts in metrics.items()
    }
    report = pa.table({"event_date": pa.array(days, pa.date32()), **columns})
    row_counts_match = F.col("rows_after") == F.col("rows_before") + F.col(
        "rows_landed"
    )
    status = check_status(row_counts_match & (F.col("wrong_reads") == 0))
    return silver.spark.createDataFrame(report).withColumn("status", status)


def _per_day(rows: DataFrame) -> Counter[Day]:
    return Counter(dict(rows.groupBy("event_date").count().collect()))
