"""Small-file compaction for date-partitioned tables.

Every late batch adds a small file to each partition it touches. Compaction rewrites those
partitions to a staging copy, verifies that it holds the same rows, and only then swaps it in. It
works on any date-partitioned Parquet table, regardless of the writer.
"""

import math
from collections.abc import Collection
from functools import reduce
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.columns import join_null_safe
from curblake.functions.numbers import sum_or_zero
from curblake.functions.times import is_in_dates
from curblake.operators.storage import TARGET_FILE_BYTES
from curblake.session import table_codec, with_settings
from curblake.sources.scratch import materialize, temporary_scratch
from curblake.sources.table import Day, Table, VerificationFailed

# Duplicate rows compress to almost nothing, so file size alone does not bound the work per task.
MAX_FILE_ROWS = 10_000_000

# A partition gets a dedicated scan only if the savings outweigh the planning overhead and a single
# task can open all of its files. The number of such scans per job is capped.
_LEAST_SCAN_BYTES = 256 * 1024
_MOST_SCAN_FILES = 1_000
DAYS_PER_JOB = 128

# Prevent Spark from running a union of single-partition DataFrames as a single task.
_ONE_TASK_PER_SCAN = {"spark.sql.unionOutputPartitioning": "false"}

# Row count and sum of row hashes per partition: order-independent but sensitive to duplicates.
Fingerprints = dict[Day, tuple[int, int]]


class _PartitionFileStats(NamedTuple):
    """A partition's file count, small-file count, total and zstd bytes, and file path hash."""

    files: int
    small: int
    size: int
    zstd_size: int
    names: int

    def files_wanted(self, target_bytes: int, rows: int = 0) -> int:
        return max(math.ceil(self.size / target_bytes), math.ceil(rows / MAX_FILE_ROWS))

    def is_fragmented(self, target_bytes: int, rows: int = 0) -> bool:
        return 2 * self.small >= self.files > self.files_wanted(target_bytes, rows)

    def suits_one_scan(self) -> bool:
        return self.size >= _LEAST_SCAN_BYTES and self.files <= _MOST_SCAN_FILES


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Collection[Day] | None = None,
    least_files: int = 2,
) -> None:
    """Rewrite fragmented partitions as files of about ``target_bytes``, within ``days`` if given.

    A partition of any size is fragmented if it has at least ``least_files`` files, more than it
    needs, and at least half of them are under half the target size. Rows are never modified, moved
    between partitions or dropped, even if they are duplicates or in the wrong partition.

    Threads that share ``table`` can keep writing while the copy is staged. Partitions they modify
    are retried under the write lock, so writers only wait for the rewrite during that retry.
    """
    conflicting_days = _compact(table.recover(), target_bytes, days, least_files)
    if conflicting_days:
        with table.writing:
            _compact(table, target_bytes, conflicting_days, least_files)


def compact_into(
    table: Table, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> Table:
    """Write a full compacted copy to the new directory ``root``, leaving the source unchanged."""
    copy = table.at(root)
    if copy.root.names():
        raise FileExistsError(f"{root} is not empty.")
    expected = _write_copy(
        table, copy, _collect_file_stats(table, None, target_bytes), target_bytes, True
    )
    _verify_compacted_copy(copy, expected)
    return copy


def compact_and_report(
    silver: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact silver and report each partition's event stats and file counts before and after."""

    def count_files_by_date(alias: str) -> DataFrame:
        return silver.files().groupBy("event_date").agg(F.count("*").alias(alias))

    silver.recover()
    files_before = materialize(count_files_by_date("files_before"))
    compact(silver, target_bytes)
    report = (
        silver.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            sum_or_zero(F.octet_length("payload")).alias("payload_bytes"),
        )
    )
    for file_counts in (files_before, count_files_by_date("files_after")):
        report = join_null_safe(report, file_counts, ["event_date"], "left")
    return report


def _compact(
    table: Table, target_bytes: int, days: Collection[Day] | None, least_files: int
) -> list[Day]:
    """Compact fragmented partitions and return those skipped because of concurrent writes."""
    file_stats = {
        day: stats
        for day, stats in _collect_file_stats(table, days, target_bytes).items()
        if stats.files >= least_files and stats.is_fragmented(target_bytes)
    }
    if not file_stats:
        return []

    def get_unchanged_days() -> set[Day]:
        current_stats = _collect_file_stats(table, file_stats, target_bytes)
        return {day for day in file_stats if current_stats.get(day) == file_stats[day]}

    # Missing files are safe to ignore: another thread rewrote their partition, so it isn't swapped.
    tolerant_spark = with_settings(
        table.spark, {"spark.sql.files.ignoreMissingFiles": "true"}
    )
    source = table.at(table.root.path, tolerant_spark)
    source.steady = table.steady
    with table.staging() as copy:
        expected = _write_copy(source, copy, file_stats, target_bytes)
        actual = _compute_fingerprints(copy.read(), table.day)
        with table.writing:
            unchanged_days = get_unchanged_days()
            days_to_swap = unchanged_days.intersection(expected)
            if any(actual.get(day) != expected[day] for day in days_to_swap):
                raise VerificationFailed(
                    f"The compacted copy of {table.root.path} has other rows."
                )
            if days_to_swap:
                table.swap_in(copy, days_to_swap)
    return [day for day in file_stats if day not in unchanged_days]


def _verify_compacted_copy(copy: Table, expected: Fingerprints) -> None:
    if _compute_fingerprints(copy.read(), copy.day) != expected:
        raise VerificationFailed(
            f"The compacted copy at {copy.root.path} has other rows."
        )


def _collect_file_stats(
    table: Table, days: Collection[Day] | None, target_bytes: int
) -> dict[Day, _PartitionFileStats]:
    with table.steady:
        size = F.col("size_bytes")
        size_aggs = F.count("*"), F.count_if(size * 2 < target_bytes), F.sum(size)
        zstd_size = sum_or_zero(
            F.when(F.col("file_path").endswith(".zstd.parquet"), size)
        )
        paths_hash = F.bit_xor(F.xxhash64("file_path"))
        file_stats = (
            table.files(days).groupBy(table.day).agg(*size_aggs, zstd_size, paths_hash)
        )
        return {
            day: _PartitionFileStats(*stats) for day, *stats in file_stats.collect()
        }


def _checksum(rows: DataFrame) -> Column:
    return F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))


def _compute_fingerprints(rows: DataFrame, day: str) -> Fingerprints:
    return {
        day: tuple(fingerprint)
        for day, *fingerprint in rows.groupBy(day)
        .agg(F.count("*"), _checksum(rows))
        .collect()
    }


def _write_copy(
    table: Table,
    copy: Table,
    stocks: dict[Day, _PartitionFileStats],
    target_bytes: int,
    every_day: bool = False,
) -> Fingerprints:
    """Write the partitions in ``stocks`` to ``copy`` and return their source fingerprints.

    Unless ``every_day`` is set, skip those that are not fragmented once row counts are considered.
    """
    position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    source = table.at(table.root.path, with_settings(table.spark, _ONE_TASK_PER_SCAN))
    with table.steady:
        rows = source.read(stocks, _place=position_hash).withColumn(
            "_minute", _minute_of_day(table)
        )
    with temporary_scratch(table.spark) as scratch:
        checksum_agg = _checksum(rows.select(table.schema.names))
        aggs = F.count("*").alias("_rows"), checksum_agg.alias("_sum")
        minute_stats = scratch.materialize(
            rows.groupBy(table.day, "_minute").agg(*aggs)
        )
        daily_stats = (
            minute_stats.groupBy(table.day).agg(F.sum("_rows"), F.sum("_sum")).collect()
        )
        expected = {
            day: (count, checksum)
            for day, count, checksum in daily_stats
            if every_day or stocks[day].is_fragmented(target_bytes, count)
        }
        file_counts = {
            day: stocks[day].files_wanted(target_bytes, expected[day][0])
            for day in expected
        }
        single_scan_days = {
            day
            for day in file_counts
            if file_counts[day] == 1 and stocks[day].suits_one_scan()
        }
        # Partitions are split by stored size, so stronger compression would undersize the files.
        multi_file_stats = [stocks[day] for day in file_counts if file_counts[day] > 1]
        if 2 * sum(stats.zstd_size for stats in multi_file_stats) >= sum(
            stats.size for stats in multi_file_stats
        ):
            copy.chosen_codec = table_codec(table.spark)
        for batch in list(batched(file_counts.items(), DAYS_PER_JOB)) or [()]:
            copy.append(
                _one_partition_per_file(
                    table, rows, minute_stats, dict(batch), single_scan_days
                )
            )
    return expected


def _minute_of_day(table: Table) -> Column:
    """Return the minute of day of the leading sort column, or -1 if there is no timestamp."""
    time_columns = [
        name
        for name in table.order[:1]
        if table.schema[name].dataType == schemas.TIMESTAMP
    ]
    return F.coalesce(
        *(F.hour(name) * 60 + F.minute(name) for name in time_columns), F.lit(-1)
    )


def _one_partition_per_file(
    table: Table,
    rows: DataFrame,
    minutes: DataFrame,
    files: dict[Day, int],
    whole: set[Day],
) -> DataFrame:
    """Return one sorted Spark partition per output file. Days in ``whole`` skip the shuffle."""
    shuffled = _repartition_by_time(
        table, rows, minutes, {d: n for d, n in files.items() if d not in whole}
    )
    projected = rows.select(table.schema.names)
    scans = (
        projected.filter(is_in_dates(table.day, [day])).coalesce(1)
        for day in files
        if day in whole
    )
    return reduce(DataFrame.union, scans, shuffled).sortWithinPartitions(
        table.day, *table.order
    )


def _repartition_by_time(
    table: Table, rows: DataFrame, minutes: DataFrame, files: dict[Day, int]
) -> DataFrame:
    """Range-partition each day by time into evenly sized files, so time filters skip most files.

    Rows within a minute are distributed by a hash of their source file and row index, which avoids
    skew even when all timestamps are identical.
    """
    *file_offsets, total_files = accumulate(files.values(), initial=0)
    layout = pa.table(
        {
            table.day: pa.array(files, pa.date32()),
            "_first": pa.array(file_offsets, pa.int32()),
            "_files": pa.array(files.values(), pa.int32()),
        }
    )
    day_window = Window.partitionBy(table.day)
    row_count = F.col("_rows")
    file_plan = join_null_safe(
        minutes, table.spark.createDataFrame(layout), [table.day], "inner"
    )
    file_plan = file_plan.withColumns(
        {
            "_earlier": F.sum(row_count).over(day_window.orderBy("_minute"))
            - row_count,
            "_rows_per_file": F.ceil(
                F.sum(row_count).over(day_window) / F.col("_files")
            ),
        }
    )
    position = F.col("_earlier") + F.pmod("_place", row_count)
    partition_id = F.col("_first") + F.floor(position / F.col("_rows_per_file"))
    # The file plan has at most one row per calendar minute, so it is small enough to broadcast.
    selected_rows = rows.filter(is_in_dates(table.day, files))
    return (
        join_null_safe(
            selected_rows, F.broadcast(file_plan), [table.day, "_minute"], "inner"
        )
        .repartitionById(max(total_files, 1), partition_id.cast("int"))
        .select(table.schema.names)
    )
