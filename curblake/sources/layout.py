"""Repartitioning for date-partitioned writes: one task for a small day, many for a large one."""

import math
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake.functions.times import calendar_day, is_in_dates
from curblake.session import shuffle_partitions

ROWS_PER_TASK = 500_000

# High enough that days rarely share a shuffle partition: splitting a shared partition produces
# multiple files for each of its days.
_LEAST_PARTITIONS = 1_000

# Up to this many partitions, a task streams its shuffle output directly to disk. Above that, it
# buffers rows first, and a full input split causes a spill.
_STREAMED_PARTITIONS = 200


def gather_days(rows: DataFrame, day: str) -> DataFrame:
    """Rebalance rows by day. Adaptive query execution (AQE) splits days that are large in bytes."""
    if shuffle_partitions(rows.sparkSession) > _STREAMED_PARTITIONS:
        return rows.hint("rebalance", _num_partitions(rows), day)
    # Hash collisions are common with so few partitions, so assign days to them round-robin.
    partition_keys = F.expr(f"array{_find_partition_keys(rows.sparkSession)}")
    partition_id = F.pmod(F.unix_date(day), F.lit(_STREAMED_PARTITIONS))
    keyed_df = rows.withColumn("_turn", F.get(partition_keys, partition_id))
    return keyed_df.hint("rebalance", _STREAMED_PARTITIONS, "_turn").drop("_turn")


def gather_days_by_count(rows: DataFrame, day: str) -> DataFrame:
    """Like :func:`gather_days`, for input that may be heavily duplicated and is cheap to rescan.

    Duplicates compress to almost nothing, so size-based skew detection misses days full of them.
    Those days are instead salted across a number of tasks based on their row count. Large days
    with distinct string values are also large in bytes, and are left to AQE.
    """
    large_days = (
        rows.groupBy(day).count().filter(F.col("count") > ROWS_PER_TASK).dropna()
    )
    row_counts = _find_duplicate_heavy_days(
        rows, day, [dt for dt, _ in large_days.collect()]
    )
    tasks_by_day = {
        dt: math.ceil(count / ROWS_PER_TASK) for dt, count in row_counts.items()
    }
    if not tasks_by_day:
        return gather_days(rows, day)
    skewed_days = F.array(*map(calendar_day, tasks_by_day))
    num_tasks = F.map_from_arrays(skewed_days, F.lit(list(tasks_by_day.values())))[
        F.col(day)
    ]
    return (
        rows.withColumn("_share", F.spark_partition_id() % num_tasks)
        .hint(
            "rebalance",
            max(_num_partitions(rows), sum(tasks_by_day.values())),
            day,
            "_share",
        )
        .drop("_share")
    )


def _find_duplicate_heavy_days(
    rows: DataFrame, day: str, days: list[date]
) -> dict[date, int]:
    """Return row counts for the ``days`` with more than ``ROWS_PER_TASK`` duplicates.

    Duplicates are estimated from the string columns only.
    """
    if not days:
        return {}
    row_hash = F.xxhash64(
        day, *(name for name, dtype in rows.dtypes if dtype == "string")
    )
    aggregates = F.count("*"), F.approx_count_distinct(row_hash)
    daily_stats = (
        rows.filter(is_in_dates(day, days)).groupBy(day).agg(*aggregates).collect()
    )
    return {
        dt: count
        for dt, count, distinct in daily_stats
        if count - distinct > ROWS_PER_TASK
    }


def _num_partitions(rows: DataFrame) -> int:
    return max(shuffle_partitions(rows.sparkSession), _LEAST_PARTITIONS)


@lru_cache(maxsize=1)
def _find_partition_keys(spark: SparkSession) -> tuple[int, ...]:
    """Return one integer key that hashes to each shuffle partition, in partition order."""
    candidates = (
        spark.range(50 * _STREAMED_PARTITIONS)
        .coalesce(1)
        .select(F.col("id").cast("int"))
    )
    min_keys = candidates.groupBy(
        F.pmod(F.hash("id"), F.lit(_STREAMED_PARTITIONS))
    ).min("id")
    return tuple(key for _, key in sorted(min_keys.collect()))
