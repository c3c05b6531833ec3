"""Skew-resistant running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which fails for a stuck terminal, a busy day or a
whole table. Here large groups are range-partitioned into even chunks using sampled boundaries;
small groups are not split. A small aggregation computes the prefix aggregate of each chunk's
predecessors, which is combined with one window over group and chunk, so the rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.columns import join_null_safe
from curblake.session import shuffle_partitions
from curblake.sources.scratch import materialize

_SAMPLES_PER_CHUNK = 32


class OrderedChunks:
    """Rows grouped by ``group_cols`` and range-partitioned into chunks by ``order``.

    The input is materialized, unsorted, on construction. Rows that tie on ``group_cols`` and
    ``order`` stay in one chunk, so ``order`` should end with a tie-breaker column.
    """

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ):
        # The materialized constant provides a join key even when there are no grouping columns.
        materialized_df = materialize(rows.withColumn("_table", F.lit(0)))
        self.rows = materialized_df.drop("_table")
        self._tasks = shuffle_partitions(rows.sparkSession)
        self._order = F.struct(*order)
        keyed_df = materialized_df.withColumn("_group", F.struct("_table", *group_cols))

        # Binary search the boundaries (about one per task) to find each row's chunk.
        chunked_df = keyed_df.join(F.broadcast(self._cuts(keyed_df)), "_group", "left")
        chunked_df = chunked_df.withColumn("_chunk", F.lit(0))
        chunk_id = F.col("_chunk")
        for bit in reversed(range(self._tasks.bit_length())):
            exceeds_boundary = F.get("_cuts", chunk_id + (2**bit - 1)) < self._order
            chunked_df = chunked_df.withColumn(
                "_chunk",
                F.when(exceeds_boundary, chunk_id + 2**bit).otherwise(chunk_id),
            )
        self._chunks = chunked_df.withColumn("_is_cut", F.isnotnull("_cuts")).drop(
            "_cuts"
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add consecutive row numbers within each group, starting at 1."""
        return self.running_sum(F.lit(1), output_col)

    def running_sum(self, value: Column | str, output_col: str) -> DataFrame:
        """Add the running sum of ``value``, which must be non-null, including the current row."""
        total = F.col("_within") + F.coalesce("_earlier", F.lit(0))
        return self._scan(F.sum, value, F.sum(value), total.alias(output_col))

    def running_max(self, value: str, output_col: str) -> DataFrame:
        """Add the running maximum of ``value``, including the current row."""
        return self._scan(
            F.max,
            value,
            F.max(value),
            F.greatest("_within", "_earlier").alias(output_col),
        )

    def with_previous(self, value: str, output_col: str) -> DataFrame:
        """Add the last non-null ``value`` before each row, or null if there is none."""
        last_non_null = partial(F.last, ignorenulls=True)
        last_in_chunk = F.max_by(value, F.when(F.isnotnull(value), self._order))
        previous = F.coalesce("_within", "_earlier").alias(output_col)
        return self._scan(last_non_null, value, last_in_chunk, previous, up_to=-1)

    def _cuts(self, keyed_df: DataFrame) -> DataFrame:
        """Sample chunk boundaries for each group that exceeds one task's share of the rows."""
        fraction = min(1.0, self._tasks * _SAMPLES_PER_CHUNK / max(keyed_df.count(), 1))
        sample = keyed_df.sample(fraction, seed=0).select(
            "_group", self._order.alias("cut")
        )
        row_num = F.row_number().over(Window.partitionBy("_group").orderBy("cut"))
        bounds = sample.withColumn("place", row_num).filter(
            F.col("place") % _SAMPLES_PER_CHUNK == 0
        )
        return materialize(
            bounds.groupBy("_group").agg(
                F.sort_array(F.collect_list("cut")).alias("_cuts")
            )
        )

    def _scan(
        self,
        agg_func: Callable[[Column | str], Column],
        value: Column | str,
        chunk_agg: Column,
        result_expr: Column,
        up_to: int = Window.currentRow,
    ) -> DataFrame:
        """Run a prefix scan per group and add ``result_expr``, built from two intermediate columns.

        ``_within`` applies ``agg_func`` to ``value`` within the row's own chunk, and ``_earlier``
        applies it to the ``chunk_agg`` results of the group's preceding chunks.
        """
        chunk_keys = ["_group", "_chunk"]
        start = Window.unboundedPreceding
        prefix_window = (
            Window.partitionBy("_group").orderBy("_chunk").rowsBetween(start, -1)
        )
        prefix_df = (
            self._chunks.filter("_is_cut")
            .groupBy(chunk_keys)
            .agg(chunk_agg.alias("_summary"))
            .select(
                *chunk_keys, agg_func("_summary").over(prefix_window).alias("_earlier")
            )
        )
        # Assign a group's chunks to consecutive partitions to avoid skew from hash collisions.
        task_id = F.pmod(
            F.xxhash64("_group") % self._tasks + F.col("_chunk"), F.lit(self._tasks)
        )
        partitioned_df = self._chunks.withColumn("_task", task_id.cast("int"))
        partitioned_df = partitioned_df.repartitionById(self._tasks, "_task")
        chunk_window = Window.partitionBy("_task", *chunk_keys).orderBy(self._order)
        running_window = chunk_window.rowsBetween(start, up_to)
        scanned_df = partitioned_df.withColumn(
            "_within", agg_func(value).over(running_window)
        )
        joined_df = scanned_df.join(F.broadcast(prefix_df), chunk_keys, "left")
        return joined_df.select(*self.rows.columns, result_expr)


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return ``row_count`` and one column for each of ``percentiles``, per group.

    Uses the nearest-rank method: the value at rank ``ceil(row_count * percent / 100)`` in ascending
    order. There is no interpolation, and no task holds a group's values in memory.
    """
    histogram = OrderedChunks(
        rows.groupBy(*group_cols, value_col).count(), group_cols, [value_col]
    )
    sizes = materialize(
        histogram.rows.groupBy(*group_cols).agg(F.sum("count").alias("row_count"))
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("_position") * 100 >= F.col("row_count") * percent
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        join_null_safe(
            histogram.running_sum("count", "_position"), sizes, group_cols, "inner"
        )
        .groupBy(*group_cols, "row_count")
        .agg(
            *(percentile(percent).alias(name) for name, percent in percentiles.items())
        )
    )
