"""An index for finding the date partitions that contain an ID without scanning them.

A retry can arrive at any time with a different date, so a merge must look up its IDs across the
full history. The index makes that cheap. It is a bucketed Spark table of ID hashes and dates,
sorted by hash: only the batch is shuffled, never the history, and Parquet pages with none of the
batch's hashes are skipped. Lookups may have false positives, but never false negatives.

The index tracks which files it covers and indexes new ones before every lookup, regardless of which
writer added them. It can be deleted at any time and is rebuilt automatically.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.columns import empty_dataframe
from curblake.functions.numbers import sum_or_zero
from curblake.session import shuffle_partitions
from curblake.sources.table import Day, Table

# The index is rebuilt after this many appends, or once most of the indexed data has been deleted.
MAX_ADDITIONS = 256

_SLOT_BITS = 12
# This many IDs cover nearly every slot (hash prefix), so an IN filter would no longer prune pages.
_MANY_IDS = 4 * 2**_SLOT_BITS
# Lookups read whole Parquet pages, so keep them small.
_PAGE_ROWS = 1_000
# Hashes of all columns but the first are right-shifted by this many bits. That clusters their
# entries in 1/16 of the slots, so a lookup of any size skips the pages of all other slots.
_GROUP_SHIFT = 4
_INDEXED_FILES = schemas.schema(file_path=schemas.STRING, size_bytes=schemas.LONG)


class DayIndex:
    """An index on the string ``columns`` of a date-partitioned table.

    The first column should be the row ID, and the others should be group IDs.
    """

    def __init__(self, table: Table, columns: Sequence[str]):
        self._table, self._columns = table, columns
        self._folder = f"{table.workspace.path}/index"
        self._indexed = Table(table.spark, f"{self._folder}/files", _INDEXED_FILES)
        self._updating = Lock()

    def days_with(self, rows: DataFrame, column: str) -> list[Day]:
        """Return the partitions that may contain a value of ``column``. Reads ``rows`` twice."""
        with self.entries(rows, column) as matches:
            return self._table.days_of(matches)

    @contextmanager
    def entries(
        self, rows: DataFrame, column: str, is_hashed: bool = False
    ) -> Iterator[DataFrame]:
        """Yield the ``key`` and partition dates of each value that the table may contain.

        A key is the value's ``xxhash64``, right-shifted for all but the first column. Set
        ``is_hashed`` if ``rows`` already contains the full hashes instead of the values.
        """
        lookup_keys = _keys(rows, [self._key(column, is_hashed)])
        slots = [str(row.slot) for row in lookup_keys.select("slot").take(_MANY_IDS)]
        if not slots:
            result_schema = schemas.schema(
                lookup_keys.schema, **{self._table.day: schemas.DATE}
            )
            yield empty_dataframe(self._table.spark, result_schema)
            return
        with self._updating:
            buckets = self._update()
        with self._attached(buckets) as table_name:
            index_df = self._table.spark.table(table_name)
            if len(slots) < _MANY_IDS:
                index_df = index_df.filter(f"slot IN ({', '.join(sorted(set(slots)))})")
            elif shift := self._shift(column):
                slot_bound = 2 ** (_SLOT_BITS - shift - 1)
                index_df = index_df.filter(
                    F.col("slot").between(-slot_bound, slot_bound - 1)
                )
            yield index_df.join(lookup_keys.hint("shuffle_hash"), "key", "left_semi")

    def _shift(self, column: str) -> int:
        return 0 if column == self._columns[0] else _GROUP_SHIFT

    def _key(self, column: str, is_hashed: bool = False) -> Column:
        return F.shiftright(
            column if is_hashed else F.xxhash64(column), self._shift(column)
        )

    def _update(self) -> int:
        """Index new files, rebuilding the index if needed, and return the number of buckets."""
        table = self._table
        state = self._table.workspace.read_note("index/state")
        files = table.files().select(_INDEXED_FILES.names)
        if state.get("shift") == _GROUP_SHIFT and state["additions"] < MAX_ADDITIONS:
            indexed_size = F.col("known_bytes")
            size = F.col("size_bytes")
            joined = files.join(
                self._indexed.read().toDF("file_path", "known_bytes"),
                "file_path",
                "full",
            )
            # Spark collects these same paths on the driver to plan any scan of the table.
            new_paths, is_mostly_stale = joined.agg(
                F.collect_list(F.when(indexed_size.isNull(), F.col("file_path"))),
                sum_or_zero(F.when(size.isNull(), indexed_size)) * 2
                > sum_or_zero(indexed_size),
            ).first()
            if not is_mostly_stale:
                if new_paths:
                    self._write_keys(
                        table.read_files(new_paths), state["buckets"], overwrite=False
                    )
                    new_files = files.join(
                        self._indexed.read(), "file_path", "left_anti"
                    )
                    self._indexed.append(new_files.repartition(1))
                    self._note(state["buckets"], state["additions"] + 1)
                return state["buckets"]

        buckets = shuffle_partitions(table.spark)
        table.workspace.write_note("index/state")
        self._write_keys(table.read(), buckets, overwrite=True)
        self._indexed.replace(files.repartition(1))
        self._note(buckets, 0)
        return buckets

    def _note(self, buckets: int, additions: int) -> None:
        self._table.workspace.write_note(
            "index/state", buckets=buckets, additions=additions, shift=_GROUP_SHIFT
        )

    def _write_keys(self, rows: DataFrame, buckets: int, overwrite: bool) -> None:
        # Deduplicate hot keys before the shuffle, without sorting a task's entire input.
        date_col = self._table.day
        keys = [self._key(column) for column in self._columns]
        key_dates = _keys(rows, keys, date_col).select("key", date_col).distinct()
        entries = key_dates.repartition(buckets, "key").select(
            "key", _key_prefix(), date_col
        )
        with self._attached(buckets) as table_name:
            entries.write.insertInto(table_name, overwrite)

    @contextmanager
    def _attached(self, buckets: int) -> Iterator[str]:
        """Temporarily register the index and yield its table name; bucketing requires a catalog."""
        spark = self._table.spark
        name = f"curblake_index_{uuid.uuid4().hex}"
        location = f"{self._folder}/keys".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} (key BIGINT, slot INT, {self._table.day} DATE) USING parquet "
            f"OPTIONS ('parquet.page.row.count.limit' '{_PAGE_ROWS}') "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete its files.
            spark.sql(f"DROP TABLE {name}")


def _keys(rows: DataFrame, keys: Sequence[Column], *days: str) -> DataFrame:
    """Explode ``keys`` into one row per ``key``, with its ``slot`` and the ``days`` columns."""
    key = F.explode(F.array(*keys)).alias("key")
    return rows.select(key, *days).select("*", _key_prefix())


def _key_prefix() -> Column:
    """Return the high bits of a key, whose cardinality is low enough for an ``IN`` filter."""
    return F.shiftright("key", 64 - _SLOT_BITS).cast("int").alias("slot")
