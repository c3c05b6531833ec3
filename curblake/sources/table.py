"""Plain tables stored at fixed paths and readable by any Parquet reader::

    lake/silver/event_date=2024-01-16/part-....parquet
    lake/_silver/          working directory for writers; readers never need it

Spark's overwrite deletes the old files before the new ones are in place, so a crash could lose a
partition. Overwrites of an existing table are therefore staged next to it and then copied in. The
staged data is kept until the copy succeeds, and the next writer completes any interrupted swap.

Only one application may write to a table at a time.
"""

import logging
import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property
from threading import RLock

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from curblake import schemas
from curblake.functions.columns import empty_dataframe
from curblake.session import table_codec, with_settings
from curblake.sources.files import Folder, literal_path
from curblake.sources.layout import gather_days

log = logging.getLogger(__name__)

Day = date | None

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_ONE_FILE_PER_TASK = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
)


class VerificationFailed(RuntimeError):
    """A staging table did not contain the expected rows and was not swapped in."""


class Table:
    """A table, optionally partitioned by date column ``day`` and sorted by ``order`` within files.

    Threads sharing an instance hold the ``writing`` lock for a whole read-modify-write cycle. The
    ``steady`` lock is held while files change, so readers that acquire it see complete partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        day: str | None = None,
        order: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.schema = schema
        self.day = day
        self.order = order
        self.file_format = file_format
        self.chosen_codec: str | None = None
        self.writing = RLock()
        self.steady = RLock()

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, day: str, order: Sequence[str] = ()
    ) -> "Table":
        """Open and recover an existing date-partitioned Parquet table, merging its file schemas."""
        table = (
            cls(spark, root, schemas.schema(**{day: schemas.DATE}), day)
            .recover()
            .existing()
        )
        if table.days():
            options = {
                "mergeSchema": True,
                "recursiveFileLookup": True,
                **table._data_files(),
            }
            file_schema = (
                spark.read.parquet(literal_path(root), **options).drop(day).schema
            )
            table.schema = schemas.schema(file_schema, table.schema)
            table.order = [name for name in order if name in file_schema.names]
        return table

    def at(self, root: str, spark: SparkSession | None = None) -> "Table":
        """Return a table with the same schema, layout and format at another path."""
        return Table(
            spark or self.spark,
            root,
            self.schema,
            self.day,
            self.order,
            self.file_format,
        )

    @cached_property
    def workspace(self) -> Folder:
        """The hidden sibling directory that holds the working files of this table's writers."""
        return self.root.sibling("_")

    def existing(self) -> "Table":
        """Return this table, or raise if it does not exist (e.g. because of a mistyped path)."""
        days = self.days()
        if not self.root.exists() or self.day and not days and self.root.names():
            raise FileNotFoundError(f"There is no table at {self.root.path}.")
        if days:
            sample = self.spark.read.parquet(
                self._folder(days[-1]), **self._data_files()
            )
            if missing := [
                n for n in self.schema.names if n not in (self.day, *sample.columns)
            ]:
                log.warning(
                    "%s lacks the columns %s; they are read as null.",
                    self.root.path,
                    missing,
                )
        return self

    def days(self) -> list[Day]:
        """List the dates that have a partition directory."""
        prefix = f"{self.day}="
        values = (
            name.removeprefix(prefix)
            for name in self.root.names()
            if name.startswith(prefix)
        )
        return [_parse_day(value) for value in values]

    def days_of(self, df: DataFrame) -> list[Day]:
        """Collect the partition dates in ``df``; the result is small, at most one row per day."""
        return [row[0] for row in df.select(self.day).distinct().collect()]

    def read(
        self, days: Iterable[Day] | None = None, **extra_cols: Column
    ) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions.

        ``extra_cols`` may reference the file ``_metadata`` column. The result stays valid until
        one of its partitions is rewritten.
        """
        paths = self._paths(days)
        if not paths and not extra_cols:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        stored_cols = [name for name in self.schema.names if name not in extra_cols]
        columns = [
            *stored_cols,
            *(expr.alias(name) for name, expr in extra_cols.items()),
        ]
        return self._scan(reader.option("mode", "FAILFAST"), paths, columns)

    def files(self, days: Iterable[Day] | None = None) -> DataFrame:
        """List each data file's partition, path, size and modification time without reading it."""
        partition_cols = [self.day] if self.day else []
        schema_ddl = ", ".join(
            [_BINARY_FILE_SCHEMA, *(f"{name} date" for name in partition_cols)]
        )
        reader = self.spark.read.format("binaryFile").schema(schema_ddl)
        files_df = self._scan(
            reader,
            self._paths(days),
            [*partition_cols, "path", "length", "modificationTime"],
        )
        return files_df.toDF(*partition_cols, *schemas.FILE_LISTING.names)

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read a subset of the data files listed by :meth:`files`."""
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return self._scan(reader, list(map(literal_path, paths)), self.schema.names)

    def arrange(
        self,
        df: DataFrame,
        order: Sequence[Column | str] | None = None,
        gather: Callable[[DataFrame, str], DataFrame] = gather_days,
    ) -> DataFrame:
        """Repartition and sort for writing: one file per small partition, several per large one."""
        df = df.select(self.schema.names)
        order = self.order if order is None else order
        if self.day:
            return gather(df, self.day).sortWithinPartitions(self.day, *order)
        return df.orderBy(*order) if order else df

    def codec(self) -> str | None:
        """Return the compression codec for new files, or None for the session default.

        Uses ``chosen_codec`` if set, and otherwise infers it from one partition's file names.
        """
        if self.chosen_codec:
            return self.chosen_codec
        with self.steady:
            sample_partition = [
                f"{self.day}={_format_day(day)}" for day in self.days()[-1:]
            ]
            file_names = self.root.names(*sample_partition)
        return (
            table_codec(self.spark)
            if any(".zstd." in name for name in file_names)
            else None
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as is. A crash may leave a partial append, but never a partial file."""
        # With the default attempt ID, the commit would also pick up output left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(30)}
        with self.writing, self.steady:
            self.recover()
            writer = self._writer(df, self.codec())
            writer.options(**attempt_options).save(self.root.path, mode="append")

    def overwrite(self, df: DataFrame, days: Collection[Day] | None = None) -> None:
        """Repartition and sort ``df``, then overwrite the whole table or the ``days`` partitions.

        If ``days`` is given, every row must belong to one of those partitions.
        """
        self.replace(self.arrange(df), days)

    def replace(self, df: DataFrame, days: Collection[Day] | None = None) -> None:
        """Like :meth:`overwrite`, for a DataFrame that is already partitioned and sorted."""
        with self.writing:
            self.recover()
            codec = table_codec(self.spark) if days is None else self.codec()
            if not self.root.names():
                self.chosen_codec = codec
                self.append(df)
                return
            with self.staging() as staged:
                staged.chosen_codec = codec
                staged.append(df)
                if days is not None and (
                    extra_days := set(staged.days()).difference(days)
                ):
                    raise ValueError(
                        f"Rows lie outside the days to be replaced: {extra_days}"
                    )
                self.swap_in(staged, days)

    @contextmanager
    def staging(self) -> Iterator["Table"]:
        """Yield an empty staging table, deleted on exit unless a pending swap still needs it."""
        staging_dir = self.workspace.new_subfolder("staged-")
        try:
            yield self.at(staging_dir.path)
        finally:
            if self.workspace.read_note("swap").get("copy") != staging_dir.name:
                staging_dir.remove()

    def swap_in(self, staged: "Table", days: Collection[Day] | None = None) -> None:
        """Replace the whole table, or only ``days``, with data from a :meth:`staging` table."""
        if days is None:
            self.root.require_only(f"{self.day}=.*" if self.day else "part-.*")
        with self.writing:
            self.recover()
            staging_name = staged.root.path.rpartition("/")[2]
            partition_values = None if days is None else list(map(_format_day, days))
            self.workspace.write_note(
                "swap",
                copy=staging_name,
                days=partition_values,
                schema=self.schema.jsonValue(),
            )
            self.recover()

    def recover(self) -> "Table":
        """Complete any pending swap and return this table."""
        with self.writing, self.steady:
            if swap := self.workspace.read_note("swap"):
                session = with_settings(self.spark, _ONE_FILE_PER_TASK)
                staged = self.at(f"{self.workspace.path}/{swap['copy']}", session)
                staged.schema = StructType.fromJson(swap["schema"])
                if not staged.root.exists():
                    raise FileNotFoundError(
                        f"{staged.root.path} is needed to finish a swap."
                    )
                staged._copy_over(
                    self, swap["days"] and list(map(_parse_day, swap["days"]))
                )
                self.workspace.write_note("swap")
        return self

    def _copy_over(self, target: "Table", days: list[Day] | None) -> None:
        """Overwrite ``target`` with this table's data using Spark. This is idempotent."""
        df = self.read(days)
        if self.day:
            df = df.sortWithinPartitions(self.day, *self.order)
        elif self.order:
            df = self.arrange(df)
        overwrite_mode = "static" if days is None else "dynamic"
        writer = self._writer(df, self.codec())
        writer.save(
            target.root.path, mode="overwrite", partitionOverwriteMode=overwrite_mode
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for day in set(days or ()).difference(self.days()).intersection(target.days()):
            partition_path = f"{target.root.path}/{self.day}={_format_day(day)}"
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.day)
            empty_df.write.parquet(
                partition_path, "overwrite", compression=target.codec()
            )

    def _writer(self, df: DataFrame, codec: str | None) -> DataFrameWriter:
        writer = df.select(self.schema.names).write.format(self.file_format)
        if codec and self.file_format == "parquet":
            writer = writer.option("compression", codec)
        return writer.partitionBy(self.day) if self.day else writer

    def _folder(self, day: Day) -> str:
        return literal_path(f"{self.root.path}/{self.day}={_format_day(day)}")

    def _paths(self, days: Iterable[Day] | None) -> list[str]:
        if days is not None:
            return sorted(map(self._folder, set(days).intersection(self.days())))
        entries = self.days() if self.day else self.root.names()
        return [literal_path(self.root.path)] if entries else []

    def _data_files(self) -> dict[str, str]:
        return {"pathGlobFilter": f"*.{self.file_format}"}

    def _scan(
        self, reader: DataFrameReader, paths: list[str], columns: list
    ) -> DataFrame:
        if not paths:
            return reader.load([]).select(columns).limit(0)
        return reader.load(paths, basePath=self.root.path, **self._data_files()).select(
            columns
        )


def _format_day(day: Day) -> str:
    return _NULL_DAY if day is None else day.isoformat()


def _parse_day(text: str) -> Day:
    return None if text == _NULL_DAY else date.fromisoformat(text)
