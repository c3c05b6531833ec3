"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, outlives any executor
and gives the planner their true size when it decides whether a join may broadcast them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from curblake.sources.files import Folder, OwnFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}").new_subfolder("curblake-")
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


class ScratchDir:
    """A private directory for the intermediate tables of a single operation."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder: OwnFolder = Folder(spark, get_checkpoint_dir(spark)).new_subfolder(
            "curblake-"
        )

    def materialize(self, rows: DataFrame, codec: str | None = None) -> DataFrame:
        """Eagerly write ``rows`` to Parquet and return a DataFrame that reads them back."""
        path = f"{self.folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=codec)
        return self.spark.read.schema(rows.schema).parquet(path)

    def bucketed(self, rows: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
        """Like :meth:`materialize`, but bucket by ``join_key`` so joins need not shuffle ``rows``.

        Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
        """
        table_name = f"scratch_{uuid.uuid4().hex}"
        path = f"{self.folder.path}/{table_name}"
        rows.write.bucketBy(num_buckets, join_key).saveAsTable(
            table_name, "parquet", path=path
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory that is deleted when the block exits."""
    scratch = ScratchDir(spark)
    try:
        yield scratch
    finally:
        scratch.folder.remove()


def get_app_scratch_dir(spark: SparkSession) -> ScratchDir:
    """Create a scratch directory that lasts until application exit, for lazily read results."""
    scratch = ScratchDir(spark)
    scratch.folder.remove_at_exit()
    return scratch


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` on executor-local disk within the block to avoid recomputation."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


class IterationCheckpointer:
    """Checkpoints loop state to scratch space, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._last: ScratchDir | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``rows``. The result is valid until the next iteration is stored."""
        previous, self._last = self._last, get_app_scratch_dir(rows.sparkSession)
        checkpointed_df = self._last.materialize(rows)
        if previous:
            previous.folder.remove()
        return checkpointed_df


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in application-scoped scratch space."""
    return f"{get_app_scratch_dir(spark).folder.path}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in application-scoped scratch space."""
    return get_app_scratch_dir(rows.sparkSession).materialize(rows)
