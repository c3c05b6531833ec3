"""Queries on a lake's file listing."""

from pyspark.sql import DataFrame, SparkSession

from curblake.operators import storage
from curblake.sources.inputs import read_input


def small_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag layers with too many small files."""
    return storage.audit_file_sizes(read_input(spark, data_dir, "lake_files"))


def partition_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and bytes scanned when reading each silver date partition."""
    return storage.measure_partition_pruning(read_input(spark, data_dir, "lake_files"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which silver directories need compaction and their target file counts."""
    return storage.plan_compaction(read_input(spark, data_dir, "lake_files"))


def silver_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each silver file to its bronze source file and check whether that file still exists."""
    return storage.trace_silver_lineage(read_input(spark, data_dir, "lake_files"))


def stale_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale temporary copies, incomplete writes, empty files and orphaned checksums."""
    return storage.find_stale_files(read_input(spark, data_dir, "lake_files"))
