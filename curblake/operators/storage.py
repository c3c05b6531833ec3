"""Storage layout reports built from a lake's file listing (``file_path`` and ``size_bytes``)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.functions import paths
from curblake.functions.columns import single_row_dataframe, check_status
from curblake.functions.numbers import ceil_div, rounded_ratio, sum_or_zero
from curblake.functions.times import HOUR, add_seconds

MIB = 1_048_576
SMALL_FILE_BYTES = MIB
TARGET_FILE_BYTES = 128 * MIB

# Files newer than this may belong to a job that is still running.
STALE_AFTER_HOURS = 24

# Default date for the partition pruning check.
TEST_DATE = date(2024, 1, 16)


def file_size_aggregates(size: Column) -> dict[str, Column]:
    """Return aggregate expressions for file size metrics, ignoring nulls.

    The status is WARNING if there are no files or more than half of them are small.
    """
    num_files = F.count(size)
    total = sum_or_zero(size)
    num_small = F.count_if(size < SMALL_FILE_BYTES)
    return {
        "total_files": num_files,
        "total_bytes": total,
        "avg_size_mb": rounded_ratio(total, num_files * MIB, 3),
        "files_under_1mb": num_small,
        "status": check_status(
            (num_files > 0) & (num_small * 2 <= num_files), "WARNING"
        ),
    }


def pruning_status() -> Column:
    """Return PASS if a single-day read skips at least one file, otherwise WARNING."""
    return check_status(F.col("scanned_files") < F.col("total_files"), "WARNING")


def audit_file_sizes(listing: DataFrame) -> DataFrame:
    """Report data file counts and sizes per layer, with a warning if most files are small."""
    path = F.col("file_path")
    metrics = file_size_aggregates(
        F.when(paths.is_data_file(path), F.col("size_bytes"))
    )
    return listing.groupBy(paths.extract_layer(path).alias("layer")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def measure_partition_pruning(
    listing: DataFrame, test_date: date = TEST_DATE
) -> DataFrame:
    """Report the silver files and bytes scanned to read each date, always listing ``test_date``."""
    files = _silver_files(listing)
    test_date_df = single_row_dataframe(listing.sparkSession, event_date=test_date)
    return (
        files.filter(F.col("event_date").isNotNull())
        .unionByName(test_date_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count("file_path").alias("scanned_files"),
            sum_or_zero("size_bytes").alias("scanned_bytes"),
        )
        .withColumn("total_files", files.agg(F.count("*")).scalar())
        .withColumn("skipped_files", F.col("total_files") - F.col("scanned_files"))
        .withColumn("status", pruning_status())
    )


def plan_compaction(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compute each silver directory's target file count and whether it needs compaction."""
    num_files = F.col("file_count")
    return (
        _silver_files(listing)
        .groupBy(paths.parent_dir(F.col("file_path")).alias("folder"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
        .withColumn(
            "target_files", F.greatest(ceil_div("total_bytes", target_bytes), F.lit(1))
        )
        .withColumn(
            "needs_compaction",
            (F.col("small_files") * 2 > num_files)
            & (num_files > F.col("target_files")),
        )
    )


def trace_silver_lineage(listing: DataFrame) -> DataFrame:
    """Derive each silver file's bronze source from its name and check whether the source exists."""
    path = F.col("file_path")
    lineage_df = _silver_files(listing).withColumns(
        {
            "ingest_date": paths.extract_ingest_date(path),
            "bronze_path": paths.extract_source_path(path),
        }
    )
    bronze_files = listing.filter(path.startswith("bronze/"))
    return _with_path_exists(
        lineage_df, "bronze_path", bronze_files, "bronze_exists"
    ).select(path, "event_date", "ingest_date", "bronze_path", "bronze_exists")


def find_stale_files(
    listing: DataFrame, min_age_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """List files eligible for cleanup, each with a ``reason``, without deleting them.

    Only files at least ``min_age_hours`` older than the newest file in the listing are included.
    """
    path = F.col("file_path")
    latest_mtime = listing.agg(F.max("modified_at")).scalar()
    old_files = listing.filter(
        add_seconds("modified_at", min_age_hours * HOUR) <= latest_mtime
    )
    candidate_df = old_files.withColumn("owner", paths.checksum_target_path(path))
    reason = (
        F.when(paths.extract_layer(path).endswith("_tmp"), "abandoned_copy")
        .when(path.endswith(".inprogress"), "unfinished_write")
        .when(paths.is_data_file(path) & (F.col("size_bytes") == 0), "empty_file")
        .when(~F.col("owner_exists"), "stray_crc")
    )
    return (
        _with_path_exists(candidate_df, "owner", listing, "owner_exists")
        .select(path, reason.alias("reason"), "size_bytes", "modified_at")
        .filter(F.isnotnull("reason"))
    )


def _with_path_exists(
    files: DataFrame, path_col: str, listing: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag for whether the path in ``path_col`` is in ``listing``; null for a null path."""
    lookup_df = listing.select(F.col("file_path").alias("_found"))
    # Fall back to the file's own path, since null join keys would all be shuffled to one task.
    joined_df = files.join(
        lookup_df, F.coalesce(path_col, "file_path") == F.col("_found"), "left"
    )
    exists = F.when(F.isnotnull(path_col), F.isnotnull("_found"))
    return joined_df.withColumn(output_col, exists).drop("_found")


def _silver_files(listing: DataFrame) -> DataFrame:
    path = F.col("file_path")
    files = listing.filter(path.startswith("silver/") & paths.is_data_file(path))
    return files.withColumn(
        "event_date", paths.extract_partition_date(path, "event_date")
    )
