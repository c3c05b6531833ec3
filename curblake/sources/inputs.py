"""Input tables for the built-in queries: ``<name>.parquet`` files or directories under one root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curblake import schemas
from curblake.sources.files import Folder

INPUT_SCHEMAS = {
    "trip_records": schemas.TRIPS,
    "queue_lines": schemas.QUEUE_LINES,
    "bronze_events": schemas.BRONZE,
    "silver_fragments": schemas.FRAGMENTS,
    "lake_files": schemas.FILE_LISTING,
    "zone_lookup": schemas.ZONES,
    "driver_pool": schemas.DRIVERS,
}

# Process a backlog in bounded micro-batches, so a failure does not lose all progress.
FILES_PER_BATCH = 10_000

# By default, Spark silently skips files more than a week older than the newest file it has read.
MAX_FILE_AGE = "36500d"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_files(
        spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or a growing directory of Parquet files, oldest first."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is nothing to stream at {path}.")
    reader = spark.readStream.schema(schema)
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    # The file source treats a plain path as a directory, so pass a single file as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        path if Folder(spark, path).is_folder() else f"{parent}{slash}{{{name}}}"
    )
