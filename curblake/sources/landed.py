"""Reader for bronze partitions written by an external tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas


def read_landed_files(spark: SparkSession, root: str, time_column: str) -> DataFrame:
    """The Parquet files in the ``ingest_date=...`` folders below ``root``, as bronze rows.

    The event time is taken from ``time_column``, and other columns are left behind. Each row's
    lineage is the folder and the name of the file in which it lies.
    """
    source_df = spark.read.parquet(root, pathGlobFilter="*.parquet")
    overrides = {
        "event_timestamp": F.col(time_column),
        "source_file": F.col("_metadata.file_name"),
        "line_id": F.lit(None),
    }
    return source_df.select(
        *(
            overrides.get(field.name, F.col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schemas.BRONZE
        )
    )
