"""Joins with the role-playing zone dimension (pickup and dropoff)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_zone(
    rows: DataFrame,
    zones: DataFrame,
    join_key: str,
    how: str = "inner",
    **attributes: str
) -> DataFrame:
    """Join zones on ``join_key`` and add ``attributes``, given as ``new_name="zone column"``.

    An inner join drops rows whose location id is null or unknown; a left join keeps them. There
    is no broadcast hint: Spark broadcasts the dimension if its measured size is small enough, and
    shuffles otherwise.
    """
    lookup = zones.select(
        F.col("locationid").alias(join_key),
        *(
            F.col(source_column).alias(name)
            for name, source_column in attributes.items()
        ),
    )
    return rows.join(lookup, join_key, how).select(*rows.columns, *attributes)


def with_name_counts(zones: DataFrame) -> DataFrame:
    """Add ``ids_with_name``, the number of location ids that share the row's zone name."""
    id_count = F.count("zone_name").over(Window.partitionBy("zone_name"))
    return zones.withColumn(
        "ids_with_name", F.when(F.col("zone_name").isNotNull(), id_count)
    )
