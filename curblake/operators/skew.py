"""Hot key detection and salted joins for skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.session import shuffle_partitions

HOT_KEY_SHARE = 0.002


def find_frequent_keys(df: DataFrame, key: str, support: float) -> list:
    """Return all non-null keys whose share of the rows exceeds ``support``.

    The result has at most ``1 / support`` keys and may include false positives. It is computed in
    one pass with a fixed-size sketch and no shuffle by key.
    """
    return [
        value for value in df.freqItems([key], support).first()[0] if value is not None
    ]


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join, salting hot keys with a hash of ``salt_by`` to spread them across partitions.

    Only the ``lookup_df`` rows with hot keys are replicated. ``df`` is scanned twice.
    """
    is_hot = F.col(key).isin(find_frequent_keys(df, key, HOT_KEY_SHARE))
    num_salts = F.when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
