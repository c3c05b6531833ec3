"""Mergeable quantile sketches represented as DataFrames.

A sketch counts non-negative values in buckets of geometrically growing width, following Masson et
al., "DDSketch" (2019). Sketches merge by adding counts, so the result does not depend on row order
or partitioning, and sketches stored by earlier runs can be merged with new ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as zero, which keeps a sketch under 3,500 buckets for values up to 1e9.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of the non-null values per key, as rows of ``bucket`` and ``weight``."""
    bucket = F.when(value < MIN_INDEXABLE_VALUE, _ZERO_BUCKET).otherwise(
        F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    buckets = df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket"))
    return buckets.agg(F.count("*").alias("weight"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket weights."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total ``weight`` and named quantiles per key, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    bucket_value = F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (
        2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    cumulative = merge(sketches, keys).select(
        *keys,
        F.when(F.col("bucket") == _ZERO_BUCKET, 0.0)
        .otherwise(bucket_value)
        .alias("value"),
        F.sum("weight").over(window.orderBy("bucket")).alias("reached"),
        F.sum("weight").over(window).alias("total"),
    )
    estimates = (
        F.min(
            F.when(F.col("reached") >= probability * F.col("total"), F.col("value"))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative.groupBy(*keys).agg(F.max("total").alias("weight"), *estimates)
