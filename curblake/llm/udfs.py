"""Helpers for wrapping Python functions as Arrow UDFs with a bounded batch size."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Spark's default suits short rows. With whole documents it uses hundreds of megabytes of memory
    per Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker instead of once per task.

    The result is cached in the worker's copy of a broadcast variable, which is retained only as
    long as the worker's tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def make_batch_udf(
    spark: SparkSession,
    factory: Callable[[], Callable[[Sequence], list]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``factory`` once per worker and applies the result to each batch."""
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    get_batch_func = cache_per_worker(spark, factory)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = get_batch_func()
        for batch in batches:
            yield pa.array(batch_func(batch.to_numpy(zero_copy_only=False)), arrow_type)

    return F.arrow_udf(apply, spark_type)


def make_scalar_udf(
    spark: SparkSession, func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to each value."""
    return make_batch_udf(
        spark, lambda: lambda values: list(map(func, values)), return_type
    )
