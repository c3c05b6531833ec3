"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null key that orders documents by id, with null ids last.

    Rows with the same id are distinguished by a hash of their text and ``extra_cols``.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def join_by_key(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents to ``results`` on its ``key`` column, nesting them in the struct ``row``.

    The struct prevents column name collisions. A shuffle hash join avoids sorting the texts.
    """
    # With a cast inside the join, Spark would not see that the result is partitioned by the key.
    join_key = key.cast(results.schema["key"].dataType)
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    return keyed_docs.join(results.hint("shuffle_hash"), "key", how)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
