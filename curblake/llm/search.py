"""Exact top-k search by inner product.

Queries and data are hash-partitioned into blocks of bounded size. Spark cogroups every query block
with every data block, each task builds cover trees and runs a dual-tree search, and the partial
top-k results are merged per query. Nothing is broadcast, so both sides can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from curblake.llm.cover_tree import CoverTree, DualTreeSearch

BLOCK_ROWS = 16_384

_BLOCK_PAIR_KEYS = ("query_block", "data_block")


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller ``vec_id``, and
    ``exclude_self`` skips matches on the query's own id. If both inputs have integer embeddings,
    scores are exact 64-bit integers and possible overflow raises an error; otherwise, doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded and duplicate rows are removed. Distinct vectors with the same id are
    separate candidates, but share one result list when used as queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = _filter_valid_vectors(queries, score_type), _filter_valid_vectors(
        data, score_type
    )
    block_counts = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, data)
    )
    n_blocks = dict(zip(_BLOCK_PAIR_KEYS, block_counts))

    def group_by_block_pair(
        df: DataFrame, block_key: str, other_key: str
    ) -> GroupedData:
        block_id = F.pmod(F.hash("vec_id", "embedding"), F.lit(n_blocks[block_key]))
        with_block_id = df.distinct().withColumn(block_key, block_id)
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[other_key] - 1))
        )
        return with_block_id.withColumn(other_key, other_block_ids).groupBy(
            *_BLOCK_PAIR_KEYS
        )

    def search(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        results = _search_block_pair(query_block, data_block, k, exclude_self)
        dtypes = (np.int64, np.int64, np.int64 if score_type == "long" else np.float64)
        return pa.table(
            list(map(np.asarray, results, dtypes)), ["query_id", "vec_id", "score"]
        )

    cogrouped = group_by_block_pair(queries, *_BLOCK_PAIR_KEYS).cogroup(
        group_by_block_pair(data, *reversed(_BLOCK_PAIR_KEYS))
    )
    matches = cogrouped.applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def is_finite_vector(column: str) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.forall(
        column, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite_vector("embedding")
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(f"array<{element_type}>").alias("embedding"),
    )


def _search_block_pair(
    query_block: pa.Table, data_block: pa.Table, k: int, exclude_self: bool
) -> tuple:
    if not len(query_block) or not len(data_block):
        return [], [], []
    blocks = [_to_padded_vectors(table) for table in (query_block, data_block)]
    # Truncate to the smaller dimension, since extra components would be multiplied by zero.
    n_dims = min(points.shape[1] for _, points in blocks)
    dtype = _select_exact_dtype(*(points[:, :n_dims] for _, points in blocks))
    trees = (CoverTree(ids, points[:, :n_dims].astype(dtype)) for ids, points in blocks)
    return DualTreeSearch(*trees, k, exclude_self).matches()


def _to_padded_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a table's ids and zero-padded vectors, sorted by id."""
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    ids = table["vec_id"].to_numpy()
    points = np.zeros((len(embeddings), lengths.max()), values.dtype)
    points[np.arange(points.shape[1]) < lengths[:, None]] = values
    order = np.argsort(ids)
    return ids[order], points[order]


def _select_exact_dtype(queries: np.ndarray, data: np.ndarray) -> type:
    """Choose float64 for speed, or int64 if integer sums could exceed 53 bits of precision."""
    score_bound = math.prod(
        np.linalg.norm(vectors.astype(float), axis=1).max()
        for vectors in (queries, data)
    )
    if data.dtype.kind == "f" or score_bound < 2**52:
        return np.float64
    if score_bound >= 2**63:
        raise OverflowError("Inner products of these vectors may not fit in 64 bits.")
    return np.int64
