"""Hamming similarity join on 64-bit values, based on Qin and Xiao, "Pigeonring" (2018).

The bits are split into ``m`` segments arranged in a ring. If two values differ in at most ``d``
bits, there is a starting segment from which every chain of ``n`` consecutive segments differs in at
most ``n * d / m`` bits. With ``m = d + 1`` the first segment of that chain matches exactly, so it
serves as the bucket key. Within a bucket, longer chains prune candidates before the full check.

Oversized buckets are never compared pairwise. They are split recursively using a new ring of the
bits in which their values may still differ, which loses no matches.
"""

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.llm.udfs import limit_arrow_batch_size
from curblake.sources.scratch import ScratchDir

MAX_BUCKET = 512

_ALL_BITS = -1
_BUCKET_KEYS = ["free", "fixed", "chains"]


def build_chain_masks(free_mask: int, max_distance: int) -> list[list[int]]:
    """Return chain masks of increasing length for each start in the ring of ``free_mask`` bits."""
    bits = [
        1 << pos if pos < 63 else -(1 << 63)
        for pos in range(64)
        if free_mask >> pos & 1
    ]
    size = max_distance + 1
    segments = [
        sum(bits[len(bits) * i // size : len(bits) * (i + 1) // size])
        for i in range(size)
    ]
    return [
        [sum((segments * 2)[start : start + length]) for length in range(1, size + 1)]
        for start in range(size)
    ]


def find_hamming_edges(
    values_df: DataFrame,
    max_distance: int,
    scratch: ScratchDir,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``source``/``target`` edges that connect values within ``max_distance`` bits.

    ``values_df`` must have a ``value`` column without duplicates. Each bucket yields a spanning
    forest, so a cluster of similar values produces about as many edges as it has values.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be between 0 and 15 bits.")
    limit_arrow_batch_size(values_df.sparkSession)
    # Any bucket above this size has at least one free bit per segment.
    size_limit = max(max_bucket_size, 2**max_distance)
    pending_df = values_df.select("value", F.lit(_ALL_BITS).alias("free"))
    free_masks, bucket_dfs = [_ALL_BITS], []
    while free_masks:
        assigned_df = _assign_buckets(pending_df, free_masks, max_distance)
        sizes_df = assigned_df.groupBy(*_BUCKET_KEYS).count()
        oversized_df = scratch.materialize(sizes_df.filter(F.col("count") > size_limit))
        small_df = assigned_df.join(oversized_df, _BUCKET_KEYS, "left_anti")
        bucket_dfs.append(
            small_df.groupBy(*_BUCKET_KEYS).agg(F.collect_list("value").alias("values"))
        )
        # Safe to collect: the masks depend only on depth and distance, not on the bucket count.
        free_masks = [
            row.free for row in oversized_df.select("free").distinct().collect()
        ]
        if free_masks:
            members_df = assigned_df.join(oversized_df, _BUCKET_KEYS, "left_semi")
            pending_df = scratch.materialize(
                members_df.select("value", "free").distinct()
            )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_build_spanning_forest(batch, max_distance)), ["source", "target"]
            )

    candidates_df = reduce(DataFrame.unionByName, bucket_dfs).filter(
        F.size("values") > 1
    )
    return candidates_df.select("chains", "values").mapInArrow(
        generate_edges, "source long, target long"
    )


def _assign_buckets(
    pending_df: DataFrame, free_masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each value to one bucket per starting segment, adding that segment to the key."""
    masks_json = json.dumps(
        {mask: build_chain_masks(mask, max_distance) for mask in free_masks}
    )
    chain_map = F.from_json(F.lit(masks_json), "map<string, array<array<long>>>")
    exploded_df = pending_df.withColumn(
        "chains", F.explode(chain_map[F.col("free").cast("string")])
    )
    remaining_mask = F.col("free").bitwiseXOR(F.col("chains")[0])
    return exploded_df.select(
        "value",
        remaining_mask.alias("free"),
        F.col("value").bitwiseAND(F.bitwise_not(remaining_mask)).alias("fixed"),
        "chains",
    )


def _build_spanning_forest(
    buckets: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each value to the first value of its connected component in the bucket."""
    num_segments = max_distance + 1
    values = buckets["values"].flatten().to_numpy()
    sizes = buckets["values"].value_lengths().to_numpy()
    chains = (
        buckets["chains"].flatten().to_numpy().view(np.uint64).reshape(-1, num_segments)
    )
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    bucket_ends = np.cumsum(sizes)[bucket_ids]
    roots = np.arange(len(values))
    candidates = roots.copy()
    for offset in range(1, sizes.max(initial=0)):
        left = candidates = candidates[candidates + offset < bucket_ends[candidates]]
        diff_bits = (values[left] ^ values[left + offset]).view(np.uint64)
        for length in range(2, num_segments):
            chain_distance = np.bitwise_count(
                diff_bits & chains[bucket_ids[left], length - 1]
            )
            viable = chain_distance <= length * max_distance // num_segments
            left, diff_bits = left[viable], diff_bits[viable]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_sets(roots, left, left + offset)
    has_edge = roots != np.arange(len(values))
    return values[has_edge], values[roots[has_edge]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets and compress paths so every element points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
