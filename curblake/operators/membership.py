"""Persistable Bloom filters for approximate membership tests and join prefiltering.

The Bloom filter is an ordinary table, built by an aggregation and probed by a join. Each key sets
two bits in every word of one row, or *block*. At 16 bits per key, the false positive rate is about
1 in 700.
"""

import math
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.functions.columns import join_null_safe
from curblake.schemas import LONG, schema
from curblake.sources.scratch import ScratchDir

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 16

# The prefilter is broadcast, so its bits are capped at 16 MB. Beyond this limit, additional keys
# only raise the false positive rate.
MAX_SCREEN_KEYS = 8_000_000

BLOOM_FILTER = schema(block_count=LONG, block=LONG, **dict.fromkeys(_WORDS, LONG))


def build_bloom_filter(rows: DataFrame, key: str, expected_keys: int) -> DataFrame:
    """Build a Bloom filter on ``key``, sized for about ``expected_keys`` distinct values."""
    num_blocks = _block_count(expected_keys)
    return (
        rows.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bits(key).items()))
        .withColumn("block_count", F.lit(num_blocks).cast("long"))
    )


def with_bloom_membership(
    rows: DataFrame, key: str, bloom_df: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` by probing a stored Bloom filter of any size for ``key``.

    False positives are rare, and there are no false negatives.
    """
    first_block = bloom_df.select("block_count").first()
    return (
        rows.withColumn(
            "block", _block_index(key, first_block.block_count if first_block else 1)
        )
        .join(bloom_df, "block", "left")
        .select(*rows.columns, F.coalesce(_bits_are_set(key), F.lit(False)).alias(name))
    )


class PrefilterResult(NamedTuple):
    """Rows split into definite non-matches (``cleared``) and possible matches (``suspects``)."""

    cleared: DataFrame
    suspects: DataFrame


class KeyPrefilter:
    """Bloom prefilter that limits the shuffle of a join or window to candidate rows.

    ``hashes_df`` has one column, the ``xxhash64`` of the keys. Candidates include false positives,
    so an exact match must follow. The prefilter is valid for the lifetime of ``scratch``.
    """

    def __init__(self, hashes_df: DataFrame, scratch: ScratchDir):
        materialized_df = scratch.materialize(hashes_df.toDF("hash"))
        self._keys = min(materialized_df.count(), MAX_SCREEN_KEYS)
        if self._keys:
            bloom_df = build_bloom_filter(materialized_df, "hash", self._keys)
            self._summary = scratch.materialize(bloom_df.drop("block_count"))

    def split(self, rows: DataFrame, key: str) -> PrefilterResult:
        """Split ``rows`` on filter membership without a shuffle. Each output rescans the input."""
        if not self._keys:
            return PrefilterResult(rows, rows.limit(0))
        key_hash = F.xxhash64(key)
        join_condition = _block_index(key_hash, _block_count(self._keys)) == F.col(
            "block"
        )
        probed_df = rows.join(F.broadcast(self._summary), join_condition, "left")
        is_candidate = F.coalesce(_bits_are_set(key_hash), F.lit(False))
        return PrefilterResult(
            cleared=probed_df.filter(~is_candidate).select(rows.columns),
            suspects=probed_df.filter(is_candidate).select(rows.columns),
        )


def prefiltered_join(
    rows: DataFrame,
    small_df: DataFrame,
    key: str,
    how: Literal["left", "left_anti", "left_semi"],
    scratch: ScratchDir,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``small_df``, using a Bloom filter to avoid shuffling most unmatched rows.

    Null keys match each other only if ``null_safe`` is true.
    """
    unmatched_df, candidate_df = KeyPrefilter(
        small_df.select(F.xxhash64(key)), scratch
    ).split(rows, key)
    if null_safe:
        joined = join_null_safe(candidate_df, small_df, [key], how)
    else:
        joined = candidate_df.join(small_df, key, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _block_count(expected_keys: int) -> int:
    return max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))


def _block_index(key: Column | str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bits(key: Column | str) -> dict[str, Column]:
    """Return the key's bitmask for each word, from successive six-bit slices of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), key)

    def bitmask(slice_index: int) -> Column:
        position = F.shiftright(second_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bitmask(2 * i).bitwiseOR(bitmask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }


def _bits_are_set(key: Column | str) -> Column:
    return reduce(
        and_,
        (F.col(word).bitwiseAND(mask) == mask for word, mask in _bits(key).items()),
    )
