"""Pack tokenised documents into training sequences with little padding and few splits.

Each document first fills as many full sequences as it can. Its tail (the remaining tokens, or all
of a short document) is bin-packed using minimum bin slack. The plan is built from the histogram of
tail lengths, whose size is bounded by the sequence capacity. Tails of each length are then given
row numbers that determine their slots, so each task only processes its own partition of documents.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curblake.llm.bin_slack import pack_bins
from curblake.llm.documents import bind_once
from curblake.llm.tokens import Vocabulary, pack_ids, tokenize
from curblake.session import shuffle_partitions
from curblake.sources.scratch import materialize

CAPACITY = 4096
MAX_SLACK = 0.01

_GROUPS_PER_TASK = 4


class SlotRange(NamedTuple):
    """Slots for the tails of one length with row numbers in ``[first, end)``.

    Tails are placed in runs of ``count``, starting at ``address`` and repeating every ``stride``
    tokens. An address is a global token offset across all sequences.
    """

    tail: int
    first: int
    end: int
    count: int
    address: int
    stride: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> tuple[list[SlotRange], int]:
    """Return the slot ranges for all tails and the number of sequences they occupy."""
    min_fill = capacity * (1 - max_slack)
    patterns = sorted(pack_bins(histogram, capacity), key=lambda p: p.fill < min_fill)
    slots, assigned, address = [], Counter(), 0
    for pattern in patterns:
        stride = capacity if pattern.fill >= min_fill else pattern.fill
        offset = 0
        for tail, count in sorted(pattern.counts.items(), reverse=True):
            end = assigned[tail] + count * pattern.repeats
            slots.append(
                SlotRange(tail, assigned[tail], end, count, address + offset, stride)
            )
            assigned[tail] = end
            offset += tail * count
        address += stride * pattern.repeats
    return slots, -(-address // capacity)


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    max_slack: float = MAX_SLACK,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` and the packed ``ids``. Sequences are numbered from
    0 and filled from offset 0 without gaps. If even the best packing leaves more than the fraction
    ``max_slack`` unused, as can happen with many equal lengths, those tails are concatenated
    instead and split at sequence boundaries.

    Every row is packed, including duplicates and rows with a null id. An empty text produces only
    the end-of-document token. Tails of equal length are assigned by ``doc_id``, regardless of the
    input row order.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs_df.sparkSession
    tokens_df = materialize(tokenize(docs_df, vocabulary)).withColumns(
        {
            "tail": F.col("n_tokens") % capacity,
            "whole": _int_div(F.col("n_tokens"), capacity),
        }
    )
    histogram = dict(tokens_df.groupBy("tail").count().collect())
    slots, num_tail_seqs = plan_slots({**histogram, 0: 0}, capacity, max_slack)
    slots_df = _broadcast_table(spark, slots, SlotRange._fields).withColumnRenamed(
        "tail", "for_tail"
    )
    row_num = F.col("number")
    join_cond = [
        F.col("tail") == F.col("for_tail"),
        row_num >= F.col("first"),
        row_num < F.col("end"),
    ]
    assigned_df = _number_tails(tokens_df, histogram).join(slots_df, join_cond, "left")

    pieces = bind_once(
        F.col("ids"),
        lambda ids: _build_pieces(ids, vocabulary.id_bytes, capacity, num_tail_seqs),
    )
    return assigned_df.select("doc_id", "n_tokens", F.inline(pieces)).select(
        "doc_id",
        "start",
        "length",
        F.col("n_tokens").alias("doc_tokens"),
        _int_div(F.col("at"), capacity).alias("sequence_id"),
        (F.col("at") % capacity).alias("offset"),
        "ids",
    )


def _number_tails(tokens_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number`` (row index per tail length) and ``before`` (preceding full sequence count).

    To avoid skew, each length is salted in proportion to its frequency, so no group exceeds a
    fraction of a task's rows. There are at most ``capacity`` groups plus a few per task.
    """
    spark = tokens_df.sparkSession
    total = sum(histogram.values())
    target_groups = _GROUPS_PER_TASK * shuffle_partitions(spark)
    salt_counts = [
        (tail, 1 + count * target_groups // total) for tail, count in histogram.items()
    ]
    salted_df = tokens_df.join(
        _broadcast_table(spark, salt_counts, ["tail", "salts"]), "tail"
    ).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("salts")))
    group_stats = (
        salted_df.groupBy("tail", "salt").agg(F.count("*"), F.sum("whole")).collect()
    )
    offsets = []
    tail_offsets = Counter()
    full_seq_offset = 0
    for tail, salt, count, num_full_seqs in sorted(group_stats):
        offsets.append((tail, salt, tail_offsets[tail], full_seq_offset))
        tail_offsets[tail] += count
        full_seq_offset += num_full_seqs

    group_window = Window.partitionBy("tail", "salt").orderBy("doc_id", "ids")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = _broadcast_table(spark, offsets, ["tail", "salt", "number", "before"])
    return salted_df.join(offsets, ["tail", "salt"]).withColumns(
        {
            "number": F.col("number") + F.count("*").over(running_window) - 1,
            "before": F.col("before")
            + F.sum("whole").over(running_window)
            - F.col("whole"),
        }
    )


def _build_pieces(
    ids: Column, id_bytes: int, capacity: int, num_tail_seqs: int
) -> Column:
    """Build an array of a document's pieces: its full sequences, then up to two tail pieces.

    Full sequences are numbered after the ``num_tail_seqs`` sequences that contain the tails.
    """

    def make_piece(start: Column, length: Column, address: Column) -> Column:
        return F.struct(
            start.alias("start"),
            length.cast("long").alias("length"),
            address.alias("at"),
            F.substring(ids, start * id_bytes + 1, length * id_bytes).alias("ids"),
        )

    tail = F.col("tail")
    num_full_seqs = F.col("whole")
    count = F.col("count")
    slot = F.col("number") - F.col("first")
    address = (
        F.col("address") + _int_div(slot, count) * F.col("stride") + slot % count * tail
    )
    first_len = F.least(tail, capacity - address % capacity)
    full_pieces = F.transform(
        F.slice(F.sequence(F.lit(0), num_full_seqs), 1, num_full_seqs.cast("int")),
        lambda i: make_piece(
            i * capacity,
            F.lit(capacity),
            (num_tail_seqs + F.col("before") + i) * capacity,
        ),
    )
    tail_pieces = F.array(
        make_piece(num_full_seqs * capacity, first_len, address),
        make_piece(
            num_full_seqs * capacity + first_len, tail - first_len, address + first_len
        ),
    )
    return F.concat(full_pieces, F.filter(tail_pieces, lambda piece: piece.length > 0))


def assemble_sequences(
    pieces_df: DataFrame, id_bytes: int, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Group pieces into rows of ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets``, ``ids``.

    ``ids`` is padded to ``capacity`` unless its length is a power of two, in which case it can be
    batched without padding.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.rpad(ids, capacity * id_bytes, F.lit(pack_ids([pad_id], id_bytes)))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    """Create a broadcast table of integers. Its size is bounded by the capacity and task count."""
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
