"""Near-duplicate document detection using SimHash (Charikar, 2002).

Similar texts get 64-bit fingerprints with a small Hamming distance. Documents are first
deduplicated by fingerprint, so any number of exact duplicates collapses to one row. Pigeonring
filtering finds edges between similar fingerprints, and each connected component forms a group.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.llm.documents import document_key, join_by_key, text_or_empty
from curblake.llm.pigeonring import find_hamming_edges
from curblake.llm.udfs import make_scalar_udf
from curblake.operators.graphs import connected_components
from curblake.operators.skew import salted_left_join
from curblake.sources.scratch import materialize, temporary_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 16_384


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash fingerprint of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. Text shorter than ``shingle_words`` words is
    treated as a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
    majority = bit_counts > (len(words) - size + 1) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; texts with no
    words get no special handling. Returns one row per input row, including duplicates and rows with
    a null id. A group containing only null ids has a null ``component_id``.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    joined = salted_left_join(fingerprints, representatives, "fingerprint", "key")
    return joined.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, unchanged.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    candidates = join_by_key(
        docs,
        document_key(),
        representatives.select("leader.key").distinct(),
        "left_semi",
    )
    selected_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return candidates.groupBy("key").agg(selected_row.alias("row")).select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash_udf = make_scalar_udf(
        docs.sparkSession, partial(simhash, shingle_words=shingle_words), "long"
    )
    fingerprint = simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
    return materialize(docs.select("doc_id", document_key().alias("key"), fingerprint))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest (``key``, ``doc_id``) in its group."""
    with temporary_scratch(fingerprints.sparkSession) as scratch:
        first_doc = F.min(F.struct("key", "doc_id")).alias("first")
        nodes = scratch.materialize(
            fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(first_doc)
        )
        edges = find_hamming_edges(
            nodes.select(F.col("node").alias("value")), max_distance, scratch
        )
        members = scratch.materialize(
            connected_components(nodes, edges).drop("component_size")
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        joined = salted_left_join(members, representatives, "component", "node")
        return materialize(joined.select(F.col("node").alias("fingerprint"), "leader"))
