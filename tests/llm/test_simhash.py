import random
import re

import numpy as np
import pytest
import xxhash

from curblake.llm import queries
from curblake.llm.pigeonring import find_hamming_edges, build_chain_masks
from curblake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from curblake.sources.scratch import temporary_scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import make_df, get_physical_plan


def compute_reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    counts = bits.sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * counts[bit] > len(hashes))


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def is_within_hamming_distance(a, b, distance=2):
    return ((a ^ b) % 2**64).bit_count() <= distance


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", prose(1, 20_000)], ids=len
)
def test_fingerprints_match_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_values_within_distance_have_prefix_viable_chain(distance):
    rng = random.Random(1)
    masks_by_start = build_chain_masks(-1, distance)

    def is_prefix_viable(chain_masks, flipped_bits):
        counts = ((flipped_bits & mask).bit_count() for mask in chain_masks)
        return all(
            count <= length * distance / len(chain_masks)
            for length, count in enumerate(counts, 1)
        )

    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            is_prefix_viable(chain_masks, flipped_bits)
            for chain_masks in masks_by_start
        )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 512), (2, 24), (4, 60)])
def test_hamming_edge_components_match_brute_force(
    without_broadcasts, distance, max_bucket
):
    rng, values = random.Random(distance), set()
    for centre in [0, 2**64 - 1, rng.getrandbits(64)]:
        for _ in range(300):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
            )
    values = {value - 2**63 for value in values}
    with temporary_scratch(without_broadcasts) as scratch:
        values_df = make_df(without_broadcasts, "value long", zip(values))
        edges = find_hamming_edges(values_df, distance, scratch, max_bucket).collect()
    pairs = [
        (a, b)
        for a in values
        for b in values
        if a < b and is_within_hamming_distance(a, b, distance)
    ]
    assert find_reference_components(values, edges) == find_reference_components(
        values, pairs
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in sample_texts.items()
    }
    component_ids = find_reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_within_hamming_distance(fingerprints[a], fingerprints[b])
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_multiset(
        queries.simhash_groups(spark, sample_dir)
    ) == collect_multiset(expected)


def test_deduplication_keeps_one_row_per_group_with_edge_cases_and_skew(
    without_broadcasts,
):
    duplicate_rows = [(doc_id, prose(2).upper()) for doc_id in range(100, 1_500)]
    near_duplicate_row = (70, prose(1, 30_000) + " one more")
    docs_df = documents(
        without_broadcasts,
        [*make_edge_case_rows(), *duplicate_rows, near_duplicate_row],
    )
    groups = collect_multiset(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups.total() == docs_df.count() and groups[50, 50] == 3
    assert all(
        groups[pair] == 1
        for pair in [(3, 0), (None, 0), (None, None), (70, 11), (999, 50)]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_multiset(deduplicated_df, "doc_id", "text") == collect_multiset(
        {(0, None), *(row for row in make_edge_case_rows() if split_words(row[1]))}
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert (
        "Exchange"
        not in get_physical_plan(drop_near_duplicates(docs_df)).partition(
            "ShuffledHashJoin"
        )[0]
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
