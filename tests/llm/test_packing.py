import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curblake.llm import queries
from curblake.llm.bin_slack import pack_bins, solve_subset_sum
from curblake.llm.packing import assemble_sequences, pack_documents
from curblake.llm.tokens import Vocabulary, resolve_tokenizer_path, unpack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_edge_case_rows,
)

CHARACTERS = st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("  \n\x0b\xa0\u0301'sΣAé1.)<") | CHARACTERS, max_size=30
        )
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, library_ids, texts):
    assert [unpack_ids(ids, 2).tolist() for ids in encode(texts)] == list(
        map(library_ids, texts)
    )


def test_mixed_unicode_and_special_tokens_match_reference_tokenizer(
    encode, library_ids
):
    fragments = [
        *" \n\x1c\x85\xa0\u0301\u030c'sJÉß1.)<ª",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = list(map("".join, itertools.product(fragments, repeat=3)))
    assert [unpack_ids(ids, 2).tolist() for ids in encode(texts)] == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_vocabulary_encodes_whole_texts():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    vocabulary = Vocabulary.load(path, end_id=70_000)
    tokenizer = Tokenizer.from_file(path)
    encode = vocabulary.encoder()
    for text in EDGE_CASE_TEXTS[1:]:
        ids = unpack_ids(encode([text])[0], vocabulary.id_bytes).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(4)
    for _ in range(300):
        length_counts = {
            length: rng.randrange(7) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randrange(100)
        choices = itertools.product(
            *(
                [size * n for n in range(count + 1)]
                for size, count in length_counts.items()
            )
        )
        subset = solve_subset_sum(length_counts.items(), capacity)
        assert sum(subset.elements()) == max(
            total for total in map(sum, choices) if total <= capacity
        )
        assert subset <= Counter(length_counts)


def test_bin_packing_covers_all_items_with_bounded_pattern_count():
    rng = random.Random(5)
    length_counts = {length: rng.randrange(10**12) for length in range(1, 257)}
    patterns = pack_bins(length_counts, 256)
    packed = Counter()
    for pattern in patterns:
        packed.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.counts.items()
            }
        )
    assert (
        packed == length_counts
        and len(patterns) < 1_000
        and max(p.fill for p in patterns) == 256
    )
    assert [p.fill for p in pack_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)] == [10, 10]


def get_sequence_lengths(pieces, capacity):
    """Return token counts per sequence, asserting no gaps, missing sequences or overflow."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_sample_packing_is_lossless_and_near_optimal(
    spark, sample_dir, sample_texts, library_ids
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    ids = {
        doc_id: np.array(library_ids(text), "<u4")
        for doc_id, text in sample_texts.items()
    }
    offsets = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert len(get_sequence_lengths(pieces, 4096)) <= sum(offsets.values()) / 4096 + 2
    assert len(pieces) < 1.01 * sum(-(-size // 4096) for size in offsets.values())


def test_splits_uniform_length_documents_to_avoid_padding(
    without_broadcasts, vocabulary
):
    docs = documents(without_broadcasts, [(n, "a " * 8) for n in range(800)])
    assert (
        get_sequence_lengths(pack_documents(docs, vocabulary, 16).collect(), 16)
        == [16] * 450
    )
    assert (
        get_sequence_lengths(
            pack_documents(docs, vocabulary, 16, max_slack=1).collect(), 16
        )
        == [9] * 800
    )


def test_packs_and_assembles_edge_case_rows_regardless_of_order(
    spark, vocabulary, library_ids
):
    rows = [*make_edge_case_rows(3_000), (60, "a " * 63), (61, "a " * 127)]
    pieces = pack_documents(documents(spark, rows), vocabulary, 64)
    assert collect_multiset(pieces) == collect_multiset(
        pack_documents(documents(spark, rows[::-1]), vocabulary, 64)
    )
    lengths = get_sequence_lengths(pieces.collect(), 64)
    token_counts = Counter()
    for sequence in assemble_sequences(pieces, 2, pad_id=65_000, capacity=64).collect():
        ids, length = (
            unpack_ids(sequence.ids, 2).tolist(),
            lengths[sequence.sequence_id],
        )
        assert ids[length:] == [65_000] * (64 - length) * (length.bit_count() > 1)
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], length]
        ):
            token_counts.update((doc_id, token) for token in ids[start:end])
    assert token_counts == Counter(
        (doc_id, token) for doc_id, text in rows for token in library_ids(text)
    )
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
