import hashlib
from itertools import islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from curblake.llm import queries
from curblake.llm.chunk_table import ChunkCache, flatten_texts
from curblake.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    word_segmenter,
    word_splitter,
)
from curblake.llm.tokens import resolve_tokenizer_path, unpack_ids
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def encode(model):
    model_bytes = Path(model).read_bytes()
    split = word_splitter(model_bytes)
    segment = word_segmenter(model_bytes, 2)

    def encode_by_word(texts):
        words, counts = split(texts)
        ids = segment(words.to_pylist())
        return [unpack_ids(b"".join(islice(ids, count)), 2) for count in counts]

    return encode_by_word


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(st.text(st.sampled_from("    ▁\n\tthea.é") | st.characters(codec="utf-8")))
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(library, encode, texts):
    assert [ids.tolist() for ids in encode(texts)] == list(map(library.encode, texts))


@pytest.mark.parametrize(("max_bytes", "segmented"), [(10_000, "abcd"), (1, "abcad")])
def test_distinct_chunks_are_segmented_once_until_cache_is_full(max_bytes, segmented):
    calls = []

    def segment(chunks):
        calls.extend(chunks)
        return [chunk.upper().encode() * 2 for chunk in chunks]

    def encode(*texts):
        text_bytes, offsets = flatten_texts(list(texts))
        return cache.encode(text_bytes, text_bytes > 0, offsets).to_pylist()

    cache = ChunkCache(segment, max_bytes)
    assert encode(b"aba", b"", b"cb") + encode(b"ad") == [
        b"AABBAA",
        b"",
        b"CCBB",
        b"AADD",
    ]
    assert "".join(calls) == segmented


@pytest.mark.parametrize("at_once", [False, True])
def test_edge_case_round_trip_matches_sentencepiece(spark, model, library, at_once):
    def run_round_trip(rows):
        encoded_df = encode_pieces(documents(spark, rows), model, round_trip=at_once)
        return encoded_df if at_once else decode_pieces(encoded_df, model)

    result = run_round_trip(make_edge_case_rows())
    encoded_rows = [
        (doc_id, library.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library.decode(ids) or "") for doc_id, ids in encoded_rows
    ]
    assert collect_multiset(result, "doc_id", "ids", "decoded") == collect_multiset(
        expected
    )
    assert_extra_columns_preserved(result, "ids", "decoded")
    assert run_round_trip([]).collect() == []


def test_small_block_encoding_matches_sentencepiece(
    spark, model, library, sample_texts
):
    docs_df = documents(spark, list(sample_texts.items())).repartition(5)
    encoded_df = encode_pieces(docs_df, model, keep_text=False, block_bytes=1)
    assert "text" not in encoded_df.columns
    expected = collect_multiset(
        (doc_id, library.encode(text)) for doc_id, text in sample_texts.items()
    )
    assert collect_multiset(encoded_df, "doc_id", "ids") == expected


def test_decoding_ignores_null_ids(spark, model, library):
    df = make_df(spark, "ids array<int>", [(None,), ([None, *library.encode("a b")],)])
    assert collect_multiset(decode_pieces(df, model), "decoded") == collect_multiset(
        [("",), ("a b",)]
    )


def test_rejects_model_with_pieces_spanning_whitespace(spark, model, tmp_path):
    piece = "of▁the".encode()
    proto_entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(Path(model).read_bytes() + proto_entry)
    with pytest.raises(ValueError, match="cross white space"):
        encode_pieces(documents(spark, []), str(tmp_path / "crossing.model"))


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample_texts, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text)
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = collect_multiset(compute_digests(*row) for row in sample_texts.items())
    assert collect_multiset(queries.piece_round_trip(spark, sample_dir)) == expected
