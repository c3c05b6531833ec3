import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curblake.llm import compact
from curblake.llm.chunk_join import ChunkingSpec, encode_by_chunks
from curblake.llm.tokens import pack_ids
from tests.llm.corpus import collect_multiset

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_code_point_chunking(log_path) -> ChunkingSpec:
    """Build a spec that encodes words as code points and logs segmented words to ``log_path``."""

    def split(texts):
        words = [text.split() for text in texts]
        return pa.array(sum(words, []), pa.large_string()), np.array(
            list(map(len, words))
        )

    def segment(words):
        with log_path.open("a") as log_file:
            log_file.write(" ".join(words) + "\n")
        return [pack_ids(map(ord, word), 4) for word in words]

    return ChunkingSpec(lambda: split, lambda: segment, 4)


@pytest.fixture
def short_batches(spark):
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 7)
    yield
    spark.conf.set(ARROW_BATCH_SIZE_KEY, original_batch_size)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1)), st.lists(st.binary()), st.integers(0, 3))
def test_pack_unpack_round_trip(numbers, strings, offset):
    packed = compact.pack_numbers(np.array(numbers, np.int64))
    assert compact.unpack_numbers(packed).tolist() == numbers
    packed = compact.pack_strings(pa.array(strings, pa.large_binary())[offset:])
    assert (
        compact.unpack_strings(packed, pa.large_binary()).to_pylist()
        == strings[offset:]
    )


@pytest.mark.parametrize("block_bytes", [1, 1_000, 1 << 20])
def test_segments_each_distinct_word_once(spark, short_batches, tmp_path, block_bytes):
    texts = [
        f"the w{i % 90} the 😀{i}" if i % 3 else "the same copy" for i in range(300)
    ]
    rows = list(enumerate([*[""] * 30, *texts, None]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = encode_by_chunks(
        docs, make_code_point_chunking(tmp_path / "log"), block_bytes=block_bytes
    )
    expected = [
        (i, text, list(map(ord, (text or "").replace(" ", "")))) for i, text in rows
    ]
    assert collect_multiset(encoded) == collect_multiset(expected)
    assert sorted((tmp_path / "log").read_text().split()) == sorted(
        set(" ".join(texts).split())
    )


def test_preserves_passthrough_column_names_types_and_values(spark, tmp_path):
    schema = (
        "block decimal(9,2), text string, `a.b` map<string,int>, rows array<struct<c0: date>>, "
        "n_chunks timestamp, c1 timestamp_ntz, shard binary, ids string"
    )
    noon = datetime.datetime(2024, 1, 2, 12)
    record = (
        Decimal("1.50"),
        "a b",
        {"k": 1},
        [(noon.date(),)],
        noon,
        noon,
        b"\0",
        "replaced",
    )
    docs = spark.createDataFrame([record, record, (None,) * 8], schema).withColumn(
        "chunks", F.lit(1)
    )
    encoded = encode_by_chunks(docs, make_code_point_chunking(tmp_path / "log"))
    assert encoded.dtypes == [*docs.drop("ids").dtypes, ("ids", "array<int>")]
    expected = [
        (*row, [97, 98] if row.text else []) for row in docs.drop("ids").collect()
    ]
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(expected, key=str)
