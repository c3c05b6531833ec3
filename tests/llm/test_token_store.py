import io
import random
import struct
import zlib

import numpy as np
import pytest
import xxhash
import zstandard

from curblake.llm import queries
from curblake.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from curblake.llm.token_store import read_token_store, write_token_store
from curblake.llm.tokens import pack_ids
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows, prose
from tests.support import make_df

RECORDS = [
    random.Random(seed).randbytes(size)
    for seed, size in enumerate([10, 80, 30, 0, 350, 100, 1])
]


def make_seekable_file():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=100)
    for record in RECORDS:
        writer.add(record)
    writer.finish(b"note")
    return stream.getvalue()


def decompress_zstd(content):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


def iter_expected_records(rows, library_ids):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = library_ids(text)
        yield doc_id, offset, len(ids), pack_ids(ids, 4)
        offset += len(ids)


def test_file_conforms_to_zstd_seekable_format():
    content = make_seekable_file()
    uncompressed = b"".join(RECORDS)
    num_frames, flags, magic = struct.unpack("<IBI", content[-9:])
    table_offset = len(content) - 17 - 12 * num_frames
    assert (flags, magic) == (0x80, 0x8F92EAB1) and decompress_zstd(
        content
    ) == uncompressed
    assert struct.unpack_from("<II", content, table_offset) == (
        0x184D2A5E,
        12 * num_frames + 9,
    )
    offset, sizes = 0, []
    for compressed_size, size, checksum in struct.iter_unpack(
        "<III", content[table_offset + 8 : -9]
    ):
        frame_data = decompress_zstd(content[offset : offset + compressed_size])
        assert (len(frame_data), xxhash.xxh64_intdigest(frame_data) % 2**32) == (
            size,
            checksum,
        )
        offset = offset + compressed_size
        sizes = [*sizes, size]
    assert offset == table_offset and sizes == [90, 30, 100, 100, 100, 50, 100, 1, 0]

    reader = SeekableReader(io.BytesIO(content))
    assert reader.note() == b"note"
    assert all(
        reader.read(start, start + 130) == uncompressed[start : start + 130]
        for start in range(440)
    )


def test_corrupt_file_raises_error():
    content = make_seekable_file()
    # Deliberately truncate the file or corrupt a checksum in its seek table.
    for corrupted in (b"", content[:-3], content[:-25] + b"\0\0\0\0" + content[-21:]):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(corrupted)).read(0, 571)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, vocabulary, library_ids
):
    rows = make_edge_case_rows(3_000) + [
        (doc_id, prose(doc_id)) for doc_id in range(100, 160)
    ]
    path = tmp_path / "a b%"
    write_token_store(
        documents(spark, rows),
        vocabulary,
        str(path),
        frame_bytes=900,
        shard_bytes=4_000,
    )
    expected = list(iter_expected_records(rows, library_ids))
    assert collect_multiset(read_token_store(spark, str(path))) == collect_multiset(
        expected
    )
    shards = sorted((path / "shards").iterdir())
    assert len(shards) > 5
    stored_ids = np.frombuffer(
        b"".join(decompress_zstd(shard.read_bytes()) for shard in shards), "<u2"
    )
    assert stored_ids.astype("<u4").tobytes() == b"".join(row[3] for row in expected)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), vocabulary, str(path))


def test_reads_only_frames_of_requested_documents(
    spark, tmp_path, vocabulary, library_ids
):
    rows = [(doc_id, prose(doc_id)) for doc_id in range(30)]
    write_token_store(
        documents(spark, rows), vocabulary, str(tmp_path), frame_bytes=1_000
    )
    first_shard = min((tmp_path / "shards").iterdir())
    # Deliberately corrupt the first frame.
    first_shard.write_bytes(
        first_shard.read_bytes()[:40] + b"damage" + first_shard.read_bytes()[46:]
    )
    requested_df = make_df(spark, "doc_id long", [(5,), (5,), (29,), (404,), (None,)])
    expected = [
        row for row in iter_expected_records(rows, library_ids) if row[0] in (5, 29)
    ]
    assert collect_multiset(
        read_token_store(spark, str(tmp_path), requested_df)
    ) == collect_multiset(expected)
    with pytest.raises(Exception, match="damaged"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_store(spark, tmp_path, vocabulary):
    write_token_store(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_sample_round_trips_exactly(spark, sample_dir, sample_texts, library_ids):
    records = iter_expected_records(sample_texts.items(), library_ids)
    expected = [(*row, zlib.crc32(ids)) for *row, ids in records]
    assert collect_multiset(
        queries.stored_tokens(spark, sample_dir)
    ) == collect_multiset(expected)
