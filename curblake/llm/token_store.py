"""Sharded, compressed storage for token ids, with random access to individual documents.

::

    shards/000012-0000.zst   token ids in ascending doc_id order, in seekable zstd frames
    catalog/                 Parquet table mapping each document to its shard and slot

Shards are self-describing: their metadata holds the token id width and an index of document ids and
lengths. Tasks write each shard to a temporary path and then rename it, so retries are idempotent.
Spark commits the catalog last, and only shards listed in the catalog are part of the store.

Tasks access shards through PyArrow, so the store can be on a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curblake.llm.documents import text_or_empty
from curblake.llm.seekable import SeekableReader, SeekableWriter
from curblake.llm.tokens import Vocabulary, unpack_ids
from curblake.llm.udfs import BATCH_BYTES, limit_arrow_batch_size, cache_per_worker
from curblake.session import shuffle_partitions
from curblake.sources.files import Folder

FRAME_BYTES = 64 << 10
SHARD_BYTES = 512 << 20
SHARD_DOCUMENTS = 500_000

_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_CATALOG_SCHEMA = "doc_id long, shard string, slot long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    frame_bytes: int = FRAME_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize documents, append an EOS token to each, and write them to a new store at ``path``.

    All rows are stored, including duplicates, sorted by ``doc_id`` (nulls last) and then by text.
    Empty text is stored as just the EOS token. Raises ``FileExistsError`` if ``path`` is not empty.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    limit_arrow_batch_size(spark)
    shards_uri = f"{folder.uri}/shards"
    get_encoder = cache_per_worker(spark, vocabulary.encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        rows = (
            zip(batch[0].to_pylist(), encode(batch[1].to_pylist())) for batch in batches
        )
        encoded = chain.from_iterable(rows)
        for shard_number, first_doc in enumerate(encoded):
            shard_name = f"{TaskContext.get().partitionId():06d}-{shard_number:04d}.zst"
            shard_docs = _take_shard(chain([first_doc], encoded), shard_bytes)
            yield _write_shard(
                shards_uri, shard_name, shard_docs, vocabulary.id_bytes, frame_bytes
            )

    # Sort before tokenizing: range partitioning evaluates its input twice to sample the boundaries.
    sort_key = F.col("doc_id").asc_nulls_last()
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    sorted_texts.mapInArrow(write_partition, _CATALOG_SCHEMA).write.parquet(
        f"{path}/catalog"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents from the store, or only those whose ``doc_id`` is in ``doc_ids``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, packed as
    four bytes per token regardless of the stored width. Only frames containing the requested
    documents are decompressed, and reading a corrupt frame fails the job. Null, duplicate and
    unknown values in ``doc_ids`` are ignored.
    """
    shards_uri = f"{Folder(spark, path).uri}/shards"
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{path}/catalog")
    shard_sizes = catalog.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    tasks = shard_sizes.select("shard", base_offset.alias("base"))
    if doc_ids is not None:
        matched = catalog.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        slots = F.array_sort(F.collect_list("slot")).alias("slots")
        tasks = tasks.join(matched.groupBy("shard").agg(slots), "shard")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{shards_uri}/{task['shard']}", task["base"], task.get("slots")
            )

    limit_arrow_batch_size(spark)
    return tasks.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _take_shard(encoded: Iterator[tuple], shard_bytes: int) -> Iterator[tuple]:
    """Yield documents until the shard reaches its byte or document limit."""
    total_bytes = 0
    for doc_count, (doc_id, ids) in enumerate(encoded, 1):
        yield doc_id, ids
        total_bytes += len(ids)
        if total_bytes >= shard_bytes or doc_count == SHARD_DOCUMENTS:
            return


def _write_shard(
    folder_uri: str,
    shard_name: str,
    documents: Iterable[tuple],
    id_bytes: int,
    frame_bytes: int,
) -> pa.RecordBatch:
    """Write one shard and return its catalog rows."""
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{shard_name}.{uuid.uuid4().hex}"
    index_entries = []
    with fs.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, frame_bytes)
        for doc_id, ids in documents:
            writer.add(ids)
            index_entries.append(
                (doc_id or 0, doc_id is not None, len(ids) // id_bytes)
            )
        index = np.array(index_entries, _INDEX_DTYPE)
        writer.finish(bytes([id_bytes]) + index.tobytes())
    fs.move(temp_path, f"{folder}/{shard_name}")
    columns = [
        _doc_ids(index),
        [shard_name] * len(index),
        np.arange(len(index)),
        index["n_tokens"],
    ]
    return pa.record_batch(columns, ["doc_id", "shard", "slot", "n_tokens"])


def _read_shard(
    uri: str, base_offset: int, slots: list[int] | None
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as stream:
        reader = SeekableReader(stream)
        metadata = reader.note()
        id_bytes = metadata[0]
        index = np.frombuffer(metadata, _INDEX_DTYPE, offset=1)
        lengths = index["n_tokens"]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        selected_slots = np.arange(len(index)) if slots is None else np.array(slots)
        batch_ids = np.cumsum(lengths[selected_slots]) * 4 // BATCH_BYTES
        for batch in np.split(selected_slots, np.flatnonzero(np.diff(batch_ids)) + 1):
            ranges = zip(
                (starts[batch] * id_bytes).tolist(), (ends[batch] * id_bytes).tolist()
            )
            unpacked = (
                unpack_ids(reader.read(start, end), id_bytes) for start, end in ranges
            )
            ids = pa.array(
                [values.astype("<u4").tobytes() for values in unpacked], pa.binary()
            )
            columns = [
                _doc_ids(index[batch]),
                base_offset + starts[batch],
                lengths[batch],
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _doc_ids(index: np.ndarray) -> pa.Array:
    return pa.array(index["doc_id"].copy(), mask=~index["has_id"])
