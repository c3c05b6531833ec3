"""Tokenize a corpus by joining it against a sharded lookup table of its distinct chunks.

1. Split: texts are read in blocks of bounded size. Each block is dictionary-encoded into its
   distinct chunks and a chunk code for every position in its texts.
2. Segment: chunks are hash-partitioned, so all copies of a chunk go to the same shard, where it is
   segmented once for the whole corpus.
3. Join: token ids are shuffled back and joined to each block's positions. Positions are stored in
   a table bucketed by block, so they are never shuffled.

Each word is shuffled once per block regardless of frequency, so common words and duplicate texts
do not create hot keys. Nothing is broadcast, and the query plan is the same at any scale.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from curblake.llm import compact
from curblake.llm.chunk_table import ChunkCache
from curblake.llm.documents import text_or_empty
from curblake.llm.tokens import unpack_ids
from curblake.llm.udfs import limit_arrow_batch_size, cache_per_worker
from curblake.session import shuffle_partitions
from curblake.sources.scratch import get_app_scratch_dir

BLOCK_BYTES = 48 << 20
MIN_SHARDS = 256

Split = Callable[[Sequence[str]], tuple[pa.Array, np.ndarray]]
Segment = Callable[[list[str]], Iterable[bytes]]
Decode = Callable[[Sequence[np.ndarray | None]], list[str]]


@dataclass(frozen=True)
class ChunkingSpec:
    """Factories for chunk-based tokenization, each called once per worker.

    A ``Split`` returns the ordered chunks of a batch of texts and the chunk count per text. A
    ``Segment`` returns each chunk's token ids, packed at ``id_bytes`` bytes per id. If ``decoder``
    is set, the output also has a ``decoded`` column with the detokenized text.
    """

    splitter: Callable[[], Split]
    segmenter: Callable[[], Segment]
    id_bytes: int
    decoder: Callable[[], Decode] | None = None


def encode_by_chunks(
    docs: DataFrame,
    spec: ChunkingSpec,
    keep_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Output columns overwrite any of the same name."""
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    num_shards = max(MIN_SHARDS, shuffle_partitions(spark))
    added_columns = ["ids", "decoded"] if spec.decoder else ["ids"]
    dropped_columns = added_columns if keep_text else [*added_columns, "text"]
    # Alias input columns by position to avoid name collisions with internal columns.
    aliases = [f"c{index}" for index in range(len(docs.columns))]
    passthrough = {
        alias: name
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in dropped_columns
    }
    texts = (
        docs.select("*", text_or_empty())
        .toDF(*aliases, "text")
        .select(*passthrough, "text")
    )

    # A block's chunks and positions must come from the same split, even if a task is retried.
    chunked = _split_into_chunks(texts, spec, num_shards, block_bytes)
    blocks = get_app_scratch_dir(spark).bucketed(
        chunked, "block", shuffle_partitions(spark)
    )
    chunks = blocks.where(F.col("shard").isNotNull()).select("block", "shard", "chunks")
    positions = blocks.where(F.col("shard").isNull()).select(
        "block", "rows", "positions"
    )
    joined = _join_chunk_ids(positions, _segment(chunks, spec), spec, num_shards)
    return joined.toDF(*passthrough.values(), *added_columns)


def _split_into_chunks(
    texts: DataFrame, spec: ChunkingSpec, num_shards: int, block_bytes: int
) -> DataFrame:
    """For each ``block``, emit its ``chunks`` per ``shard`` and its ``rows`` with positions."""
    splitter = cache_per_worker(texts.sparkSession, spec.splitter)
    row_schema = StructType(
        [StructField(field.name, field.dataType) for field in texts.schema[:-1]]
    )
    schema = StructType.fromDDL(
        "block long, shard int, chunks binary, positions binary"
    )
    schema.add("rows", ArrayType(row_schema.add("n_chunks", "long")))
    arrow_schema = to_arrow_schema(schema)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, first_batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            block_batches = _take_block(chain([first_batch], batches), block_bytes)
            for batch in _split_block(block_batches, splitter(), num_shards):
                nulls = pa.nulls(len(batch))
                columns = (
                    batch[n] if n in batch.schema.names else nulls
                    for n in schema.names[1:]
                )
                output = pa.record_batch(
                    [pa.repeat(block_id, len(batch)), *columns], schema.names
                )
                yield output.cast(arrow_schema)
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(split_partition, schema)


def _take_block(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches until their total size reaches ``block_bytes``."""
    total_bytes = 0
    while total_bytes < block_bytes and (batch := next(batches, None)) is not None:
        total_bytes += batch.nbytes
        yield batch


def _split_block(
    batches: Iterable[pa.RecordBatch], split: Split, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Encode chunks as ``rank * num_shards + shard``, ranked by frequency to keep codes compact."""
    row_batches, encoded = [], []
    for batch in batches:
        chunks, counts = split(batch["text"].to_pylist())
        row_batches.append(
            batch.append_column("n_chunks", pa.array(counts)).drop_columns("text")
        )
        encoded.append(chunks.dictionary_encode())
    merged = pa.concat_arrays(encoded)
    dictionary = merged.dictionary
    indices = merged.indices.to_numpy()
    hashes = map(
        xxhash.xxh32_intdigest, dictionary.cast(pa.large_binary()).to_numpy(False)
    )
    shard_ids = np.fromiter(hashes, np.int64, len(dictionary)) % num_shards
    order = np.lexsort((-np.bincount(indices), shard_ids))
    used_shards, shard_offsets, sizes = np.unique(
        shard_ids[order], return_index=True, return_counts=True
    )
    packed = [
        compact.pack_strings(dictionary.take(order[i : i + n]))
        for i, n in zip(shard_offsets, sizes)
    ]
    yield pa.record_batch(
        {"shard": used_shards.astype(np.int32), "chunks": pa.array(packed, pa.binary())}
    )

    chunk_codes = shard_ids.copy()
    chunk_codes[order] += (
        np.arange(len(order)) - np.repeat(shard_offsets, sizes)
    ) * num_shards
    batch_offsets = compact.sizes_to_offsets(list(map(len, encoded)))
    for row_batch, start, end in zip(row_batches, batch_offsets, batch_offsets[1:]):
        row_list = pa.ListArray.from_arrays(
            [0, len(row_batch)], row_batch.to_struct_array()
        )
        positions = compact.pack_numbers(chunk_codes[indices[start:end]])
        yield pa.record_batch({"rows": row_list, "positions": [positions]})


def _segment(chunks: DataFrame, spec: ChunkingSpec) -> DataFrame:
    """Replace ``chunks`` with their token ``ids``. Each task streams its shards sequentially."""
    spark = chunks.sparkSession
    segmenter = cache_per_worker(spark, spec.segmenter)
    schema = StructType.fromDDL("block long, shard int, ids binary")
    arrow_schema = to_arrow_schema(schema)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, shard_rows in groupby(rows, itemgetter("shard")):
            cache = ChunkCache(segmenter())
            for row in shard_rows:
                ids = cache.look_up(
                    compact.unpack_strings(row["chunks"], pa.large_string())
                )
                output_row = {**row, "ids": compact.pack_strings(ids)}
                yield pa.RecordBatch.from_pylist([output_row], arrow_schema)

    # Set the partition count explicitly; AQE would coalesce this small shuffle into too few tasks.
    partitioned = chunks.repartition(
        shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard")
    return partitioned.mapInArrow(segment_partition, schema)


def _join_chunk_ids(
    positions: DataFrame, lookup: DataFrame, spec: ChunkingSpec, num_shards: int
) -> DataFrame:
    """Rebuild each block's rows, looking up the token ids of the chunk at each position."""
    schema = (
        positions.schema["rows"]
        .dataType.elementType[:-1]
        .add("ids", ArrayType(IntegerType()))
    )
    id_bytes, decoder = spec.id_bytes, None
    if spec.decoder:
        decoder = cache_per_worker(lookup.sparkSession, spec.decoder)
        schema.add("decoded", "string")
    arrow_schema = to_arrow_schema(schema)

    def join_block(block_rows: pa.Table, block_lookup: pa.Table) -> pa.Table:
        shard_arrays = [
            compact.unpack_strings(x, pa.large_binary())
            for x in block_lookup["ids"].to_pylist()
        ]
        shard_offsets = np.zeros(num_shards, np.int64)
        shard_offsets[block_lookup["shard"].to_numpy()] = compact.sizes_to_offsets(
            list(map(len, shard_arrays))
        )[:-1]
        ids_by_chunk = pa.chunked_array(
            shard_arrays, pa.large_binary()
        ).combine_chunks()
        output_batches = []
        for row_list, packed_codes in zip(block_rows["rows"], block_rows["positions"]):
            batch = pa.RecordBatch.from_struct_array(row_list.values)
            ranks, shard_ids = np.divmod(
                compact.unpack_numbers(packed_codes.as_py()), num_shards
            )
            buffer, byte_offsets = compact.strings_to_buffers(
                ids_by_chunk.take(shard_offsets[shard_ids] + ranks)
            )
            row_offsets = (
                byte_offsets[compact.sizes_to_offsets(batch["n_chunks"].to_numpy())]
                // id_bytes
            )
            ids = pa.ListArray.from_arrays(
                row_offsets, unpack_ids(buffer, id_bytes).astype(np.int32)
            )
            batch = batch.append_column("ids", ids).drop_columns("n_chunks")
            if decoder:
                batch = batch.append_column(
                    "decoded", pa.array(decoder()(ids.to_numpy(False)))
                )
            output_batches.append(batch)
        return pa.Table.from_batches(output_batches).cast(arrow_schema)

    lookup_by_block = lookup.repartition(
        shuffle_partitions(lookup.sparkSession), "block"
    ).groupBy("block")
    return (
        positions.groupBy("block")
        .cogroup(lookup_by_block)
        .applyInArrow(join_block, schema)
    )
