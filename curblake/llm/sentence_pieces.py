"""SentencePiece encoding via a deduplicated chunk table, and decoding.

SentencePiece represents whitespace with the marker U+2581. If no piece has a marker after a
non-marker character, no piece spans a word boundary. Each text can then be normalised and split into
marker-prefixed words, each distinct word segmented once, and the ids joined back by position.
The result is identical to encoding the whole text with SentencePiece directly.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curblake.llm.chunk_join import (
    BLOCK_BYTES,
    ChunkingSpec,
    Decode,
    Segment,
    Split,
    encode_by_chunks,
)
from curblake.llm.chunk_table import split_chunks, flatten_texts
from curblake.llm.tokens import pack_ids
from curblake.llm.udfs import make_batch_udf

_SPACE_MARKER = "▁".encode()
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")

# A serialised normaliser spec with no character map, dummy prefix or whitespace removal.
# Appending it to a model overrides these three fields through standard protobuf merge semantics.
_IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(
    docs_df: DataFrame,
    model_path: str,
    keep_text: bool = True,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode ``text`` into an ``ids`` column of piece ids, without BOS/EOS tokens or sampling.

    Each row's ids depend only on its text, and duplicate rows are preserved. Null or empty text
    produces no ids. Raises ``ValueError`` if the model has pieces that span word boundaries. Retained
    columns are written to scratch space, so disable ``keep_text`` when only the ids are needed.

    ``round_trip`` also adds the output of ``decode_pieces``, without a second Python worker per task.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if any(
        map(
            _CROSS_WORD_PATTERN.search,
            processor.id_to_piece(list(range(processor.vocab_size()))),
        )
    ):
        raise ValueError(
            f"Pieces of {model_path} cross white space, so texts cannot be cut there."
        )
    id_bytes = 2 if processor.vocab_size() <= 2**16 else 4
    decoder_factory = partial(piece_decoder, model) if round_trip else None
    chunking_spec = ChunkingSpec(
        partial(word_splitter, model),
        partial(word_segmenter, model, id_bytes),
        id_bytes,
        decoder_factory,
    )
    return encode_by_chunks(docs_df, chunking_spec, keep_text, block_bytes)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, treating null arrays as empty and skipping null ids."""
    model = Path(model_path).read_bytes()
    decode_udf = make_batch_udf(
        encoded_df.sparkSession, partial(piece_decoder, model), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf(F.col("ids")))


def word_splitter(model: bytes) -> Split:
    """Return a function mapping texts to normalised, marker-prefixed words and per-text word counts."""
    normalise = SentencePieceProcessor(model_proto=model).normalize

    def split(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        text_bytes, text_offsets = flatten_texts(
            [normalise(text).encode() for text in texts]
        )
        words, first_word_indices = split_chunks(
            text_bytes, _word_starts(text_bytes), text_offsets
        )
        return words, np.diff(first_word_indices)

    return split


def word_segmenter(model: bytes, id_bytes: int) -> Segment:
    """Return a function that encodes each marker-prefixed word as packed piece ids."""
    segment = SentencePieceProcessor(
        model_proto=model + _IDENTITY_NORMALISER_SPEC
    ).encode
    return lambda words: (
        pack_ids(ids, id_bytes) for ids in segment(words, num_threads=1)
    )


def _word_starts(text_bytes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte positions where a run of space markers starts.

    Consecutive markers stay together with their word because some pieces consist of several markers.
    """
    marker_offsets = np.flatnonzero(text_bytes == _SPACE_MARKER[0])
    marker_offsets = marker_offsets[
        (text_bytes[marker_offsets + 1] == _SPACE_MARKER[1])
        & (text_bytes[marker_offsets + 2] == _SPACE_MARKER[2])
    ]
    is_start = np.zeros(len(text_bytes) + 1, bool)
    is_start[marker_offsets] = True
    is_start[marker_offsets + len(_SPACE_MARKER)] = False
    return is_start[:-1]


def piece_decoder(model: bytes) -> Decode:
    """Return a function that decodes a batch of id arrays into texts."""
    decode = SentencePieceProcessor(model_proto=model).decode

    def decode_row(ids: np.ndarray | None) -> str:
        non_null_ids = [] if ids is None else ids[~np.isnan(ids)].astype(int).tolist()
        return decode(non_null_ids) if non_null_ids else ""

    return lambda batch: list(map(decode_row, batch))
