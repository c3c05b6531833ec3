"""A cache that maps distinct text chunks to their token ids.

When no token spans a chunk boundary, a text's token ids are the concatenation of its chunks' ids.
Words repeat so often that tokenizing each distinct word once avoids most of the tokenizer's work.

This cache is local to one task. ``chunk_join`` distributes a corpus-wide table across tasks.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from curblake.llm.compact import strings_to_buffers, strings_from_buffers

MAX_BYTES = 128 << 20
_ENTRY_BYTES = 140


class ChunkCache:
    """A cache of packed token ids by chunk. ``tokenize`` computes ids for a list of cache misses.

    The cache is cleared once it exceeds ``max_bytes``, which does not affect results.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int = MAX_BYTES,
    ):
        self._segment = tokenize
        self._max_bytes = max_bytes
        self._ids: dict[str, bytes] = {}
        self._bytes = 0

    def encode(
        self, text_bytes: np.ndarray, is_boundary: np.ndarray, text_offsets: np.ndarray
    ) -> pa.Array:
        """Return the packed token ids of each text. Takes the same arguments as ``split_chunks``."""
        chunks, chunk_offsets = split_chunks(text_bytes, is_boundary, text_offsets)
        encoded = chunks.dictionary_encode()
        ids, id_offsets = strings_to_buffers(
            self.look_up(encoded.dictionary).take(encoded.indices)
        )
        return strings_from_buffers(ids, id_offsets[chunk_offsets], pa.large_binary())

    def look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, tokenizing and caching any misses."""
        if self._bytes > self._max_bytes:
            self._ids, self._bytes = {}, 0
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._ids.get, chunks), object, len(chunks))
        is_miss = np.equal(ids, None)
        if misses := chunks[is_miss].tolist():
            ids[is_miss] = new_ids = np.fromiter(
                self._segment(misses), object, len(misses)
            )
            self._ids.update(zip(misses, new_ids))
            self._bytes += (
                _ENTRY_BYTES * len(misses)
                + sum(map(len, misses))
                + sum(map(len, new_ids))
            )
        return pa.array(ids, pa.large_binary())


def flatten_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def split_chunks(
    text_bytes: np.ndarray, is_boundary: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 ``text_bytes`` and return the chunks and each text's offset in the chunk array.

    Consecutive ``text_offsets`` delimit the texts. Chunks also start wherever ``is_boundary`` is set.
    """
    is_start = np.append(is_boundary, True)
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return strings_from_buffers(text_bytes, starts, pa.large_string()), np.searchsorted(
        starts, text_offsets
    )
