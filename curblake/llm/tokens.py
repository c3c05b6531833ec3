"""Tokenization with a ``tokenizers`` vocabulary, packing ids as little-endian unsigned integers.

Token ids use two bytes when the vocabulary is small enough, halving shuffle and storage size.
"""

import os
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import attrgetter
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curblake.llm.chunk_table import ChunkCache, flatten_texts
from curblake.llm.documents import text_or_empty
from curblake.llm.udfs import make_batch_udf, make_scalar_udf

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,:;!?)"#$%&*'
_LETTER_RUN = re.compile(f"[{_LETTERS}]+")

# The fast path is used only if it produces the same ids as the full tokenizer for this text.
_PROBE_TEXT = f" Of the  END,\nit's\t12 34\r\n\x0b\x0c(so) . McÉtre {_LETTERS} a{' word'.join(_PUNCTUATION)} "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def pack_ids(ids: Iterable[int], id_bytes: int) -> bytes:
    """Pack token ids as two- or four-byte unsigned integers."""
    return array("H" if id_bytes == 2 else "I", ids).tobytes()


def unpack_ids(ids: bytes, id_bytes: int) -> np.ndarray:
    """Return a zero-copy array view of packed token ids."""
    return np.frombuffer(ids, f"<u{id_bytes}")


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is sent to executors, and its end-of-sequence (EOS) token id."""

    definition: str
    end_id: int
    id_bytes: int

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, 2 if max_id < 2**16 else 4)

    def encoder(self) -> Callable[[Sequence[str]], list[bytes]]:
        """Return a function that encodes each text, untruncated, as packed ids followed by EOS."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        eos = pack_ids([self.end_id], self.id_bytes)

        def encode_text(text: str) -> bytes:
            return pack_ids(
                tokenizer.encode(text, add_special_tokens=False).ids, self.id_bytes
            )

        word_encoder = _build_word_encoder(tokenizer, encode_text, self.id_bytes)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        if word_encoder and word_encoder([probe]) == [encode_text(probe)]:
            return lambda texts: [ids + eos for ids in word_encoder(texts)]
        return lambda texts: [encode_text(text) + eos for text in texts]


def _build_word_encoder(
    tokenizer: Tokenizer, encode_text: Callable[[str], bytes], id_bytes: int
) -> Callable[[Sequence[str]], list[bytes]] | None:
    """Build a fast path for tokenizers that drop whitespace and split words from punctuation.

    Each distinct word is tokenized once and cached. Normalization and pre-tokenization take five
    times as long as subword merging, so the normalized form of each Latin letter is precomputed and
    words made only of those letters go directly to the tokenizer's model. All other words fall back
    to the full pipeline.
    """
    if not tokenizer.pre_tokenizer:
        return None
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize_word = tokenizer.model.tokenize
    char_map = [
        "".join(part for part, _ in pre_tokenize(normalize(chr(code))))
        for code in range(256)
    ]

    def encode_words(words: list[str]) -> list[bytes]:
        get_id = attrgetter("id")
        return [
            (
                pack_ids(map(get_id, tokenize_word(word.translate(char_map))), id_bytes)
                if is_latin_word
                else encode_text(word)
            )
            for word, is_latin_word in zip(words, map(_LETTER_RUN.fullmatch, words))
        ]

    cache = ChunkCache(encode_words)
    return lambda texts: cache.encode(*_split_words(texts)).to_pylist()


def _split_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' bytes without ASCII whitespace, a word boundary mask and the text bounds.

    Words are split at whitespace and wherever punctuation follows a letter.
    """
    encoded = [text.encode() for text in texts]
    text_bytes, bounds = flatten_texts(
        [text.translate(None, string.whitespace.encode()) for text in encoded]
    )
    raw_bytes = b"".join([b" ", *encoded])
    is_space, is_letter, is_punctuation = (
        np.frombuffer(
            raw_bytes.translate(bytes(chr(code) in chars for code in range(256))), bool
        )
        for chars in (string.whitespace, string.ascii_letters, _PUNCTUATION)
    )
    is_boundary = is_space[:-1] | is_letter[:-1] & is_punctuation[1:]
    return text_bytes, is_boundary[~is_space[1:]], bounds


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, packed ``ids`` and ``n_tokens``. Empty text yields only EOS."""
    encode_udf = make_batch_udf(docs.sparkSession, vocabulary.encoder, "binary")
    encoded = docs.select("doc_id", encode_udf(text_or_empty()).alias("ids"))
    return encoded.withColumn(
        "n_tokens", (F.length("ids") / vocabulary.id_bytes).cast("long")
    )


def ids_crc32(spark: SparkSession, ids: Column, id_bytes: int) -> Column:
    """Compute the CRC-32 of packed ids cast to uint32, so it is independent of the stored width."""

    def compute_checksum(packed: bytes) -> int:
        return zlib.crc32(unpack_ids(packed, id_bytes).astype("<u4"))

    return make_scalar_udf(spark, compute_checksum, "long")(ids)
