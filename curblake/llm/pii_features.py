"""Candidate span generation and feature extraction for PII detection.

Every span of up to ``MAX_TOKENS`` tokens in a line is a candidate, regardless of case or script.
Only the model decides which are entities. ``pii_bounds`` must account for every feature that does
not come from a ``Token`` method.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from curblake.llm.pii_patterns import BASE_KINDS, find_base_spans, extract_digits
from curblake.llm.pii_words import word_class
from curblake.llm.semi_crf import Candidate

MAX_TOKENS = 8
CONTEXT_TOKENS = 4
# Delimiter for multi-token features. It never occurs inside a token.
FEATURE_SEPARATOR = "\t"

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Sr", "Sra")

# Matches a title or initial, an area code, a word with any internal separators, or another symbol.
_TOKEN = re.compile(
    rf"""(?=[A-Z])(?:{"|".join(TITLES)}|[A-Z])\.(?=[ ])
       | \([0-9]{{2,5}}\)
       | \+?\w++(?:(?:[.@:/+%'-]|::|[ ]?[\[(](?:at|dot)[\])][ ]?)\w++)*+
       | \S""",
    re.X,
)
_RUNS = re.compile(r"(AA)A*|(a)a*|0+")
# Matches tokens that may be part of a number, an address or a key.
_STRUCTURED_HINT = re.compile(r"[\d@]|[\[(]at[\])]|\w:|[a-f]{20}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")

# Formats matched against a span's full text.
_FORMAT_PATTERNS = {
    "date": re.compile(
        r"(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d[./][0-3]?\d[./](?:19|20)\d\d"
    ),
    "hex": re.compile(r"[0-9a-f]{20,}"),
    "random": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[\w+/-]{12,}"),
    "ipv6": re.compile(r"(?:[0-9a-f]{1,4}::?){3,7}[0-9a-f]{1,4}", re.I),
    "spelled_at": re.compile(r"[\w.+-]++ ?[\[(]at[\])].+"),
    "digits": re.compile(r"[0-9 -]+"),
}
FORMAT_NAMES = (*BASE_KINDS, *_FORMAT_PATTERNS, "iban")


class Token(NamedTuple):
    """A token's attributes and the features it contributes at each position relative to a span."""

    word: str
    ending: str
    shape: str
    group: str
    size: int
    coded: bool

    def as_near(self) -> list[str]:
        return [f"near={self.word}"] * (len(self.word) > 1)

    def as_previous(self) -> list[str]:
        return [f"previous={self.word}", f"previous_shape={self.shape}"]

    def as_first(self) -> list[str]:
        return [f"first={self.shape}", f"first_class={self.group}"]

    def as_inside(self) -> list[str]:
        return [f"has={self.shape}", *[f"ending={self.ending}"] * bool(self.ending)]

    def as_last(self) -> list[str]:
        return [f"last={self.shape}", f"last_class={self.group}"]

    def as_next(self) -> list[str]:
        return [f"next={self.shape}"]


def tokenize_line(line: str) -> list[str]:
    """Split a line into tokens."""
    return _TOKEN.findall(line)


def build_token(text: str) -> Token:
    """Build a ``Token`` from text. An empty string represents padding beyond the line's ends."""
    word, shape = text.lower(), _word_shape(text)
    suffix = word[-6:] if text.isalpha() else ""
    token_class = word_class(text) or shape
    return Token(
        word,
        suffix,
        shape,
        token_class,
        _length_bucket(text),
        bool(_STRUCTURED_HINT.search(text)),
    )


def generate_candidates(
    line: str, token_ranges: Iterable[tuple[int, int]] | None = None
) -> Iterator[Candidate]:
    """Yield all of a line's candidate spans ordered by start, or only those in ``token_ranges``.

    Each range gives the indices of a span's first and last token.
    """
    matches = list(_TOKEN.finditer(line))
    count = len(matches)
    if token_ranges is None:
        token_ranges = (
            (i, j) for i in range(count) for j in range(i, min(i + MAX_TOKENS, count))
        )

    @lru_cache(maxsize=4 * MAX_TOKENS)
    def get_token(idx: int) -> Token:
        return build_token(matches[idx][0] if 0 <= idx < count else "")

    for first, spans in groupby(token_ranges, lambda token_range: token_range[0]):
        context_features = _context_features(
            [*map(get_token, range(first - CONTEXT_TOKENS, first))]
        )
        for _, last in spans:
            start = matches[first].start()
            end = matches[last].end()
            span_features = _span_features(
                line[start:end], [*map(get_token, range(first, last + 1))]
            )
            is_repeated = get_token(first).word in (
                get_token(first - 1).word,
                get_token(first + 1).word,
            )
            features = (
                *span_features,
                *context_features,
                *get_token(last + 1).as_next(),
                *["echo"] * is_repeated,
            )
            # Intern feature names: training keeps every candidate in memory, and most names repeat.
            yield Candidate(start, end, [*map(_intern, features)])


_intern = lru_cache(maxsize=1 << 16)(str)


@lru_cache(maxsize=None)
def _char_class(char: str) -> str:
    return (
        "0"
        if char.isdecimal()
        else "a" if char.islower() else "A" if char.isalpha() else char
    )


def _word_shape(text: str) -> str:
    """Encode lowercase runs as a, other letter runs as A or AA, and digit runs as their length."""
    return (
        "long" if len(text) > 40 else _compress_shape("".join(map(_char_class, text)))
    )


@lru_cache(maxsize=1 << 12)
def _compress_shape(sorts: str) -> str:
    shape = _RUNS.sub(lambda run: run[1] or run[2] or str(len(run[0])), sorts)
    return shape if len(shape) <= 14 else "mixed"


def _length_bucket(text: str) -> int:
    return min(len(text) // 4, 12)


def _span_features(text: str, tokens: list[Token]) -> list[str]:
    has_structured_hint = any(token.coded for token in tokens)
    return [
        "span",
        f"shape={FEATURE_SEPARATOR.join(token.shape for token in tokens)}",
        f"classes={FEATURE_SEPARATOR.join(token.group for token in tokens)}",
        f"tokens={len(tokens)}",
        f"digits={min(len(extract_digits(text)), 24)}",
        f"length={_length_bucket(text)}",
        *tokens[0].as_first(),
        *tokens[-1].as_last(),
        *(feature for token in tokens for feature in token.as_inside()),
        *(f"is={fmt}" for fmt in (_match_formats(text) if has_structured_hint else [])),
    ]


def _match_formats(text: str) -> list[str]:
    base_kinds = [
        span.kind
        for span in find_base_spans(text)
        if span.end - span.start == len(text)
    ]
    formats = [
        name for name, pattern in _FORMAT_PATTERNS.items() if pattern.fullmatch(text)
    ]
    return base_kinds + formats + ["iban"] * is_iban(text)


def _context_features(tokens: list[Token]) -> list[str]:
    return [
        f"previous_two={tokens[-2].word}{FEATURE_SEPARATOR}{tokens[-1].word}",
        *tokens[-1].as_previous(),
        *(feature for token in tokens for feature in token.as_near()),
    ]


def iban_remainder(account: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def is_iban(text: str) -> bool:
    """Return whether the text is a valid IBAN, ignoring spaces."""
    account = text.replace(" ", "")
    return bool(_IBAN.fullmatch(account)) and iban_remainder(account) == 1
