"""Prune candidate spans using vectorised upper bounds on the model's scores.

A span is in the best labelling only if it scores higher as an entity than with the outside label.
Most features are token-level, so their weights can be summed in arrays; the few span-level features
use their best-case weights. A span whose upper bound is negative needs no exact score. The bounds
are derived from the weights alone, so the result is the same as decoding every span.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np

from curblake.llm import pii_features as features
from curblake.llm.pii_features import (
    CONTEXT_TOKENS,
    FEATURE_SEPARATOR,
    MAX_TOKENS,
    Token,
)
from curblake.llm.semi_crf import Candidate, SemiCrf

# Indices of a token's score contributions by role in a span. _FIRST has one entry per span length.
_NEAR, _SECOND_LAST_OF_PAIR, _LAST_OF_PAIR, _PREVIOUS, _INSIDE, _LAST, _NEXT, _FIRST = (
    range(8)
)

_BLOCK_TOKENS = 2048
_TEXT_CACHE_SIZE = 500_000
_TOKEN_CACHE_SIZE = 50_000
_ROUNDING_TOLERANCE = 1e-2
_CONTEXT_PADDING = [""] * CONTEXT_TOKENS


class SpanBounds:
    """Finds the candidate spans that a model could label as entities."""

    def __init__(self, model: SemiCrf):
        self._ids = model.feature_ids
        self._weights = model.weights[:, 1:]
        trans = model.transitions
        # Maximum gain over the outside label from an entity's incoming and outgoing transitions.
        self._steps = (
            (trans - trans[:, :1]).max(axis=0) + (trans - trans[0]).max(axis=1)
        )[1:]
        self._best = defaultdict(lambda: self._weights[0])
        self._known = {""}
        for name, row in self._ids.items():
            family, _, value = name.partition("=")
            parts = value.split(FEATURE_SEPARATOR)
            self._known.update(parts)
            for key in (family, (family, len(parts), parts[0]), (family, parts[-1])):
                self._best[key] = np.maximum(self._best[key], self._weights[row])
        format_bound = sum(
            np.maximum(self._sum([f"is={fmt}"]), 0) for fmt in features.FORMAT_NAMES
        )
        self._coded = format_bound + self._best["digits"] - self._sum(["digits=0"])
        self._echo = np.maximum(self._sum(["echo"]), 0)
        self._forget()

    def lines(self, text: str) -> Iterator[tuple[int, Iterator[Candidate]]]:
        """Yield ``(offset, candidates)`` for each line that has candidates left after pruning."""
        if (
            len(self._by_text) > _TEXT_CACHE_SIZE
            or len(self._by_token) > _TOKEN_CACHE_SIZE
        ):
            self._forget()
        lines = text.split("\n")
        rows = []
        line_starts = []
        for line in lines:
            line_starts.append(len(rows))
            rows += map(
                self._by_text.__getitem__,
                _CONTEXT_PADDING + features.tokenize_line(line),
            )
        rows += [self._by_text[""]] * MAX_TOKENS
        offsets = np.cumsum([0, *(len(line) + 1 for line in lines)]).tolist()
        positions = self._places(np.array(rows), line_starts)
        for line_idx, spans in groupby(positions, lambda position: position[0]):
            start = line_starts[line_idx]
            token_ranges = ((first - start, last - start) for _, first, last in spans)
            yield offsets[line_idx], features.generate_candidates(
                lines[line_idx], token_ranges
            )

    def _places(
        self, rows: np.ndarray, line_starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the line, first token and last token index of spans with a non-negative bound."""
        margin = CONTEXT_TOKENS + MAX_TOKENS
        for start in range(0, len(rows) - margin, _BLOCK_TOKENS):
            viable = (
                self._bounds(rows[start : start + _BLOCK_TOKENS + margin])
                > -_ROUNDING_TOLERANCE
            )
            if viable.any():
                offset, first, _ = np.unravel_index(
                    np.flatnonzero(viable), viable.shape
                )
                first, offset = divmod(
                    np.unique((first + start) * MAX_TOKENS + offset), MAX_TOKENS
                )
                line_idx = np.searchsorted(line_starts, first, "right") - 1
                yield from zip(
                    line_idx.tolist(), first.tolist(), (first + offset).tolist()
                )

    def _bounds(self, rows: np.ndarray) -> np.ndarray:
        """Return upper bounds indexed by span length, first token and label, excluding margins."""
        scores = self._table.take(rows, axis=1)
        count = len(rows) - CONTEXT_TOKENS - MAX_TOKENS

        def get_scores(role: int, shift: int) -> np.ndarray:
            return scores[role, CONTEXT_TOKENS + shift : CONTEXT_TOKENS + shift + count]

        total = get_scores(_PREVIOUS, -1) + np.minimum(
            get_scores(_SECOND_LAST_OF_PAIR, -2), get_scores(_LAST_OF_PAIR, -1)
        )
        for lag in range(CONTEXT_TOKENS):
            total += get_scores(_NEAR, -1 - lag)
        scores[_LAST, :-1] += scores[_NEXT, 1:]
        bounds = scores[_FIRST:, CONTEXT_TOKENS : CONTEXT_TOKENS + count]
        for offset, bound in enumerate(bounds):
            total += get_scores(_INSIDE, offset)
            bound += total
            bound += get_scores(_LAST, offset)
        return bounds

    def _forget(self) -> None:
        self._by_text, self._by_token = _MemoDict(self._row_of_text), _MemoDict(
            self._new_row
        )
        self._table = np.zeros((_FIRST + MAX_TOKENS, 256, len(self._steps)), np.float32)

    def _row_of_text(self, text: str) -> int:
        """Return the token's row index in the score table.

        Tokens that differ only in out-of-vocabulary words and suffixes share a row.
        """
        word, suffix, *rest = features.build_token(text)
        if word not in self._known:
            word = "\n" * min(len(word), 2)
        return self._by_token[word, suffix if suffix in self._known else "\n", *rest]

    def _new_row(self, fields: tuple) -> int:
        token = Token(*fields)
        row = len(self._by_token)
        max_weights = self._best
        if row == self._table.shape[1]:
            self._table = np.concatenate([self._table, self._table], axis=1)
        scores = self._table[:, row]
        scores[_NEAR] = self._sum(token.as_near())
        scores[_SECOND_LAST_OF_PAIR] = max_weights["previous_two", 2, token.word]
        scores[_LAST_OF_PAIR] = max_weights["previous_two", token.word]
        scores[_PREVIOUS] = self._sum(token.as_previous())
        inside_score = self._sum(token.as_inside()) + token.coded * self._coded
        scores[_INSIDE] = inside_score if token.word else -np.inf
        scores[_LAST] = self._sum(token.as_last())
        scores[_NEXT] = self._sum(token.as_next())
        unigram_features = (
            f"shape={token.shape}",
            f"classes={token.group}",
            f"length={token.size}",
        )
        span_bound = self._sum(unigram_features)
        for size in range(1, MAX_TOKENS + 1):
            if size > 1:
                keys = (
                    ("shape", size, token.shape),
                    ("classes", size, token.group),
                    "length",
                )
                span_bound = sum(max_weights.get(key, self._weights[0]) for key in keys)
            base_score = self._sum(
                ["span", "digits=0", f"tokens={size}", *token.as_first()]
            )
            scores[_FIRST + size - 1] = (
                self._steps + self._echo + base_score + span_bound
            )
        return row

    def _sum(self, feature_names: Iterable[str]) -> np.ndarray:
        return sum(self._weights[self._ids.get(name, 0)] for name in feature_names)


class _MemoDict(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, factory):
        self._make = factory

    def __missing__(self, key):
        self[key] = value = self._make(key)
        return value


@lru_cache(maxsize=1)
def bounds_of(model: SemiCrf) -> SpanBounds:
    """Return a fitted model's cached ``SpanBounds``, so token scores are reused across texts."""
    return SpanBounds(model)
