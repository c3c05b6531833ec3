"""Detect and redact PII with a semi-Markov conditional random field.

Patterns match high-confidence email addresses, IPv4 addresses, card numbers and international phone
numbers. The model adds entities that depend on context or vary in format: names, street addresses,
birth dates, account and identity numbers, secrets, and other formats of the first four types. It is
fitted on a bounded sample, and inference then runs in every task in one pass without a shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.llm import semi_crf
from curblake.llm.documents import text_or_empty
from curblake.llm.pii_bounds import bounds_of
from curblake.llm.pii_examples import generate_synthetic_examples
from curblake.llm.pii_features import generate_candidates
from curblake.llm.pii_patterns import BASE_KINDS, find_base_spans
from curblake.llm.semi_crf import SemiCrf, Span
from curblake.llm.udfs import make_scalar_udf

TRAINING_LINES = 3000
PROSE_SAMPLE = 1000

# Matches twelve words on one line with no digits or at signs, which are unlikely to contain PII.
_PROSE_PATTERN = r"(?<!\S)(?:[^\s0-9@]{1,30} ){11}[^\s0-9@]{1,30}(?!\S)"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"


def fit_on_lines(lines: Iterable[tuple[str, Sequence[Span]]]) -> SemiCrf:
    """Fit a model on lines and their labelled spans."""
    return semi_crf.train(
        [(list(generate_candidates(line)), spans) for line, spans in lines]
    )


def fit_on_labels(labelled_df: DataFrame, max_lines: int = TRAINING_LINES) -> SemiCrf:
    """Fit on at most ``max_lines`` rows of one-line ``text`` and ``spans`` (kind, start, end)."""
    sample_df = _sample_by_hash(
        labelled_df.select(text_or_empty().alias("text"), "spans"), max_lines
    )
    return fit_on_lines(
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans or []])
        for row in sample_df.collect()
    )


def fit_on_corpus(
    docs_df: DataFrame, lines: int = TRAINING_LINES, max_documents: int = PROSE_SAMPLE
) -> SemiCrf:
    """Fit on ``lines`` synthetic examples, using prose from at most ``max_documents`` documents."""
    sample_df = _sample_by_hash(
        docs_df.select(text_or_empty().alias("text")), max_documents
    )
    passages = sample_df.select(
        F.regexp_extract("text", _PROSE_PATTERN, 0).alias("prose")
    ).collect()
    return fit_on_lines(
        generate_synthetic_examples(
            sorted({row.prose for row in passages} - {""}), lines
        )
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows by hashing ``text``."""
    text_hash = F.xxhash64("text")
    sample_df = df.filter(F.pmod(text_hash, F.lit(df.count() // max_rows + 1)) == 0)
    return sample_df.distinct().orderBy(text_hash).limit(max_rows)


def spans_in(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    """Return PII spans sorted by start and kind, each flagged with whether a pattern matched it.

    Pattern matches are always kept. Model predictions are added unless those matches fully cover
    them.
    """
    spans, covered = [], bytearray(len(text))
    for kind, start, end in find_base_spans(text):
        covered[start:end] = b"\1" * (end - start)
        spans.append((kind, start, end, True))
    for offset, candidates in bounds_of(model).lines(text):
        for kind, start, end in model.decode(candidates):
            if 0 in covered[offset + start : offset + end]:
                spans.append((kind, offset + start, offset + end, False))
    kinds = [*BASE_KINDS, *model.kinds]
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def redacted(text: str | None, model: SemiCrf) -> str | None:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, merging overlapping spans."""
    if text is None:
        return None
    parts, cursor = [], 0
    for kind, start, end, _ in spans_in(text, model):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def detect_pii(docs_df: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``base`` from ``spans_in``.

    Offsets are zero-based code point positions with an exclusive end. Each row is scanned
    independently, regardless of its other columns. Null or empty text produces no spans, and ties
    between an entity label and the outside label resolve to the outside label.
    """
    detect_udf = make_scalar_udf(
        docs_df.sparkSession, partial(spans_in, model=model), _SPANS_SCHEMA
    )
    return docs_df.withColumn("spans", detect_udf(text_or_empty()))


def redact_pii(docs_df: DataFrame, model: SemiCrf) -> DataFrame:
    """Redact the spans that ``detect_pii`` finds in the ``text`` column. Nulls are preserved."""
    redact_udf = make_scalar_udf(
        docs_df.sparkSession, partial(redacted, model=model), "string"
    )
    return docs_df.withColumn("text", redact_udf(F.col("text").cast("string")))
