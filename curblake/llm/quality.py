"""Quality filtering with adaptive thresholds per language and source.

Baselines vary: German words are longer than English ones, and a programming forum contains more
symbols than a newspaper. Each signal therefore gets a quantile sketch per language and source,
thresholds are derived from the sketches, and documents are joined to their group's thresholds.
Thresholds are outlier bounds around the median, not percentiles, so a clean group loses no rows.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.llm import quantiles
from curblake.llm.documents import document_key, join_by_key, text_or_empty
from curblake.llm.udfs import make_scalar_udf
from curblake.operators.skew import salted_left_join
from curblake.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_SYMBOLS = list(b"#*$%&|<>")
_SPACES = list(string.whitespace.encode())
_CAPITALS = list(string.ascii_uppercase.encode())
_NON_LETTERS = list((string.digits + string.punctuation).encode())
_UTF8_CONTINUATIONS = slice(0x80, 0xC0)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``, flagged when too high or, if two-sided, too low.

    ``least_spread`` is a lower bound on a group's spread. Most clean documents contain no symbols,
    so without it a single symbol would make a document an outlier.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.015),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.025),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.03),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.065),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.06),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. Outliers are over ``width`` spreads from the group median.

    The spread is the distance from the median to the nearer quartile, which low-quality documents
    cannot inflate unless they make up half of a group. Groups smaller than ``min_documents`` fall
    back to language-level thresholds, or to corpus-level ones if the language is also too small.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    width: float = 8.0
    min_documents: int = 30


def count_text(text: bytes) -> tuple[int, ...]:
    """Compute ``COUNT_COLUMNS`` for UTF-8 text. Split on ASCII whitespace and skip blank lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(words),
        len(text) - byte_counts[_SPACES].sum() - byte_counts[_UTF8_CONTINUATIONS].sum(),
        byte_counts[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        byte_counts[_CAPITALS].sum(),
        byte_counts[_NON_LETTERS].sum(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(words) < 4:
        return 0
    trigrams = zip(words, words[1:], words[2:])
    first_seen = np.fromiter(
        map({}.setdefault, trigrams, count()), np.intp, len(words) - 2
    )
    is_repeated = np.bincount(first_seen)[first_seen] > 1
    return np.count_nonzero(np.convolve(is_repeated, [1.0, 1.0, 1.0]))


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``COUNT_COLUMNS`` with its row, language and group keys."""
    count_udf = make_scalar_udf(
        docs.sparkSession, count_text, ", ".join(f"{c} long" for c in COUNT_COLUMNS)
    )
    metrics = docs.select(
        "doc_id",
        _row_key().alias("key"),
        _composite_key("lang").alias("language"),
        _composite_key("lang", "source").alias("group"),
        count_udf(text_or_empty().cast("binary")).alias("counts"),
    )
    return metrics.select("doc_id", "key", "language", "group", "counts.*")


def _composite_key(*columns: str) -> Column:
    """Build a null-safe composite key from the given columns."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def _row_key() -> Column:
    return document_key(_composite_key("lang", "source"))


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per group and signal, deduplicating first so duplicates cannot bias it."""
    deduplicated = metrics.select(
        "language", "group", "key.content", *COUNT_COLUMNS
    ).distinct()
    values = F.create_map(
        *(expr for s in rules.signals for expr in (F.lit(s.name), s.value()))
    )
    signals = deduplicated.select(
        "language", "group", F.explode(values).alias("signal", "value")
    )
    return quantiles.build_sketches(
        signals, ["language", "group", "signal"], F.col("value")
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``low`` and ``high`` per group and signal from the sketches of one or more runs."""

    def compute_quartiles(name: str, *keys: str) -> DataFrame:
        quartiles = quantiles.quantiles(
            sketches, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
        )
        return quartiles.select(
            *keys, F.struct("weight", "q1", "median", "q3").alias(name)
        )

    def stats_if_enough_docs(name: str) -> Column:
        return F.when(F.col(name).weight >= rules.min_documents, F.col(name))

    def get_signal_setting(name: str) -> Column:
        pairs = (
            F.lit(item) for s in rules.signals for item in (s.name, getattr(s, name))
        )
        return F.create_map(*pairs)[F.col("signal")]

    stats = (
        compute_quartiles("of_group", "language", "group", "signal")
        .join(
            compute_quartiles("of_language", "language", "signal"),
            ["language", "signal"],
        )
        .join(compute_quartiles("of_corpus", "signal"), "signal")
    )
    baseline = F.coalesce(
        stats_if_enough_docs("of_group"),
        stats_if_enough_docs("of_language"),
        "of_corpus",
    )
    spread = F.least(baseline.q3 - baseline.median, baseline.median - baseline.q1)
    margin = rules.width * F.greatest(spread, get_signal_setting("least_spread"))
    low = F.when(get_signal_setting("two_sided"), baseline.median - margin).otherwise(
        0.0
    )
    return stats.select(
        "group", "signal", low.alias("low"), (baseline.median + margin).alias("high")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on documents with ``lang`` and ``source`` columns.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed`` (under 50 words, or over half of them
    repeated), ``outliers`` (signals outside their thresholds) and ``kept`` (passed both checks).
    There is one output row per input row, including duplicates and rows with a null id. Empty text
    fails the base rules, a null language or source forms its own group, and bounds are inclusive.
    """
    return _apply_quality_rules(docs, rules).drop("key")


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    rejected_keys = (
        _apply_quality_rules(docs, rules).filter(~F.col("kept")).select("key")
    )
    return join_by_key(docs, _row_key(), rejected_keys, "left_anti").select("row.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(measure(docs))
    thresholds = compute_adaptive_thresholds(
        materialize(sketch_signals(metrics, rules)), rules
    )
    by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    thresholds = materialize(thresholds.groupBy("group").agg(by_signal.alias("limits")))

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(~signal.value().between(bounds.low, bounds.high), signal.name)

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    outliers = F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    evaluated = salted_left_join(metrics, thresholds, "group", "key").select(
        "key",
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        outliers.alias("outliers"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )
