import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curblake.llm import quantiles, queries
from curblake.llm.quality import filter_quality, evaluate_quality
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import make_df, collect_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def tagged(seed):
    return prose(seed).replace(" ", " #")


def get_rejected_docs(spark, rows):
    evaluated = evaluate_quality(documents(spark, rows))
    return {row.doc_id: row.outliers for row in evaluated.filter("NOT kept").collect()}


def test_sketches_stay_within_error_bound_and_merge_exactly(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(3_000)])
    df = make_df(
        spark, "part long, x double", [(rng.randrange(5), x) for x in [*values, None]]
    )
    merged = quantiles.merge(quantiles.build_sketches(df, ["part"], F.col("x")), [])
    assert collect_rows(merged) == collect_rows(
        quantiles.build_sketches(df.repartition(7), [], F.col("x"))
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    weight, *estimates = quantiles.quantiles(merged, [], probabilities).first()
    exact = [values[math.ceil(p * len(values)) - 1] for p in probabilities.values()]
    assert weight == len(values) and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_outlier_thresholds_are_computed_per_group(spark):
    rows = [(n, prose(n), "en", "news") for n in range(40)]
    rows += [(n, tagged(n), "en", "tags") for n in range(40, 75)]
    rows += [(n, prose(n, longest=18), None, None) for n in range(80, 120)]
    rows += [(200, tagged(1), "en", "news"), (201, prose(1), None, None)]
    small_groups = [
        (202, prose(1, longest=18), None, "new"),
        (203, prose(1, longest=18), "en", "new"),
    ]
    expected = {200: ["symbols"], 201: ["word_length"], 203: ["word_length"]}
    assert get_rejected_docs(spark, rows + small_groups) == expected


def test_thresholds_are_robust_to_heavy_duplication_and_one_third_outliers(
    without_broadcasts,
):
    rows = [(n, prose(n), "en", "a") for n in range(60)]
    rows += [(n, tagged(min(n, 130)), "en", "a") for n in range(100, 1_000)]
    assert set(get_rejected_docs(without_broadcasts, rows)) == set(range(100, 1_000))


def test_edge_case_metrics_match_reference(spark):
    dup_line = prose(5, 20)
    rows = [
        *make_edge_case_rows(),
        (60, f"{dup_line}\n \n{dup_line}\n \n{prose(6, 40)}"),
        (61, "a a a a\n" * 20),
    ]
    evaluated = evaluate_quality(documents(spark, rows))
    assert collect_multiset(evaluated, *BASE_COLUMNS) == collect_multiset(
        compute_reference_metrics(*row) for row in rows
    )
    filtered = filter_quality(documents(spark, rows))
    assert collect_multiset(filtered, "doc_id", "text") == collect_multiset(
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 50
    )
    assert_extra_columns_preserved(filtered)
    assert filter_quality(documents(spark, [])).collect() == []


def test_sample_metrics_match_reference_and_verdicts_match_labels(
    spark, sample_dir, sample_texts
):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    assert collect_multiset(row[:7] for row in verdicts) == collect_multiset(
        compute_reference_metrics(*r) for r in sample_texts.items()
    )
    predicted = {row.doc_id: row.kept for row in verdicts if not row.base_failed}
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    matches = [
        predicted[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predicted
    ]
    assert sum(matches) > 0.99 * len(matches)
