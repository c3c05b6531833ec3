import random
from collections import Counter

import pytest

from curblake.llm import queries
from curblake.llm.line_dedup import deduplicate_line_runs
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import get_physical_plan


def iter_line_runs(text):
    lines = (text or "").split("\n")
    non_blank = [
        (i, line.strip(" \t\r")) for i, line in enumerate(lines) if line.strip(" \t\r")
    ]
    for first in range(len(non_blank)):
        for last in range(first, len(non_blank)):
            run = tuple(line for _, line in non_blank[first : last + 1])
            yield run, range(non_blank[first][0], non_blank[last][0] + 1)


def brute_force_deduplicate(
    rows, min_lines=3, min_chars=200, telling_chars=20, frequent_copies=5
):
    """Deduplicate by comparing every line run, of any length, against all earlier runs."""
    seen = set()
    run_counts = Counter(run for _, text in rows for run, _ in iter_line_runs(text))
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        deleted_indices = set()
        for run, line_indices in iter_line_runs(text):
            is_long = len(run) >= min_lines or sum(map(len, run)) >= min(
                min_chars, telling_chars
            )
            if run in seen and (is_long or run_counts[run] >= frequent_copies):
                deleted_indices.update(line_indices)
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
        yield doc_id, deduped_text if deleted_indices else text, len(deleted_indices)


def run_deduplication(spark, rows, *limits, **short_run_limits):
    docs = documents(spark, rows)
    result = deduplicate_line_runs(
        docs, *limits, count_as="n_deleted_lines", **short_run_limits
    )
    return collect_multiset(result, "doc_id", "text", "n_deleted_lines")


@pytest.mark.parametrize("limits", [(3, 200), (5, 14), (1, 200)])
def test_matches_brute_force_on_random_lines(without_broadcasts, limits):
    rng = random.Random(7)
    lines = ["a", " a\r", "b", "cc", "d", "", "a long line", "x" * 150]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    assert run_deduplication(without_broadcasts, rows, *limits) == collect_multiset(
        brute_force_deduplicate(rows, *limits)
    )
    # Disable the short-run rules: all these lines are frequent, which would mask a winnowing miss.
    long_runs_only = {"telling_chars": 10**6, "frequent_copies": 10**6}
    expected = collect_multiset(
        brute_force_deduplicate(rows, *limits, **long_runs_only)
    )
    assert (
        run_deduplication(without_broadcasts, rows, *limits, **long_runs_only)
        == expected
    )


def test_keeps_only_first_occurrence_of_short_boilerplate(spark):
    rows = [
        (n, f"a{n}\nSign up for our weekly letter.\nb{n}\nShare\nc{n}")
        for n in range(30)
    ]
    expected = [(*rows[0], 0), *((n, f"a{n}\nb{n}\nc{n}", 2) for n in range(1, 30))]
    assert run_deduplication(spark, rows) == collect_multiset(expected)


def test_keeps_duplicates_only_below_both_length_and_frequency_thresholds(spark):
    line = "This line stands here twice."
    pair = "Kind regards,\n\nthe editors"
    rows = [
        (1, f"{line}\n1\n{pair}\n2\nYes."),
        *[(2, f"Yes.\n3\n{pair}\n4\n{line}")] * 5,
    ]
    assert run_deduplication(spark, rows) == collect_multiset(
        [(*rows[0], 0), *[(2, "Yes.\n3\n4", 4)] * 5]
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert collect_multiset(result) == collect_multiset(
        brute_force_deduplicate(sample_texts.items())
    )
    assert "Python" not in get_physical_plan(result)


def test_detects_duplicate_run_whose_lines_first_occur_separately(spark):
    rows = [
        (1, "a\n1\nb\n2\nc"),
        (2, "x\na\nb\nc"),
        (3, "y\na\n\nb\nc\n\nz"),
        (4, "a\nb"),
    ]
    expected = [(*rows[0], 0), (*rows[1], 0), (3, "y\n\nz", 4), (*rows[3], 0)]
    assert run_deduplication(spark, rows) == collect_multiset(expected)


def test_keeps_first_occurrence_of_heavily_duplicated_and_very_long_texts(
    without_broadcasts,
):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [(n, "a\nb\nc") for n in range(2_000)] + [
        (-2, long_text),
        (-1, f"new\n{long_text}"),
    ]
    expected = [(n, "", 3) for n in range(1, 2_000)]
    expected += [(0, "a\nb\nc", 0), (-2, long_text, 0), (-1, "new", 20_000)]
    assert run_deduplication(without_broadcasts, rows) == collect_multiset(expected)


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    rows = make_edge_case_rows()
    result = deduplicate_line_runs(
        documents(spark, [*rows, (None, prose(2))]), count_as="count"
    )
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        [*rows, (None, "")]
    )
    assert_extra_columns_preserved(result, "count")
    assert not run_deduplication(spark, [])
