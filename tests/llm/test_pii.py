"""PII detection and redaction tests. All names, numbers, addresses and secrets are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from curblake.llm import pii, queries, semi_crf
from curblake.llm.pii_bounds import bounds_of
from curblake.llm.pii_examples import generate_synthetic_examples
from curblake.llm.pii_features import generate_candidates
from curblake.llm.pii_patterns import BASE_KINDS
from curblake.llm.semi_crf import Candidate, SemiCrf, Span
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        valid_by_kind = {
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }
        return valid_by_kind.get(kind, True)

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    passages = [prose(seed, 12) for seed in range(300)]
    return pii.fit_on_lines(generate_synthetic_examples(passages, pii.TRAINING_LINES))


def random_lattice(seed):
    rng = np.random.default_rng(seed)
    pairs = [pair for pair in itertools.combinations(range(5), 2) if rng.random() < 0.6]
    spans = [Candidate(*pair, [f"f{n}", "shared"]) for n, pair in enumerate(pairs)]
    ids = {
        name: n
        for n, name in enumerate(sorted({f for c in spans for f in c.features}), 1)
    }
    model = SemiCrf(
        ["a", "b"], ids, rng.normal(size=(len(ids) + 1, 3)), rng.normal(size=(3, 3))
    )
    model.transitions[0, 0] = 0
    return model, spans


def score_all_segmentations(model, spans):
    """Score every combination of non-overlapping, labeled candidate spans."""
    scores = {}
    for labels in itertools.product(range(3), repeat=len(spans)):
        selected = [(span, label) for span, label in zip(spans, labels) if label]
        if all(a.end <= b.start for (a, _), (b, _) in zip(selected, selected[1:])):
            score, prev_label, prev_end = 0.0, 0, -1
            for span, label in selected:
                if span.start > prev_end:
                    score = score + model.transitions[prev_label, 0]
                    prev_label = 0
                score += model.transitions[prev_label, label]
                score += sum(
                    model.weights[model.feature_ids[f], label] for f in span.features
                )
                prev_label, prev_end = label, span.end
            key = tuple(
                Span(model.kinds[label - 1], *span[:2]) for span, label in selected
            )
            scores[key] = score + model.transitions[prev_label, 0]
    return scores


@pytest.mark.parametrize("seed", range(12))
def test_decode_returns_highest_scoring_segmentation(seed):
    model, spans = random_lattice(seed)
    scores = score_all_segmentations(model, spans)
    assert tuple(model.decode(spans)) == max(scores, key=scores.get)


def test_log_likelihood_gradient_matches_finite_differences():
    model, spans = random_lattice(3)
    gold = max(score_all_segmentations(model, spans), key=len)

    def log_likelihood():
        scores = score_all_segmentations(model, spans)
        return scores[gold] - np.logaddexp.reduce(list(scores.values()))

    gradients = semi_crf._gradient(
        model, [semi_crf._TrainingLattice(model, spans, gold)]
    )
    baseline = log_likelihood()
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in list(np.ndindex(params.shape))[1:]:
            params[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (log_likelihood() - baseline) / 1e-6, abs=1e-4
            )
            params[index] -= 1e-6


def test_predicts_exact_span_boundaries_on_held_out_lines(model):
    passages = [prose(seed, 12) for seed in range(1_000, 1_300)]
    expected, predicted = set(), set()
    for i, (line, spans) in enumerate(
        generate_synthetic_examples(passages, 1_500, seed=9)
    ):
        expected |= {(i, span) for span in spans}
        predicted |= {(i, span) for span in model.decode(generate_candidates(line))}
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


@pytest.mark.parametrize("seed", range(3))
def test_ignores_version_numbers_across_training_seeds(seed):
    model = pii.fit_on_lines(generate_synthetic_examples([], pii.TRAINING_LINES, seed))
    text = "Licensed under CC BY-SA 3.0.\nIt needs Python 3.13 or HTTP 1.1 and weighs 2.5 kg."
    assert pii.spans_in(text, model) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Dr. Alice Example about it.", "Please ask Dr. <NAME> about it."),
        (
            "Hello, my name is Jörg Muster and I write",
            "Hello, my name is <NAME> and I write",
        ),
        (
            "Please contact John Example at the desk.",
            "Please contact <NAME> at the desk.",
        ),
        ("and then Maria Muster said so", "and then <NAME> said so"),
        ("From: Kenzo Nobody", "From: <NAME>"),
        ("Hello, my name is Alice.", "Hello, my name is <NAME>."),
        ("Dear Maria,", "Dear <NAME>,"),
        ("Name: JOHN SMITH", "Name: <NAME>"),
        ("Dr. Łukasz Nowak", "Dr. <NAME>"),
        ("my name is Иван Примеров", "my name is <NAME>"),
        ("Dear Νίκος Παράδειγμα,", "Dear <NAME>,"),
        ("Name: 王小明", "Name: <NAME>"),
        ("Than Than Than Than Than Than", None),
        # Dummy password used only for this test.
        ("password: correcthorsebattery", "password: <SECRET>"),
        ("THE SOFTWARE IS PROVIDED AS IS. Note: nothing else is promised.", None),
        ("The United Nations met in San Francisco.", None),
        ("Send it to 1600 Sample Drive today", "Send it to <ADDRESS> today"),
        ("Sie wohnt am Musterweg 4 in Bonn", "Sie wohnt am <ADDRESS> in Bonn"),
        (
            "He was born on 14 March 1985 near here.",
            "He was born on <BIRTH_DATE> near here.",
        ),
        ("Send it to 221 Sample Street, please", "Send it to <ADDRESS>, please"),
        ("Ring (202) 555-0143 or a.b@example.com.", "Ring <PHONE> or <EMAIL>."),
        ("mail jane [at] example [dot] com today", "mail <EMAIL> today"),
        ("Pay to DE89 3704 0044 0532 0130 00 now", "Pay to <IBAN> now"),
        (f'😀 token = "{"3f9a" * 10}"\n10.0.0.1', '😀 token = "<SECRET>"\n<IP>'),
        ("+1 (826) 555-4081 190.137.22.8", "<PHONE> <IP>"),
        ("Published 14 March 1985 in New Town, order 1234567890123456, page 12.", None),
    ],
)
def test_redacts_handwritten_examples_using_context(model, text, expected):
    assert pii.redacted(text, model) == (expected or text)


def test_rule_based_spans_match_reference_patterns_on_adversarial_input(model):
    rng = random.Random(2)
    fragments = [
        *"@@..+- \n(é",
        "a",
        "0",
        "25",
        "256",
        "b.c",
        "4111111111111111",
        "+1 234 567 890",
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert [
            s[:3] for s in pii.spans_in(text, model) if s[3]
        ] == find_reference_spans(text), text


def test_preserves_edge_case_rows_and_scans_long_texts_without_truncation(spark, model):
    long_prefix = "a" * 300_000 + " @ " + "7" * 50_000 + " and "
    docs = documents(
        spark, [*make_edge_case_rows(), (99, f"{long_prefix}x@example.org")]
    )
    result = pii.redact_pii(docs, model)
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        [*make_edge_case_rows(), (99, f"{long_prefix}<EMAIL>")]
    )
    assert_extra_columns_preserved(pii.detect_pii(docs, model), "spans")
    empty_docs = documents(spark, [])
    assert (
        pii.detect_pii(empty_docs, pii.fit_on_corpus(empty_docs, lines=50)).collect()
        == []
    )


def test_learns_new_entity_type_from_bounded_label_sample(spark):
    rows = [(f"badge {n} and room {n + 7}", [("badge", 6, 9)]) for n in range(100, 900)]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    fitted_model = pii.fit_on_labels(
        make_df(spark, schema, [*rows, (None, None)]), max_lines=200
    )
    assert (
        pii.redacted("badge 999 and room 998", fitted_model)
        == "badge <BADGE> and room 998"
    )


def test_learns_entity_type_without_uppercase_or_digits():
    words = prose(5, 200).lower().replace(".", "").split()
    lines = [
        (f"alias {word} was here", [Span("alias", 6, 6 + len(word))]) for word in words
    ]
    assert (
        pii.redacted("alias zyx was here", pii.fit_on_lines(lines))
        == "alias <ALIAS> was here"
    )


@pytest.mark.parametrize("noise", [0, 0.3, 1])
def test_pruned_decoding_matches_exhaustive_decoding(model, noise):
    rng = np.random.default_rng(4)
    perturbed_params = (
        rng.normal(params, noise) for params in (model.weights, model.transitions)
    )
    model = SemiCrf(model.kinds, model.feature_ids, *perturbed_params)
    model.transitions[0, 0] = 0
    lines = [
        line for line, _ in generate_synthetic_examples([prose(7, 12)], 600, seed=3)
    ]
    text = "\n".join(
        [*lines[:300], " ".join(lines[300:]), *filter(None, EDGE_CASE_TEXTS)]
    )
    unpruned = (
        (line.start(), generate_candidates(line[0])) for line in re.finditer(".+", text)
    )

    def decode_lines(line_candidates):
        return [
            (offset, span)
            for offset, spans in line_candidates
            for span in model.decode(spans)
        ]

    assert decode_lines(bounds_of(model).lines(text)) == decode_lines(unpruned) != []


def test_sample_has_all_rule_based_spans_and_few_extra_detections(
    spark, sample_dir, sample_texts
):
    for row in queries.personal_data_spans(spark, sample_dir).collect():
        text = sample_texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(kind) for s in base_spans) for kind in BASE_KINDS
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", text) or not row.spans
