"""A semi-Markov conditional random field, following Sarawagi and Cohen (2004).

The model labels segments rather than single tokens, so features can test whether an entire span
passes a checksum or is formatted like a phone number. Dynamic programming over segments of bounded
length jointly selects all boundaries and entity types in a sequence.

Label 0 is "outside". Its emission and self-transition scores are zero, so a gap without candidates
is a single lattice step regardless of its length.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LOG_ZERO = -1e30
_BATCH_SIZE = 32
# Features seen in fewer examples are dropped to avoid overfitting.
_MIN_EXAMPLES = 3


class Candidate(NamedTuple):
    """A candidate entity span and its feature names."""

    start: int
    end: int
    features: Sequence[str]


class Span(NamedTuple):
    """An entity covering the range ``[start, end)``."""

    kind: str
    start: int
    end: int


@dataclass(eq=False)
class SemiCrf:
    """A model of ``weights[feature, label]`` and ``transitions[label, next]``. Unknown features score 0."""

    kinds: Sequence[str]
    feature_ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, candidates: Iterable[Candidate]) -> list[Span]:
        """Return the highest-scoring set of non-overlapping labelled spans (Viterbi decoding).

        Candidates must be sorted by ``start``. They are scored in one streaming pass, so memory
        scales with the open segments and entities found, not with the sequence length.
        """
        labels = np.arange(len(self.transitions))
        # Per label, the best score for entering it at the current position and the path taken.
        entry_scores, paths = self.transitions[0], [None] * len(labels)
        states_by_end: dict[int, tuple[np.ndarray, list]] = {}

        def get_or_create_state(position: int) -> tuple[np.ndarray, list]:
            if position not in states_by_end:
                states_by_end[position] = np.full(len(labels), _LOG_ZERO), [None] * len(
                    labels
                )
            return states_by_end[position]

        def advance(limit: float) -> None:
            nonlocal entry_scores, paths
            get_or_create_state(limit)
            for position in sorted(
                position for position in states_by_end if position <= limit
            ):
                scores, backpointers = states_by_end.pop(position)
                scores[0], backpointers[0] = entry_scores[0], paths[0]
                next_scores = scores[:, None] + self.transitions
                best_prev = next_scores.argmax(axis=0)
                entry_scores, paths = next_scores[best_prev, labels], [
                    backpointers[label] for label in best_prev
                ]

        current_start = None
        for start, end, features in candidates:
            if start != current_start:
                advance(current_start := start)
            feature_ids = [self.feature_ids.get(feature, 0) for feature in features]
            path_scores = entry_scores + self.weights[feature_ids].sum(axis=0)
            scores, backpointers = get_or_create_state(end)
            for label in np.flatnonzero(path_scores[1:] > scores[1:]).tolist():
                backpointers[label + 1] = (paths[label + 1], label, start, end)
            np.maximum(scores, path_scores, out=scores)
        advance(np.inf)
        spans, path = [], paths[0]
        while path:
            path, label, start, end = path
            spans.append(Span(self.kinds[label], start, end))
        return spans[::-1]


def train(
    examples: Sequence[tuple[Sequence[Candidate], Sequence[Span]]],
    epochs: int = 4,
    learning_rate: float = 0.5,
    l2_penalty: float = 5e-4,
) -> SemiCrf:
    """Fit with AdaGrad, maximising the L2-regularised conditional likelihood of the gold spans.

    Spans that match no candidate or overlap an earlier span cannot be learnt and are ignored.
    """
    examples = [(candidates, spans) for candidates, spans in examples if candidates]
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    feature_counts = Counter(
        f
        for candidates, _ in examples
        for f in {f for c in candidates for f in c.features}
    )
    feature_names = sorted(
        name for name, count in feature_counts.items() if count >= _MIN_EXAMPLES
    )
    n_labels = len(kinds) + 1
    feature_ids = {name: i for i, name in enumerate(feature_names, 1)}
    model = SemiCrf(
        kinds,
        feature_ids,
        np.zeros((len(feature_names) + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    lattices = sorted(
        (_TrainingLattice(model, *example) for example in examples),
        key=lambda x: len(x.node),
    )
    batches = [
        lattices[start : start + _BATCH_SIZE]
        for start in range(0, len(lattices), _BATCH_SIZE)
    ]
    parameters = (model.weights, model.transitions)
    sq_grad_sums = [np.full_like(param, 1e-2) for param in parameters]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            for param, grad, sq_grad_sum in zip(
                parameters, _gradient(model, batches[i]), sq_grad_sums
            ):
                grad -= l2_penalty * param
                sq_grad_sum += grad**2
                param += learning_rate * grad / np.sqrt(sq_grad_sum)
            # Zero the unknown-feature weights so out-of-vocabulary words don't penalise nearby spans.
            model.weights[0] = 0
    return model


class _TrainingLattice:
    """A training example as a lattice, with span boundaries as nodes and candidates as edges.

    ``chosen`` holds the gold label indicators per candidate, and ``steps`` the gold transition counts.
    """

    def __init__(
        self, model: SemiCrf, candidates: Sequence[Candidate], spans: Sequence[Span]
    ):
        boundaries = sorted(
            {position for c in candidates for position in (c.start, c.end)}
        )
        self.node = {position: i for i, position in enumerate(boundaries)}
        self.source = np.array([self.node[c.start] for c in candidates])
        self.target = np.array([self.node[c.end] for c in candidates])
        self.sizes = np.array([len(c.features) for c in candidates])
        feature_names = (
            name for candidate in candidates for name in candidate.features
        )
        self.features = np.array(
            [model.feature_ids.get(name, 0) for name in feature_names]
        )

        n_labels = len(model.transitions)
        self.chosen = np.zeros((len(candidates), n_labels))
        self.steps = np.zeros((n_labels, n_labels))
        edges = {(c.start, c.end): i for i, c in enumerate(candidates)}
        gold_path, prev_end = [0], -1
        for kind, start, end in sorted(spans, key=lambda span: span[1:]):
            if (start, end) in edges and start >= prev_end:
                gold_path += [0] * (start > prev_end) + [1 + model.kinds.index(kind)]
                self.chosen[edges[start, end], gold_path[-1]] = 1
                prev_end = end
        np.add.at(self.steps, (gold_path, [*gold_path[1:], 0]), 1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each candidate and label."""
        scores = np.add.reduceat(
            weights[self.features], np.cumsum(self.sizes) - self.sizes
        )
        scores[:, 0] = _LOG_ZERO
        return scores


def _gradient(
    model: SemiCrf, lattices: Sequence[_TrainingLattice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute observed minus expected feature and transition counts using forward-backward.

    Lattices are padded to equal length with "outside" steps, which leaves probabilities unchanged.
    """
    transitions = model.transitions
    n_nodes = 1 + max(len(lattice.node) for lattice in lattices)
    row = np.concatenate(
        [np.full(len(lattice.source), i) for i, lattice in enumerate(lattices)]
    )
    source = np.concatenate([lattice.source for lattice in lattices])
    target = np.concatenate([lattice.target for lattice in lattices])
    scores = np.concatenate([lattice.scores(model.weights) for lattice in lattices])

    # Forward pass: log weights of all paths to a node, by last label (end) or next label (entry).
    alpha_end, alpha_entry = np.full(
        (2, n_nodes, len(lattices), len(transitions)), _LOG_ZERO
    )
    for node in range(n_nodes):
        alpha_end[node, :, 0] = alpha_entry[node - 1, :, 0] if node else 0
        edges = np.flatnonzero(target == node)
        np.logaddexp.at(
            alpha_end[node],
            row[edges],
            alpha_entry[source[edges], row[edges]] + scores[edges],
        )
        alpha_entry[node] = _logsumexp(
            alpha_end[node][:, :, None] + transitions, axis=1
        )
    # Backward pass: the same for all paths from a node to the end of the lattice.
    beta_end, beta_entry = np.full((2, *alpha_end.shape), _LOG_ZERO)
    for node in reversed(range(n_nodes)):
        beta_entry[node, :, 0] = beta_end[node + 1, :, 0] if node + 1 < n_nodes else 0
        edges = np.flatnonzero(source == node)
        suffix_scores = beta_end[target[edges], row[edges]] + scores[edges]
        np.logaddexp.at(beta_entry[node], row[edges], suffix_scores)
        beta_end[node] = _logsumexp(beta_entry[node][:, None, :] + transitions, axis=2)

    log_z = beta_end[0, :, :1]
    marginals = np.exp(
        alpha_entry[source, row] + scores + beta_end[target, row] - log_z[row]
    )
    residuals = np.concatenate([lattice.chosen for lattice in lattices]) - marginals
    sizes = np.concatenate([lattice.sizes for lattice in lattices])
    features = np.concatenate([lattice.features for lattice in lattices])
    weight_grads = (
        np.bincount(features, np.repeat(r, sizes), len(model.weights))
        for r in residuals.T
    )
    transition_marginals = np.exp(
        (alpha_end - log_z)[..., None] + transitions + beta_entry[:, :, None, :]
    )
    transition_grad = sum(
        lattice.steps for lattice in lattices
    ) - transition_marginals.sum(axis=(0, 1))
    transition_grad[0, 0] = 0
    return np.column_stack(list(weight_grads)), transition_grad


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    max_log = log_values.max(axis=axis)
    return max_log + np.log(
        np.exp(log_values - np.expand_dims(max_log, axis)).sum(axis=axis)
    )
