import math

import numpy as np
import pytest

from curblake.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from curblake.llm.search import top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_rows

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(count, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (30, dimensions))
    assigned_centres = centres[rng.integers(30, size=count)]
    return assigned_centres + rng.integers(-spread, spread + 1, (count, dimensions))


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree(
        np.arange(1_500), make_clustered_vectors(1_500, 6, 20), leaf_size=4
    )
    assert sorted(tree.ids) == list(range(1_500))
    for node in np.flatnonzero(~tree.is_leaf):
        children = tree.children(np.array([node]))
        child_radius = tree.radius[node] / BASE
        assert np.array_equal(tree.members(children), tree.members(np.array([node])))
        assert tree.radius[children].max() <= child_radius + 1e-9
        distances = np.linalg.norm(
            tree.centre[children, None] - tree.centre[children], axis=2
        )
        assert (
            distances + child_radius * np.eye(len(children))
        ).min() >= child_radius - 1e-9


@pytest.mark.parametrize(
    ("width", "spread", "leaf_size"), [(2, 0, 3), (4, 2, 1), (8, 9, 8), (32, 300, 64)]
)
def test_search_is_exact_and_prunes_clustered_data(width, spread, leaf_size):
    points = make_clustered_vectors(1_200, width, spread)
    ids = np.random.default_rng(1).permutation(1_200)
    trees = CoverTree(ids[:90], points[:90], leaf_size), CoverTree(
        ids, points, leaf_size
    )
    search = DualTreeSearch(*trees, k=5, exclude_self=True)
    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:90], rows, 5)
    ]
    assert sorted(zip(*search.matches())) == sorted(expected)
    assert spread > 100 or search.scored < 0.25 * 90 * 1_200


def test_merged_block_results_are_exact_on_skewed_data(without_broadcasts):
    rows = list(
        enumerate(make_clustered_vectors(400, 5, 3).tolist() + [[200] * 5] * 200)
    )
    input_dfs = (
        make_df(without_broadcasts, INTEGER_VECTORS_SCHEMA, subset)
        for subset in (rows[::4], rows)
    )
    result = top_inner_products(*input_dfs, k=3, block_rows=100)
    assert collect_rows(result) == list(brute_force_top_k(rows[::4], rows, 3))
    assert "Join" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 0.5, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        make_df(
            spark, "vec_id long, embedding array<float>", valid_rows * 2 + invalid_rows
        )
    )
    assert collect_rows(top_inner_products(df, df, 5)) == list(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert collect_rows(top_inner_products(df, df, 1, exclude_self=False))[0] == (
        1,
        1,
        1,
        5.0,
    )
    assert top_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_inner_products(df.limit(0), df.limit(0), 5).isEmpty()


def test_empty_vectors_all_tie(spark):
    rows = [(vec_id, []) for vec_id in range(100)]
    vectors_df = make_df(spark, INTEGER_VECTORS_SCHEMA, rows)
    assert collect_rows(top_inner_products(vectors_df, vectors_df, 2)) == list(
        brute_force_top_k(rows, rows, 2)
    )


def test_large_integer_scores_are_exact_or_raise_on_overflow(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    vectors_df = make_df(spark, INTEGER_VECTORS_SCHEMA, rows)
    assert collect_rows(top_inner_products(vectors_df, vectors_df, 1)) == list(
        brute_force_top_k(rows, rows, 1)
    )
    overflow_df = make_df(spark, INTEGER_VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(overflow_df, overflow_df, 1).collect()
