"""Compare the graph queries with brute-force, in-memory reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curblake.operators.graphs import connected_components, shortest_paths
from curblake.queries.common_sql import TRIPS
from curblake.queries.fleet import ping_hotspots
from curblake.queries.fleet_sql import BUSY_CELLS
from curblake.queries.networks import zone_catchments, zone_flow_rank, zone_travel_times
from tests.support import check_concurrently, query_duckdb_rows, make_df, collect_rows

RIDES_SQL = f"""
WITH {TRIPS}
SELECT pulocationid, dolocationid, (epoch_us(dropoff) - epoch_us(pickup)) // 1000000
FROM trips
WHERE pulocationid <> dolocationid AND pulocationid IN (SELECT locationid FROM zone_lookup)
  AND dolocationid IN (SELECT locationid FROM zone_lookup)"""


def get_zone_ids(data_dir):
    return [
        zone
        for (zone,) in query_duckdb_rows(data_dir, "SELECT locationid FROM zone_lookup")
    ]


def flood_fill(nodes, edges):
    """Map each node to the minimum node and the size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 700)
    edges = [
        *itertools.pairwise(nodes[:400]),
        *((nodes[400], node) for node in nodes[400:500]),
    ]
    edges += [*itertools.pairwise(sorted(nodes[500:690])), *edges[:9]]
    actual = connected_components(
        make_df(spark, "node long", zip(nodes)),
        make_df(spark, "source long, target long", edges),
    )
    expected = [
        (node, *component) for node, component in flood_fill(nodes, edges).items()
    ]
    assert collect_rows(actual, "node", "component", "component_size") == sorted(
        expected
    )


def test_shortest_paths_follow_long_chains_and_break_ties_by_hop_count(spark):
    edges = [(n, n + 1, 1) for n in range(14)] + [(0, 2, 2), (0, 14, 15)]
    paths = collect_rows(
        shortest_paths(make_df(spark, "source long, target long, length long", edges))
    )
    assert paths == [
        (a, b, b - a, b - a - (a == 0 and b > 1))
        for a, b in itertools.combinations(range(15), 2)
    ]


def test_hotspots_are_connected_components_of_busy_cells(spark, data_dirs):
    def check(data_dir):
        busy_cells = {
            (row, column): trips
            for row, column, trips in query_duckdb_rows(data_dir, BUSY_CELLS)
        }
        offsets = list(itertools.product((-1, 0, 1), repeat=2))
        edges = (
            (cell, (cell[0] + dy, cell[1] + dx))
            for cell in busy_cells
            for dy, dx in offsets
        )
        hotspots = flood_fill(
            busy_cells, [edge for edge in edges if edge[1] in busy_cells]
        )
        expected = [
            (*cell, busy_cells[cell], *min_cell, size)
            for cell, (min_cell, size) in hotspots.items()
        ]
        assert collect_rows(ping_hotspots(spark, data_dir)) == expected

    check_concurrently(data_dirs, check)


def test_catchments_follow_the_most_common_destination(spark, data_dirs):
    def check(data_dir):
        counts = Counter(ride[:2] for ride in query_duckdb_rows(data_dir, RIDES_SQL))
        top_destinations = dict(
            sorted(counts, key=lambda pair: (counts[pair], -pair[1]))
        )
        areas = flood_fill(get_zone_ids(data_dir), top_destinations.items())
        expected = [
            (zone, top_destinations.get(zone), *area) for zone, area in areas.items()
        ]
        assert collect_rows(zone_catchments(spark, data_dir)) == expected

    check_concurrently(data_dirs, check)


def test_ranks_solve_the_pagerank_equations(spark, data_dirs):
    def check(data_dir):
        zones = get_zone_ids(data_dir)
        size = len(zones)
        trip_counts = np.zeros((size, size))
        for source, target, _ in query_duckdb_rows(data_dir, RIDES_SQL):
            trip_counts[zones.index(source), zones.index(target)] += 1
        transitions = np.where(trip_counts.any(axis=1, keepdims=True), trip_counts, 1)
        transitions /= transitions.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15) / size
        )

        actual = collect_rows(zone_flow_rank(spark, data_dir))
        assert [row[:3] for row in actual] == [
            *zip(zones, trip_counts.sum(axis=1), trip_counts.sum(axis=0))
        ]
        assert [row[3] for row in actual] == pytest.approx(list(scores), rel=1e-8)

    check_concurrently(data_dirs, check)


def test_travel_times_match_floyd_warshall(spark, data_dirs):
    def check(data_dir):
        zones = get_zone_ids(data_dir)
        durations = defaultdict(list)
        for source, target, seconds in query_duckdb_rows(data_dir, RIDES_SQL):
            if seconds is not None and 1 <= seconds <= 10_800:
                durations[source, target].append(seconds)
        medians = {
            pair: sorted(values)[(len(values) - 1) // 2]
            for pair, values in durations.items()
        }
        costs = np.full((len(zones), len(zones)), np.inf)
        for (source, target), seconds in medians.items():
            costs[zones.index(source), zones.index(target)] = seconds * 1_000 + 1
        for via in range(len(zones)):
            costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])

        expected = [
            (
                zones[a],
                zones[b],
                *divmod(int(cost), 1_000),
                medians.get((zones[a], zones[b])),
            )
            for (a, b), cost in np.ndenumerate(costs)
            if a != b and cost < np.inf
        ]
        assert collect_rows(zone_travel_times(spark, data_dir)) == expected

    check_concurrently(data_dirs, check)
