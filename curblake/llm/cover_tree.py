"""Cover trees and dual-tree maximum inner product search.

Based on Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram, "Dual-tree
Fast Exact Max-Kernel Search" (2014). For a query node with centre ``q`` and covering radius ``a``,
and a data node with centre ``r`` and radius ``b``, the score of any pair of their points is at most

    q . r + a |r| + b |q| + a b.

The node pair is pruned if this upper bound is below the lowest k-th score among the node's queries.
Within a query leaf, each query is then treated as a node of radius zero.
"""

import numpy as np

LEAF_SIZE = 64
BASE = 1.3

_BATCH_POINTS = 2048
# Bounds are widened by this relative tolerance so that rounding errors never prune a tie.
_ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """An array-backed cover tree. Each node covers points ``[start, end)``, centred on the first.

    A node's children are the nodes ``[child_start, child_end)``, and the first shares its centre.
    Child centres are more than ``radius / BASE`` apart and cover the node within that distance.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        float_points = points.astype(np.float64)
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        radii = []
        children = []
        for start, end in ranges:
            offsets = float_points[order[start:end]] - float_points[order[start]]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(sq_dists.max()))
            first_child = len(ranges)
            if end - start > leaf_size:
                even_split = np.arange(end - start) // leaf_size
                assignments = (
                    _assign_children(offsets, sq_dists) if radii[-1] else even_split
                )
                order[start:end] = order[start:end][
                    np.argsort(assignments, kind="stable")
                ]
                boundaries = [start, *(start + np.cumsum(np.bincount(assignments)))]
                ranges.extend(zip(boundaries, boundaries[1:]))
            children.append((first_child, len(ranges)))
        self.ids, self.points = ids[order], points[order]
        self.start, self.end = np.array(ranges).T
        self.child_start, self.child_end = np.array(children).T
        self.is_leaf = self.child_start == self.child_end
        self.radius = np.array(radii)
        self.centre = float_points[order[self.start]]
        self.norm = np.linalg.norm(self.centre, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.child_start[nodes], self.child_end[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.start[nodes], self.end[nodes])


def _assign_children(offsets: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
    """Greedily assign each point to a child, centring each new child on the first uncovered point."""
    sq_radius = sq_dists.max() / BASE**2
    assignments = np.empty(len(offsets), np.intp)
    uncovered = np.arange(len(offsets))
    child_index = 0
    while len(uncovered):
        covered = sq_dists + sq_dists[0] - 2 * (offsets @ offsets[0]) <= sq_radius
        covered[0] = True
        assignments[uncovered[covered]] = child_index
        uncovered = uncovered[~covered]
        offsets = offsets[~covered]
        sq_dists = sq_dists[~covered]
        child_index += 1
    return assignments


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, end)`` into one index array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class DualTreeSearch:
    """Find each query's top ``k`` data points by inner product, breaking ties by smaller id.

    With ``exclude_self``, points with the same id as the query are skipped. ``scored`` counts the
    point pairs that could not be pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, exclude_self: bool):
        self._queries = queries
        self._data = data
        self._k = k
        self._exclude_self = exclude_self
        dtype = data.points.dtype
        self._nothing = np.iinfo(dtype).min + 1 if dtype.kind == "i" else -np.inf
        self._scores = np.full((len(queries.ids), k), self._nothing, dtype)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        # The number of points needed to guarantee k eligible candidates for any query.
        self._enough = k + exclude_self * np.unique_counts(data.ids).counts.max()
        self.scored = 0
        stack = [(0, np.array([0]), -np.inf)]
        while stack:
            query_node, nodes, threshold = stack.pop()
            nodes, threshold = self._descend(query_node, nodes, threshold)
            if queries.is_leaf[query_node]:
                self._scan(query_node, nodes)
            stack += [
                (child, nodes, threshold)
                for child in queries.children(np.array([query_node]))
            ]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of all matches."""
        is_match = self._scores > self._nothing
        query_ids = np.repeat(self._queries.ids, is_match.sum(axis=1))
        return query_ids, self._ids[is_match], self._scores[is_match]

    def _descend(self, query_node: int, nodes: np.ndarray, threshold: float):
        """Prune data nodes against a query node, expanding those with a larger radius.

        ``threshold`` is a lower bound on the k-th best score of every query in the node. Returns
        the remaining data nodes and the tightened threshold.
        """
        queries, data = self._queries, self._data
        radius = queries.radius[query_node]
        norm = queries.norm[query_node]
        candidates = [nodes[:0]]
        candidate_bounds = [np.empty(0)]
        while len(nodes):
            centre_scores = data.centre[nodes] @ queries.centre[query_node]
            margin = (
                _ROUNDING_TOLERANCE
                * (norm + radius)
                * (data.norm[nodes] + data.radius[nodes])
            )
            slack = radius * data.norm[nodes] + margin
            if len(nodes) >= self._enough:
                threshold = max(
                    threshold,
                    np.partition(centre_scores - slack, -self._enough)[-self._enough],
                )
            bounds = centre_scores + slack + data.radius[nodes] * (norm + radius)
            nodes = nodes[bounds >= threshold]
            bounds = bounds[bounds >= threshold]
            expand = ~data.is_leaf[nodes] & (
                queries.is_leaf[query_node] | (data.radius[nodes] > radius)
            )
            candidates.append(nodes[~expand])
            candidate_bounds.append(bounds[~expand])
            nodes = data.children(nodes[expand])
        return (
            np.concatenate(candidates)[np.concatenate(candidate_bounds) >= threshold],
            threshold,
        )

    def _scan(self, query_node: int, leaves: np.ndarray) -> None:
        """Score a query leaf against data leaves, best first, until none can improve the top k."""
        data = self._data
        rows = slice(self._queries.start[query_node], self._queries.end[query_node])
        points = self._queries.points[rows].astype(np.float64)
        radii = data.radius[leaves] + _ROUNDING_TOLERANCE * (
            data.norm[leaves] + data.radius[leaves]
        )
        bounds = data.centre[leaves] @ points.T + np.outer(
            radii, np.linalg.norm(points, axis=1)
        )
        order = np.argsort(-(bounds - bounds.max(axis=0)).max(axis=1))
        leaves, bounds = leaves[order], bounds[order]
        batch_size = LEAF_SIZE
        while len(leaves):
            count = 1 + np.searchsorted(
                np.cumsum(data.end[leaves] - data.start[leaves]), batch_size
            )
            self._offer(rows, data.members(leaves[:count]))
            can_improve = (bounds[count:] >= self._scores[rows, -1]).any(axis=1)
            leaves = leaves[count:][can_improve]
            bounds = bounds[count:][can_improve]
            batch_size = min(4 * batch_size, _BATCH_POINTS)

    def _offer(self, rows: slice, point_indices: np.ndarray) -> None:
        scores = self._queries.points[rows] @ self._data.points[point_indices].T
        ids = self._data.ids[point_indices]
        self.scored += scores.size
        if self._exclude_self:
            scores[self._queries.ids[rows, None] == ids] = self._nothing
        can_improve = (scores >= self._scores[rows, -1:]).any(axis=0)
        scores = np.hstack([self._scores[rows], scores[:, can_improve]])
        ids = np.hstack([self._ids[rows], np.tile(ids[can_improve], (len(scores), 1))])
        top_k = np.lexsort((ids, -scores))[:, : self._k]
        self._scores[rows] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[rows] = np.take_along_axis(ids, top_k, axis=1)
