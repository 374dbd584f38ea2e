"""Hierarchical navigable small world (HNSW) graph for one shard, stored in flat arrays.

Based on Malkov and Yashunin (IEEE TPAMI, 2020). Node IDs are assigned by descending level, so each
layer is a prefix of the nodes and needs no membership list. Searches are vectorized across queries,
so nodes are inserted in small batches whose members are also neighbour candidates for each other.

Traversal uses a float32 copy of the vectors, centred and scaled so that their offset and magnitude
do not matter. Distances to the search results are recomputed in float64.
"""

from collections.abc import Iterator

import numpy as np

from skyledger.llm.batches import lengths_to_offsets

NO_NODE = -1

_EXPANDED_PER_STEP = 4
_MAX_GROUP = 256
_COMPONENTS_PER_GROUP = 1 << 15
_COMPONENTS_IN_CACHE = 1 << 16
_LARGEST_COMPONENT = 1e15

# A candidate is packed into one integer that sorts by distance: squared distance bits, node ID,
# then an expanded flag. This sentinel sorts last, is marked expanded and decodes to ``NO_NODE``.
_NO_CANDIDATE = np.iinfo(np.int64).max
_EXPANDED = 1


class Graph:
    """HNSW graph. ``neighbours`` stores fixed-width adjacency rows, from the bottom layer up.

    Each row has ``degree`` slots (twice that in the bottom layer) and is padded with ``NO_NODE``.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        layer_sizes: np.ndarray,
        neighbours: np.ndarray,
        degree: int,
    ):
        self.vectors = vectors
        self.layer_sizes = layer_sizes
        self.neighbours, self.degree = neighbours, degree
        sample = vectors[:_MAX_GROUP].astype(np.float64)
        self._centre = np.quantile(sample, 0.5, axis=0, method="higher")
        max_deviations = np.abs(sample - self._centre).max(axis=1)
        self._unit = (
            np.nan_to_num(np.quantile(max_deviations, 0.5, method="higher")) or 1.0
        )
        self._points = self._as_points(vectors)
        self._group_size = min(
            _MAX_GROUP, 1 + _COMPONENTS_PER_GROUP // vectors.shape[1]
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam: int
    ) -> "Graph":
        """Build a graph from ``vectors``, which must be sorted by descending ``levels``."""
        layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        num_slots = (layer_sizes.sum() + layer_sizes[0]) * degree
        graph = cls(vectors, layer_sizes, np.full(num_slots, NO_NODE, np.int32), degree)
        num_inserted = 1
        while num_inserted < len(vectors):
            level = levels[num_inserted]
            end = min(num_inserted + graph._group_size, layer_sizes[level])
            graph._insert(np.arange(num_inserted, end), level, beam)
            num_inserted = end
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency rows, with shape (nodes, slots)."""
        widths = np.where(
            np.arange(len(self.layer_sizes)) == 0, 2 * self.degree, self.degree
        )
        start, end = lengths_to_offsets(self.layer_sizes * widths)[level : level + 2]
        return self.neighbours[start:end].reshape(-1, widths[level])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam`` approximate neighbours per query and their exact squared distances.

        Results are unordered. Unused slots hold ``NO_NODE`` and NaN, which sorts last.
        """
        nodes = np.empty((len(queries), beam), np.int32)
        for batch in _batch_slices(len(queries), self._group_size):
            points = self._as_points(queries[batch])
            nodes[batch] = _decode_node_ids(
                self._search_layer(0, points, self._descend(points, 0), beam)
            )
        sq_distances, (rows, cols) = np.full(nodes.shape, np.nan), np.nonzero(
            nodes != NO_NODE
        )
        sq_distances[rows, cols] = _squared_distances(
            queries.astype(np.float64), rows, self.vectors, nodes[rows, cols]
        )
        return nodes, sq_distances

    def _as_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = (vectors - self._centre) / self._unit
        return scaled.clip(-_LARGEST_COMPONENT, _LARGEST_COMPONENT, out=scaled).astype(
            np.float32
        )

    def _descend(self, points: np.ndarray, level: int) -> np.ndarray:
        """Find entry points for ``level`` by greedy search from node 0 through the layers above."""
        nearest = self._candidate_rows(points, np.zeros((len(points), 1), np.int32))
        for upper_level in range(len(self.layer_sizes) - 1, level, -1):
            nearest = self._search_layer(upper_level, points, nearest, beam=1)
        return nearest

    def _search_layer(
        self, level: int, points: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run beam search until each point's ``beam`` nearest candidates have all been expanded."""
        adjacency = self.layer(level)
        best = np.full((len(points), beam), _NO_CANDIDATE)
        best[:, : entry_points.shape[1]] = entry_points
        best[best != _NO_CANDIDATE] &= ~_EXPANDED
        # One row of flags per point. NO_NODE indexes the spare last flag of the previous row.
        width = len(adjacency) + 1
        row_starts = np.arange(len(points))[:, None] * width
        unvisited = np.ones(len(points) * width, bool)
        unvisited[row_starts + _decode_node_ids(entry_points)] = unvisited[
            row_starts + NO_NODE
        ] = False

        while len(frontier := np.flatnonzero(best & _EXPANDED == 0)):
            to_expand = frontier[
                _rank_within_runs(frontier // beam) < _EXPANDED_PER_STEP
            ]
            best.flat[to_expand] |= _EXPANDED
            neighbour_idx = (
                row_starts[to_expand // beam]
                + adjacency[_decode_node_ids(best.take(to_expand))]
            ).ravel()
            new_idx = np.sort(neighbour_idx.compress(unvisited.take(neighbour_idx)))
            unvisited[new_idx] = False
            new_idx = new_idx.compress(np.diff(new_idx, prepend=-1) > 0)
            rows = new_idx // width
            candidates = self._candidates(points, rows, new_idx - rows * width)
            closer_idx = np.flatnonzero(candidates < best[:, -1].take(rows))
            merged = _append_to_rows(
                best, rows[closer_idx], candidates[closer_idx], _NO_CANDIDATE
            )
            merged.sort(axis=1)
            best[:] = merged[:, :beam]
        return best

    def _candidates(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Encode each node as a candidate for the corresponding point in ``points[rows]``."""
        sq_distances = _squared_distances(points, rows, self._points, nodes)
        return sq_distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _candidate_rows(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Encode each row of ``nodes`` as candidates for the corresponding point."""
        candidates = np.full(nodes.shape, _NO_CANDIDATE)
        is_node = nodes != NO_NODE
        rows = np.repeat(np.arange(len(points)), is_node.sum(axis=1))
        candidates[is_node] = self._candidates(points, rows, nodes[is_node])
        return candidates

    def _insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        points = self._points[nodes]
        batch_candidates = self._candidate_rows(
            points, np.where(nodes[:, None] == nodes, NO_NODE, nodes)
        )
        nearest = self._descend(points, level)
        for current_level in range(level, -1, -1):
            nearest = self._search_layer(current_level, points, nearest, beam)
            selected = self._choose(
                points, np.hstack([nearest, batch_candidates]), self.degree, beam
            )
            adjacency = self.layer(current_level)
            adjacency[nodes, : selected.shape[1]] = selected
            self._link_back(
                adjacency, np.repeat(nodes, selected.shape[1]), selected.ravel()
            )

    def _choose(
        self,
        points: np.ndarray,
        candidates: np.ndarray,
        max_neighbours: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` of each point's ``max_candidates`` nearest candidates.

        Candidates closer to an already selected neighbour than to the point are ranked last. This
        diversifies edge directions and keeps clusters connected.
        """
        nodes = _decode_node_ids(np.sort(candidates, axis=1)[:, :max_candidates])
        width = nodes.shape[1]
        occludes = np.empty((*nodes.shape, width), bool)
        upper_triangle = ~np.tri(width, dtype=bool)
        for batch in _batch_slices(
            len(points), 1 + _COMPONENTS_IN_CACHE // (width * points.shape[1])
        ):
            diffs = self._points.take(nodes[batch], axis=0)
            diffs -= points[batch, None]
            gram = diffs @ np.ascontiguousarray(diffs.transpose(0, 2, 1))
            occludes[batch] = (
                gram > np.einsum("ijj->ij", gram)[:, :, None] / 2
            ) & upper_triangle
        is_occluded = nodes == NO_NODE
        for col in range(width):
            is_occluded |= occludes[:, col] & ~is_occluded[:, col, None]
        return np.take_along_axis(
            nodes, np.argsort(is_occluded, axis=1, kind="stable")[:, :max_neighbours], 1
        )

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, reselecting neighbours if a row overflows."""
        is_missing = (targets != NO_NODE) & (
            adjacency[targets] != sources[:, None]
        ).all(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        unique_targets, rows, num_added = np.unique(
            targets[order], return_inverse=True, return_counts=True
        )
        width = adjacency.shape[1]
        old_degrees = (adjacency[unique_targets] != NO_NODE).sum(axis=1)
        merged = np.full(
            (len(unique_targets), width + num_added.max(initial=0)), NO_NODE, np.int32
        )
        merged[:, :width] = adjacency[unique_targets]
        merged[rows, old_degrees[rows] + _rank_within_runs(rows)] = sources[order]
        adjacency[unique_targets] = merged[:, :width]

        new_degrees = old_degrees + num_added
        by_degree = np.argsort(new_degrees, kind="stable")
        overflow_rows = by_degree[new_degrees[by_degree] > width]
        for batch_rows in (
            overflow_rows[batch]
            for batch in _batch_slices(len(overflow_rows), self._group_size)
        ):
            points = self._points[unique_targets[batch_rows]]
            candidates = self._candidate_rows(
                points, merged[batch_rows, : new_degrees[batch_rows[-1]]]
            )
            adjacency[unique_targets[batch_rows]] = self._choose(
                points, candidates, width, 2 * width
            )


def sample_levels(num_nodes: int, degree: int, rng: np.random.Generator) -> np.ndarray:
    """Sample node levels, sorted descending. Each layer has about 1/``degree`` of the one below."""
    return np.sort(rng.geometric(1 - 1 / degree, num_nodes) - 1)[::-1]


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return candidates.astype(np.int32) >> 1


def _squared_distances(
    points: np.ndarray, rows: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return row-wise squared L2 of ``points[rows] - vectors[nodes]`` in the points' dtype."""
    sq_distances = np.empty(len(rows), points.dtype)
    for batch in _batch_slices(len(rows), 1 + _COMPONENTS_IN_CACHE // points.shape[1]):
        diffs = points.take(rows[batch], axis=0)
        diffs -= vectors.take(nodes[batch], axis=0)
        np.einsum("ij,ij->i", diffs, diffs, out=sq_distances[batch])
    return sq_distances


def _append_to_rows(
    matrix: np.ndarray, rows: np.ndarray, values: np.ndarray, padding: int
) -> np.ndarray:
    """Return a padded copy of ``matrix`` with ``values`` appended to ``rows`` (must be sorted)."""
    col_offsets = _rank_within_runs(rows)
    width = matrix.shape[1]
    extended = np.full((len(matrix), width + col_offsets.max(initial=0) + 1), padding)
    extended[:, :width], extended[rows, width + col_offsets] = matrix, values
    return extended


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - lengths_to_offsets(
        np.bincount(sorted_values)
    ).take(sorted_values)


def _batch_slices(total: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, total, batch_size))
