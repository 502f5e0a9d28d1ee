"""A vantage-point tree stored in three flat arrays, with batched k-nearest-neighbour search.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces" (SODA 1993).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from trendlake.llm.kernels.arrays import find_runs

LEAF_ROWS = 96

# Relative tolerance on distance bounds, so that rounding errors never prune a tie.
_ROUNDING_TOLERANCE = 1e-12
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VantagePointTree:
    """A tree whose nodes are row ranges. A node with at most ``LEAF_ROWS`` rows is a leaf.

    An internal node stores its vantage point in the first row, followed by the inner subtree
    (distance <= that row's radius) and then the outer subtree (distance >= the radius).
    """

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        order = np.argsort(ids, kind="stable")
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start <= LEAF_ROWS:
                continue
            descendants = order[start + 1 : stop]
            middle = _split_index(start, stop)
            distances = euclidean_distances(vectors[descendants], vectors[order[start]])
            inner, outer = np.split(
                np.argsort(distances, kind="stable"), [middle - start - 1]
            )
            radii[start] = distances[outer[0]]
            # Put each subtree's farthest row first, as boundary points make good vantage points.
            order[start + 1 : stop] = descendants[
                np.concatenate([inner[::-1], outer[::-1]])
            ]
            stack += [(start + 1, middle), (middle, stop)]
        return cls(ids[order], vectors[order], radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and distances of each query's ``k`` nearest neighbours.

        Rows with the query's own id are excluded. A subtree is pruned if its triangle-inequality
        lower bound exceeds the current ``k``-th distance divided by ``relaxation``. Each query
        first descends to its own leaf, so that it has a tight bound before backtracking.
        """
        top_k = _TopKNeighbours(query_ids, queries, k)
        query_indices = np.arange(len(queries))
        for backtrack in (False, True):
            stack = [
                (
                    0,
                    len(self.ids),
                    query_indices,
                    np.zeros(len(queries)),
                    query_indices >= 0,
                )
            ]
            while stack:
                start, stop, active, lower_bounds, on_path = stack.pop()
                mask = on_path | (
                    backtrack & (lower_bounds * relaxation <= top_k.bounds[active])
                )
                active = active[mask]
                lower_bounds = lower_bounds[mask]
                on_path = on_path[mask]
                is_leaf = stop - start <= LEAF_ROWS
                rows = slice(start, stop if is_leaf else start + 1)
                top_k.offer(
                    active[on_path != backtrack], self.ids[rows], self.vectors[rows]
                )
                if is_leaf or not len(active):
                    continue
                distances = euclidean_distances(queries[active], self.vectors[start])
                radius = self.radii[start]
                middle = _split_index(start, stop)
                is_inside = distances < radius
                far_bounds = np.maximum(
                    lower_bounds,
                    abs(distances - radius)
                    - _ROUNDING_TOLERANCE * (distances + radius),
                )
                for child, is_near in (
                    ((middle, stop), ~is_inside),
                    ((start + 1, middle), is_inside),
                ):
                    stack.append(
                        (
                            *child,
                            active,
                            np.where(is_near, lower_bounds, far_bounds),
                            on_path & is_near,
                        )
                    )
        return top_k.found()


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


class _TopKNeighbours:
    """The running top ``k`` neighbours of each query, ordered by distance and then by id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.squares = np.square(queries).sum(axis=1)
        self.ids = np.full((len(queries), k), _SENTINEL_ID)
        self.away = np.full((len(queries), k), np.inf)
        self.bounds = self.away[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Prefilter candidates with a matrix product, then update the top k by exact distance."""
        squared_norms = (
            self.squares[query_indices, None] + np.square(vectors).sum(axis=1)
        ) * (1 - _ROUNDING_TOLERANCE)
        within_bound = (
            squared_norms - 2 * self.queries[query_indices] @ vectors.T
            <= self.bounds[query_indices, None] ** 2
        )
        query_idx, row_idx = np.nonzero(
            within_bound & (self.query_ids[query_indices, None] != ids)
        )
        if not len(row_idx):
            return
        query_idx = query_indices[query_idx]
        affected = np.unique(query_idx)
        exact_distances = euclidean_distances(self.queries[query_idx], vectors[row_idx])
        group_keys = np.concatenate([affected.repeat(self.k), query_idx])
        candidate_ids = np.concatenate([self.ids[affected].ravel(), ids[row_idx]])
        distances = np.concatenate([self.away[affected].ravel(), exact_distances])
        order = np.lexsort((candidate_ids, distances, group_keys))
        top_k_idx = order[find_runs(group_keys[order])[0][:, None] + np.arange(self.k)]
        self.ids[affected], self.away[affected] = (
            candidate_ids[top_k_idx],
            distances[top_k_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_filled = np.isfinite(self.away)
        return (
            self.query_ids[is_filled.nonzero()[0]],
            self.ids[is_filled],
            self.away[is_filled],
        )
