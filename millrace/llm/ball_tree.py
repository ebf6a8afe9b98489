"""Batched maximum inner-product search over a ball tree, using branch and bound (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack integer vectors as matrix rows using the smallest dtype that fits, right-padding shorter ones with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    magnitude = max(int(values.max(initial=0)) + 1, -int(values.min(initial=0)))
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0)), np.min_scalar_type(-magnitude)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


class TopKResults:
    """The running top ``k`` ``scores`` and ``ids`` per query, by descending score with ties broken by lowest id.

    Entries are initialised to the query's threshold, its previously known k-th result, so only better candidates
    are accepted.
    """

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1)
            for values in (threshold_scores, threshold_ids)
        )

    def admits(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_indices, -1]
        )

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        query_ids: np.ndarray,
    ) -> None:
        """Merge a ``scores`` matrix (``query_indices`` by ``ids``) into the top k, excluding self-matches."""
        k = self.ids.shape[1]
        thresholds = self.scores[query_indices, -1]
        # Many candidates pass until a query has a threshold. Sort only the top k, plus one for a possible self-match.
        if len(
            overfull_rows := np.flatnonzero(
                (scores >= thresholds[:, None]).sum(axis=1) > k + 1
            )
        ):
            thresholds[overfull_rows] = np.partition(scores[overfull_rows], -k - 1)[
                :, -k - 1
            ]
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        query_rows = query_indices[rows]
        scores = scores[rows, columns]
        ids = ids[columns]
        accepted = self.admits(query_rows, scores, ids) & (ids != query_ids[query_rows])
        updated, counts = np.unique(query_rows[accepted], return_counts=True)
        query_rows = np.concatenate([np.repeat(updated, k), query_rows[accepted]])
        scores = np.append(self.scores[updated], scores[accepted])
        ids = np.append(self.ids[updated], ids[accepted])
        starts = np.cumsum(counts + k) - counts - k
        top_indices = np.lexsort([ids, ~scores, query_rows])[
            starts[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_indices], ids[top_indices]


@dataclass(frozen=True)
class _Ball:
    rows: slice
    centre: np.ndarray
    radius: float
    lowest_id: int


class BallTree:
    """Node ``n`` is split in half into children ``2n`` and ``2n + 1`` along the axis between two distant vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> None:
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._balls = {}
        stack = [(1, slice(0, len(ids)))]
        while stack:
            node, rows = stack.pop()
            points = self._vectors[rows].astype(float)
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            # Pad the radius to cover floating-point error in the bounds computed from it.
            radius = distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centre))
            self._balls[node] = _Ball(rows, centre, radius, self._ids[rows].min())
            if len(points) > leaf_rows:
                pivot = points[distances.argmax()]
                split_axis = (
                    pivot - points[np.linalg.norm(points - pivot, axis=1).argmax()]
                )
                order = np.lexsort([self._ids[rows], points @ split_axis])
                self._ids[rows], self._vectors[rows] = (
                    self._ids[rows][order],
                    self._vectors[rows][order],
                )
                middle = (rows.start + rows.stop) // 2
                stack += [
                    (2 * node, slice(rows.start, middle)),
                    (2 * node + 1, slice(middle, rows.stop)),
                ]

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` in place with this tree's vectors, and return the number of scores computed.

        Nodes are visited best-first by upper bound, each only for the queries whose k-th result it could improve.
        """
        n_dims = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(0, n_dims - queries.shape[1]))]
        )
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        heap = []
        n_scores = 0
        root = self._balls[1]
        fits_double = norms * (np.linalg.norm(root.centre) + root.radius) < 2**53

        def push_node(node: int, query_indices: np.ndarray) -> None:
            ball = self._balls[node]
            bounds = (
                points[query_indices] @ ball.centre + norms[query_indices] * ball.radius
            )
            int_bounds = np.where(
                bounds < 2.0**62,
                np.floor(bounds.clip(-(2.0**62), 2.0**62)).astype(np.int64),
                HIGHEST,
            )
            heapq.heappush(heap, (-bounds.max(), node, query_indices, int_bounds))

        push_node(1, np.arange(len(queries)))
        while heap:
            _, node, query_indices, bounds = heapq.heappop(heap)
            ball = self._balls[node]
            query_indices = query_indices[
                top_k.admits(query_indices, bounds, ball.lowest_id)
            ]
            if len(query_indices) and 2 * node in self._balls:
                push_node(2 * node, query_indices)
                push_node(2 * node + 1, query_indices)
            elif len(query_indices):
                vectors = self._vectors[ball.rows]
                needs_exact = ~fits_double[query_indices]
                scores = (
                    points[query_indices]
                    * ~needs_exact[:, None]
                    @ vectors.T.astype(float)
                ).astype(np.int64)
                if needs_exact.any():
                    exact_scores = queries[query_indices[needs_exact]].astype(
                        object
                    ) @ vectors.T.astype(object)
                    scores[needs_exact] = exact_scores.clip(LOWEST, HIGHEST)
                top_k.offer(query_indices, scores, self._ids[ball.rows], query_ids)
                n_scores += scores.size
        return n_scores
