"""Nearest neighbour search using adaptive dimension sampling (Gao and Long, 2023) over column blocks.

After a random rotation, the first ``d`` of ``D`` coordinates account for about ``d / D`` of any squared distance. After
each column block, a hypothesis test checks whether the partial distance is already too large for the candidate to be
in the query's top k. If so, the candidate is pruned and its remaining blocks are skipped.
"""

from dataclasses import dataclass

import numpy as np

from tallyfit.functions.ragged import find_equal_runs, spans
from tallyfit.llm.vectors import squared_distances, squared_norms

NO_ID = np.iinfo(np.int64).max
ROUNDING_TOLERANCE = 1e-12
MAX_VALUES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ScanSettings:
    """Dimension scan settings. The pruning test's margin is ``confidence / sqrt(d)`` after reading ``d`` dimensions."""

    block_width: int = 16
    confidence: float = 2.1
    seed: int = 0

    def rotation(self, n_dims: int) -> np.ndarray:
        """Return a seeded random orthogonal matrix."""
        return np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((n_dims, n_dims))
        )[0]


@dataclass(frozen=True)
class ColumnBlocks:
    """Original vectors alongside a rotated copy split into contiguous column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        originals: np.ndarray,
        rotation: np.ndarray,
        block_width: int,
    ) -> "ColumnBlocks":
        """Rotate the row vectors and split them into blocks of ``block_width`` columns."""
        starts = range(0, len(rotation), block_width)
        return cls(
            ids,
            originals,
            [originals @ rotation[:, start : start + block_width] for start in starts],
        )

    def __getitem__(self, rows: slice) -> "ColumnBlocks":
        return ColumnBlocks(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


class DimensionScan:
    """Tracks each query's ``k`` nearest candidates and their exact squared distances, breaking ties by lower id."""

    def __init__(self, queries: ColumnBlocks, k: int, confidence: float):
        self.queries = queries
        self.ids = np.full((len(queries.ids), k), NO_ID)
        self.distances = np.full(self.ids.shape, np.inf)
        self.n_values_read = 0
        dims_read = np.cumsum([block.shape[1] for block in queries.blocks])
        self._most_share = np.minimum(
            1, dims_read / dims_read[-1] * (1 + confidence / np.sqrt(dims_read)) ** 2
        )

    def scan(self, query_rows: np.ndarray, candidates: ColumnBlocks) -> None:
        """Update the top k of the queries at ``query_rows`` from ``candidates``, excluding self-matches by id."""
        k, queries = self.ids.shape[1], self.queries
        tol = ROUNDING_TOLERANCE * (
            squared_norms(queries.originals[query_rows])
            + squared_norms(candidates.originals).max()
        )
        radius = self.distances[query_rows, -1] + tol
        dist_matrix = squared_distances(
            queries.blocks[0][query_rows], candidates.blocks[0]
        )
        self.n_values_read += len(query_rows) * candidates.blocks[0].size
        is_not_self = queries.ids[query_rows, None] != candidates.ids
        q_idx, c_idx = np.nonzero(
            is_not_self & (dist_matrix <= radius[:, None] * self._most_share[0])
        )
        partial_dist = dist_matrix[q_idx, c_idx]
        for q_block, c_block, max_fraction in zip(
            queries.blocks[1:], candidates.blocks[1:], self._most_share[1:]
        ):
            partial_dist += squared_norms(
                q_block.take(query_rows[q_idx], axis=0) - c_block.take(c_idx, axis=0)
            )
            self.n_values_read += len(partial_dist) * q_block.shape[1]
            in_range = partial_dist <= radius[q_idx] * max_fraction
            q_idx = q_idx[in_range]
            c_idx = c_idx[in_range]
            partial_dist = partial_dist[in_range]
        if len(partial_dist) > k * len(query_rows):
            dist_matrix.fill(np.inf)
            dist_matrix[q_idx, c_idx] = partial_dist
            in_range = (
                partial_dist
                <= (np.partition(dist_matrix, k - 1, axis=1)[:, k - 1] + tol)[q_idx]
            )
            q_idx, c_idx = q_idx[in_range], c_idx[in_range]
        batch_size = max(1, MAX_VALUES_PER_BATCH // candidates.originals.shape[1])
        for start in range(0, len(q_idx), batch_size):
            self._admit(
                query_rows[q_idx[start : start + batch_size]],
                c_idx[start : start + batch_size],
                candidates,
            )

    def _admit(
        self, rows: np.ndarray, candidate_rows: np.ndarray, candidates: ColumnBlocks
    ) -> None:
        """Compute exact distances for unpruned candidates on the original vectors and merge them into the top k."""
        k, query_rows = self.ids.shape[1], np.unique(rows)
        exact_dist = np.square(
            self.queries.originals[rows] - candidates.originals[candidate_rows]
        ).sum(axis=1)
        rows = np.append(np.repeat(query_rows, k), rows)
        ids = np.append(self.ids[query_rows], candidates.ids[candidate_rows])
        distances = np.append(self.distances[query_rows], exact_dist)
        order = np.lexsort((ids, np.sqrt(distances), rows))
        top_k = order[
            spans(find_equal_runs(rows[order])[0], np.full(len(query_rows), k))
        ].reshape(-1, k)
        self.ids[query_rows], self.distances[query_rows] = ids[top_k], distances[top_k]
