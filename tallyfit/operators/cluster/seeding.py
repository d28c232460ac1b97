"""Greedy k-means++ (Arthur and Vassilvitskii, 2007) over the full dataset, with all restarts sharing each pass.

For weighted sampling, each point gets an exponentially distributed key divided by its sampling weight, and the
smallest key is selected. Keys are derived from a hash of the point, so the sample is independent of partitioning,
and each task returns only its local minima.
"""

from functools import partial

import numpy as np
from pyspark import RDD

from tallyfit.operators.blocks import aggregate_blocks
from tallyfit.operators.cluster.lloyd import hash_points, squared_distances

# Coordinates (one row per dimension) and weights.
PointBlock = tuple[np.ndarray, np.ndarray]


def init_kmeans_plus_plus(blocks: RDD, k: int, n_starts: int, seed: int) -> np.ndarray:
    """Choose ``k`` distinct initial centres per restart, each step adding the candidate that minimises inertia."""
    rng = np.random.default_rng(seed)
    n_trials = 2 + int(np.log(k))

    def sample_points(chosen: np.ndarray | None, n_samples: int) -> np.ndarray:
        salts = rng.integers(2**64, size=(n_starts, n_samples, 1), dtype=np.uint64)
        return aggregate_blocks(
            blocks,
            partial(_sample_candidates, chosen=chosen, salts=salts),
            _merge_candidates,
        )[..., 1:]

    centres = sample_points(None, 1)
    while centres.shape[1] < k:
        trials = sample_points(centres, n_trials)
        best_idx = aggregate_blocks(
            blocks,
            partial(_compute_candidate_inertias, chosen=centres, trials=trials),
            np.add,
        ).argmin(axis=1)
        centres = np.concatenate(
            [centres, trials[np.arange(n_starts), best_idx, None]], axis=1
        )
    return centres


def _sample_candidates(
    block: PointBlock, chosen: np.ndarray | None, salts: np.ndarray
) -> np.ndarray:
    """Return the block's smallest key, followed by that point's coordinates, for each restart and sample.

    The sampling weight is the point's weight times its squared distance to the nearest chosen centre, if any.
    """
    (points, weights), hashes, candidates = block, hash_points(block[0]), []
    for run, run_salts in enumerate(salts):
        sample_weights = (
            weights
            if chosen is None
            else weights * squared_distances(points, chosen[run]).min(axis=0)
        )
        salted_hashes = hashes * (run_salts | 1)
        uniform = (
            ((salted_hashes ^ salted_hashes >> 32) * (run_salts | 1) >> 12) + 0.5
        ) / 2.0**52
        keys = np.divide(
            -np.log(uniform),
            sample_weights,
            out=np.full(uniform.shape, np.inf),
            where=sample_weights > 0,
        )
        candidates.append(
            np.column_stack([keys.min(axis=1), points[:, keys.argmin(axis=1)].T])
        )
    return np.array(candidates)


def _merge_candidates(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where(first[..., :1] <= second[..., :1], first, second)


def _compute_candidate_inertias(
    block: PointBlock, chosen: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """For each restart and candidate, compute the block's inertia with that candidate added to the centres."""
    points, weights = block
    min_sq_dists = (
        squared_distances(points, centres).min(axis=0) for centres in chosen
    )
    new_sq_dists = (
        np.minimum(squared_distances(points, candidates), current)
        for candidates, current in zip(trials, min_sq_dists)
    )
    return np.array([(sq_dists * weights).sum(axis=1) for sq_dists in new_sq_dists])
