"""Lloyd's algorithm for many k-means runs at once, using partial aggregates that can be merged across tasks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Centres within this tolerance of the minimum distance count as tied. Ties go to the lowest index.
TIE_TOLERANCE = 1e-9
POINTS_PER_STEP = 8192


class Fit(NamedTuple):
    """Centres and per-cluster statistics. ``shifts`` holds the offset from each centre to its cluster's mean."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    shifts: np.ndarray

    @classmethod
    def without_members(cls, centres: np.ndarray) -> "Fit":
        """Create a fit with the given centres and empty clusters."""
        return cls(
            centres,
            np.zeros(len(centres)),
            np.zeros(len(centres)),
            np.zeros_like(centres),
        )

    def moved(self) -> "Fit":
        """Return a fit with the same assignments and each centre moved to its cluster's mean."""
        inertias = np.maximum(
            self.inertias - self.sizes * (self.shifts**2).sum(axis=1), 0
        )
        return Fit(
            self.centres + self.shifts, self.sizes, inertias, np.zeros_like(self.shifts)
        )


# Per-cluster sums of weights, squared distances and offsets; the farthest point as (squared distance, *coordinates);
# and a checksum of the cluster assignments.
ClusterStats = tuple[np.ndarray, tuple[float, ...], int]
ClusterStatsFunction = Callable[[Sequence[np.ndarray]], list[ClusterStats]]


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. ``points`` has one row per dimension."""
    sq_dists = squared_distances(points, centres)
    min_sq_dists = sq_dists.min(axis=0)
    is_tied = sq_dists <= min_sq_dists + TIE_TOLERANCE * (
        2 * np.sqrt(min_sq_dists) + TIE_TOLERANCE
    )
    priority = np.arange(len(centres), 0, -1, dtype=np.int16)[:, None]
    return (len(centres) - (is_tied * priority).max(axis=0)).astype(
        np.int64
    ), min_sq_dists


def compute_block_stats(
    points: np.ndarray, weights: np.ndarray, runs: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Assign weighted points to their nearest centres and return the cluster statistics for each run."""
    chunks = [
        slice(start, start + POINTS_PER_STEP)
        for start in range(0, len(weights), POINTS_PER_STEP)
    ]
    stats = None
    for chunk in chunks:
        hashes = hash_points(points[:, chunk])
        chunk_stats = [
            _compute_cluster_stats(points[:, chunk], weights[chunk], hashes, centres)
            for centres in runs
        ]
        stats = chunk_stats if stats is None else add_tallies(stats, chunk_stats)
    return stats


def add_tallies(
    first: list[ClusterStats], second: list[ClusterStats]
) -> list[ClusterStats]:
    """Merge the cluster statistics of two sets of points."""
    return [
        (a[0] + b[0], max(a[1], b[1]), (a[2] + b[2]) % 2**64)
        for a, b in zip(first, second)
    ]


def run_until_converged(
    stats_fn: ClusterStatsFunction,
    starts: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[Fit]:
    """Iterate all runs together, stopping each once its sum of squared centre shifts is at most ``tolerance``.

    Centres are kept in ascending order. An empty cluster is reseeded at the point farthest from its assigned centre.
    """
    fits: dict[int, Fit] = {}
    active_runs = {run: _sort_centres(centres) for run, centres in enumerate(starts)}
    for iteration in range(max_iterations):
        if not active_runs:
            break
        for (run, centres), (sums, farthest, _) in zip(
            list(active_runs.items()), stats_fn(list(active_runs.values()))
        ):
            fit = fits[run] = _build_fit(centres, sums)
            next_centres = centres + fit.shifts
            empty_clusters = np.flatnonzero(fit.sizes == 0)
            if len(empty_clusters) and farthest[0] > TIE_TOLERANCE**2:
                next_centres[empty_clusters[0]] = farthest[1:]
            elif iteration and (fit.shifts**2).sum() <= tolerance:
                del active_runs[run]
                continue
            active_runs[run] = _sort_centres(next_centres)
    return list(fits.values())


def run_until_stable(
    stats_fn: ClusterStatsFunction, centres: np.ndarray, max_iterations: int
) -> Fit:
    """Iterate one run until assignments stop changing. Centre order is preserved and empty clusters do not move."""
    previous_checksum = None
    for _ in range(max_iterations):
        ((sums, _, checksum),) = stats_fn([centres])
        fit = _build_fit(centres, sums).moved()
        if checksum == previous_checksum:
            break
        centres, previous_checksum = fit.centres, checksum
    return fit


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances as an array of shape ``(n_centres, n_points)``."""
    sq_dists = np.zeros((len(centres), points.shape[1]))
    for point_coords, centre_coords in zip(points, centres.T):
        diffs = point_coords - centre_coords[:, None]
        sq_dists += np.square(diffs, out=diffs)
    return sq_dists


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, hashes: np.ndarray, centres: np.ndarray
) -> ClusterStats:
    labels, min_sq_dists = nearest_centres(points, centres)
    offsets = (
        point_coords - centre_coords[labels]
        for point_coords, centre_coords in zip(points, centres.T)
    )
    sums = np.array(
        [
            np.bincount(labels, weights * term, len(centres))
            for term in (1.0, min_sq_dists, *offsets)
        ]
    )
    farthest_idx = min_sq_dists.argmax()
    return (
        sums,
        (min_sq_dists[farthest_idx], *points[:, farthest_idx]),
        int((hashes * labels.view(np.uint64)).sum()),
    )


def hash_points(points: np.ndarray) -> np.ndarray:
    """Return an odd 64-bit hash for each point."""
    hashes = np.zeros(points.shape[1], dtype=np.uint64)
    for coords in points:
        hashes = (hashes ^ coords.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes | np.uint64(1)


def _build_fit(centres: np.ndarray, sums: np.ndarray) -> Fit:
    sizes, inertias = sums[:2]
    return Fit(centres, sizes, inertias, (sums[2:] / np.where(sizes > 0, sizes, 1)).T)


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(np.round(centres, 12).T[::-1])]
