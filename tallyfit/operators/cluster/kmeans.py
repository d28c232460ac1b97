"""K-means that updates all restarts for all values of k in the same pass over the data.

MLlib fits one model at a time and has no restarts, so a sweep would take ninety fits. Here duplicate points are merged
into one weighted point, all restarts are initialised together from the full dataset, and each iteration returns only
per-centre aggregates.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tallyfit.operators.blocks import to_arrow_blocks, aggregate_blocks
from tallyfit.operators.cluster.lloyd import (
    Fit,
    ClusterStats,
    add_tallies,
    run_until_converged,
    run_until_stable,
    compute_block_stats,
)
from tallyfit.operators.cluster.seeding import init_kmeans_plus_plus
from tallyfit.operators.split import DEFAULT_SEED
from tallyfit.session import repartition_if_needed, compute_task_count
from tallyfit.storage import checkpoint_measured

DEFAULT_STARTS = 10
MAX_ITERATIONS = 300
SHIFT_TOLERANCE = 1e-4

MIN_POINTS_PER_TASK = 5_000
POINTS_PER_TASK = 1_000_000


class WeightedPoints:
    """Deduplicated, checkpointed points with coordinates ``x0``, ``x1``, ... and their row count as ``weight``."""

    def __init__(self, df: DataFrame, coordinates: Sequence[Column]):
        self.axes = [f"x{i}" for i in range(len(coordinates))]
        grouped = df.groupBy(
            *(
                coordinate.alias(axis)
                for coordinate, axis in zip(coordinates, self.axes)
            )
        )
        self.rows, metrics = checkpoint_measured(
            grouped.agg(count("*").alias("weight")), n=count("*")
        )
        self.n_distinct = metrics["n"]


def fit_kmeans(
    points: WeightedPoints,
    k_values: Iterable[int],
    n_starts: int = DEFAULT_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> dict[int, Fit]:
    """Return the lowest-inertia fit for each k, with its centres in ascending order.

    Values of k above the number of distinct points are skipped. The convergence tolerance assumes standardised data.
    """
    valid_ks = [k for k in k_values if 1 <= k <= points.n_distinct]
    if not valid_ks:
        return {}
    with _point_blocks(points) as blocks:
        # The first k centres of a larger k-means++ initialisation are a valid initialisation for k clusters.
        starts = [
            init[:k]
            for init in init_kmeans_plus_plus(blocks, max(valid_ks), n_starts, seed)
            for k in valid_ks
        ]
        fits = run_until_converged(
            partial(_aggregate_cluster_stats, blocks),
            starts,
            max_iterations,
            SHIFT_TOLERANCE,
        )
    by_inertia_desc = sorted(fits, key=lambda fit: fit.inertias.sum(), reverse=True)
    return dict(sorted({len(fit.centres): fit for fit in by_inertia_desc}.items()))


def refine_centres(
    points: WeightedPoints, centres: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> Fit:
    """Run k-means from the given centres until the cluster assignments stop changing."""
    if not points.n_distinct:
        return Fit.without_members(centres)
    with _point_blocks(points) as blocks:
        return run_until_stable(
            partial(_aggregate_cluster_stats, blocks), centres, max_iterations
        )


@contextmanager
def _point_blocks(points: WeightedPoints) -> Iterator[RDD]:
    n_tasks = compute_task_count(
        points.rows.sparkSession,
        points.n_distinct,
        POINTS_PER_TASK,
        MIN_POINTS_PER_TASK,
    )
    blocks = (
        to_arrow_blocks(repartition_if_needed(points.rows, n_tasks))
        .map(_block_to_arrays)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _block_to_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    *coordinates, weights = (column.to_numpy() for column in block.columns)
    return np.array(coordinates, dtype=float), weights.astype(float)


def _aggregate_cluster_stats(
    blocks: RDD, runs: Sequence[np.ndarray]
) -> list[ClusterStats]:
    return aggregate_blocks(
        blocks, lambda block: compute_block_stats(*block, runs), add_tallies
    )
