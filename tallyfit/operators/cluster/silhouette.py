"""Mean Euclidean silhouette scores, computed exactly or approximated in linear time.

MLlib's ``ClusteringEvaluator`` uses squared distances, which is a different metric. Euclidean distances must be
computed pairwise, so exact mode sums them block by block within tasks and emits one row per point and block.
Approximate mode first merges nearby points in each cluster, leaving a few hundred, and then runs the same computation.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from tallyfit.functions.ragged import matrix_to_lists
from tallyfit.operators.cluster.kmeans import WeightedPoints
from tallyfit.operators.cluster.lloyd import nearest_centres
from tallyfit.operators.tiles import explode_buckets, hash_bucket, map_tiles
from tallyfit.storage import checkpoint_measured

POINTS_PER_BLOCK = 50_000
STEP_SHAPE = (64, 2048)

CELLS_PER_OCTAVE = 3
SMALLEST_OCTAVE = -60

# Maps each clustering id to an array with one row per cluster.
PerCluster = Mapping[int, np.ndarray]


def silhouettes(
    points: WeightedPoints, clusterings: PerCluster, exact: bool
) -> DataFrame:
    """Compute silhouette scores for each set of centres, assigning points to their nearest centre.

    Returns one row per ``clustering`` and non-empty ``cluster`` with ``n_points``, ``mean_silhouette`` and the
    clustering's ``overall_silhouette``. A point in a singleton cluster scores 0. Both means are null if there are
    fewer than two clusters or all clusters are singletons.
    """
    assignments = _assign_clusters(points, clusterings)
    sizes, centroids = _sizes_and_centroids(assignments, points.axes, clusterings)
    if exact:
        points_df = assignments.withColumn("spread", lit(0.0))
        n_units = points.n_distinct
    else:
        merged = _merge_nearby(
            _assign_clusters(points, clusterings, centroids), points.axes
        )
        points_df, metrics = checkpoint_measured(merged, n_units=count("*"))
        n_units = metrics["n_units"]

    max_clusters = max(map(len, clusterings.values()), default=1)
    sums_sql = ", ".join(
        f"sum(get(distances, {cluster}))" for cluster in range(max_clusters)
    )
    scored = (
        _block_distances(points_df, points.axes, n_units, sizes)
        .groupBy("clustering", "cluster", "is_alone", *points.axes)
        .agg(F.max("weight").alias("weight"), expr(f"array({sums_sql}) AS distances"))
        .withColumn("own", expr("distances[cluster]"))
        .withColumn(
            "other", expr("array_min(filter(distances, (mean, at) -> at <> cluster))")
        )
        .withColumn(
            "score",
            expr(
                "if(is_alone, 0D, coalesce(try_divide(other - own, greatest(own, other)), 0D))"
            ),
        )
    )
    return _cluster_means(scored)


def _cluster_means(scored: DataFrame) -> DataFrame:
    cluster_totals = scored.groupBy("clustering", "cluster").agg(
        F.sum("weight").alias("n_points"), expr("sum(weight * score) AS total")
    )
    window = Window.partitionBy("clustering")
    is_defined = (count("*").over(window) > 1) & (F.max("n_points").over(window) > 1)
    return cluster_totals.select(
        "clustering",
        "cluster",
        "n_points",
        when(is_defined, col("total") / col("n_points")).alias("mean_silhouette"),
        when(
            is_defined, F.sum("total").over(window) / F.sum("n_points").over(window)
        ).alias("overall_silhouette"),
    )


def _assign_clusters(
    points: WeightedPoints, clusterings: PerCluster, centroids: PerCluster | None = None
) -> DataFrame:
    """Return one row per point and clustering, with its ``cluster`` and, if centroids are given, its grid ``cell``."""
    axes = points.axes

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            coordinates = np.array([batch[axis].to_numpy() for axis in axes])
            for clustering_id, centres in clusterings.items():
                labels, _ = nearest_centres(coordinates, centres)
                cells = (
                    _assign_grid_cells(coordinates - centroids[clustering_id][labels].T)
                    if centroids
                    else np.zeros_like(labels)
                )
                labelled = batch.append_column(
                    "clustering",
                    pa.array(np.full(len(batch), clustering_id), pa.int32()),
                )
                yield labelled.append_column(
                    "cluster", pa.array(labels, pa.int32())
                ).append_column("cell", cells)

    return points.rows.mapInArrow(
        label_batches,
        f"{points.rows.schema.toDDL()}, clustering int, cluster int, cell bigint",
    )


def _sizes_and_centroids(
    df: DataFrame, axes: list[str], clusterings: PerCluster
) -> tuple[PerCluster, PerCluster]:
    sizes = {
        clustering_id: np.zeros(len(centres))
        for clustering_id, centres in clusterings.items()
    }
    centroids = {
        clustering_id: np.zeros(centres.shape)
        for clustering_id, centres in clusterings.items()
    }
    means = (expr(f"sum(weight * {axis}) / sum(weight)") for axis in axes)
    for clustering_id, cluster, size, *centroid in (
        df.groupBy("clustering", "cluster").agg(F.sum("weight"), *means).collect()
    ):
        sizes[clustering_id][cluster], centroids[clustering_id][cluster] = (
            size,
            centroid,
        )
    return sizes, centroids


def _assign_grid_cells(offsets: np.ndarray) -> np.ndarray:
    """Assign cell ids on an adaptive grid whose cell width is at most a third of the distance to the centroid.

    A point's mean distance to its cluster is at least its distance to the centroid, so each cell is small relative to
    the distances it approximates, regardless of the cluster's scale. The error is second order in that ratio.
    """
    octaves = np.maximum(
        np.frexp(np.linalg.norm(offsets, axis=0))[1], SMALLEST_OCTAVE
    ).astype(np.int64)
    cell_ids = octaves
    for axis_bins in np.floor(np.ldexp(offsets, 1 - octaves) * CELLS_PER_OCTAVE).astype(
        np.int64
    ):
        cell_ids = cell_ids * (4 * CELLS_PER_OCTAVE + 1) + axis_bins
    return cell_ids


def _merge_nearby(df: DataFrame, axes: list[str]) -> DataFrame:
    """Aggregate each cell into one weighted point at its mean, with the mean squared distance to it as ``spread``."""
    means = {axis: f"sum(weight * {axis}) / sum(weight)" for axis in axes}
    spread = " + ".join(
        f"sum(weight * {axis} * {axis}) / sum(weight) - pow({mean}, 2)"
        for axis, mean in means.items()
    )
    return df.groupBy("clustering", "cluster", "cell").agg(
        F.sum("weight").alias("weight"),
        expr(f"if(count(*) > 1, greatest({spread}, 0D), 0D) AS spread"),
        *(expr(mean).alias(axis) for axis, mean in means.items()),
    )


def _block_distances(
    df: DataFrame, axes: list[str], n_units: int, sizes: PerCluster
) -> DataFrame:
    """Compute each block's contribution to each point's mean distances, visiting each pair of blocks once."""
    n_clusterings = max(len(sizes), 1)
    blocks_for_parallelism = math.isqrt(
        4 * df.sparkSession.sparkContext.defaultParallelism // n_clusterings
    )
    n_blocks = max(
        1,
        math.ceil(n_units / POINTS_PER_BLOCK),
        min(blocks_for_parallelism, n_units // STEP_SHAPE[1]),
    )
    bucketed = df.withColumn("block", hash_bucket(n_blocks, *axes)).withColumn(
        "other", explode_buckets(n_blocks)
    )
    max_block = greatest("block", "other").cast("bigint")
    min_block = least("block", "other")
    pair_id = shiftright(max_block * (max_block + 1), 1) + min_block
    tiled = bucketed.withColumn(
        "tile",
        (pair_id * n_clusterings + col("clustering") % n_clusterings).cast("int"),
    )
    axes_ddl = ", ".join(f"{axis} double" for axis in axes)
    schema = f"clustering int, cluster int, weight bigint, {axes_ddl}, is_alone boolean, distances array<double>"
    n_tiles = n_clusterings * n_blocks * (n_blocks + 1) // 2
    return map_tiles(
        tiled, n_tiles, partial(_tile_distances, axes=axes, sizes=sizes), schema
    )


def _tile_distances(
    tile: pa.Table, axes: list[str], sizes: PerCluster
) -> Iterator[pa.RecordBatch]:
    clustering_ids = tile["clustering"].to_numpy()
    for clustering_id in np.unique(clustering_ids):
        points, cluster_sizes = (
            tile.filter(clustering_ids == clustering_id),
            sizes[clustering_id],
        )
        block, other_block, labels = (
            points[name].to_numpy() for name in ("block", "other", "cluster")
        )
        coordinates = np.array([points[axis].to_numpy() for axis in axes]).T
        membership = np.zeros((len(points), len(cluster_sizes)))
        membership[np.arange(len(points)), labels] = points["weight"].to_numpy()
        left = np.flatnonzero(block <= other_block)
        right = np.flatnonzero(block >= other_block)
        totals = _distance_totals(
            coordinates, points["spread"].to_numpy(), membership, left, right
        )

        n_other_points = cluster_sizes - (membership > 0)
        mean_distances = np.where(
            cluster_sizes > 0, totals / np.maximum(n_other_points, 1), np.inf
        )
        result = points.select(["clustering", "cluster", "weight", *axes])
        result = result.append_column("is_alone", [cluster_sizes[labels] == 1])
        yield from result.append_column(
            "distances", matrix_to_lists(mean_distances)
        ).to_batches()


def _distance_totals(
    coordinates: np.ndarray,
    spread: np.ndarray,
    membership: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """For each point in ``left`` or ``right``, sum the weighted distances to the other side's points by cluster.

    For merged points whose centres are ``d`` apart, the mean distance is between ``d`` and ``sqrt(d**2 + s)``, where
    ``s`` is the sum of their spreads; it is approximated as ``sqrt(d**2 + s / 2)``. Squared distances are computed
    with a single matrix product, as ``a.a + b.b - 2 a.b``.
    """
    sq_norms = (coordinates**2).sum(axis=1) + spread / 2
    ones = np.ones(len(spread))
    left_matrix = np.column_stack([coordinates, sq_norms, ones])
    right_matrix = np.column_stack([-2 * coordinates, ones, sq_norms])
    totals = np.zeros_like(membership)
    is_same_block = np.array_equal(left, right)
    height, width = STEP_SHAPE
    for columns in np.array_split(right, range(width, len(right), width)):
        right_chunk = np.ascontiguousarray(right_matrix[columns].T)
        right_weights = membership[columns]
        right_totals = np.zeros_like(right_weights.T)
        for rows in np.array_split(left, range(height, len(left), height)):
            distances = left_matrix[rows] @ right_chunk
            np.sqrt(np.abs(distances, out=distances), out=distances)
            totals[rows] += distances @ right_weights
            if not is_same_block:
                right_totals += membership[rows].T @ distances
        totals[columns] += right_totals.T
    return totals
