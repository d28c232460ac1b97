"""Test k-means, silhouette scores and DBSCAN against in-memory, brute-force reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyfit.operators import joins, ranking
from tallyfit.operators.cluster import components, silhouette
from tallyfit.operators.cluster.components import connected_components
from tallyfit.operators.cluster.dbscan import DensityClusters
from tallyfit.operators.cluster.kmeans import WeightedPoints, fit_kmeans, refine_centres
from tallyfit.operators.cluster.seeding import init_kmeans_plus_plus
from tallyfit.operators.cluster.segments import SegmentModel
from tallyfit.operators.cluster.silhouette import silhouettes
from tallyfit.plans import segments, segments_sql
from tallyfit.storage import OutputFolder
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, read, run_sql, write

CENTROID_COLUMNS = ["centre_income", "centre_spending"]


class ShopperPoints:
    """Raw and standardised features of the shoppers whose features are all finite, ordered by shopper ID."""

    def __init__(self, data_dir):
        table = (
            read(data_dir, "shoppers")
            .set_index("shopper_id")
            .sort_index()[list(segments.FEATURES)]
        )
        self.original = table[np.isfinite(table).all(axis=1)].to_numpy()
        self.scaled = self.scale(self.original)

    def scale(self, values) -> np.ndarray:
        return (
            np.asarray(values, float) - self.original.mean(axis=0)
        ) / self.original.std(axis=0)


def distances(points, other_points) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def lloyd_kmeans(points, centroids, n_passes=300) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    for _ in range(n_passes):
        previous_labels, labels = labels, distances(points, centroids).round(9).argmin(
            axis=1
        )
        updated = (
            points[labels == i].mean(axis=0) if i in labels else old
            for i, old in enumerate(centroids)
        )
        centroids = np.array(list(updated))
        if np.array_equal(previous_labels, labels):
            break
    return centroids, labels


def find_min_inertia(points, k) -> float:
    rng = np.random.default_rng(k)
    distinct_points = np.unique(points, axis=0)
    fits = (
        lloyd_kmeans(points, rng.choice(distinct_points, k, replace=False))
        for _ in range(30)
    )
    return min(((points - centroids[labels]) ** 2).sum() for centroids, labels in fits)


def mean_silhouette(points, labels) -> float:
    is_member = labels[:, None] == np.unique(labels)
    mean_distances = (
        distances(points, points)
        @ is_member
        / np.maximum(is_member.sum(axis=0) - is_member, 1)
    )
    intra = mean_distances[is_member]
    inter = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return np.mean(
        (inter - intra)
        / np.maximum(intra, inter)
        * (is_member @ is_member.sum(axis=0) > 1)
    )


def dbscan(points, radius, min_points) -> list[tuple[int, int, str]]:
    is_neighbour = ((points[:, None] - points) ** 2).sum(axis=2) <= radius**2
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        cluster_id = labels.max() + 1
        frontier = is_neighbour[seed] & (labels[seed] < 0)
        while (frontier := frontier & (labels < 0)).any():
            labels[frontier] = cluster_id
            frontier = is_neighbour[frontier & is_core].any(axis=0)
    roles = np.where(is_core, "core", np.where(labels < 0, "noise", "border"))
    return list(zip(range(len(points)), labels.tolist(), roles.tolist()))


def points_to_dataframe(spark, points):
    points = np.asarray(points, float).reshape(len(points), -1)
    columns = [f"v{i}" for i in range(points.shape[1])]
    return spark.createDataFrame(pd.DataFrame(points, columns=columns).reset_index()), [
        col(name) for name in columns
    ]


def assert_is_good_fit(
    points: ShopperPoints, centroids
) -> tuple[np.ndarray, np.ndarray]:
    assert sorted(map(tuple, centroids)) == list(map(tuple, centroids))
    centroids = points.scale(centroids)
    updated, labels = lloyd_kmeans(points.scaled, centroids, n_passes=1)
    assert (
        set(labels) == set(range(len(centroids)))
        and np.linalg.norm(updated - centroids, axis=1).max() <= 0.01
    )
    inertias = np.bincount(
        labels, ((points.scaled - centroids[labels]) ** 2).sum(axis=1)
    )
    assert inertias.sum() <= 1.05 * find_min_inertia(points.scaled, len(centroids))
    return labels, inertias


def test_kmeans_and_silhouette_match_hand_computed_values(spark):
    points = WeightedPoints(*points_to_dataframe(spark, [0, 1, 4, 5]))
    fits = fit_kmeans(points, range(1, 7))
    assert list(fits) == [1, 2, 3, 4]
    assert (fits[2].centres.ravel().tolist(), fits[2].inertias.sum()) == ([0.5, 4.5], 1)
    scores_df = silhouettes(
        points, {k: fit.centres for k, fit in fits.items()}, exact=True
    )
    score_by_k = dict(scores_df.select("clustering", "overall_silhouette").collect())
    assert score_by_k == {
        1: None,
        2: pytest.approx(0.746032),
        3: pytest.approx((3 / 4 + 2 / 3) / 4),
        4: None,
    }


def test_fit_five_segments_fits_and_saves_model(spark, data_dir, tmp_path):
    fit = (
        segments.fit_five_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("segment")
    )
    labels, inertias = assert_is_good_fit(
        ShopperPoints(data_dir), fit[CENTROID_COLUMNS].to_numpy()
    )
    assert list(fit.n_points) == list(np.bincount(labels)) and np.allclose(
        fit.inertia, inertias
    )
    saved_model = SegmentModel.load(OutputFolder(spark, str(tmp_path)))
    labelled_df = saved_model.assign(
        segments.read_shopper_points(spark, data_dir)
    ).orderBy("shopper_id")
    assert list(labelled_df.toPandas().segment) == list(labels)


def test_fits_stay_near_optimal_with_extreme_outlier(spark, tmp_path):
    rng = np.random.default_rng(7)
    inliers = np.repeat(segments.REFERENCE_CENTROIDS, 24, axis=0) + rng.normal(
        0, 9, (120, 2)
    )
    # Replicate the inliers enough times that the outlier barely affects feature scaling.
    points = np.vstack([np.tile(inliers, (3000, 1)), (9999, 9999)])
    shoppers = pa.table(
        {"shopper_id": np.arange(len(points)), **dict(zip(segments.FEATURES, points.T))}
    )
    data_dir = write(tmp_path, shoppers=shoppers)
    scales = points.std(axis=0)

    def inertia(centroids):
        squared_distances = (
            distances(points[-121:] / scales, np.asarray(centroids) / scales).min(
                axis=1
            )
            ** 2
        )
        return 3000 * squared_distances[:-1].sum() + squared_distances[-1]

    def find_best_inertia(k):
        inits = (
            rng.choice(inliers, n, replace=False) / scales
            for n in (k, k - 1)
            for _ in range(30)
        )
        return min(
            inertia([*lloyd_kmeans(inliers / scales, init)[0] * scales, points[-1]][:k])
            for init in inits
        )

    fits = [
        fit
        for _, fit in segments.segment_count_sweep(spark, data_dir)
        .toPandas()
        .groupby("k")
    ]
    fits.append(segments.fit_five_segments(spark, data_dir).toPandas())
    fits.append(
        segments.segment_shoppers(spark, data_dir)
        .select(*CENTROID_COLUMNS)
        .distinct()
        .toPandas()
    )
    assert (
        max(
            inertia(fit[CENTROID_COLUMNS]) / find_best_inertia(len(fit)) for fit in fits
        )
        <= 1.05
    )


def test_initial_centroids_are_distinct_points_independent_of_partitioning(spark):
    points = np.random.default_rng(8).normal(size=(2, 90))
    weights = np.arange(1.0, 91)
    blocks = [
        (points[:, offset : offset + 20], weights[offset : offset + 20])
        for offset in range(0, 90, 20)
    ]
    inits = init_kmeans_plus_plus(
        spark.sparkContext.parallelize(blocks[::-1], 3), 6, n_starts=10, seed=42
    )
    assert np.array_equal(
        init_kmeans_plus_plus(
            spark.sparkContext.parallelize([(points, weights)]), 6, 10, 42
        ),
        inits,
    )
    assert np.isin(inits[..., 0], points[0]).all() and all(
        len(set(init[:, 0])) == 6 for init in inits
    )
    assert len(np.unique(inits, axis=0)) == 10


def test_chart_includes_all_points_and_fitted_centroids(spark, tmp_path):
    data_dir = write(
        tmp_path,
        shoppers=made_up.make_shopper_table([(0, 0), (12, 12), (88, 88), (100, 100)]),
    )
    output = OutputFolder(spark, f"{tmp_path}/out")
    chart_df = segments.fitted_segment_chart(spark, data_dir, output.path)
    low = (0, 1, 2, 6.0, 6.0)
    high = (1, 1, 2, 94.0, 94.0)
    assert_same_rows(
        chart_df, [(1, 1, *low), (3, 3, *low), (18, 18, *high), (20, 20, *high)]
    )
    bin_edges_df = (
        output.table("chart")
        .read()
        .where("income_bin = 3")
        .select("income_bin_from", "spending_bin_to")
    )
    assert_same_rows(bin_edges_df, [(10.0, 15.0)])
    assert output.table("centres").read().count() == 2


def test_fewer_distinct_points_than_segments(spark, tmp_path):
    data_dir = write(
        tmp_path, shoppers=made_up.make_shopper_table([(10, 5)] * 3 + [(20, 5)])
    )
    assert_same_rows(
        segments.fit_five_segments(spark, data_dir),
        [(0, 10.0, 5.0, 3, 0.0), (1, 20.0, 5.0, 1, 0.0)],
    )


def test_refined_centroids_match_reference(spark, data_dir):
    points = ShopperPoints(data_dir)
    centroids, labels = lloyd_kmeans(
        points.scaled, points.scale(segments.REFERENCE_CENTROIDS)
    )
    refined = (
        segments.refine_segment_centres(spark, data_dir)
        .toPandas()
        .sort_values("segment")
    )
    np.testing.assert_allclose(
        points.scale(refined[CENTROID_COLUMNS]), centroids, atol=1e-10
    )
    squared_distances = ((points.scaled - centroids[labels]) ** 2).sum(axis=1)
    np.testing.assert_allclose(refined.inertia, np.bincount(labels, squared_distances))
    assert list(refined.n_points) == list(np.bincount(labels))


def test_refinement_stops_at_max_iterations_and_keeps_empty_cluster_centroid(spark):
    points = WeightedPoints(*points_to_dataframe(spark, [0, 1, 2, 9]))
    fit = refine_centres(points, np.array([[0.0], [2.0], [99.0]]), max_iterations=1)
    assert list(zip(fit.centres.ravel(), fit.sizes, fit.inertias)) == [
        (0.5, 2, 0.5),
        (5.5, 2, 24.5),
        (99, 0, 0),
    ]


def test_sweep_fits_each_k_and_flags_best_silhouette(spark, data_dir):
    points = ShopperPoints(data_dir)
    sweep = segments.segment_count_sweep(spark, data_dir).toPandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 11)}
    for _, fit in sweep.sort_values("segment").groupby("k"):
        labels, inertias = assert_is_good_fit(points, fit[CENTROID_COLUMNS].to_numpy())
        np.testing.assert_allclose(fit.inertia, inertias.sum())
        np.testing.assert_allclose(
            fit.silhouette, mean_silhouette(points.scaled, labels), atol=0.003
        )
    assert list(sweep.is_best) == list(sweep.silhouette == sweep.silhouette.max())


def test_segmentation_end_to_end(spark, data_dir, tmp_path):
    labelled_df = segments.segment_shoppers(spark, data_dir, str(tmp_path))
    rows = labelled_df.toPandas().sort_values("shopper_id")
    output = OutputFolder(spark, str(tmp_path))
    labels, _ = assert_is_good_fit(
        ShopperPoints(data_dir),
        rows.groupby("segment")[CENTROID_COLUMNS].first().to_numpy(),
    )
    assert list(rows.segment) == list(labels)
    assert (
        set(rows.k)
        == {output.table("sweep").read().where("is_best").first().k}
        == {labels.max() + 1}
    )
    expected_clusters = run_sql(data_dir, segments_sql.DENSITY_CLUSTERS).drop_columns(
        "point_role"
    )
    assert_same_rows(
        labelled_df.select("shopper_id", "density_cluster"), expected_clusters
    )
    assert_matches_sql(
        output.table("density_cluster_sizes").read(),
        data_dir,
        segments_sql.DENSITY_CLUSTER_SIZES,
    )
    assert (
        output.table("spending_profile")
        .read()
        .toPandas()
        .mean_spending.is_monotonic_decreasing
    )
    assert output.table("quarantine").read().count() == len(
        read(data_dir, "shoppers")
    ) - len(rows)


def test_segmentation_raises_when_no_silhouette_is_defined(spark, tmp_path):
    with pytest.raises(ValueError, match="No number of segments has a silhouette"):
        segments.segment_shoppers(
            spark,
            write(tmp_path, shoppers=made_up.make_shopper_table([(1, 2), (3, 4)])),
        )


def test_exact_silhouette_across_multiple_blocks(spark, made_up_dir, monkeypatch):
    monkeypatch.setattr(silhouette, "POINTS_PER_BLOCK", 25)
    monkeypatch.setattr(silhouette, "STEP_SHAPE", (4, 7))
    assert_matches_sql(
        segments.segment_silhouette(spark, made_up_dir),
        made_up_dir,
        segments_sql.SEGMENT_SILHOUETTE,
    )


def test_approximate_silhouette_is_close_to_exact(spark, data_dir):
    exact = run_sql(data_dir, segments_sql.SEGMENT_SILHOUETTE)
    assert_same_rows(
        segments.segment_silhouette_approx(spark, data_dir), exact, tolerance=0.003
    )


@pytest.mark.parametrize(
    "draw", ["standard_cauchy", "standard_normal", "random", "standard_exponential"]
)
def test_approximate_silhouette_on_overlapping_and_heavy_tailed_clusters(spark, draw):
    points = getattr(np.random.default_rng(8), draw)((2_000, 2))
    estimate = silhouettes(
        WeightedPoints(*points_to_dataframe(spark, points)),
        {0: points[:3]},
        exact=False,
    ).first()
    exact = mean_silhouette(points, distances(points, points[:3]).argmin(axis=1))
    assert estimate.overall_silhouette == pytest.approx(exact, abs=0.005)


def make_dbscan_cases() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(9)
    positions = np.linspace(0, 1, 150)[:, None]
    unit_normal = np.array([1, -1]) / np.sqrt(2)
    parallel_lines = [
        positions * [1, 1] + unit_normal * offset for offset in (0, 0.5001, 1.00005)
    ]
    clusters_with_shared_border = [
        (x, 0) for x in (0, 0.01, 0.02, 0.03, 0.1, 0.58, 1.06, 1.13, 1.14, 1.15, 1.16)
    ]
    cases = {
        "one axis, a border exactly at the radius": np.array([0, 0, 0, 0, 0.5, 1, 5])[
            :, None
        ],
        "a border between two clusters": clusters_with_shared_border,
        "stripes a hair too far and just near enough": np.vstack(parallel_lines),
        "a long chain": np.linspace((-30, 5), (30, -9), 300),
        "scattered": rng.uniform(-6, 6, (700, 2)),
        "three axes": rng.uniform(-2, 2, (400, 3)),
        "only noise": np.eye(2),
    }
    return {
        name: rng.permutation(np.asarray(points, float))
        for name, points in cases.items()
    }


@pytest.mark.parametrize("case", make_dbscan_cases())
def test_dbscan_matches_reference(spark, case):
    points = make_dbscan_cases()[case]
    df, coordinates = points_to_dataframe(spark, points)
    labelled_df = DensityClusters(df, "index", coordinates).numbered()
    assert_same_rows(
        labelled_df.select("index", "density_cluster", "point_role"),
        dbscan(points, 0.5, 5),
    )


def test_dbscan_with_broadcast_disabled(spark, made_up_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_RANGE", -1)
    assert_matches_sql(
        segments.density_clusters(spark, made_up_dir),
        made_up_dir,
        segments_sql.DENSITY_CLUSTERS,
    )


@pytest.mark.parametrize("max_local_edges", [0, 1_000])
def test_connected_components_of_shuffled_chain_star_and_separate_graph(
    spark, monkeypatch, max_local_edges
):
    monkeypatch.setattr(components, "MAX_LOCAL_EDGES", max_local_edges)
    chain = np.random.default_rng(10).permutation(40).tolist()
    star = [(0, 99, leaf) for leaf in range(50, 70)]
    edges = (
        [(0, a, b) for a, b in zip(chain, chain[1:])] + star + [(1, 5, 50), (1, 50, 5)]
    )
    expected = [(0, node, 0) for node in chain] + [
        (0, node, 50) for node in (*range(50, 70), 99)
    ]
    expected += [(1, 5, 5), (1, 50, 5)]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges, "graph int, a bigint, b bigint")
        ).rows,
        expected,
    )
