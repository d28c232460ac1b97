"""Shopper segmentation by income and spending: k-means, silhouette scores and DBSCAN."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from tallyfit.operators.cluster.dbscan import (
    DEFAULT_MIN_POINTS,
    DEFAULT_RADIUS,
    DensityClusters,
)
from tallyfit.operators.cluster.kmeans import WeightedPoints, fit_kmeans, refine_centres
from tallyfit.operators.cluster.lloyd import Fit
from tallyfit.operators.cluster.segments import SegmentModel
from tallyfit.operators.cluster.silhouette import silhouettes
from tallyfit.operators.prepare import all_finite, complete_rows
from tallyfit.operators.ranking import top_k
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.split import DEFAULT_SEED
from tallyfit.operators.summaries import compute_grid_counts
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import read_table, create_small_dataframe
from tallyfit.storage import OutputFolder

INCOME, SPENDING = FEATURES = ("annual_income", "spending_score")
GRID_AXES = {"income_bin": INCOME, "spending_bin": SPENDING}

# Centroids of the segments currently in use, as (income in thousands of dollars, spending score).
REFERENCE_CENTROIDS = ((30, 25), (30, 75), (60, 50), (100, 20), (100, 80))
SEGMENT_COUNTS = range(2, 11)
RADIUS_GRID_TENTHS = (1, 2, 3, 5)

FIT_SCHEMA = "segment int, centre_income double, centre_spending double, n_points bigint, inertia double"
SWEEP_SCHEMA = (
    "k int, segment int, centre_income double, centre_spending double, "
    "inertia double, silhouette double, is_best boolean"
)


class SweepResult(NamedTuple):
    """The best k-means fit and its approximate silhouette score for each k."""

    fits: dict[int, Fit]
    silhouettes: dict[int, float | None]

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score (smallest k on ties), or None if no score is defined."""
        scored_ks = [k for k in sorted(self.fits) if self.silhouettes[k] is not None]
        return max(scored_ks, key=self.silhouettes.get, default=None)

    def best_model(self, scaler: Scaler) -> SegmentModel:
        """Return the model for :attr:`best_k`, raising ``ValueError`` if there is none."""
        if self.best_k is None:
            raise ValueError(
                f"No number of segments has a silhouette on {scaler.n_rows} usable shoppers"
            )
        return SegmentModel(scaler, self.fits[self.best_k].centres)

    def to_table(self, spark: SparkSession, scaler: Scaler) -> DataFrame:
        """Return one row per k and segment, with centroids in original units."""
        rows = [
            (
                k,
                segment,
                *centroid,
                fit.inertias.sum(),
                self.silhouettes[k],
                k == self.best_k,
            )
            for k, fit in self.fits.items()
            for segment, centroid in enumerate(scaler.to_original(fit.centres))
        ]
        return create_small_dataframe(spark, rows, SWEEP_SCHEMA)


def filter_valid_shoppers(shoppers: DataFrame) -> DataFrame:
    """Return the shoppers with a finite income and spending score."""
    return complete_rows(shoppers, FEATURES, keep=["shopper_id"])


def read_shopper_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs and features of the valid rows in the ``shoppers`` table."""
    return filter_valid_shoppers(read_table(spark, data_dir, "shoppers"))


def build_reference_model(points: DataFrame) -> SegmentModel:
    """Build a model from the five reference centroids and a scaler fitted on ``points``."""
    scaler = Scaler.fit(points, FEATURES)
    return SegmentModel(scaler, scaler.to_scaled(REFERENCE_CENTROIDS))


def sweep_segment_counts(
    points: DataFrame,
    scaler: Scaler,
    k_values: Iterable[int] = SEGMENT_COUNTS,
    seed: int = DEFAULT_SEED,
) -> SweepResult:
    """Fit k-means with 10 initialisations per k, and estimate the silhouette score of each best fit."""
    weighted_points = WeightedPoints(points, scaler.standardized())
    fits = fit_kmeans(weighted_points, k_values, seed=seed)
    scores = silhouettes(
        weighted_points, {k: fit.centres for k, fit in fits.items()}, exact=False
    )
    return SweepResult(
        fits, dict(scores.select("clustering", "overall_silhouette").collect())
    )


def segment_customers(
    shoppers: DataFrame,
    output_dir: str | None = None,
    k_values: Iterable[int] = SEGMENT_COUNTS,
    radius: float = DEFAULT_RADIUS,
    min_points: int = DEFAULT_MIN_POINTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select k by silhouette score, and label every valid shopper with a k-means segment and a DBSCAN cluster.

    Writes and returns the ``shoppers`` table. Also writes ``quarantine``, ``sweep``, ``scaler``, ``centres``,
    ``spending_profile`` and ``density_cluster_sizes``.
    """
    spark = shoppers.sparkSession
    points = filter_valid_shoppers(shoppers)
    scaler = Scaler.fit(points, FEATURES)
    output = OutputFolder(spark, output_dir)
    sweep, dbscan_labelled = run_concurrently(
        spark,
        lambda: sweep_segment_counts(points, scaler, k_values, seed),
        lambda: DensityClusters(
            points, "shopper_id", scaler.standardized(), [radius], min_points
        ).numbered(),
    )
    model = sweep.best_model(scaler)
    published = output.publish(
        shoppers=_with_centroids(model.assign(dbscan_labelled), model),
        quarantine=shoppers.filter(~all_finite(FEATURES)),
        sweep=sweep.to_table(spark, scaler),
        **model.tables(spark),
    )["shoppers"]
    profile = _compute_spending_profile(published, sweep.best_k)
    output.publish(
        spending_profile=profile,
        density_cluster_sizes=_summarize_density_clusters(published),
    )
    return published.select(
        "shopper_id",
        "k",
        "segment",
        "centre_income",
        "centre_spending",
        "density_cluster",
    )


def segment_shoppers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full segmentation pipeline on the ``shoppers`` table, selecting k from 2 to 10."""
    return segment_customers(read_table(spark, data_dir, "shoppers"), output_dir)


def standardize_shoppers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert income and spending to z-scores, saving the ``scaler`` table so the transform can be inverted."""
    points = read_shopper_points(spark, data_dir)
    scaler = Scaler.fit(points, FEATURES)
    OutputFolder(spark, output_dir).table("scaler").replace(scaler.to_table(spark))
    return points.select("shopper_id", *scaler.standardized()).toDF(
        "shopper_id", "income_z", "spending_z"
    )


def fit_five_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Fit k-means and save the best of 10 initialisations, capping ``k`` at the number of distinct points."""
    points = read_shopper_points(spark, data_dir)
    scaler = Scaler.fit(points, FEATURES)
    weighted_points = WeightedPoints(points, scaler.standardized())
    k = min(k, weighted_points.n_distinct)
    fit = (
        fit_kmeans(weighted_points, [k])[k]
        if k
        else Fit.without_members(np.empty((0, len(FEATURES))))
    )
    SegmentModel(scaler, fit.centres).save(OutputFolder(spark, output_dir))
    return _fit_to_table(spark, scaler, fit)


def refine_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the reference centroids on the current shoppers, preserving segment IDs."""
    points = read_shopper_points(spark, data_dir)
    model = build_reference_model(points)
    fit = refine_centres(
        WeightedPoints(points, model.scaler.standardized()), model.centres
    )
    return _fit_to_table(spark, model.scaler, fit)


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids, inertia and silhouette score for k from 2 to 10, flagging the best k."""
    points = read_shopper_points(spark, data_dir)
    scaler = Scaler.fit(points, FEATURES)
    return sweep_segment_counts(points, scaler).to_table(spark, scaler)


def assign_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shopper's nearest reference segment and squared distance, or nulls if a feature is missing."""
    shoppers = read_table(spark, data_dir, "shoppers")
    model = build_reference_model(filter_valid_shoppers(shoppers))
    labelled = model.assign(shoppers).select(
        "shopper_id", "segment", "squared_distance"
    )
    return OutputFolder(spark, output_dir).table("shoppers").replace(labelled)


def segment_spending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean income, mean spending and inertia of each reference segment, ranked by spending."""
    points = read_shopper_points(spark, data_dir)
    return _compute_spending_profile(
        build_reference_model(points).assign(points), len(REFERENCE_CENTROIDS)
    )


def income_spending_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 income-spending histogram for exploratory analysis before clustering."""
    return compute_grid_counts(
        read_shopper_points(spark, data_dir), GRID_AXES, count="n_points"
    )


def segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 income-spending histogram grouped by reference segment."""
    points = read_shopper_points(spark, data_dir)
    return compute_grid_counts(
        build_reference_model(points).assign(points),
        GRID_AXES,
        ["segment"],
        count="n_points",
    )


def fitted_segment_chart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the income-spending histogram grouped by the best k's segments, with centroids in original units."""
    points = read_shopper_points(spark, data_dir)
    scaler = Scaler.fit(points, FEATURES)
    model = sweep_segment_counts(points, scaler).best_model(scaler)
    grid_counts = compute_grid_counts(
        model.assign(points), GRID_AXES, ["segment"], count="n_points", with_edges=True
    )
    chart = OutputFolder(spark, output_dir).publish(
        chart=_with_centroids(grid_counts, model), **model.tables(spark)
    )["chart"]
    return chart.select(
        *GRID_AXES, "segment", "n_points", "k", "centre_income", "centre_spending"
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the reference segments from all pairwise distances."""
    return _compute_reference_silhouettes(
        read_shopper_points(spark, data_dir), exact=True
    )


def segment_silhouette_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the reference segments' silhouette scores to within about 0.01, in time linear in the row count."""
    return _compute_reference_silhouettes(
        read_shopper_points(spark, data_dir), exact=False
    )


def density_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each point's DBSCAN cluster (-1 for outliers) and its role: core, border or noise."""
    labelled = _assign_density_clusters(read_shopper_points(spark, data_dir)).select(
        "shopper_id", "density_cluster", "point_role"
    )
    return OutputFolder(spark, output_dir).table("shoppers").replace(labelled)


def density_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, core point count, mean income and mean spending of each DBSCAN cluster, including noise."""
    return _summarize_density_clusters(
        _assign_density_clusters(read_shopper_points(spark, data_dir))
    )


def density_cluster_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 income-spending histogram grouped by DBSCAN cluster."""
    return compute_grid_counts(
        _assign_density_clusters(read_shopper_points(spark, data_dir)),
        GRID_AXES,
        ["density_cluster"],
        count="n_points",
    )


def density_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count DBSCAN clusters and core, border and noise points at four radii, sharing passes over the data."""
    points = read_shopper_points(spark, data_dir)
    radii = [tenths / 10 for tenths in RADIUS_GRID_TENTHS]
    labelled = DensityClusters(
        points, "shopper_id", Scaler.fit(points, FEATURES).standardized(), radii
    ).roots()
    conditions = [
        "shopper_id = root",
        *(f"point_role = '{role}'" for role in ("core", "border", "noise")),
    ]
    count_rows = (
        labelled.groupBy("radius_no")
        .agg(*(expr(f"count_if({condition})") for condition in conditions))
        .collect()
    )
    counts_by_radius = {radius_index: counts for radius_index, *counts in count_rows}
    rows = (
        (tenths, *counts_by_radius.get(i, [0] * len(conditions)))
        for i, tenths in enumerate(RADIUS_GRID_TENTHS)
    )
    schema = "radius_tenths int, n_clusters bigint, n_core bigint, n_border bigint, n_noise bigint"
    return create_small_dataframe(spark, rows, schema)


def segments_by_density_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reference segments against DBSCAN clusters to reveal outliers and subgroups in each segment."""
    points = read_shopper_points(spark, data_dir)
    model = build_reference_model(points)
    labelled = model.assign(_assign_density_clusters(points, model.scaler))
    counts = labelled.groupBy("segment", "density_cluster").agg(
        count("*").alias("n_points")
    )
    return counts.withColumn(
        "segment_share",
        col("n_points") / F.sum("n_points").over(Window.partitionBy("segment")),
    )


def _with_centroids(labelled: DataFrame, model: SegmentModel) -> DataFrame:
    """Add ``k`` and the centroid of each row's ``segment`` in original units."""
    income, spending = (
        lit(axis)[col("segment")]
        for axis in model.scaler.to_original(model.centres).T.tolist()
    )
    return labelled.withColumns(
        {
            "k": lit(len(model.centres)),
            "centre_income": income,
            "centre_spending": spending,
        }
    )


def _fit_to_table(spark: SparkSession, scaler: Scaler, fit: Fit) -> DataFrame:
    segments = zip(scaler.to_original(fit.centres), fit.sizes, fit.inertias)
    rows = (
        (segment, *centroid, round(size), inertia)
        for segment, (centroid, size, inertia) in enumerate(segments)
    )
    return create_small_dataframe(spark, rows, FIT_SCHEMA)


def _compute_reference_silhouettes(points: DataFrame, exact: bool) -> DataFrame:
    model = build_reference_model(points)
    scores = silhouettes(
        WeightedPoints(points, model.scaler.standardized()), {0: model.centres}, exact
    )
    return scores.drop("clustering").withColumnRenamed("cluster", "segment")


def _assign_density_clusters(
    points: DataFrame, scaler: Scaler | None = None
) -> DataFrame:
    return DensityClusters(
        points, "shopper_id", (scaler or Scaler.fit(points, FEATURES)).standardized()
    ).numbered()


def _compute_spending_profile(labelled: DataFrame, n_segments: int) -> DataFrame:
    profile = labelled.groupBy("segment").agg(
        count("*").alias("n_points"),
        avg(INCOME).alias("mean_income"),
        avg(SPENDING).alias("mean_spending"),
        F.sum("squared_distance").alias("inertia"),
    )
    ranked = top_k(
        profile, "mean_spending", "segment", n_segments, rank="spending_rank"
    )
    return ranked.select(*profile.columns, "spending_rank")


def _summarize_density_clusters(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("density_cluster").agg(
        count("*").alias("n_points"),
        expr("count_if(point_role = 'core') AS n_core"),
        avg(INCOME).alias("mean_income"),
        avg(SPENDING).alias("mean_spending"),
    )
