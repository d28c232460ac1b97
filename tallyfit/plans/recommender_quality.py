"""Offline evaluation of the recommenders on a holdout set, by default 20% of the rating log."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from tallyfit.operators.metrics import mean_absolute_error, mean_squared_error
from tallyfit.operators.recommend.evaluation import (
    Holdout,
    find_hits,
    liked_movies,
    get_lowest_user_ids,
    precision_at_k,
    split_log,
)
from tallyfit.operators.recommend.factorization import factorize
from tallyfit.operators.recommend.products import MovieProducts
from tallyfit.operators.recommend.ratings import MIN_LIKED_RATING, RatingMatrix
from tallyfit.operators.recommend.recommenders import (
    LIST_LENGTH,
    METHODS,
    LatentRecommender,
    fit_recommender,
)
from tallyfit.operators.split import DEFAULT_SEED, DEFAULT_TEST_SHARE
from tallyfit.plans.ratings import read_rating_log
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.storage import OutputFolder, checkpoint

EVALUATION_SAMPLE_SIZE = 20
LIKED_THRESHOLDS = (3, 4, 5)
SVD_RANK_GRID = (5, 10, 20, 40)
COMPARISON_SPLITS = ((DEFAULT_SEED, 20), (7, 30))
COMPARISON_SCHEMA = "seed int, test_percent int, rec_method string, n_users bigint, n_hits bigint, is_best boolean"


def evaluate_recommender(
    log: DataFrame,
    method: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
    liked_from: float = MIN_LIKED_RATING,
    n_users: int | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write precision@k, the fraction of top-k slots with a movie liked in the test set, to the ``precision`` table.

    Evaluates all training users by default. For a quick check, set ``n_users`` to use only the lowest n user IDs.
    """
    holdout = Holdout.of(log, test_share, seed)
    split, eval_matrix = holdout.split, holdout.matrix
    if n_users is not None:
        eval_matrix = RatingMatrix.from_log(
            split.train.filter(
                col("user_id").isin(get_lowest_user_ids(split.train, n_users))
            )
        )
    recs = fit_recommender(method, holdout.matrix).recommend(eval_matrix, k)
    hit_counts = find_hits(recs, split.test, liked_from).agg(
        F.count("*").alias("n_hits")
    )
    count_columns = _to_count_columns(
        n_train=split.n_train, n_test=split.n_test, n_users=eval_matrix.n_rows
    )
    result = hit_counts.select(
        *count_columns,
        "n_hits",
        precision_at_k("n_hits", eval_matrix.n_rows, k).alias(f"precision_at_{k}"),
    )
    return OutputFolder(log.sparkSession, output_dir).table("precision").replace(result)


def compare_methods(
    log: DataFrame,
    splits: Iterable[tuple[int, int]] = COMPARISON_SPLITS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each method's precision@10 on each ``(seed, test_percent)`` split to the ``comparison`` table."""

    def count_hits(holdout: Holdout, method: str) -> int:
        return find_hits(
            fit_recommender(method, holdout.matrix).recommend(holdout.matrix),
            holdout.split.test,
        ).count()

    spark, rows = log.sparkSession, []
    for seed, test_percent in dict.fromkeys(map(tuple, splits)):
        holdout = Holdout.of(log, test_percent / 100, seed)
        hit_counts = run_concurrently(
            spark, *(partial(count_hits, holdout, method) for method in METHODS)
        )
        rows += [
            (seed, test_percent, name, holdout.matrix.n_rows, n, n == max(hit_counts))
            for name, n in zip(METHODS, hit_counts)
        ]
    metrics = create_small_dataframe(spark, rows, COMPARISON_SCHEMA)
    precision = expr(
        f"try_divide(n_hits, {LIST_LENGTH} * n_users) AS precision_at_{LIST_LENGTH}"
    )
    comparison = metrics.select(*metrics.columns[:-1], precision, "is_best")
    return OutputFolder(spark, output_dir).table("comparison").replace(comparison)


def compare_recommenders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the methods by holdout precision, repeating with a second seed and test fraction to check stability."""
    return compare_methods(read_rating_log(spark, data_dir), output_dir=output_dir)


def evaluate_user_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute holdout precision@10 of the user-based recommender over all users."""
    return evaluate_recommender(
        read_rating_log(spark, data_dir), "user_based", output_dir
    )


def evaluate_item_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute holdout precision@10 of the item-based recommender over all users."""
    return evaluate_recommender(
        read_rating_log(spark, data_dir), "item_based", output_dir
    )


def evaluate_svd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute holdout precision@10 of the rank-20 SVD recommender over all users."""
    return evaluate_recommender(read_rating_log(spark, data_dir), "svd", output_dir)


def evaluation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seen, liked and recommendable liked movies for each of the 20 users in the evaluation sample."""
    split = split_log(read_rating_log(spark, data_dir))
    sample_user_id = when(
        col("user_id").isin(get_lowest_user_ids(split.train, EVALUATION_SAMPLE_SIZE)),
        col("user_id"),
    )
    # Group all other users under a null ID, so each movie has at most 21 rows and one scan yields all three counts.
    interactions = split.rows.groupBy(sample_user_id.alias("user_id"), "movie_id").agg(
        expr("any(NOT is_test) AS seen"),
        expr(f"any(is_test AND rating >= {MIN_LIKED_RATING}) AS liked"),
    )
    flagged = interactions.withColumn(
        "is_candidate", expr("any(seen) OVER (PARTITION BY movie_id)")
    )
    return (
        flagged.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count_if("seen").alias("n_seen"),
            count_if("liked").alias("n_liked"),
            expr("count_if(liked AND is_candidate AND NOT seen) AS n_reachable"),
        )
    )


def hits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-based recommendations, liked test movies and hits for each training user."""
    holdout = Holdout.of(read_rating_log(spark, data_dir))
    recs = fit_recommender("user_based", holdout.matrix).recommend(holdout.matrix)
    liked = liked_movies(holdout.split.test)
    combined = (
        holdout.matrix.vectors.selectExpr("user_id", "true AS trained")
        .unionByName(
            recs.selectExpr("user_id", "movie_id AS listed"), allowMissingColumns=True
        )
        .unionByName(
            liked.selectExpr("user_id", "movie_id AS liked"), allowMissingColumns=True
        )
    )
    user_stats = combined.groupBy("user_id").agg(
        F.max("trained").alias("trained"),
        F.count("listed").alias("n_listed"),
        F.count("liked").alias("n_liked"),
        expr(
            "bigint(size(array_intersect(collect_list(listed), collect_list(liked)))) AS n_hits"
        ),
    )
    return user_stats.filter("trained").drop("trained")


def precision_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based holdout precision@k for k from 1 to 10, at relevance thresholds of 3, 4 and 5 stars."""
    holdout = Holdout.of(read_rating_log(spark, data_dir))
    recs = fit_recommender("user_based", holdout.matrix).recommend(holdout.matrix)
    struct_exprs = ", ".join(
        f"struct({k} AS k, {threshold} AS liked_from, count_if(rec_rank <= {k} AND best_rating >= {threshold}) AS n_hits)"
        for k in range(1, LIST_LENGTH + 1)
        for threshold in LIKED_THRESHOLDS
    )
    hit_counts = find_hits(recs, holdout.split.test, min(LIKED_THRESHOLDS)).selectExpr(
        f"inline(array({struct_exprs}))"
    )
    precision = precision_at_k("n_hits", holdout.matrix.n_rows, col("k")).alias(
        "precision_at_k"
    )
    return hit_counts.select(
        "k",
        "liked_from",
        *_to_count_columns(n_users=holdout.matrix.n_rows),
        "n_hits",
        precision,
    )


def heldout_rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test MSE and MAE of the user-based and item-based methods, treating scores as predicted ratings."""
    split = split_log(read_rating_log(spark, data_dir))
    distinct_test = split.test.groupBy("user_id", "movie_id", "rating").agg(
        F.count("*").alias("n_rows")
    )
    matrix, test = run_concurrently(
        spark,
        partial(RatingMatrix.from_log, split.train),
        partial(checkpoint, distinct_test),
    )

    def compute_errors(method: str) -> DataFrame:
        predictions = (
            fit_recommender(method, matrix)
            .predict(matrix, test)
            .filter("score IS NOT NULL")
        )
        return test.join(predictions, ["user_id", "movie_id"]).agg(
            lit(method).alias("rec_method"),
            expr("coalesce(sum(n_rows), 0) AS n_scored"),
            mean_squared_error("rating", "score", weight="n_rows").alias("mse"),
            mean_absolute_error("rating", "score", weight="n_rows").alias("mae"),
        )

    user_based, item_based = run_concurrently(
        spark,
        partial(compute_errors, "user_based"),
        partial(compute_errors, "item_based"),
    )
    return user_based.union(item_based)


def svd_rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision@10 for 5, 10, 20 and 40 latent factors, reusing a single factorisation."""
    holdout = Holdout.of(read_rating_log(spark, data_dir))
    recommender = LatentRecommender(
        factorize(MovieProducts.of(holdout.matrix), max(SVD_RANK_GRID)).movie_factors
    )
    recs = recommender.recommend_by_rank(holdout.matrix, SVD_RANK_GRID)
    struct_exprs = ", ".join(
        f"struct({rank} AS n_components, count_if(n_components = {rank}) AS n_hits)"
        for rank in SVD_RANK_GRID
    )
    hit_counts = find_hits(recs, holdout.split.test).selectExpr(
        f"inline(array({struct_exprs}))"
    )
    precision = precision_at_k("n_hits", holdout.matrix.n_rows, LIST_LENGTH).alias(
        "precision_at_10"
    )
    return hit_counts.select(
        "n_components",
        *_to_count_columns(n_users=holdout.matrix.n_rows),
        "n_hits",
        precision,
    )


def _to_count_columns(**counts: int) -> list[Column]:
    return [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
