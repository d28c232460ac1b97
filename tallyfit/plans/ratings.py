"""Build the rating matrix and derive movie similarities, user similarities and latent factors from it."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyfit.operators.joins import lookup_join
from tallyfit.operators.ranking import top_k, top_k_per_group
from tallyfit.operators.recommend.evaluation import liked_movies, split_log
from tallyfit.operators.recommend.factorization import factorize
from tallyfit.operators.recommend.neighbour_buckets import approximate_neighbours
from tallyfit.operators.recommend.neighbours import nearest_neighbours, similar_pairs
from tallyfit.operators.recommend.products import MovieProducts
from tallyfit.operators.recommend.ratings import (
    RatingMatrix,
    aggregate_ratings,
    mean_center_ratings,
    filter_invalid_ratings,
    compute_user_statistics,
)
from tallyfit.operators.recommend.recommenders import LIST_LENGTH
from tallyfit.operators.recommend.similarity import (
    estimate_movie_similarities,
    compute_movie_similarities,
)
from tallyfit.sources.tables import read_table, create_small_dataframe
from tallyfit.storage import OutputFolder

MOVIE_SIMILARITY_THRESHOLD = 0.1
USER_SIMILARITY_THRESHOLD = 0.8


def read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rating log, including invalid rows."""
    return read_table(spark, data_dir, "movie_ratings")


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``movie_id`` and ``title`` from the movie catalogue."""
    return read_table(spark, data_dir, "movies").select("movie_id", "title")


def rating_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per rated user-movie pair, averaging repeated ratings, and quarantine invalid rows."""
    rating_log = read_rating_log(spark, data_dir)
    return OutputFolder(spark, output_dir).publish(
        cells=aggregate_ratings(rating_log),
        quarantine=filter_invalid_ratings(rating_log),
    )["cells"]


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's movie count, mean rating and vector norm. A movie rated repeatedly counts once."""
    return compute_user_statistics(aggregate_ratings(read_rating_log(spark, data_dir)))


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each user's mean from their aggregated ratings to remove per-user rating bias."""
    return mean_center_ratings(
        aggregate_ratings(read_rating_log(spark, data_dir)).drop("n_ratings")
    )


def split_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 split of the valid ratings to the ``train`` and ``test`` tables."""
    split = split_log(read_rating_log(spark, data_dir))
    published = OutputFolder(spark, output_dir).publish(
        train=split.train, test=split.test
    )
    return (
        published["train"]
        .withColumn("is_test", lit(False))
        .union(published["test"].withColumn("is_test", lit(True)))
    )


def top_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies liked by the most users, for use as cold-start recommendations."""
    like_counts = (
        liked_movies(read_rating_log(spark, data_dir))
        .groupBy("movie_id")
        .agg(count("*").alias("n_fans"))
    )
    top_movies = top_k(
        like_counts, "n_fans", "movie_id", LIST_LENGTH, rank="movie_rank"
    )
    movies_with_titles = top_movies.join(
        read_catalogue(spark, data_dir), "movie_id", "left"
    )
    return movies_with_titles.select("movie_rank", "movie_id", "title", "n_fans")


def movie_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cosine similarity of each unordered pair of co-rated movies, including self-pairs."""
    pairs = compute_movie_similarities(
        _compute_movie_dot_products(spark, data_dir)
    ).filter("movie_a <= movie_b")
    return OutputFolder(spark, output_dir).table("similarity").replace(pairs)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's ten nearest neighbours with their titles, excluding the movie itself."""
    pairs = compute_movie_similarities(
        _compute_movie_dot_products(spark, data_dir)
    ).filter("movie_a <> movie_b")
    neighbours = top_k_per_group(
        pairs, ["movie_a"], "similarity", "movie_b", LIST_LENGTH, rank="neighbour_rank"
    )
    titles = read_catalogue(spark, data_dir).toDF("movie_b", "neighbour_title")
    return lookup_join(neighbours, titles, "movie_b", "left").selectExpr(
        "movie_a AS movie_id",
        "neighbour_rank",
        "movie_b AS neighbour_id",
        "neighbour_title",
        "similarity",
    )


def movie_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similarities from a bounded sample of each movie's raters, keeping pairs that meet the threshold."""
    estimates = estimate_movie_similarities(
        aggregate_ratings(read_rating_log(spark, data_dir))
    )
    return estimates.filter(col("similarity") >= MOVIE_SIMILARITY_THRESHOLD)


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with a cosine similarity of at least 0.8, such as duplicate accounts."""
    return similar_pairs(
        aggregate_ratings(read_rating_log(spark, data_dir)), USER_SIMILARITY_THRESHOLD
    )


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten exact nearest neighbours."""
    return nearest_neighbours(
        aggregate_ratings(read_rating_log(spark, data_dir)), LIST_LENGTH
    )


def nearest_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours per user, with at least 80% recall against brute force on a sample."""
    return approximate_neighbours(
        RatingMatrix.from_log(read_rating_log(spark, data_dir)), LIST_LENGTH
    )


def svd_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 20 latent factors for each user and movie. Their dot product is the reconstructed rating."""
    matrix = RatingMatrix.from_log(read_rating_log(spark, data_dir))
    movie_factors = factorize(MovieProducts.of(matrix)).movie_factors
    user_factors_df = movie_factors.project(matrix.vectors, "user_id").selectExpr(
        "user_id", "latent AS factors"
    )
    published = OutputFolder(spark, output_dir).publish(
        user_factors=user_factors_df, movie_factors=movie_factors.rows
    )
    user_factors_df, movie_factors_df = (
        published[f"{entity}_factors"].selectExpr(
            f"'{entity}' AS side", f"{entity}_id AS entity_id", "factors"
        )
        for entity in ("user", "movie")
    )
    return user_factors_df.union(movie_factors_df)


def svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest singular values and each one's share of the matrix's total sum of squares."""
    factorization = factorize(_compute_movie_dot_products(spark, data_dir))
    energy_shares = [
        min(value**2 / factorization.sum_of_squares, 1.0)
        for value in factorization.singular_values
    ]
    cumulative_shares = (
        min(total, 1.0) for total in itertools.accumulate(energy_shares)
    )
    rows = zip(
        itertools.count(1),
        factorization.singular_values,
        energy_shares,
        cumulative_shares,
    )
    schema = "component int, singular_value double, energy_share double, cumulative_share double"
    return create_small_dataframe(spark, rows, schema)


def _compute_movie_dot_products(spark: SparkSession, data_dir: str) -> MovieProducts:
    return MovieProducts.of(RatingMatrix.from_log(read_rating_log(spark, data_dir)))
