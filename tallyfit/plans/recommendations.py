"""Top-k recommendation jobs for existing users and for new-user profile requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit

from tallyfit.operators.joins import Lookup
from tallyfit.operators.recommend.profiles import (
    append_profile_ratings,
    mark_replaced_picks,
    resolve_pick_titles,
    get_profile_ratings,
    refused_profiles,
    resolve_requested_method,
    title_lookup,
)
from tallyfit.operators.recommend.ratings import RatingMatrix
from tallyfit.operators.recommend.recommenders import LIST_LENGTH, fit_recommender
from tallyfit.plans.ratings import read_catalogue, read_rating_log
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import read_table
from tallyfit.storage import OutputFolder, checkpoint


def recommend_to_profiles(
    log: DataFrame,
    catalogue: DataFrame,
    requests: DataFrame,
    method: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top ``k`` unseen movies for each profile request that uses ``method``.

    Movies missing from the catalogue are dropped after ranking, so a request may get fewer than ``k``.
    Writes the tables ``recommendations``, ``unusable_picks`` and ``refused_profiles``. The rating log is not modified.
    """
    spark = log.sparkSession
    output = OutputFolder(log.sparkSession, output_dir)

    def build_profiles() -> tuple[DataFrame, RatingMatrix]:
        resolved_picks = _resolve_and_checkpoint_picks(
            requests.filter(resolve_requested_method() == method), catalogue
        )
        return resolved_picks, RatingMatrix.from_cells(
            get_profile_ratings(resolved_picks), owner="request_id"
        )

    (picks, profile_matrix), rating_matrix, titles = run_concurrently(
        spark,
        build_profiles,
        partial(RatingMatrix.from_log, log),
        partial(_build_id_to_title_lookup, catalogue),
    )
    invalid_picks = picks.filter("status IN ('unknown_title', 'bad_rating')")
    recommender, _ = run_concurrently(
        spark,
        partial(fit_recommender, method, rating_matrix, newcomers=profile_matrix),
        partial(
            output.publish,
            unusable_picks=invalid_picks,
            refused_profiles=refused_profiles(picks),
        ),
    )
    recs = titles.attach(recommender.recommend(profile_matrix, k), "movie_id")
    return output.table("recommendations").replace(
        recs.select("request_id", "rec_rank", "movie_id", "title", "score")
    )


def recommend_to_all_users(
    log: DataFrame,
    catalogue: DataFrame,
    method: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Overwrite the ``recommendations`` table with the top ``k`` unseen movies for every user in the rating log."""
    matrix, titles = run_concurrently(
        log.sparkSession,
        partial(RatingMatrix.from_log, log),
        partial(_build_id_to_title_lookup, catalogue),
    )
    recs = titles.attach(
        fit_recommender(method, matrix).recommend(matrix, k), "movie_id", "left"
    )
    table = OutputFolder(log.sparkSession, output_dir).table("recommendations")
    return table.replace(
        recs.select("user_id", "rec_rank", "movie_id", "title", "score")
    )


def recommend_profiles_user_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unseen movies per ``user_based`` request, using similar users' mean-centred ratings."""
    return recommend_to_profiles(
        *_read_profile_inputs(spark, data_dir), "user_based", output_dir
    )


def recommend_profiles_item_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unseen movies per ``item_based`` request, using similarity to the profile's highly rated picks."""
    return recommend_to_profiles(
        *_read_profile_inputs(spark, data_dir), "item_based", output_dir
    )


def recommend_profiles_svd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unseen movies using rank-20 SVD for each request that does not specify another method."""
    return recommend_to_profiles(
        *_read_profile_inputs(spark, data_dir), "svd", output_dir
    )


def recommend_all_user_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unseen movies per existing user, using user-based collaborative filtering."""
    return recommend_to_all_users(
        read_rating_log(spark, data_dir),
        read_catalogue(spark, data_dir),
        "user_based",
        output_dir,
    )


def recommend_all_item_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unseen movies per existing user, using item-based collaborative filtering."""
    return recommend_to_all_users(
        read_rating_log(spark, data_dir),
        read_catalogue(spark, data_dir),
        "item_based",
        output_dir,
    )


def recommend_all_svd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unseen movies per existing user, using rank-20 SVD."""
    return recommend_to_all_users(
        read_rating_log(spark, data_dir),
        read_catalogue(spark, data_dir),
        "svd",
        output_dir,
    )


def resolve_profile_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pick's title to a movie ID, with a status that gives the reason for any excluded pick."""
    requests = read_table(spark, data_dir, "profile_requests")
    return mark_replaced_picks(
        _resolve_and_checkpoint_picks(requests, read_catalogue(spark, data_dir))
    )


def append_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the rating log with each valid profile appended as a new user, and report rejected profiles."""
    log, catalogue, requests = _read_profile_inputs(spark, data_dir)
    picks = _resolve_and_checkpoint_picks(requests, catalogue)
    columns = [
        "rating_id",
        "request_id",
        "user_id",
        "movie_id",
        "rating",
        "rated_epoch",
    ]
    extended_log = append_profile_ratings(log, get_profile_ratings(picks)).select(
        *columns
    )
    published = OutputFolder(spark, output_dir).publish(
        extended_log=extended_log, refused_profiles=refused_profiles(picks)
    )
    return published["extended_log"]


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each rated movie is recommended to by the user-based method, the item-based method, and both."""
    matrix = RatingMatrix.from_log(read_rating_log(spark, data_dir))

    def get_recommendations(method: str) -> DataFrame:
        recs = fit_recommender(method, matrix).recommend(matrix)
        return recs.select("user_id", "movie_id", lit(True).alias(method))

    user_based, item_based = run_concurrently(
        spark,
        partial(get_recommendations, "user_based"),
        partial(get_recommendations, "item_based"),
    )
    rated_movies = matrix.vectors.select(explode("movies").alias("movie_id"))
    combined = user_based.join(item_based, ["user_id", "movie_id"], "full").unionByName(
        rated_movies, allowMissingColumns=True
    )
    return combined.groupBy("movie_id").agg(
        count("user_based").alias("n_user_based"),
        count("item_based").alias("n_item_based"),
        expr("count_if(user_based AND item_based) AS n_both"),
    )


def _read_profile_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_rating_log(spark, data_dir),
        read_catalogue(spark, data_dir),
        read_table(spark, data_dir, "profile_requests"),
    )


def _build_id_to_title_lookup(catalogue: DataFrame) -> Lookup:
    return Lookup.of(catalogue.select("movie_id", "title"))


def _resolve_and_checkpoint_picks(
    requests: DataFrame, catalogue: DataFrame
) -> DataFrame:
    return checkpoint(resolve_pick_titles(requests, title_lookup(catalogue)))
