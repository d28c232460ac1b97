"""Incrementally updated tables over the rating stream, and recommendations for incoming profile requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from tallyfit.operators.joins import Lookup
from tallyfit.operators.recommend.products import product_rows, unpack_entries
from tallyfit.operators.recommend.profiles import (
    resolve_pick_titles,
    get_profile_ratings,
    refused_profiles,
    title_lookup,
)
from tallyfit.operators.recommend.ratings import (
    MIN_LIKED_RATING,
    RatingMatrix,
    aggregate_ratings,
    filter_invalid_ratings,
    filter_valid_ratings,
)
from tallyfit.operators.recommend.recommenders import build_item_based_recommender
from tallyfit.operators.recommend.similarity import cosine_similarity, similarity_links
from tallyfit.plans.ratings import movie_similarity, read_catalogue
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import stream_table
from tallyfit.storage import OutputFolder, Table, checkpoint
from tallyfit.streaming.sinks import (
    append_all,
    drain,
    first_of_each_request,
    upsert_all,
)

RATING_KEY = ["user_id", "movie_id"]
PAIR_KEY = ["movie_a", "movie_b"]
SECONDS_PER_DAY = 86_400
START_OF_YEAR_10000 = 253_402_300_800


def maintain_rating_aggregates(ratings: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert changed user-movie aggregates into ``cells`` and return that table. Invalid rows go to ``quarantine``."""
    aggregates = aggregate_ratings(ratings, F.max("rating_id").alias("last_rating_id"))
    ratings_table, _ = run_concurrently(
        output.spark,
        partial(upsert_all, aggregates, output, "cells", RATING_KEY),
        partial(append_all, filter_invalid_ratings(ratings), output, "quarantine"),
    )
    return ratings_table.read()


def maintain_daily_ratings(ratings: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert rating statistics per movie and UTC day into ``daily_ratings``, skipping invalid timestamps."""
    valid_ratings = filter_valid_ratings(ratings).filter(
        f"rated_epoch > 0 AND rated_epoch < {START_OF_YEAR_10000}"
    )
    day = expr(
        f"date_from_unix_date(int(rated_epoch DIV {SECONDS_PER_DAY})) AS rating_day"
    )
    daily_stats = valid_ratings.groupBy(day, "movie_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        count_if(col("rating") >= MIN_LIKED_RATING).alias("n_liked"),
    )
    return upsert_all(
        daily_stats, output, "daily_ratings", ["rating_day", "movie_id"]
    ).read()


def maintain_movie_similarity(ratings: DataFrame, output: OutputFolder) -> DataFrame:
    """Incrementally update ``similarity`` for ``movie_a <= movie_b``, upserting only the pairs a micro-batch affects.

    A changed rating alters the movie's norm, so it affects every pair containing that movie. The table stores each
    pair's dot product; a batch subtracts the contribution of its users' old rating vectors and adds that of the new
    ones. Stored ratings and pairs are scanned to find the affected rows, but no others are recomputed or rewritten.
    """
    ratings_table = output.table("cells", RATING_KEY)
    similarity_table = output.table("similarity", PAIR_KEY)

    def upsert_batch(changed_ratings: DataFrame, batch_id: int) -> None:
        changed_ratings = checkpoint(changed_ratings)
        run_concurrently(
            output.spark,
            partial(ratings_table.upsert, changed_ratings, batch_id),
            lambda: similarity_table.upsert(
                _recompute_affected_pairs(
                    changed_ratings, ratings_table, similarity_table, batch_id - 1
                ),
                batch_id,
            ),
        )

    drain(aggregate_ratings(ratings), output, "similarity", upsert_batch, mode="update")
    return similarity_table.read()


def answer_profiles(
    requests: DataFrame,
    similarity: DataFrame,
    catalogue: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Append item-based recommendations for each distinct request to ``recommendations`` and return that table.

    Empty profiles are rejected and appended to ``refused_profiles``.
    """
    links, titles = run_concurrently(
        output.spark,
        partial(similarity_links, similarity),
        partial(title_lookup, catalogue),
    )
    recommender = build_item_based_recommender(links)
    recommendations_table = output.table("recommendations")
    rejected_table = output.table("refused_profiles")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        picks = checkpoint(resolve_pick_titles(batch_df, titles))
        profiles = RatingMatrix.from_cells(
            get_profile_ratings(picks), owner="request_id"
        )
        run_concurrently(
            output.spark,
            partial(
                recommendations_table.append, recommender.recommend(profiles), batch_id
            ),
            partial(rejected_table.append, refused_profiles(picks), batch_id),
        )

    drain(
        first_of_each_request(requests.select("request_id", "picks")),
        output,
        "recommendations",
        process_batch,
    )
    return recommendations_table.read()


def stream_rating_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the user-movie rating aggregates, reading the rating log as a stream."""
    return maintain_rating_aggregates(
        stream_table(spark, data_dir, "movie_ratings"), OutputFolder(spark, output_dir)
    )


def stream_daily_movie_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ratings and likes per movie and day. Late rows count towards their event date."""
    return maintain_daily_ratings(
        stream_table(spark, data_dir, "movie_ratings"), OutputFolder(spark, output_dir)
    )


def stream_movie_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the cosine similarity of every movie pair with a common rater."""
    pairs = maintain_movie_similarity(
        stream_table(spark, data_dir, "movie_ratings"), OutputFolder(spark, output_dir)
    )
    return pairs.filter("movie_a < movie_b").select(
        "movie_a", "movie_b", "similarity", "n_common"
    )


def stream_profile_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Generate recommendations once for each incoming profile request.

    Movie similarities are computed and saved on the first run or when ``refresh`` is set, and reused otherwise.
    """
    output = OutputFolder(spark, output_dir)
    similarity_table = output.table("similarity")
    similarity = (
        similarity_table.read()
        if similarity_table.exists() and not refresh
        else movie_similarity(spark, data_dir, output.path)
    )
    requests = stream_table(spark, data_dir, "profile_requests")
    return answer_profiles(
        requests, similarity, read_catalogue(spark, data_dir), output
    )


def _recompute_affected_pairs(
    changed_ratings: DataFrame,
    ratings_table: Table,
    similarity_table: Table,
    prev_version: int,
) -> DataFrame:
    if not ratings_table.exists(as_of=prev_version):
        products = checkpoint(_compute_dot_products(changed_ratings))
        return _with_cosine_similarity(products, _get_squared_norms(products))
    users, movies = (
        Lookup.of(changed_ratings.select(name).distinct()) for name in RATING_KEY
    )
    old_ratings = checkpoint(
        users.attach(ratings_table.read(prev_version), "user_id", "left_semi")
    )
    old_pairs = similarity_table.read(prev_version)
    additions = _compute_dot_products(
        changed_ratings.unionByName(
            old_ratings.join(changed_ratings, RATING_KEY, "left_anti")
        )
    )
    retractions = _compute_dot_products(old_ratings).selectExpr(
        *PAIR_KEY, "-product AS product", "-n_common AS n_common"
    )
    terms = additions.union(retractions).union(old_pairs.select(*additions.columns))
    movies_a, movies_b = (movies.renamed({"movie_id": name}) for name in PAIR_KEY)
    only_b_changed = movies_b.attach(
        movies_a.attach(terms, "movie_a", "left_anti"), "movie_b", "left_semi"
    )
    affected_pairs = (
        movies_a.attach(terms, "movie_a", "left_semi")
        .unionByName(only_b_changed)
        .groupBy(*PAIR_KEY)
    )
    products = checkpoint(
        affected_pairs.agg(
            *(F.sum(name).alias(name) for name in ("product", "n_common"))
        )
    )
    return _with_cosine_similarity(
        products,
        _get_squared_norms(products).union(
            movies.attach(_get_squared_norms(old_pairs), "movie_id", "left_anti")
        ),
    )


def _compute_dot_products(ratings: DataFrame) -> DataFrame:
    return (
        unpack_entries(product_rows(RatingMatrix.from_cells(ratings)))
        .filter("movie_a <= movie_b")
        .drop("diagonal")
    )


def _get_squared_norms(products: DataFrame) -> DataFrame:
    return products.filter("movie_a = movie_b").selectExpr(
        "movie_a AS movie_id", "product AS square"
    )


def _with_cosine_similarity(products: DataFrame, squared_norms: DataFrame) -> DataFrame:
    pairs, lookup = products, Lookup.of(squared_norms)
    for side in "ab":
        pairs = lookup.renamed(
            {"movie_id": f"movie_{side}", "square": f"square_{side}"}
        ).attach(pairs, f"movie_{side}")
    return pairs.select(
        *products.columns,
        cosine_similarity("product", "square_a", "square_b").alias("similarity"),
    )
