"""Convert new viewers' profiles (lists of titles with ratings) into rating matrix entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, when

from tallyfit.operators.joins import Lookup, lookup_join
from tallyfit.operators.labels import first_codes
from tallyfit.operators.ranking import number_rows
from tallyfit.operators.recommend.ratings import HIGHEST_RATING, LOWEST_RATING

DEFAULT_PICK_RATING = 3


def title_lookup(catalogue: DataFrame) -> Lookup:
    """Build a lookup from each exact title to its lowest ``movie_id``."""
    return first_codes(catalogue, code="movie_id", label="title")


def resolve_requested_method() -> Column:
    """Return ``rec_method`` if it is exactly ``user_based`` or ``item_based``, otherwise fall back to ``svd``."""
    return when(
        col("rec_method").isin("user_based", "item_based"), col("rec_method")
    ).otherwise("svd")


def resolve_pick_titles(requests_df: DataFrame, titles: Lookup) -> DataFrame:
    """Resolve titles to movie ids and validate each pick.

    Returns one row per distinct request and pick: ``request_id``, ``pick_no``, ``movie_id``, ``rating`` and ``status``.
    The status is ``ok``, ``unknown_title`` or ``bad_rating``. A request without picks gives pick 0, ``empty_profile``.
    """
    exploded_df = requests_df.selectExpr(
        "request_id", "posexplode_outer(picks) AS (position, pick)"
    )
    picks_df = exploded_df.selectExpr(
        "request_id",
        "coalesce(position + 1, 0) AS pick_no",
        "pick.title",
        f"if(position IS NULL, NULL, coalesce(pick.rating, {DEFAULT_PICK_RATING})) AS rating",
    )
    status = (
        when(col("pick_no") == 0, "empty_profile")
        .when(isnull("movie_id"), "unknown_title")
        .when(~col("rating").between(LOWEST_RATING, HIGHEST_RATING), "bad_rating")
        .otherwise("ok")
    )
    # Duplicate requests are identical, so deduplicate after resolving titles to ids, when the rows are narrow.
    joined_df = (
        titles.attach(picks_df, "title", "left")
        .select("request_id", "pick_no", "movie_id", "rating")
        .distinct()
    )
    return joined_df.withColumn("status", status)


def mark_replaced_picks(picks_df: DataFrame) -> DataFrame:
    """Mark a valid pick as ``replaced`` if the same request has a later valid pick of the same movie."""
    duplicates_df = (
        picks_df.filter("status = 'ok'")
        .groupBy("request_id", "movie_id")
        .agg(F.min("pick_no").alias("first_pick"), F.max("pick_no").alias("last_pick"))
        .filter("first_pick < last_pick")
    )
    status = expr("if(status = 'ok' AND pick_no < last_pick, 'replaced', status)")
    marked_df = lookup_join(
        picks_df, duplicates_df, ["request_id", "movie_id"], "left"
    ).withColumn("status", status)
    return marked_df.select(*picks_df.columns)


def get_profile_ratings(picks_df: DataFrame) -> DataFrame:
    """Return the ``rating`` of the last valid pick for each ``request_id`` and ``movie_id``."""
    grouped_picks = picks_df.filter("status = 'ok'").groupBy("request_id", "movie_id")
    return grouped_picks.agg(max_by("rating", "pick_no").cast("double").alias("rating"))


def refused_profiles(picks_df: DataFrame) -> DataFrame:
    """Return the requests that have no valid picks, with a rejection ``reason``."""
    requests_df = picks_df.groupBy("request_id").agg(
        expr("any(status = 'ok') AS usable"), F.max("pick_no").alias("n_picks")
    )
    reason_sql = "if(n_picks = 0, 'empty_profile', 'no_usable_pick') AS reason"
    return requests_df.filter("NOT usable").selectExpr(
        "request_id", "n_picks", reason_sql
    )


def append_profile_ratings(log_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Append profile ratings to the log, assigning user ids after the log's maximum in ``request_id`` order."""
    max_user_id = log_df.agg(F.max("user_id")).first()[0] or 0
    users_df = number_rows(
        ratings_df.select("request_id").distinct(),
        ["request_id"],
        "user_id",
        start=max_user_id + 1,
    )
    new_ratings_df = ratings_df.join(users_df, "request_id").withColumn(
        "rated_epoch", lit(0).cast("bigint")
    )
    return log_df.unionByName(new_ratings_df, allowMissingColumns=True)
