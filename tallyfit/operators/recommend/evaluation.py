"""Evaluate recommendations against held-out ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tallyfit.functions.numbers import column
from tallyfit.operators.recommend.ratings import (
    MIN_LIKED_RATING,
    RatingMatrix,
    filter_valid_ratings,
)
from tallyfit.operators.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    Split,
    train_test_split,
)


def split_log(
    log_df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> Split:
    """Split valid ratings into train and test sets. A user's repeated ratings of a movie may appear in both."""
    valid_df = filter_valid_ratings(log_df).select(
        "rating_id", "user_id", "movie_id", "rating"
    )
    return train_test_split(valid_df, "rating_id", test_share, seed)


@dataclass(frozen=True)
class Holdout:
    """A train/test split and its training rating matrix, which is the only data used to fit a model."""

    split: Split
    matrix: RatingMatrix

    @classmethod
    def of(
        cls,
        log_df: DataFrame,
        test_share: float = DEFAULT_TEST_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> "Holdout":
        """Split a rating log and build the rating matrix from the training set."""
        split = split_log(log_df, test_share, seed)
        return cls(split, RatingMatrix.from_log(split.train))


def liked_movies(log_df: DataFrame, min_rating: float = MIN_LIKED_RATING) -> DataFrame:
    """Return the ``best_rating`` for each user-movie pair with a valid rating of at least ``min_rating``."""
    liked_df = filter_valid_ratings(log_df).filter(col("rating") >= min_rating)
    return liked_df.groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("best_rating")
    )


def find_hits(
    recommendations_df: DataFrame,
    test_df: DataFrame,
    min_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Return one row per recommendation that the user liked in the test set, with its ``best_rating``."""
    return recommendations_df.join(
        liked_movies(test_df, min_rating), ["user_id", "movie_id"]
    )


def precision_at_k(n_hits: Column | str, n_users: int, k: Column | int) -> Column:
    """Compute precision@k as ``n_hits / (k * n_users)``, or null if there are no users.

    Every user adds ``k`` to the denominator, even with fewer than ``k`` recommendations or no liked movies.
    """
    return try_divide(column(n_hits), lit(k) * lit(n_users).cast("bigint"))


def get_lowest_user_ids(log_df: DataFrame, n_users: int) -> list[int]:
    """Return the ``n_users`` lowest user ids, used as the sample for a quick evaluation."""
    return [
        row.user_id
        for row in log_df.select("user_id").distinct().orderBy("user_id").take(n_users)
    ]
