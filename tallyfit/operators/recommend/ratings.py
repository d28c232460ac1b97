"""Build the user-by-movie matrix from a rating log, as one row per cell or one sparse vector per user."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
    when,
)

from tallyfit.storage import checkpoint_measured

LOWEST_RATING, HIGHEST_RATING = 1, 5
MIN_LIKED_RATING = 4
ZERO_TOLERANCE = 1e-9


def is_valid_rating() -> Column:
    """Check that a row has a user id, a movie id and a rating in the valid range. The result is never null."""
    is_complete = expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )
    return is_complete & col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def filter_valid_ratings(log_df: DataFrame) -> DataFrame:
    """Return the valid rows of a rating log."""
    return log_df.filter(is_valid_rating())


def rating_rejection_reason() -> Column:
    """Return a row's rejection reason: ``incomplete``, ``out_of_range``, or null if the row is valid."""
    is_incomplete = expr(
        "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating)"
    )
    return when(is_incomplete, "incomplete").when(~is_valid_rating(), "out_of_range")


def filter_invalid_ratings(log_df: DataFrame) -> DataFrame:
    """Return the invalid rows of a rating log, with a rejection ``reason``."""
    return log_df.filter(~is_valid_rating()).withColumn(
        "reason", rating_rejection_reason()
    )


def aggregate_ratings(log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings by user and movie into the mean ``rating``, ``n_ratings`` and any extra aggregates."""
    grouped_ratings = filter_valid_ratings(log_df).groupBy("user_id", "movie_id")
    return grouped_ratings.agg(
        avg("rating").alias("rating"), count("*").alias("n_ratings"), *extra_aggs
    )


def compute_user_statistics(ratings_df: DataFrame) -> DataFrame:
    """Compute ``n_movies``, ``mean_rating`` and ``vector_norm`` for each user from aggregated ratings."""
    return ratings_df.groupBy("user_id").agg(
        count("*").alias("n_movies"),
        avg("rating").alias("mean_rating"),
        expr("sqrt(sum(rating * rating))").alias("vector_norm"),
    )


def mean_center_ratings(ratings_df: DataFrame) -> DataFrame:
    """Add ``user_mean`` and ``centered``, the rating's deviation from that mean.

    The input has one row per user and movie, so window partitions stay small however often a user rates.
    """
    with_mean_df = ratings_df.withColumn(
        "user_mean", avg("rating").over(Window.partitionBy("user_id"))
    )
    deviation = col("rating") - col("user_mean")
    return with_mean_df.withColumn(
        "centered", when(F.abs(deviation) < ZERO_TOLERANCE, 0.0).otherwise(deviation)
    )


def build_rating_vectors(ratings_df: DataFrame, owner: str = "user_id") -> DataFrame:
    """Build one sparse vector per owner: ascending ``movies`` and their ``ratings``, bounded by the catalogue size."""
    entries = sort_array(
        collect_list(struct("movie_id", col("rating").cast("double").alias("rating")))
    )
    grouped_df = ratings_df.groupBy(owner).agg(entries.alias("cells"))
    return grouped_df.selectExpr(
        owner, "cells.movie_id AS movies", "cells.rating AS ratings"
    )


@dataclass(frozen=True)
class RatingMatrix:
    """Checkpointed rating vectors, with the size statistics that downstream steps use to choose their partitioning."""

    vectors: DataFrame
    owner: str
    n_rows: int
    n_cells: int
    n_products: int
    longest_row: int

    @classmethod
    def from_cells(
        cls, ratings_df: DataFrame, owner: str = "user_id"
    ) -> "RatingMatrix":
        """Build the matrix from ratings that are already unique by owner and movie."""
        row_length = size("movies").cast("bigint")
        vectors_df, sizes = checkpoint_measured(
            build_rating_vectors(ratings_df, owner),
            n_rows=count("*"),
            n_cells=F.sum(row_length),
            n_products=F.sum(row_length * row_length),
            longest_row=F.max(row_length),
        )
        return cls(vectors_df, owner, **sizes)

    @classmethod
    def from_log(cls, log_df: DataFrame) -> "RatingMatrix":
        """Build the matrix from a rating log, averaging the valid ratings for each user and movie."""
        return cls.from_cells(aggregate_ratings(log_df))

    def stacked_on(self, other: "RatingMatrix") -> "RatingMatrix":
        """Union the rows of both matrices. Rows with the same owner id are not merged."""
        return RatingMatrix(
            self.vectors.unionByName(
                other.vectors.withColumnRenamed(other.owner, self.owner)
            ),
            self.owner,
            self.n_rows + other.n_rows,
            self.n_cells + other.n_cells,
            self.n_products + other.n_products,
            max(self.longest_row, other.longest_row),
        )
