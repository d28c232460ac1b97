"""Cosine similarity between movies, computed on full, uncentred rating vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from tallyfit.operators.joins import Lookup
from tallyfit.operators.recommend.products import (
    MovieProducts,
    product_rows,
    unpack_entries,
)
from tallyfit.operators.recommend.ratings import HIGHEST_RATING, RatingMatrix
from tallyfit.operators.split import DEFAULT_SEED
from tallyfit.storage import cached

DEFAULT_STANDARD_ERROR = 0.02


def compute_movie_similarities(products: MovieProducts) -> DataFrame:
    """Return ``movie_a``, ``movie_b``, ``similarity`` and ``n_common`` in both directions, including self-pairs."""
    squared_norms = Lookup.of(
        products.rows.selectExpr("movie_id AS movie_b", "diagonal AS square_b")
    )
    return squared_norms.attach(products.entries(), "movie_b").select(
        "movie_a",
        "movie_b",
        cosine_similarity("product", "diagonal", "square_b").alias("similarity"),
        "n_common",
    )


def cosine_similarity(
    dot_product: str, squared_norm_a: str, squared_norm_b: str
) -> Column:
    """Compute cosine similarity from a dot product and two squared norms, capped at 1 to absorb rounding error."""
    return least(
        col(dot_product) / sqrt(col(squared_norm_a) * col(squared_norm_b)), lit(1.0)
    )


def similarity_links(pairs: DataFrame) -> MovieProducts:
    """Convert similarities stored for ``movie_a <= movie_b`` to symmetric adjacency lists for item-based scoring."""
    reversed_pairs = pairs.filter("movie_a < movie_b").select(
        "movie_b", "movie_a", "similarity"
    )
    adjacency = (
        pairs.select("movie_a", "movie_b", "similarity")
        .union(reversed_pairs)
        .groupBy(col("movie_a").alias("movie_id"))
        .agg(collect_list(struct("movie_b", "similarity")).alias("links"))
    )
    array_exprs = ("links.movie_b AS partners", "links.similarity AS products")
    return MovieProducts.from_rows(
        adjacency.selectExpr(
            "movie_id", "1D AS left_total", "1D AS diagonal", *array_exprs
        )
    )


def estimate_movie_similarities(
    ratings: DataFrame,
    standard_error: float = DEFAULT_STANDARD_ERROR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate ``similarity`` for ``movie_a < movie_b``, sampling users to bound the pairwise cost.

    Norms are exact. Each user is hashed to one uniform value, and a rating is kept if its movie's sampling rate
    exceeds that value. A pair is therefore sampled at the lower of its two rates, and its dot product is divided by
    that rate. A rate of ``(highest rating / standard_error)^2 / squared norm`` keeps each estimate's standard error
    within ``standard_error``; movies whose rate reaches 1 keep all their ratings.
    """
    with cached(ratings):
        squared_norm = expr("sum(rating * rating)")
        sampling_rate = least(
            (HIGHEST_RATING / standard_error) ** 2 / squared_norm, lit(1.0)
        )
        movies = Lookup.of(
            ratings.groupBy("movie_id").agg(
                squared_norm.alias("square"), sampling_rate.alias("rate")
            )
        )
        user_hash = shiftrightunsigned(xxhash64(lit(seed), "user_id"), 11) / 2.0**53
        sample = RatingMatrix.from_cells(
            movies.attach(ratings, "movie_id").filter(user_hash < col("rate"))
        )
    pairs = unpack_entries(product_rows(sample)).filter("movie_a < movie_b")
    for side in "ab":
        lookup = movies.renamed(
            {
                "movie_id": f"movie_{side}",
                "square": f"square_{side}",
                "rate": f"rate_{side}",
            }
        )
        pairs = lookup.attach(pairs, f"movie_{side}")
    scaled = pairs.withColumn("product", col("product") / least("rate_a", "rate_b"))
    return scaled.select(
        "movie_a",
        "movie_b",
        cosine_similarity("product", "square_a", "square_b").alias("similarity"),
    )
