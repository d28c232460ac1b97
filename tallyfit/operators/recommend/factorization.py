"""Truncated SVD of the rating matrix, with missing ratings treated as 0 and no mean centring.

The right singular vectors of ``A`` are the eigenvectors of the movie-by-movie Gram matrix ``G = A^T A``. Computing
``G`` takes one pass over the ratings; the iterations (Halko, Martinsson and Tropp, 2011) then need no per-user data.
ALS is not a substitute: it fits only the observed ratings, which is a different model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, expr

from tallyfit.functions.ragged import (
    lists_to_matrix,
    slice_by_budget,
    flatten_values,
    list_lengths,
    find_in_sorted,
    matrix_to_lists,
    lengths_to_offsets,
)
from tallyfit.operators.joins import salted_join
from tallyfit.operators.recommend.products import MovieProducts
from tallyfit.operators.split import DEFAULT_SEED
from tallyfit.storage import checkpoint

DEFAULT_COMPONENTS = 20
EXTRA_DIRECTIONS = 24
MAX_ITERATIONS = 200
RESIDUAL_TOLERANCE = 1e-3
RANK_TOLERANCE = 1e-11

MAX_BROADCAST_FACTOR_BYTES = 256 << 20
CELLS_PER_STEP = 5_000


@dataclass(frozen=True)
class MovieFactors:
    """A dense matrix with one row per movie: ``movie_id``, and ``factors`` of length ``width``."""

    rows: DataFrame
    n_movies: int
    width: int

    @property
    def n_bytes(self) -> int:
        """Estimated size of the matrix in bytes, including movie ids."""
        return 8 * self.n_movies * (self.width + 2)

    def project(self, vectors_df: DataFrame, owner: str) -> DataFrame:
        """Add ``latent``, the product of each owner's sparse vector of ``movies`` and ``ratings`` with this matrix."""
        if self.n_bytes > MAX_BROADCAST_FACTOR_BYTES:
            ratings_df = vectors_df.selectExpr(
                owner, "inline(arrays_zip(movies, ratings)) AS (movie_id, rating)"
            )
            sums_sql = ", ".join(
                f"coalesce(sum(rating * factors[{axis}]), 0D)"
                for axis in range(self.width)
            )
            joined_df = salted_join(ratings_df, self.rows, ["movie_id"], "left")
            return vectors_df.join(
                joined_df.groupBy(owner).agg(expr(f"array({sums_sql}) AS latent")),
                owner,
            )

        broadcast_factors = self._shared
        width = self.width

        @arrow_udf("array<double>")
        def compute_latent_vectors(movies: pa.Array, ratings: pa.Array) -> pa.Array:
            return matrix_to_lists(
                _sparse_times_dense(movies, ratings, broadcast_factors.value, width)
            )

        return vectors_df.withColumn(
            "latent", compute_latent_vectors("movies", "ratings")
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self.rows.sparkSession.sparkContext.broadcast(
            self.rows.toArrow().sort_by("movie_id")
        )


@dataclass(frozen=True)
class Factorization:
    """SVD result: one orthonormal column of movie factors per singular value, and the full matrix's sum of squares."""

    movie_factors: MovieFactors
    singular_values: tuple[float, ...]
    sum_of_squares: float


def factorize(
    products: MovieProducts,
    n_components: int = DEFAULT_COMPONENTS,
    seed: int = DEFAULT_SEED,
) -> Factorization:
    """Compute the top ``n_components`` SVD components from the Gram matrix, or fewer if its rank is lower.

    Raises ``ArithmeticError`` if the residuals are still above the tolerance after the last iteration.
    """
    if n_components < 1:
        raise ValueError("A factorisation needs at least one component")
    if products.n_movies == 0:
        return Factorization(
            MovieFactors(
                products.rows.selectExpr("movie_id", "products AS factors"), 0, 0
            ),
            (),
            0.0,
        )

    width = min(2 * n_components + EXTRA_DIRECTIONS, products.n_movies)
    subspace = _Subspace(products, width, seed)
    for iteration in range(MAX_ITERATIONS):
        eigenvalues, rotation, residuals = _ritz_pairs(subspace.multiply())
        residual = residuals[:n_components].max()
        if iteration and residual < RESIDUAL_TOLERANCE:
            break
        # The unwanted eigenvalues lie between 0 and about the last one found. Centring them on 0 damps them faster.
        shift = eigenvalues[-1] / 2 if iteration else 0.0
        subspace.advance(
            rotation / np.hypot(eigenvalues - shift, eigenvalues * residuals), shift
        )
    else:
        raise ArithmeticError(
            f"The SVD has not converged in {MAX_ITERATIONS} iterations: a residual is {residual:.2g}"
        )

    singular_values = tuple(np.sqrt(eigenvalues[:n_components]).tolist())
    factors_df = subspace.eigenvectors(
        rotation[:, :n_components], eigenvalues[:n_components]
    )
    factors = MovieFactors(factors_df, products.n_movies, len(singular_values))
    return Factorization(factors, singular_values, subspace.trace)


def _ritz_pairs(
    inner_products: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subspace's Ritz values (eigenvalue estimates), the rotation to their vectors, and relative residuals.

    ``inner_products`` is ``[Q GQ]^T [Q GQ]`` for a basis ``Q``. Directions in the null space of ``G`` are dropped.
    """
    (overlap, projected), (_, squared) = (
        np.hsplit(half, 2) for half in np.vsplit(inner_products, 2)
    )
    overlap_eigenvalues, overlap_eigenvectors = np.linalg.eigh(overlap)
    is_independent = overlap_eigenvalues > RANK_TOLERANCE * overlap_eigenvalues[-1]
    orthonormal = overlap_eigenvectors[:, is_independent] / np.sqrt(
        overlap_eigenvalues[is_independent]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    top_indices = np.flatnonzero(eigenvalues > RANK_TOLERANCE * eigenvalues[-1])[::-1]
    eigenvalues = eigenvalues[top_indices]
    rotation = orthonormal @ eigenvectors[:, top_indices]
    # An eigenvector's sign is arbitrary; normalise it so the factors are deterministic across runs.
    rotation *= np.sign(
        rotation[np.abs(rotation).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    squared_image_norms = np.einsum("ij,ij->j", rotation, squared @ rotation)
    return (
        eigenvalues,
        rotation,
        np.sqrt(np.maximum(squared_image_norms / eigenvalues**2 - 1, 0)),
    )


class _Subspace:
    """A subspace iteration basis with one row per movie. Like ``G``, it is stored and multiplied on the executors."""

    def __init__(self, products: MovieProducts, width: int, seed: int):
        self._rows = products.rows.selectExpr(
            "movie_id AS row_id", "partners AS movies", "products AS ratings"
        )
        init_sql = f"transform(sequence(1, {width}), axis -> xxhash64({seed}, movie_id, axis) / pow(2, 63)) AS factors"
        self._basis = MovieFactors(
            products.rows.selectExpr("movie_id", init_sql), products.n_movies, width
        )
        self._both = None
        self.trace = products.rows.agg(F.sum("diagonal")).first()[0]

    def multiply(self) -> np.ndarray:
        """Multiply ``G`` by the basis ``Q`` and return the inner products ``[Q GQ]^T [Q GQ]``."""
        image_df = self._basis.project(self._rows, "row_id").selectExpr(
            "row_id AS movie_id", "latent AS image"
        )
        self._both = checkpoint(self._basis.rows.join(image_df, "movie_id"))
        size = 2 * self._basis.width

        def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size))
            for batch in batches:
                vectors = lists_to_matrix(batch["both"], size)
                total += vectors.T @ vectors
            yield pa.record_batch(
                {"slot": np.arange(size * size), "value": total.ravel()}
            )

        stacked_df = self._both.select(concat("factors", "image").alias("both"))
        sums_df = (
            stacked_df.mapInArrow(sum_products, "slot bigint, value double")
            .groupBy("slot")
            .agg(F.sum("value"))
        )
        return sums_df.toArrow().sort_by("slot")[1].to_numpy().reshape(size, size)

    def advance(self, rotation: np.ndarray, shift: float) -> None:
        """Replace the basis ``Q`` with ``(G - shift * I) @ Q @ rotation``."""
        basis_df = self._times(
            concat("factors", "image"), np.vstack([-shift * rotation, rotation])
        )
        self._basis = MovieFactors(basis_df, self._basis.n_movies, rotation.shape[1])

    def eigenvectors(self, rotation: np.ndarray, eigvals: np.ndarray) -> DataFrame:
        """Return the rotated basis as ``movie_id`` and ``factors``.

        A movie with no loading on any component retains noise from the random initialisation, which would break ties
        among its scores. Such rows are dominated by their residual and are set to 0.
        """
        width = len(eigvals)
        weights = np.block(
            [[rotation, -rotation], [np.zeros_like(rotation), rotation / eigvals]]
        )
        row, residual = (
            f"slice(factors, {start}, {width})" for start in (1, width + 1)
        )
        norm, residual_norm = (
            f"sqrt(aggregate({vec}, 0D, (total, x) -> total + x * x))"
            for vec in (row, residual)
        )
        factors_sql = f"if(2 * {residual_norm} > {norm}, array_repeat(0D, {width}), {row}) AS factors"
        return checkpoint(
            self._times(concat("factors", "image"), weights).selectExpr(
                "movie_id", factors_sql
            )
        )

    def _times(self, vectors: Column, matrix: np.ndarray) -> DataFrame:
        @arrow_udf("array<double>")
        def multiply_by_matrix(rows: pa.Array) -> pa.Array:
            return matrix_to_lists(lists_to_matrix(rows, len(matrix)) @ matrix)

        return self._both.select(
            "movie_id", multiply_by_matrix(vectors).alias("factors")
        )


def _sparse_times_dense(
    movies: pa.Array, ratings: pa.Array, factor_table: pa.Table, width: int
) -> np.ndarray:
    factors = lists_to_matrix(factor_table["factors"], width)
    lengths = list_lengths(movies)
    positions, is_known = find_in_sorted(
        factor_table["movie_id"].to_numpy(), flatten_values(movies)
    )
    weights = flatten_values(ratings) * is_known
    offsets = lengths_to_offsets(lengths)
    product = np.zeros((len(lengths), width))
    for rows in slice_by_budget(lengths, CELLS_PER_STEP) if len(factors) else ():
        cells = slice(offsets[rows.start], offsets[rows.stop])
        product[rows] = np.add.reduceat(
            factors[positions[cells]] * weights[cells, None],
            offsets[rows] - cells.start,
        )
    return product
