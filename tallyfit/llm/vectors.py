"""Embedding validation, and vector quantization with a codebook fitted on a bounded sample."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, size, struct

from tallyfit.functions.ragged import ArrowColumn, flatten_values, matrix_to_lists
from tallyfit.llm.sampling import hash_sample
from tallyfit.storage import checkpoint

MAX_CENTRES = 1024
MAX_SAMPLED_VALUES = 4 << 20
SAMPLED_PER_CENTRE = 48
LLOYD_STEPS = 8
CELLS_AT_ONCE = 1 << 21


class Vectors(NamedTuple):
    """Checkpointed ``vec_id`` and ``embedding`` rows whose embeddings all have the same dimension."""

    rows: DataFrame
    n_rows: int
    width: int


def get_valid_vectors(embeddings: DataFrame, *extra_cols: str) -> Vectors:
    """Return the finite, nonzero vectors with a non-null id, keeping only those of the most common dimension.

    Valid rows are deduplicated by id, keeping the maximum in struct order. ``extra_cols`` are passed through.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    rows = embeddings.select(col("vec_id").cast("long"), "embedding", *extra_cols)
    by_id = rows.filter(f"vec_id IS NOT NULL AND {is_valid}").groupBy("vec_id")
    rows = checkpoint(
        by_id.agg(F.max(struct("embedding", *extra_cols)).alias("row")).select(
            "vec_id", "row.*"
        )
    )
    dim_counts = rows.groupBy(size("embedding").alias("width")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "width").first() or (1, 0)
    return Vectors(rows.filter(size("embedding") == dim), n_rows, dim)


def vector_matrix(vectors: ArrowColumn, unit: bool = False) -> np.ndarray:
    """Convert a non-empty vector column to a float64 matrix, L2-normalizing the rows if ``unit`` is set."""
    matrix = flatten_values(vectors).reshape(len(vectors), -1).astype(np.float64)
    if unit:
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...i,...i->...", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    return squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T


@dataclass(frozen=True)
class Codebook:
    """Residual quantizer. Each cell is a coarse centre plus a fine offset, so two small tables cover a million cells."""

    coarse: np.ndarray
    fine: np.ndarray
    unit: bool

    @classmethod
    def fit(
        cls, rows: DataFrame, dim: int, n_cells: int, unit: bool = False
    ) -> "Codebook":
        """Run k-means on a sample of at most ``MAX_SAMPLED_VALUES`` values, then on its residuals for the fine offsets."""
        n_coarse = min(n_cells, MAX_CENTRES)
        n_fine = min(math.ceil(n_cells / n_coarse), MAX_CENTRES)
        n_sampled = max(
            1, min(SAMPLED_PER_CENTRE * n_coarse, MAX_SAMPLED_VALUES // dim)
        )
        sample = vector_matrix(
            hash_sample(rows.select("vec_id", "embedding"), n_sampled, "vec_id")[
                "embedding"
            ],
            unit,
        )
        coarse = _fit_centres(sample, n_coarse)
        return cls(
            coarse,
            _fit_centres(sample - coarse[_nearest_centre(sample, coarse)], n_fine),
            unit,
        )

    @property
    def n_cells(self) -> int:
        """The total number of cells, including empty ones."""
        return len(self.coarse) * len(self.fine)

    def nearest(self, matrix: np.ndarray, n: int) -> np.ndarray:
        """Return each row's ``n`` nearest cells, sorted by distance, probing only its ``n`` nearest coarse centres."""
        n_chunks = math.ceil(
            len(matrix) * (len(self.coarse) + n * len(self.fine)) / CELLS_AT_ONCE
        )
        offsets = squared_norms(self.fine) + 2 * self.coarse @ self.fine.T
        return np.concatenate(
            [
                self._nearest(chunk, n, offsets)
                for chunk in np.array_split(matrix, n_chunks)
            ]
        )

    def nearest_column(self, vector: Column | str, n: int) -> Column:
        """Apply :meth:`nearest` to a column of valid vectors."""

        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(
                self.nearest(vector_matrix(vectors, self.unit), n).astype(np.int32)
            )

        return arrow_udf(find_nearest_cells, "array<int>")(vector)

    def _nearest(self, matrix: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        coarse_distances = squared_distances(matrix, self.coarse)
        coarse_idx = _smallest_indices(coarse_distances, n)
        cell_distances = (
            np.take_along_axis(coarse_distances, coarse_idx, 1)[..., None]
            + offsets[coarse_idx]
        )
        cell_distances -= 2 * (matrix @ self.fine.T)[:, None]
        best_idx = _smallest_indices(
            cell_distances.reshape(len(matrix), coarse_idx.shape[1] * len(self.fine)), n
        )
        return np.take_along_axis(coarse_idx, best_idx // len(self.fine), 1) * len(
            self.fine
        ) + best_idx % len(self.fine)


def _smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's ``n`` smallest values, in ascending order of value."""
    indices = np.argpartition(values, min(n, values.shape[1]) - 1, axis=1)[:, :n]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, 1).argsort(axis=1), 1
    )


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, math.ceil(len(points) * len(centres) / CELLS_AT_ONCE)
    )
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _fit_centres(sample: np.ndarray, n_centres: int) -> np.ndarray:
    """Run Lloyd's algorithm, initializing the centres from the first rows of an already shuffled sample."""
    centres = sample[:n_centres].copy()
    for _ in range(LLOYD_STEPS):
        assignments = _nearest_centre(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, sample)
        counts = np.bincount(assignments, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres
