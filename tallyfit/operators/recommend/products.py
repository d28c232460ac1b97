"""Compute the sparse matrix product ``L^T R`` over users, which all recommenders in this package build on.

A self-join would emit a row for every pair of movies rated by each user. Instead, users are partitioned into shards
and movies into stripes, and each tile (one shard and stripe) aggregates its products in memory. A tile's output is
bounded by the catalogue size regardless of movie popularity, and a heavy rater's work is spread across the stripes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    size,
    struct,
    transform,
)

from tallyfit.functions.ragged import (
    to_list_array,
    slice_by_budget,
    find_equal_runs,
    flatten_values,
    coalesce_batches,
    list_lengths,
    numbered,
    lengths_to_offsets,
    spans,
)
from tallyfit.operators.recommend.ratings import RatingMatrix
from tallyfit.operators.tiles import hash_bucket, map_tiles, get_tile_task_count
from tallyfit.session import compute_task_count
from tallyfit.storage import checkpoint_measured

CELLS_PER_SHARD = 4_000_000
PRODUCTS_PER_TILE = 400_000_000
PRODUCTS_PER_STEP = 250_000
BYTES_PER_ENTRY = 16

PRODUCT_ROW_SCHEMA = (
    "movie_id bigint, left_total double, diagonal double, "
    "partners array<bigint>, products array<double>, n_common array<bigint>"
)

# Maps the flattened ratings and their row indices to each cell's values in L and R.
Weighting = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Flat output indices in ascending order, with the sum and count of the products at each index.
SlotSums = tuple[np.ndarray, np.ndarray, np.ndarray]


def plain_ratings(
    ratings: np.ndarray, row_of_cell: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw ratings for both L and R, which gives the dot products between movies."""
    return ratings, ratings


def unit_against_centered(
    ratings: np.ndarray, row_of_cell: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's L2-normalised ratings as L and mean-centred ratings as R, for user-based scoring."""
    norms = np.sqrt(np.bincount(row_of_cell, ratings * ratings))
    means = np.bincount(row_of_cell, ratings) / np.bincount(row_of_cell)
    return ratings / norms[row_of_cell], ratings - means[row_of_cell]


@dataclass(frozen=True)
class MovieProducts:
    """A sparse movie-by-movie matrix with one row per movie and an entry for each pair of co-rated movies.

    ``partners`` holds the entries' column movie ids, ``products`` their values and ``n_common`` their co-rater counts.
    ``left_total`` is the movie's column sum in L and ``diagonal`` is its diagonal entry.
    """

    rows: DataFrame
    n_movies: int
    n_entries: int

    @classmethod
    def of(
        cls, matrix: RatingMatrix, weighting: Weighting = plain_ratings
    ) -> "MovieProducts":
        """Compute and checkpoint the product matrix."""
        return cls.from_rows(product_rows(matrix, weighting))

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "MovieProducts":
        """Checkpoint existing sparse rows and record their row and entry counts."""
        checkpointed_df, sizes = checkpoint_measured(
            rows, n_movies=count("*"), n_entries=F.sum(size("partners"))
        )
        return cls(checkpointed_df, **sizes)

    @property
    def n_bytes(self) -> int:
        """Size of the ``partners`` and ``products`` arrays in bytes."""
        return self.n_entries * BYTES_PER_ENTRY

    def entries(self) -> DataFrame:
        """Return one row per matrix entry; see :func:`unpack_entries` for the columns."""
        return unpack_entries(self.rows)


def product_rows(
    matrix: RatingMatrix, weighting: Weighting = plain_ratings
) -> DataFrame:
    """Build a lazy DataFrame of the product matrix's sparse rows."""
    vectors_df = matrix.vectors
    kernel = partial(_multiply_tile, weighting=weighting)
    n_shards = max(1, math.ceil(matrix.n_cells / CELLS_PER_SHARD))
    n_tiles = compute_task_count(
        vectors_df.sparkSession, matrix.n_products, PRODUCTS_PER_TILE
    )
    n_stripes = math.ceil(
        max(n_tiles / n_shards, matrix.longest_row**2 / PRODUCTS_PER_TILE)
    )
    if n_stripes == 1:
        # There are enough shards for all cores and any group of users can form one, so the input needs no shuffle.
        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in coalesce_batches(
                batches,
                CELLS_PER_SHARD,
                lambda batch: list_lengths(batch["movies"]).sum(),
            ):
                yield from kernel(shard)

        coalesced_df = vectors_df.select("movies", "ratings").coalesce(
            get_tile_task_count(vectors_df, n_shards)
        )
        return _sum_shards(
            coalesced_df.mapInArrow(multiply_partition, PRODUCT_ROW_SCHEMA)
        )

    stripes = transform("movies", lambda movie: hash_bucket(n_stripes, movie)).alias(
        "stripe_of_cell"
    )
    sharded_df = vectors_df.select(
        "movies", "ratings", stripes, hash_bucket(n_shards, matrix.owner).alias("shard")
    )
    replicated_df = sharded_df.withColumn(
        "stripe", explode_outer(array_distinct("stripe_of_cell"))
    )
    tiled_df = replicated_df.withColumn(
        "tile", col("shard") * n_stripes + col("stripe")
    ).drop("shard")
    rows = map_tiles(tiled_df, n_shards * n_stripes, kernel, PRODUCT_ROW_SCHEMA)
    return rows if n_shards == 1 else _sum_shards(rows)


def unpack_entries(rows: DataFrame) -> DataFrame:
    """Explode sparse rows into ``movie_a``, its ``diagonal``, ``movie_b``, ``product`` and ``n_common``."""
    entries_sql = "inline(arrays_zip(partners, products, n_common)) AS (movie_b, product, n_common)"
    return rows.selectExpr("movie_id AS movie_a", "diagonal", entries_sql)


def _sum_shards(rows: DataFrame) -> DataFrame:
    entries_sql = "inline(arrays_zip(partners, products, n_common)) AS (partner, product, n_common)"
    sums_df = (
        rows.selectExpr("movie_id", "left_total", entries_sql)
        .groupBy("movie_id", "partner")
        .agg(
            expr("sum(left_total) FILTER (WHERE partner = movie_id) AS left_total"),
            F.sum("product").alias("product"),
            F.sum("n_common").alias("n_common"),
        )
    )
    grouped_df = sums_df.groupBy("movie_id").agg(
        F.max("left_total").alias("left_total"),
        expr("max(product) FILTER (WHERE partner = movie_id) AS diagonal"),
        collect_list(struct("partner", "product", "n_common")).alias("entries"),
    )
    array_exprs = (
        "entries.partner AS partners",
        "entries.product AS products",
        "entries.n_common AS n_common",
    )
    return grouped_df.selectExpr("movie_id", "left_total", "diagonal", *array_exprs)


def _multiply_tile(tile: pa.Table, weighting: Weighting) -> Iterator[pa.RecordBatch]:
    """Multiply each cell in the tile's stripe by its user's full rating vector, processing movies in batches."""
    lengths = list_lengths(tile["movies"])
    row_offsets = lengths_to_offsets(lengths)
    row_of_cell = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    movie_ids, movie_of_cell = numbered(flatten_values(tile["movies"]))
    movie_of_cell = movie_of_cell.astype(np.min_scalar_type(len(movie_ids)))
    left, right = weighting(flatten_values(tile["ratings"]), row_of_cell)

    if "stripe" in tile.column_names:
        stripe_cells = np.flatnonzero(
            flatten_values(tile["stripe_of_cell"]) == tile["stripe"][0].as_py()
        )
        stripe_cells = stripe_cells[
            np.argsort(movie_of_cell[stripe_cells], kind="stable")
        ]
    else:
        stripe_cells = np.argsort(movie_of_cell, kind="stable")

    def sum_products(
        cells: np.ndarray, out_row: np.ndarray, output_size: int
    ) -> SlotSums:
        users = row_of_cell[cells]
        right_cells = spans(row_offsets[users], lengths[users])
        indices = (
            np.repeat(out_row * len(movie_ids), lengths[users])
            + movie_of_cell[right_cells]
        )
        return _aggregate_by_index(
            indices,
            np.repeat(left[cells], lengths[users]) * right[right_cells],
            output_size,
        )

    starts, n_raters = find_equal_runs(movie_of_cell[stripe_cells])
    for batch in slice_by_budget(
        np.add.reduceat(lengths[row_of_cell[stripe_cells]], starts), PRODUCTS_PER_STEP
    ):
        cells, n_out = (
            stripe_cells[spans(starts[batch], n_raters[batch])],
            batch.stop - batch.start,
        )
        out_row = np.repeat(np.arange(n_out), n_raters[batch])
        # A single popular movie can pair with nearly every cell in the tile, so process its raters in chunks.
        chunks = slice_by_budget(lengths[row_of_cell[cells]], PRODUCTS_PER_STEP)
        partial_sums = (
            sum_products(cells[chunk], out_row[chunk], n_out * len(movie_ids))
            for chunk in chunks
        )
        indices, products, n_common = reduce(_merge_slot_sums, partial_sums)
        entry_row, entry_column = np.divmod(indices, len(movie_ids))
        n_partners = np.bincount(entry_row)
        yield pa.record_batch(
            {
                "movie_id": movie_ids[movie_of_cell[stripe_cells[starts[batch]]]],
                "left_total": np.bincount(out_row, left[cells]),
                "diagonal": np.bincount(out_row, left[cells] * right[cells]),
                "partners": to_list_array(n_partners, movie_ids[entry_column]),
                "products": to_list_array(n_partners, products),
                "n_common": to_list_array(n_partners, n_common),
            }
        )


def _merge_slot_sums(first: SlotSums, second: SlotSums) -> SlotSums:
    indices, values, counts = map(np.concatenate, zip(first, second))
    unique_indices, group_ids = numbered(indices)
    return (
        unique_indices,
        np.bincount(group_ids, values),
        np.bincount(group_ids, counts).astype(np.int64),
    )


def _aggregate_by_index(
    indices: np.ndarray, values: np.ndarray, output_size: int
) -> SlotSums:
    """Return each distinct index with its sum and count, using direct bin counts if dense and sorting if sparse."""
    if output_size > 16 * len(indices):
        unique_indices, group_ids, counts = np.unique(
            indices, return_inverse=True, return_counts=True
        )
        return unique_indices, np.bincount(group_ids, values), counts
    counts = np.bincount(indices)
    unique_indices = np.flatnonzero(counts > 0)
    return (
        unique_indices,
        np.bincount(indices, values)[unique_indices],
        counts[unique_indices],
    )
