"""Approximate nearest neighbour search by Euclidean distance, using an inverted file (IVF) index with adaptive scans.

Each vector is assigned to its nearest cell. A query probes its nearest cells, and candidates in each inverted list are
pruned early using partial distances (see ``dimension_scan``). The number of probes is tuned on the ground truth
neighbours of a sample of the queries, and the final recall is evaluated on a larger sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lit, row_number, size

from tallyfit.functions.ragged import (
    find_equal_runs,
    flatten_values,
    list_lengths,
    find_in_sorted,
    spans,
)
from tallyfit.llm.dimension_scan import NO_ID, ColumnBlocks, DimensionScan, ScanSettings
from tallyfit.llm.kernels import (
    Columns,
    explode_salts,
    map_groups,
    map_partitions,
    hash_salt,
    salt_bucket_count,
)
from tallyfit.llm.sampling import hash_sample
from tallyfit.llm.vectors import (
    Codebook,
    squared_distances,
    get_valid_vectors,
    vector_matrix,
)
from tallyfit.operators.joins import Lookup
from tallyfit.session import compute_task_count
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.storage import checkpoint

MAX_LIST_ROWS = 4096
SHARD_VALUES = 1 << 19
QUERIES_PER_TILE = 512
CANDIDATES_PER_SCAN = 256
PAIRS_PER_TASK = 20_000_000
AUDITED_QUERIES = 256
WANTED_COVERAGE = 0.98

_FOUND_SCHEMA = "query_id long, vec_id long, distance double"


class NeighbourSearchResult(NamedTuple):
    """Result rows (``query_id``, ``rank``, ``vec_id``, exact ``distance``), sampled recall and number of probes."""

    rows: DataFrame
    recall: float
    n_probes: int


@dataclass(frozen=True)
class VectorIndex:
    """IVF index holding each valid vector and its ``cell``. ``codebook`` is None if there are no valid vectors."""

    rows: DataFrame
    n_rows: int
    width: int
    codebook: Codebook | None

    @classmethod
    def build(cls, embeddings: DataFrame) -> "VectorIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        Only the cells are fitted on a sample, whose size is capped by ``Codebook``. Null ids are excluded, as are
        vectors that are null, zero, of an uncommon dimension, or contain null or non-finite components. Rows are
        deduplicated by id.
        """
        rows, n_rows, width = get_valid_vectors(embeddings)
        if not n_rows:
            return cls(rows, n_rows, width, None)
        codebook = Codebook.fit(
            rows, width, max(math.isqrt(n_rows), n_rows // MAX_LIST_ROWS)
        )
        indexed = rows.withColumn("cell", codebook.nearest_column("embedding", 1)[0])
        return cls(checkpoint(indexed), n_rows, width, codebook)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        min_recall: float = 0.95,
        settings: ScanSettings = ScanSettings(),
    ) -> NeighbourSearchResult:
        """Find the ``k`` approximate nearest neighbours of each valid query, or all vectors if there are fewer.

        Ties are broken by lowest id, and a query's own id is excluded. While the sampled recall is below
        ``min_recall``, the search is retried with more probes and more conservative pruning, up to an exact scan.
        """
        if k < 1:
            raise ValueError("A search must ask for at least one neighbour")
        valid_queries = get_valid_vectors(
            queries.filter(size("embedding") == self.width)
        )
        if not self.n_rows or not valid_queries.n_rows:
            return NeighbourSearchResult(
                _rank_neighbours(
                    create_small_dataframe(queries.sparkSession, [], _FOUND_SCHEMA), k
                ),
                1.0,
                0,
            )
        sample = hash_sample(valid_queries.rows, AUDITED_QUERIES, "vec_id", seed=1)
        ground_truth = self._true_neighbours(sample, k)
        n_probes = self._probes_needed(sample[: AUDITED_QUERIES // 2], ground_truth)
        while True:
            neighbours = self._completed(
                valid_queries.rows, valid_queries.n_rows, k, n_probes, settings
            )
            recall = _compute_recall(neighbours, ground_truth)
            if recall >= min_recall or (
                n_probes == self.codebook.n_cells
                and settings.confidence**2 >= self.width
            ):
                return NeighbourSearchResult(neighbours, recall, n_probes)
            n_probes = min(2 * n_probes, self.codebook.n_cells)
            settings = replace(settings, confidence=2 * settings.confidence + 1)

    def _true_neighbours(self, sample: pa.Table, k: int) -> pa.Table:
        """Compute exact neighbours for a bounded query sample with a batched brute-force scan of all rows."""
        query_ids = sample["vec_id"].to_numpy()
        queries = vector_matrix(sample["embedding"])

        def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in filter(len, batches):
                ids = batch["vec_id"].to_numpy()
                matrix = vector_matrix(batch["embedding"])
                best = np.argpartition(
                    squared_distances(queries, matrix), min(k, len(ids) - 1), axis=1
                )[:, : k + 1]
                query_idx, slot = np.nonzero(query_ids[:, None] != ids[best])
                row = best[query_idx, slot]
                distances = np.linalg.norm(queries[query_idx] - matrix[row], axis=1)
                cells = batch["cell"].take(row)
                yield {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[row],
                    "distance": distances,
                    "cell": cells,
                }

        return _rank_neighbours(
            map_partitions(self.rows, find_nearest, f"{_FOUND_SCHEMA}, cell int"), k
        ).toArrow()

    def _probes_needed(self, sample: pa.Table, ground_truth: pa.Table) -> int:
        """Return the number of probes needed to cover ``WANTED_COVERAGE`` of the sample's true neighbours."""
        sample, n_probes = sample.sort_by("vec_id"), 1
        query_idx, is_sampled = find_in_sorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        queries = vector_matrix(sample["embedding"])
        n_cells = self.codebook.n_cells
        target_keys = (query_idx * n_cells + ground_truth["cell"].to_numpy())[
            is_sampled
        ]
        while n_probes < n_cells:
            probed_keys = np.arange(len(queries))[
                :, None
            ] * n_cells + self.codebook.nearest(queries, n_probes)
            if np.isin(target_keys, probed_keys).sum() >= WANTED_COVERAGE * len(
                target_keys
            ):
                break
            n_probes = min(math.ceil(1.2 * n_probes), n_cells)
        return n_probes

    def _completed(
        self,
        queries: DataFrame,
        n_queries: int,
        k: int,
        n_probes: int,
        settings: ScanSettings,
    ):
        """Run the search, retrying with more probes for queries whose cells had too few candidates."""
        neighbours = checkpoint(self._probe(queries, n_queries, k, n_probes, settings))
        n_expected = min(k, self.n_rows)
        n_cells = self.codebook.n_cells
        complete_ids = neighbours.filter(col("rank") == n_expected).selectExpr(
            "query_id AS vec_id"
        )
        if n_probes == n_cells or not (
            n_incomplete := n_queries - complete_ids.count()
        ):
            return neighbours
        incomplete_queries = queries.join(complete_ids, "vec_id", "left_anti")
        retry_results = self._completed(
            incomplete_queries, n_incomplete, k, min(4 * n_probes, n_cells), settings
        )
        return checkpoint(
            neighbours.join(
                complete_ids.toDF("query_id"), "query_id", "left_semi"
            ).union(retry_results)
        )

    def _probe(
        self,
        queries: DataFrame,
        n_queries: int,
        k: int,
        n_probes: int,
        settings: ScanSettings,
    ) -> DataFrame:
        """Search the ``n_probes`` nearest cells of each query.

        Adjacent inverted lists are grouped into shards. Each shard's vectors and queries are salted into buckets,
        and every pair of a query bucket and a vector bucket is scanned as one tile.
        """
        shard_rows = max(MAX_LIST_ROWS, SHARD_VALUES // self.width)
        per_shard = max(1, shard_rows * self.codebook.n_cells // (2 * self.n_rows))
        query_cells = queries.withColumn(
            "cells", self.codebook.nearest_column("embedding", n_probes)
        )
        shards = expr(
            f"explode_outer(array_distinct(transform(cells, cell -> cell DIV {per_shard})))"
        )
        cells_in_shard = expr(f"filter(cells, cell -> cell DIV {per_shard} = shard)")
        probes = checkpoint(
            query_cells.withColumn("shard", shards).withColumn("cells", cells_in_shard)
        )
        vectors = self.rows.selectExpr(
            "vec_id",
            "embedding",
            "array(cell) AS cells",
            f"cell DIV {per_shard} AS shard",
        )
        rows = probes.withColumn("is_query", lit(True)).union(
            vectors.withColumn("is_query", lit(False))
        )
        bucket_counts = rows.groupBy("shard").agg(
            salt_bucket_count(expr("int(is_query)"), QUERIES_PER_TILE).alias(
                "query_parts"
            ),
            salt_bucket_count(expr("int(NOT is_query)"), shard_rows).alias(
                "member_parts"
            ),
        )
        rows = Lookup.of(
            bucket_counts.filter("query_parts > 0 AND member_parts > 0")
        ).attach(rows, "shard")
        rows = rows.withColumn(
            "own", hash_salt(expr("if(is_query, query_parts, member_parts)"), "vec_id")
        )
        rows = rows.withColumn(
            "other", explode_salts(expr("if(is_query, member_parts, query_parts)"))
        )
        tiles = rows.withColumn(
            "tile", expr("if(is_query, array(own, other), array(other, own))")
        )
        n_pairs = n_queries * self.n_rows * n_probes / self.codebook.n_cells
        kernel = partial(
            _scan_tile, k=k, rotation=settings.rotation(self.width), settings=settings
        )
        n_tasks = compute_task_count(queries.sparkSession, n_pairs, PAIRS_PER_TASK)
        return _rank_neighbours(
            map_groups(tiles, ["shard", "tile"], n_tasks, kernel, _FOUND_SCHEMA), k
        )


def _scan_tile(
    tile: pa.Table, k: int, rotation: np.ndarray, settings: ScanSettings
) -> Columns:
    """Find each query's neighbours in a tile, scanning its nearest list first to tighten the pruning radius."""

    def to_column_blocks(rows: pa.Table) -> ColumnBlocks:
        matrix = vector_matrix(rows["embedding"])
        return ColumnBlocks.of(
            rows["vec_id"].to_numpy(), matrix, rotation, settings.block_width
        )

    queries = tile.filter(tile["is_query"])
    vectors = tile.filter(pc.invert(tile["is_query"]))
    vectors = vectors.take(
        np.lexsort((vectors["vec_id"].to_numpy(), flatten_values(vectors["cells"])))
    )
    cells = flatten_values(vectors["cells"])
    candidates = to_column_blocks(vectors)
    probed_cells = flatten_values(queries["cells"])
    n_probed = list_lengths(queries["cells"])
    query_idx = np.repeat(np.arange(len(queries)), n_probed)
    is_nearest = spans(0 * n_probed, n_probed) == 0
    scanner = DimensionScan(to_column_blocks(queries), k, settings.confidence)
    for probe_mask in (is_nearest, ~is_nearest):
        for start, length in zip(*find_equal_runs(cells)):
            if len(
                cell_queries := query_idx[probe_mask & (probed_cells == cells[start])]
            ):
                for offset in range(start, start + length, CANDIDATES_PER_SCAN):
                    scanner.scan(
                        cell_queries,
                        candidates[
                            offset : min(offset + CANDIDATES_PER_SCAN, start + length)
                        ],
                    )
    row, slot = np.nonzero(scanner.ids != NO_ID)
    distances = np.sqrt(scanner.distances[row, slot])
    return {
        "query_id": scanner.queries.ids[row],
        "vec_id": scanner.ids[row, slot],
        "distance": distances,
    }


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(col("rank") <= k)


def _compute_recall(neighbours: DataFrame, ground_truth: pa.Table) -> float:
    """Compute recall on the sampled queries. A hit is any result no farther than the query's last true neighbour."""
    if not len(ground_truth):
        return 1.0
    radii = ground_truth.group_by("query_id").aggregate([("distance", "max")])
    sample_results = neighbours.join(
        broadcast(neighbours.sparkSession.createDataFrame(radii)), "query_id"
    )
    return sample_results.filter(
        "distance <= distance_max * (1 + 1e-12)"
    ).count() / len(ground_truth)
