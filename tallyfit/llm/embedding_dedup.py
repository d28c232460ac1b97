"""Cluster near-duplicate embeddings using range search on a robust-pruned proximity graph.

Identical vectors are first deduplicated into weighted points. Each point is assigned to the shards of its few nearest
cells, and a graph is built per shard. Each point's edges are then unioned across shards, and the point queries the
merged graph in each of its shards, starting from the medoid and its own neighbours. Oversized shards are salted into
parts of bounded size, and each pair of parts (a tile) is searched. Graph search can get stuck in a dense cluster of
near-duplicates, so each tile is also checked by brute force: links between points that share a cell are never missed.
Tasks emit per-point link counts and a spanning forest rather than the linked pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from tallyfit.functions.ragged import (
    to_list_array,
    flatten_values,
    list_lengths,
    find_in_sorted,
)
from tallyfit.llm.components import (
    find_connected_components,
    find_component_roots,
    with_component_id,
)
from tallyfit.llm.kernels import (
    Columns,
    explode_salts,
    map_groups,
    map_partitions,
    hash_salt,
    salt_bucket_count,
)
from tallyfit.llm.proximity_graph import (
    GraphSettings,
    adjacency_rows,
    build_graph,
    find_medoid,
    range_search,
)
from tallyfit.llm.sampling import hash_sample
from tallyfit.llm.vectors import Codebook, get_valid_vectors, vector_matrix
from tallyfit.operators.joins import lookup_join, salted_join
from tallyfit.session import compute_task_count
from tallyfit.storage import checkpoint, checkpoint_measured

SHARD_POINTS = 1024
MAX_PART_POINTS = 2048
POINTS_PER_TASK = 16_384
AUDITED_POINTS = 2048
AUDIT_BLOCK_ROWS = 1024
TILE_BLOCK_ROWS = 256
MAX_ATTEMPTS = 3

_SHARD = ["label", "cell"]
_FOUND_SCHEMA = "vec_id long, n_links long, root long"


class DeduplicationResult(NamedTuple):
    """Result rows (``vec_id``, ``n_links``, ``component_id``, ``kept``) and the link recall measured on a sample."""

    rows: DataFrame
    recall: float


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    min_recall: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DeduplicationResult:
    """Return each row's near-duplicate count and the minimum id in its connected component.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine`` and, when ``within``
    is given, they share a non-null value in that column. Rows with a null id, or whose vector is null, zero, of an
    uncommon dimension or contains null or non-finite values, are kept without links. Rows with the same id count once
    and get the same result. Recall is measured against brute force on a bounded sample, stratified by link count. If
    any stratum's recall is below ``min_recall``, the search is retried with more overlap and a denser graph. Raises
    ``RuntimeError`` after three failed attempts.
    """
    label = col(within).cast("string") if within else lit("")
    labelled = embeddings.select(
        col("vec_id").cast("long"), "embedding", label.alias("label")
    )
    vectors = get_valid_vectors(labelled.filter("label IS NOT NULL"), "label")
    hashed = vectors.rows.withColumn(
        "digest", unhex(sha2(to_json(struct("label", "embedding")), 256))
    )
    aggs = [first(name).alias(name) for name in ("label", "embedding")]
    points = checkpoint(
        hashed.groupBy("digest").agg(
            expr("min(vec_id) vec_id"), expr("count(*) weight"), *aggs
        )
    )
    links, recall = _find_links_with_recall_check(
        points.drop("digest"), vectors.width, min_cosine, min_recall, settings
    )

    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    results = points.select("vec_id", "digest", "weight").join(
        degrees, "vec_id", "left"
    )
    results = with_component_id(
        results,
        "vec_id",
        find_connected_components(links.selectExpr("vec_id AS a", "root AS b")),
    )
    results = results.selectExpr(
        "digest", "weight - 1 + coalesce(n_links, 0) AS n_links", "component_id"
    )
    duplicates = salted_join(
        hashed.select("digest", "vec_id"), results.filter("n_links > 0"), ["digest"]
    )
    rows = labelled.select("vec_id").join(duplicates, "vec_id", "left")
    rows = rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) n_links",
        "coalesce(component_id, vec_id) component_id",
    )
    return DeduplicationResult(
        rows.withColumn("kept", expr("vec_id <=> component_id")), recall
    )


def _find_links_with_recall_check(
    points: DataFrame,
    n_dims: int,
    min_cosine: float,
    min_recall: float,
    settings: GraphSettings,
) -> tuple[DataFrame, float]:
    label_counts, stats = checkpoint_measured(
        points.groupBy("label").count(), total=F.sum("count"), most=F.max("count")
    )
    if not stats["total"]:
        return points.selectExpr("vec_id", "weight AS n_links", "vec_id AS root"), 1.0
    expected = _count_exact_links(points, min_cosine)
    with_counts = lookup_join(points, label_counts, "label")
    for _ in range(MAX_ATTEMPTS):
        codebook = Codebook.fit(
            points,
            n_dims,
            math.ceil(stats["most"] * settings.overlap / SHARD_POINTS),
            unit=True,
        )
        cells = sort_array(codebook.nearest_column("embedding", settings.overlap))
        assigned = with_counts.withColumn(
            "cells", when(col("count") > MAX_PART_POINTS, cells).otherwise(lit([0]))
        )
        n_tasks = compute_task_count(
            points.sparkSession, stats["total"] * settings.overlap, POINTS_PER_TASK
        )
        links = _find_links(
            checkpoint(assigned.drop("count")), n_tasks, min_cosine, settings
        )
        if (recall := _min_stratum_recall(links, expected)) >= min_recall:
            return links, recall
        settings = replace(
            settings,
            overlap=2 * settings.overlap,
            degree=2 * settings.degree,
            beam=2 * settings.beam,
        )
    raise RuntimeError(f"The graph search found only {recall:.1%} of the audited links")


def _find_links(
    points: DataFrame, n_tasks: int, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per linked point and tile, with its weighted link count and its component root in that tile."""
    members = points.withColumn("cell", explode("cells"))
    part_counts = members.groupBy(*_SHARD).agg(
        salt_bucket_count(lit(1), MAX_PART_POINTS).alias("n_parts")
    )
    members = lookup_join(members, part_counts, _SHARD).withColumn(
        "part", hash_salt("n_parts", "cell", "vec_id")
    )
    build_edges = partial(_build_shard_edges, settings=settings)
    edges = map_groups(
        members,
        [*_SHARD, "part"],
        n_tasks,
        build_edges,
        "vec_id long, neighbours array<long>",
    )
    merged_neighbours = sort_array(
        array_distinct(flatten(collect_list("neighbours")))
    ).alias("neighbours")
    tiles = members.join(edges.groupBy("vec_id").agg(merged_neighbours), "vec_id")
    tiles = tiles.withColumn("partner", explode_salts(col("n_parts")))
    tiles = tiles.withColumns(
        {"low": least("part", "partner"), "high": greatest("part", "partner")}
    )
    n_searches = part_counts.agg(
        F.sum(F.pow("n_parts", 2) - 1) * MAX_PART_POINTS / 2
    ).first()[0]
    n_tasks = compute_task_count(
        points.sparkSession, n_tasks * POINTS_PER_TASK + n_searches, POINTS_PER_TASK
    )
    search = partial(_search_tile, min_cosine=min_cosine, beam=settings.beam)
    return checkpoint(
        map_groups(tiles, [*_SHARD, "low", "high"], n_tasks, search, _FOUND_SCHEMA)
    )


def _build_shard_edges(shard: pa.Table, settings: GraphSettings) -> Columns:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    graph = build_graph(vector_matrix(shard["embedding"], unit=True), settings)
    is_edge = graph != np.arange(len(ids))[:, None]
    return {
        "vec_id": ids,
        "neighbours": to_list_array(is_edge.sum(axis=1), ids[graph[is_edge]]),
    }


def _search_tile(tile: pa.Table, min_cosine: float, beam: int) -> Columns:
    """Query the lower part's graph with the higher part's points, then add missed links with an exact matrix product.

    A pair is found in every cell its points share, so it is counted only in the lowest one.
    """
    tile = tile.sort_by([("part", "ascending"), ("vec_id", "ascending")])
    ids, weights, part, low, high = (
        tile[name].to_numpy() for name in ("vec_id", "weight", "part", "low", "high")
    )
    nodes = np.flatnonzero(part == low)
    queries = np.flatnonzero(part == high)
    if not len(nodes) or not len(queries):
        return dict.fromkeys(("vec_id", "n_links", "root"), ids[:0])
    points = vector_matrix(tile["embedding"], unit=True)
    targets, is_node = find_in_sorted(ids[nodes], flatten_values(tile["neighbours"]))
    sources = np.repeat(np.arange(len(tile)), list_lengths(tile["neighbours"]))
    rows_with_edges, adjacency = adjacency_rows(sources[is_node], targets[is_node])
    graph = np.repeat(np.arange(len(tile))[:, None], adjacency.shape[1], axis=1)
    graph[rows_with_edges] = adjacency
    medoid = find_medoid(points[nodes])
    seeds = np.insert(
        np.where(graph[queries] == queries[:, None], medoid, graph[queries]),
        0,
        medoid,
        axis=1,
    )
    is_linked = range_search(points, graph[nodes], queries, seeds, min_cosine, beam)
    for start in range(0, len(queries), TILE_BLOCK_ROWS):
        block = slice(start, start + TILE_BLOCK_ROWS)
        is_linked[block] |= (
            points[queries[block]] @ points[: len(nodes)].T >= min_cosine
        )
    if low[0] == high[0]:
        is_linked = np.triu(is_linked | is_linked.T, 1)

    cells = flatten_values(tile["cells"]).reshape(len(tile), -1)
    linked_rows = np.append(
        queries[is_linked.any(axis=1)], nodes[is_linked.any(axis=0)]
    )
    for lower_cell in np.unique(
        cells[linked_rows][cells[linked_rows] < tile["cell"][0].as_py()]
    ):
        is_member = (cells == lower_cell).any(axis=1)
        is_linked[is_member[queries]] &= ~is_member[nodes]
    n_links = np.zeros(len(tile), dtype=np.int64)
    roots = np.arange(len(tile))
    for block in np.array_split(
        np.arange(len(queries)), math.ceil(is_linked.sum() / POINTS_PER_TASK / 16) or 1
    ):
        src, dst = np.nonzero(is_linked[block])
        src = queries[block[src]]
        np.add.at(n_links, np.append(src, dst), weights[np.append(dst, src)])
        roots = find_component_roots(len(tile), roots[src], roots[dst])[roots]
    return {
        "vec_id": ids[n_links > 0],
        "n_links": n_links[n_links > 0],
        "root": ids[roots[n_links > 0]],
    }


def _count_exact_links(points: DataFrame, min_cosine: float) -> DataFrame:
    """Compare a bounded sample with all points in blocks, returning the exact link count ``n_due`` where nonzero."""
    sample = hash_sample(points, AUDITED_POINTS, "vec_id", seed=1)
    ids = sample["vec_id"].to_numpy()
    queries = vector_matrix(sample["embedding"], unit=True)
    known_labels = sample["label"].unique()

    def encode_labels(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows["label"], known_labels).fill_null(-1).to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n_expected = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            for block in pa.Table.from_batches([batch]).to_batches(AUDIT_BLOCK_ROWS):
                is_linked = (
                    queries @ vector_matrix(block["embedding"], unit=True).T
                    >= min_cosine
                )
                is_linked &= (labels[:, None] == encode_labels(block)) & (
                    ids[:, None] != block["vec_id"].to_numpy()
                )
                n_expected += is_linked @ block["weight"].to_numpy()
        yield {"vec_id": ids[n_expected > 0], "n_due": n_expected[n_expected > 0]}

    labels = encode_labels(sample)
    partial_counts = map_partitions(points, count_links, "vec_id long, n_due long")
    return checkpoint(
        partial_counts.groupBy("vec_id").agg(F.sum("n_due").alias("n_due"))
    )


def _min_stratum_recall(links: DataFrame, expected: DataFrame) -> float:
    """Return the lowest mean per-point recall across the strata of the audit sample.

    Points are stratified by link count (1, 2-3, 4-7, ...) so that dense clusters cannot mask missed pairs. The search
    has no false positives, so comparing counts is sufficient.
    """
    actual = (
        links.join(broadcast(expected), "vec_id")
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    strata = expected.join(actual, "vec_id", "left").groupBy(length(F.bin("n_due")))
    worst_recall = (
        strata.agg(expr("avg(coalesce(n_links, 0) / n_due) AS share"))
        .agg(F.min("share"))
        .first()[0]
    )
    return 1.0 if worst_recall is None else round(worst_recall, 9)
