"""Tests for embedding deduplication and nearest neighbour search against brute-force pairwise results."""

import numpy as np
import pytest

from tallyfit.llm import embedding_dedup, jobs, nearest_neighbours, vectors
from tallyfit.llm.dimension_scan import ColumnBlocks, DimensionScan, ScanSettings
from tallyfit.llm.embedding_dedup import find_embedding_duplicates
from tallyfit.llm.nearest_neighbours import VectorIndex
from tallyfit.llm.proximity_graph import (
    GraphSettings,
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
)
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
EMBEDDING_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    [1.0, 2.0],
    *([1.0] * (EMBEDDING_DIM - 1) + [invalid] for invalid in (None, np.nan, -np.inf)),
]
EDGE_CASE_ROWS = [
    (i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2, -100)
] + [(None, [1.0] * EMBEDDING_DIM, 0)]


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_synthetic_vectors():
    """Generate random vectors, pairs near the similarity threshold, a dense cluster, a chain and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, EMBEDDING_DIM))
    near_threshold = 3 * (
        base_vectors[:120] + 0.36 * rng.normal(size=(120, EMBEDDING_DIM))
    )
    dense_cluster = base_vectors[200] + 0.15 * rng.normal(size=(260, EMBEDDING_DIM))
    chain = np.outer(np.cos(np.arange(20) / 8), base_vectors[300]) + np.outer(
        np.sin(np.arange(20) / 8), base_vectors[301]
    )
    return np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            chain,
            np.tile(base_vectors[1], (100, 1)),
        ]
    )


def brute_force_neighbours(ids, matrix, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[list(ids).index(query_id)], axis=1)
        nearest = sorted(
            pair for pair in zip(distances.tolist(), ids) if pair[1] != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


def test_robust_prune_drops_redundant_edge():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0]]), GraphSettings(degree=3)
    )
    assert neighbours.tolist() == [[1, 3, 0]]


def test_greedy_search_from_medoid_reaches_target_in_few_hops():
    points = unit(np.random.default_rng(1).normal(size=(800, EMBEDDING_DIM))).astype(
        np.float32
    )
    seeds = np.full((len(points), 1), find_medoid(points))
    visited = greedy_search(
        points, build_graph(points, GraphSettings()), points, seeds, beam=16
    )
    assert (visited == np.arange(len(points))[:, None]).any(
        axis=1
    ).mean() > 0.97 and visited.shape[1] < 40


@pytest.mark.parametrize("shard_points", [1024, 60])
def test_duplicates_match_brute_force(spark, monkeypatch, shard_points):
    monkeypatch.setattr(embedding_dedup, "SHARD_POINTS", shard_points)
    monkeypatch.setattr(embedding_dedup, "MAX_PART_POINTS", shard_points)
    matrix = make_synthetic_vectors()
    labels = np.arange(len(matrix)) % 2
    adjacency = (
        (unit(matrix) @ unit(matrix).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]
    singleton_rows = [*EDGE_CASE_ROWS, (-1, rows[1][1], None), (-2, rows[1][1], None)]
    result = find_embedding_duplicates(
        documents(spark, rows + rows[:2] + singleton_rows, SCHEMA), within="label"
    )
    expected += expected[:2] + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows
    ]
    assert to_sorted_tuples(result.rows.collect()) == to_sorted_tuples(expected)
    assert result.recall == 1


def assert_full_recall(spark, matrix, **options):
    adjacency = (unit(matrix) @ unit(matrix).T >= 0.93) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = [(i, vector, 0) for i, vector in enumerate(matrix.tolist())]
    result = find_embedding_duplicates(documents(spark, rows, SCHEMA), **options)
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]
    assert (
        sum(
            row != expected_row
            for row, expected_row in zip(
                sorted(result.rows.collect()), expected, strict=True
            )
        )
        == 0
    )
    assert result.recall == 1


@pytest.mark.parametrize(
    "n_rows", [1950, 3000], ids=["one_shard", "overlapping_shards"]
)
def test_finds_duplicate_pairs_alongside_large_dense_cluster(spark, n_rows):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(2 * n_rows // 3 - 100, 64))
    near_duplicates = base_vectors[:100] + 0.2 * rng.normal(size=(100, 64))
    dense_cluster = rng.normal(size=64) + 0.1 * rng.normal(size=(n_rows // 3, 64))
    assert_full_recall(
        spark,
        rng.permutation(np.vstack([base_vectors, near_duplicates, dense_cluster])),
    )


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    dense_cluster = [(i, 989) for i in range(990)]
    pairs = [(i, 1) for i in range(990, 1000)]
    actual_df = spark.createDataFrame(
        dense_cluster + pairs[:4], "vec_id long, n_links long"
    )
    assert (
        embedding_dedup._min_stratum_recall(
            actual_df,
            spark.createDataFrame(dense_cluster + pairs, "vec_id long, n_due long"),
        )
        == 0.4
    )


def test_sparse_graph_still_reaches_full_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    assert_full_recall(
        spark,
        make_synthetic_vectors(),
        settings=GraphSettings(overlap=1, degree=1, beam=1),
    )


def test_recall_audit_raises_when_duplicates_are_split_across_shards(
    spark, monkeypatch
):
    for name, value in {
        "MAX_ATTEMPTS": 1,
        "SHARD_POINTS": 60,
        "MAX_PART_POINTS": 60,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rows = [
        (i, vector, 0) for i, vector in enumerate(make_synthetic_vectors().tolist())
    ]
    with pytest.raises(RuntimeError, match="audited links"):
        find_embedding_duplicates(
            documents(spark, rows, SCHEMA),
            settings=GraphSettings(overlap=1, degree=1, beam=1),
        )


def test_dimension_scan_skips_most_values_with_high_recall():
    rng = np.random.default_rng(2)
    settings = ScanSettings()
    matrix = rng.normal(size=(2000, 8)) @ rng.normal(size=(8, 256))
    blocks = ColumnBlocks.of(
        np.arange(2000), matrix, settings.rotation(256), settings.block_width
    )
    search = DimensionScan(blocks[:20], k=5, confidence=settings.confidence)
    for start in range(0, 2000, 100):
        search.scan(np.arange(20), blocks[start : start + 100])
    expected = [
        vec_id
        for _, _, vec_id, _ in brute_force_neighbours(range(2000), matrix, range(20), 5)
    ]
    assert (
        search.ids.ravel() == expected
    ).mean() > 0.97 and search.n_values_read < 20 * matrix.size / 5


def test_neighbour_search_handles_oversized_lists_ties_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "MAX_CENTRES", 8)
    for name, value in {
        "MAX_LIST_ROWS": 100,
        "SHARD_VALUES": 0,
        "QUERIES_PER_TILE": 40,
    }.items():
        monkeypatch.setattr(nearest_neighbours, name, value)
    matrix = make_synthetic_vectors()
    rows = [(i, vector, None) for i, vector in enumerate(matrix.tolist())]
    df = documents(spark, rows + rows[:1] + EDGE_CASE_ROWS, SCHEMA)
    result = VectorIndex.build(df).search(
        df.filter("vec_id % 10 = 0 OR vec_id < 0"), k=10, min_recall=1
    )
    assert_same_rows(
        result.rows,
        brute_force_neighbours(range(len(rows)), matrix, range(0, len(rows), 10), 10),
    )


def test_neighbour_job_meets_recall_target(spark):
    ids, embeddings = zip(
        *read_sample_rows("embeddings", "vec_id", "embedding", folder="sf0.1")
    )
    ground_truth = brute_force_neighbours(
        ids, np.array(embeddings), [vec_id for vec_id in ids if vec_id % 100 == 0], 10
    )
    expected = {
        (query_id, vec_id): distance for query_id, _, vec_id, distance in ground_truth
    }
    result = jobs.nearest_embeddings(spark, sample_dir("sf0.1")).collect()
    correct_rows = [
        row
        for row in result
        if row.score
        == pytest.approx(expected.get((row.query_id, row.vec_id), -1), 1e-12)
    ]
    assert (
        len(result) == len(expected)
        and len(correct_rows) / len(expected) == result[0].audited_recall >= 0.95
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = documents(spark, [(i, [i + 1.0, 0.0], 0) for i in range(5)], SCHEMA)
    result = VectorIndex.build(df).search(df.filter("vec_id = 2"), k=10)
    assert sorted(result.rows.collect()) == [
        (2, 1, 1, 1),
        (2, 2, 3, 1),
        (2, 3, 0, 2),
        (2, 4, 4, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0], 0)]])
def test_empty_and_single_row_inputs(spark, rows):
    df = documents(spark, rows, SCHEMA)
    assert VectorIndex.build(df).search(df).rows.collect() == []
    assert find_embedding_duplicates(df).rows.collect() == [(1, 0, 1, True)] * len(rows)
