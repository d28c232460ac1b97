"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import near_duplicates
from tallyfit.llm.minhash import MinHash
from tallyfit.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_words,
    to_sorted_tuples,
    split_into_words,
)


def shingles(text, n):
    words = split_into_words(text, lower=True)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} - {()}


def brute_force_near_duplicates(rows, minhash):
    shingle_sets = [
        (doc_id, shingles(text, minhash.shingle_words)) for doc_id, text in rows
    ]
    pairs = itertools.combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= minhash.min_percent * len(x | y)
    ]
    component_ids = reference_connected_components(
        (doc_id for doc_id, _ in rows), edges
    )
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]


def make_synthetic_rows():
    """Generate a cluster near the similarity threshold, a chain of edits, exact duplicates and edge-case rows."""
    rng = random.Random(7)
    cluster_base = generate_words(rng, 120)
    chain = [generate_words(rng, 150)]
    boundary_words = [f"e{i}" for i in range(22)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], rng.choice([2, 3, 3, 5])))
    texts = (
        [
            replace_random_words(rng, cluster_base, rng.choice([2, 2, 3]))
            for _ in range(120)
        ]
        + chain
        + [generate_words(rng, 50)] * 40
    )
    texts += [
        boundary_words,
        boundary_words[:19],
        boundary_words[4:],
        ["one", "two"],
        ["ÉA"],
        ["éa"],
    ] + [generate_words(rng, 80) for _ in range(20)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    return rows + rows[:2] + [(None, rows[150][1]), (rows[3][0], rows[125][1])]


@pytest.mark.parametrize(
    "minhash, block_bytes", [(MinHash(3, 85), 4 << 20), (MinHash(bits=1), 80_000)]
)
def test_matches_brute_force(spark, monkeypatch, minhash, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rows = make_synthetic_rows()
    groups_df = find_near_duplicate_groups(documents(spark, rows), minhash)
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        brute_force_near_duplicates(rows, minhash)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_hash_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, n_minima=512, bits=bits)
    texts = [
        " ".join(map(str, range(start, start + 300))) for start in (0, 0, 100, 1000)
    ]
    signatures = minhash.packed(minhash.minima(*minhash.shingle_sets(pa.array(texts))))
    assert signatures.nbytes == len(texts) * 512 * bits // 8
    estimates = minhash.estimate(signatures[1:], signatures[0])
    np.testing.assert_allclose(estimates, [1, 0.5, 0], atol=0.12)
    pairs_df = create_small_dataframe(
        spark,
        [(signatures[0], other) for other in signatures[1:]],
        "x array<long>, y array<long>",
    )
    np.testing.assert_allclose(
        np.ravel(pairs_df.select(minhash.estimate_column("x", "y")).collect()),
        estimates,
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (2, "c"),
        (4, None),
        (5, None),
        (None, "a b"),
    ]
    deduped_df = remove_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_sorted_tuples(deduped_df.collect()) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMNS) for row in rows[2:]
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
