"""Tests for cube method invariants and for source mixing against targets computed with exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import cube, jobs, mixing
from tallyfit.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
    split_into_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    pending_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while pending_weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(pending_weights.values())
        )
        for source in [
            source
            for source in pending_weights
            if pending_weights[source] * words_per_weight > 3 * sizes[source]
        ] or list(pending_weights):
            targets[source] = min(
                pending_weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def assert_matches_targets(result, rows, most_words_off):
    sizes, targets = compute_expected_targets(rows)
    expected = [
        (doc_id, source, len(split_into_words(text)), sizes[source])
        for doc_id, text, source in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.source, row.size, row.source_size) for row in result
    ) == to_sorted_tuples(expected)
    assert all(
        0 <= row.copies <= 3 and row.target == pytest.approx(float(targets[row.source]))
        for row in result
    )
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in result if row.source == source)
                - target
            )
            <= most_words_off
        )


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 700),
    st.sampled_from([1, 2, 50, 10**6]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    n_units, max_size, probability, seed
):
    rng = np.random.default_rng(seed)
    n_rows = rng.choice([1.0, 1.0, 1.0, 3.0], n_units)
    initial_probs = np.full(n_units, probability)
    totals = np.column_stack([n_rows, n_rows * rng.integers(max_size, size=n_units)])
    updated_probs = cube.fly(initial_probs, totals, rng)
    np.testing.assert_allclose(
        updated_probs @ totals,
        initial_probs @ totals,
        rtol=1e-7,
        atol=1e-8 * totals.sum(),
    )
    assert np.count_nonzero(updated_probs % 1) <= 2 and set(
        cube.run_landing_phase(updated_probs, totals)
    ) <= {0, 1}


def test_flight_phase_preserves_inclusion_probabilities(monkeypatch):
    monkeypatch.setattr(cube, "CAREFUL_UNITS", 6)
    rng = np.random.default_rng(0)
    inclusion_probs = np.linspace(0.1, 0.9, 12)
    totals = np.column_stack([np.ones(12), rng.integers(1, 1000, 12)])
    mean = np.mean(
        [cube.fly(inclusion_probs, totals, rng) for _ in range(1500)], axis=0
    )
    np.testing.assert_allclose(mean, inclusion_probs, atol=0.05)


def test_source_mix_job_meets_targets(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "source", folder="sf0.01")
    result = jobs.source_mix(spark, sample_dir("sf0.01")).collect()
    assert_matches_targets(result, rows, most_words_off=150)
    assert all(row.taken == row.size * row.copies for row in result)


def test_skewed_source_across_blocks_with_caps_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "UNITS_PER_BLOCK", 40)
    rng = random.Random(2)
    sources = (
        ["hot"] * 1500
        + ["Z"] * 100
        + [None] * 200
        + ["é"] * 3
        + ["🙂"] * 90
        + ["￮"] * 150
        + [""] * 20
    )
    rows = [(i, "w " * rng.randrange(60), source) for i, source in enumerate(sources)]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + rows[:5]
        + [(-1, None, "blank"), (7, "x y", "Z")]
    )
    docs_df = documents(spark, rows, SCHEMA)
    weighting = cycling_weights([1, 2, 3])
    plan = plan_mix(docs_df, weighting).collect()
    assert_matches_targets(plan, rows, most_words_off=60)
    hot_rows = [row for row in plan if row.source == "hot"]
    assert (
        abs(
            sum(row.copies for row in hot_rows)
            - len(hot_rows) * hot_rows[0].target / hot_rows[0].source_size
        )
        <= 3
    )
    mixed_df = mix_sources(docs_df.repartition(5), weighting)
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert to_sorted_tuples(
        mixed_df.select("doc_id", "source").collect()
    ) == to_sorted_tuples(expected)


def test_named_weights_with_budget_exceeding_copy_caps(spark):
    docs_df = documents(
        spark, [(1, "a b", "x"), (2, "c", None), (3, "d", "unnamed")], SCHEMA
    )
    plan_df = plan_mix(
        docs_df, named_weights({"x": 1, None: 5}), budget_share=9, max_copies=2
    )
    assert sorted(plan_df.select("doc_id", "target", "copies").collect()) == [
        (1, 4, 2),
        (2, 2, 2),
        (3, 0, 0),
    ]


def test_empty_table(spark):
    assert (
        mix_sources(documents(spark, [], SCHEMA), cycling_weights([1])).collect() == []
    )
