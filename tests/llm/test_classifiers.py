"""Tests for the held-out accuracy and edge-case handling of the toxicity and quality models."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.factorization_machine import FactorizationMachine
from tallyfit.llm.labelled import sample_ids_by_class
from tallyfit.llm.quality import fit_ranker, score_by_labels, score_by_quantile
from tallyfit.llm.toxicity import fit_toxicity_model, remove_toxic_documents
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
)
from tests.support import read, write

LABELS_SCHEMA = "doc_id long, toxic int, quality int"
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS, 5000), (None, "no id"), (5003, "one")]
CLASSIFIERS = [
    (jobs.toxicity_scores, "toxic", 0, 5, 0.5),
    (jobs.quality_scores, "quality", 2, 4, 0.7),
]


def is_held_out(doc_id, fold, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize("job, column, fold, n_folds, threshold", CLASSIFIERS)
def test_held_out_accuracy_per_class(spark, job, column, fold, n_folds, threshold):
    result = job(spark, sample_dir("sf0.1")).toPandas()
    assert sorted(result.doc_id) == sorted(
        doc_id for (doc_id,) in read_sample_rows("documents", "doc_id", folder="sf0.1")
    )
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= threshold)).all()
    )
    assert list(result.held_out) == [
        is_held_out(doc_id, fold, n_folds) for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].merge(read(sample_dir("sf0.1"), "labels"))
    # Low-quality documents derived from toxic text keep the toxic label even when no toxic terms remain.
    held_out = held_out.query("toxic == 0 or quality == 1")
    assert (held_out.predicted == held_out[column]).groupby(
        held_out[column]
    ).mean().min() > 0.93


@pytest.mark.parametrize("job, column, fold, n_folds, threshold", CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, tmp_path, job, column, fold, n_folds, threshold
):
    labels = read(sample_dir(), "labels")
    docs = read(sample_dir(), "documents")
    labels.loc[
        [is_held_out(doc_id, fold, n_folds) for doc_id in labels.doc_id], column
    ] ^= 1
    modified_dir = write(
        tmp_path,
        labels=pa.table(labels),
        documents=pa.table(docs.assign(lang="xx", source="other")),
    )
    assert to_sorted_tuples(job(spark, modified_dir).collect()) == to_sorted_tuples(
        job(spark, sample_dir()).collect()
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    x = rng.random(5)
    interactions = sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j]
        for i in range(5)
        for j in range(i)
    )
    assert model.margins(x[None]) == pytest.approx(
        model.bias + x @ model.weights + interactions
    )


def test_learns_term_interactions_that_a_linear_model_misses(spark):
    # Synthetic data: each word is toxic when paired with one fictional group and non-toxic with the other.
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1200):
        word, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        ["Rusty", "soggy"][word],
                        *generate_words(rng, 20),
                        ["robots!", "elves"][group],
                    ]
                ),
            )
        )
        labels.append((doc_id, int(word == group), None))

    def compute_accuracy(n_factors):
        docs_df = documents(spark, rows + EDGE_CASE_ROWS)
        model = fit_toxicity_model(
            docs_df, documents(spark, labels[:900], LABELS_SCHEMA), n_factors=n_factors
        )
        non_toxic_df = remove_toxic_documents(docs_df, model)
        assert non_toxic_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        non_toxic_ids = {row.doc_id for row in non_toxic_df.collect()}
        return np.mean(
            [
                (doc_id not in non_toxic_ids) == toxic
                for doc_id, toxic, _ in labels[900:]
            ]
        )

    assert compute_accuracy(n_factors=8) > 0.97
    assert compute_accuracy(n_factors=0) < 0.8


def test_sampling_ignores_invalid_labels_and_limits_class_size(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (None, 1, 0),
        (4, 7, 0),
    ]
    negative_ids, positive_ids = sample_ids_by_class(
        documents(spark, rows + [(i, 0, 0) for i in range(10, 20)], LABELS_SCHEMA),
        "toxic",
        3,
    )
    assert positive_ids == [1] and len(negative_ids) == 3 and min(negative_ids) >= 10


@pytest.mark.parametrize(
    "labels",
    [[], [(5000, 0, 1), (5003, 0, 1)], [(5000, 0, 1), (5007, 1, 0), (77, 1, 0)]],
)
def test_scores_edge_case_rows_with_any_label_set(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels = documents(spark, labels, LABELS_SCHEMA)
    toxicity_df = docs_df.select(
        "doc_id", fit_toxicity_model(docs_df, labels).score("text").alias("score")
    )
    for result in (toxicity_df.collect(), score_by_labels(docs_df, labels).collect()):
        scores = {row.doc_id: row.score for row in result}
        assert len(result) == len(EDGE_CASE_ROWS) and all(
            0 <= row.score <= 1 for row in result
        )
        assert scores[5000] == scores[5001]


def test_empty_tables(spark):
    docs_df = documents(spark, [])
    labels_df = documents(spark, [(1, 0, 0), (2, 1, 1)], LABELS_SCHEMA)
    assert (
        remove_toxic_documents(
            docs_df, fit_toxicity_model(docs_df, labels_df)
        ).collect()
        == []
    )
    assert score_by_labels(docs_df, labels_df).collect() == []


def test_ranks_from_pairwise_preferences_and_applies_quantile_threshold(spark):
    # Synthetic data: documents with higher IDs contain fewer noise tokens.
    rng = random.Random(1)
    docs_df = documents(
        spark,
        [
            (i, " ".join(generate_words(rng, 100 + i) + ["###"] * (200 - i)))
            for i in range(200)
        ],
    )
    pairs = [
        sorted(rng.sample(range(0, 200, 2), 2), reverse=True) for _ in range(1500)
    ] + [(None, 1), (999, 1)]
    ranker = fit_ranker(
        docs_df, create_small_dataframe(spark, pairs, "winner_id long, loser_id long")
    )
    scored = score_by_quantile(docs_df, ranker, poor_share=0.25).toPandas()
    held_out = scored[scored.doc_id % 2 == 1]
    assert held_out.score.rank().corr(held_out.doc_id) > 0.98
    assert (scored.predicted == 0).sum() == 50
