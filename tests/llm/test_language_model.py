"""Tests for the language model's probability invariants and its token counts against a Python reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyfit.llm import jobs, language_model
from tallyfit.llm.language_model import DEFAULT_CONTEXTS, fit_language_model
from tallyfit.llm.maxent import N_SLOTS, MaxEnt
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_dir,
    read_sample_rows,
    split_into_words,
)
from tests.support import assert_same_rows


def tokenize_with_eos(text):
    return [*split_into_words(text, lower=True), None]


def assert_unigram_columns(result, rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in tokenize_with_eos(text)
    )
    denominator = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize_with_eos(text)]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((n + 1) / denominator) for n in token_counts),
        )

    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result]
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])


def test_slot_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(
        DEFAULT_CONTEXTS, rng.uniform(1, 50, N_SLOTS), table_bits=12
    )
    model.learn(np.tile([5, 900, 4095, 17], 5000), np.array([20_000]))
    continuations = np.column_stack(
        [np.full(N_SLOTS, 5), np.full(N_SLOTS, 900), np.arange(N_SLOTS)]
    )
    probabilities = (
        10
        ** model.log10_probabilities(continuations.ravel(), np.full(N_SLOTS, 3))[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities.argmax() == 4095


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    result = jobs.language_model_scores(spark, sample_dir()).collect()
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert_unigram_columns(result, rows, train_rows)
    assert {row.doc_id for row in result if not row.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    assert {row.train_tokens for row in result} == {
        sum(len(tokenize_with_eos(text)) for _, text in train_rows)
    }
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_edge_case_rows_out_of_lexicon_tokens_and_skip_gram_features(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "LEXICON_CELLS", 256)
    monkeypatch.setattr(language_model, "TASKS_PER_MERGE", 2)
    rng = random.Random(3)

    def generate_text(*pairs):
        return " ".join(
            f"{a} {rng.randrange(1000)} {b}" for a, b in rng.choices(pairs, k=100)
        )

    train_rows = [
        (i, generate_text(("open", "shut"), ("start", "halt"))) for i in range(300)
    ] + [*enumerate(EDGE_CASE_TEXTS)]
    eval_rows = [
        (-1, generate_text(("open", "shut"), ("start", "halt"))),
        (-2, generate_text(("open", "halt"), ("start", "shut"))),
    ]
    rows = eval_rows + train_rows[-10:] + train_rows[-3:] + [(None, "unseen ONE")]
    result = (
        fit_language_model(documents(spark, train_rows))
        .score(documents(spark, rows))
        .collect()
    )
    assert_unigram_columns(result, rows, train_rows)
    assert all(-math.inf < row.score < 0 for row in result)
    scores = {row.doc_id: row.score for row in result}
    assert scores[-1] > scores[-2] + 20


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), n_steps=1)
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "word")])).collect()
    assert tuple(row) == pytest.approx((1, 2, 0, 0, -2 * math.log10(N_SLOTS)))
