"""Tests for tokenization, word and n-gram hashing, and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.llm import components
from tallyfit.llm.words import LOWER_CASE_TABLE, Words, ngram_hashes
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import reference_connected_components, split_into_words


@given(st.lists(st.none() | st.text("aAbé\x00\x1c\x85 \t\n\v\f\r", max_size=60)))
def test_word_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(texts, pa.string()), LOWER_CASE_TABLE)
    expected = [split_into_words(text, lower=True) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


@given(st.lists(st.integers(1, 2), max_size=80), st.integers(1, 9))
def test_ngram_hashes_match_iff_ngrams_match(values, n):
    ngrams = [tuple(values[i : i + n]) for i in range(len(values) - n + 1)]
    hashes = ngram_hashes(
        ngram_hashes(np.array(values, dtype=np.uint64), 1), n
    ).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    chain = random.Random(1).sample(range(-100, 100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    components_df = components.find_connected_components(
        create_small_dataframe(spark, edges, "a long, b long").repartition(5)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
