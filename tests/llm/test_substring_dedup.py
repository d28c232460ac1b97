"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.llm import shared_passages, substring_dedup
from tallyfit.llm.substring_dedup import remove_repeated_passages, deduplicate_passages
from tallyfit.llm.suffix_automaton import SuffixAutomaton
from tallyfit.operators.joins import salted_join
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    to_sorted_tuples,
    split_into_words,
)


def brute_force_substring_dedup(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_windows(split_into_words(text)), doc_id)
    for doc_id, text in rows:
        words = split_into_words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(get_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def make_synthetic_rows():
    rng = random.Random(4)
    common_passage = generate_words(rng, 70)
    original = generate_words(rng, 1500)
    boundary_words = generate_words(rng, 50)
    texts = [
        generate_words(rng, rng.randrange(40))
        + common_passage[rng.randrange(25) :]
        + generate_words(rng, 30)
        for _ in range(60)
    ]
    texts += [
        replace_random_words(rng, original, n_edits) for n_edits in (0, 0, 1, 5, 20, 60)
    ]
    texts += [
        boundary_words,
        ["x", *boundary_words],
        boundary_words[:49],
        boundary_words[1:] + ["x"],
        [word.upper() for word in boundary_words],
    ]
    texts += [
        generate_words(rng, 60) * 3,
        ["la"] * 70,
        ["a", "b"] * 900,
        ["b", "a"] * 40,
    ]
    texts += [generate_words(rng, 300, vocabulary=2) for _ in range(5)]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return rows + rows[60:62] + [(None, rows[60][1]), (rows[0][0], rows[62][1])]


@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=20),
    st.integers(0, 4),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, query_doc_id):
    automaton = SuffixAutomaton.of(
        (doc_id, list(passage.encode())) for doc_id, passage in enumerate(passages)
    )
    earlier_text = "|".join(passages[:query_doc_id])
    ends = range(1, len(text) + 1)
    expected = [
        max(end - start for start in range(end + 1) if text[start:end] in earlier_text)
        for end in ends
    ]
    assert automaton.matching_statistics(list(text.encode()), query_doc_id) == expected


@pytest.mark.parametrize("min_words, tight", [(50, False), (50, True), (9, False)])
def test_matches_brute_force(spark, monkeypatch, min_words, tight):
    if tight:
        monkeypatch.setattr(shared_passages, "MAX_WORDS_PER_ANCHOR", 300)
        monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 1500)
        monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_SHARDS", 1)
        monkeypatch.setattr(substring_dedup, "SUSPECT_WORDS_PER_TASK", 1000)
    rows = make_synthetic_rows()
    result = remove_repeated_passages(documents(spark, rows), min_words).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_into_words(row.text))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, min_words)
    )


def test_dedup_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na b\tc  y\n"),
        (3, "b c d"),
        (4, None),
        (5, " "),
        (6, "z b c d\n"),
    ]
    deduped_df = deduplicate_passages(documents(spark, rows), min_words=3)
    expected = [(1, "a b c d"), (2, " x\n\ny\n"), (4, None), (5, " "), (6, "z ")]
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_sorted_tuples(deduped_df.collect()) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_common, most_per_copy", [(1000, 2), (20, 45)])
def test_join_output_is_bounded_for_a_common_passage(
    spark, monkeypatch, n_common, most_per_copy
):
    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    rng, join_row_counts = random.Random(9), []
    common_passage = generate_words(rng, 100)
    rows = [
        (doc_id, " ".join([f"before{doc_id}", *common_passage, f"after{doc_id}"]))
        for doc_id in range(200)
    ]
    monkeypatch.setattr(shared_passages, "salted_join", salted_join_spy)
    monkeypatch.setattr(shared_passages, "MAX_COMMON_WINDOWS", n_common)
    result = remove_repeated_passages(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_into_words(row.text))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, 50)
    )
    assert len(join_row_counts) == 2 and join_row_counts[1] < most_per_copy * len(rows)
