"""Tests for BPE encoding against tiktoken and for the encode/decode round trip."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit

from tallyfit.llm import bpe, jobs, word_table
from tallyfit.llm.word_split import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    to_sorted_tuples,
)
from tests.support import physical_plan

GPT2_REFERENCE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Synthetic inputs: contractions, unusual whitespace, special-token lookalikes and words that need many merges.
TOKENIZER_EDGE_CASES = [
    "It's we'Re I'LL  don't   \n\n x y\u0085z\u001c ᠎ ",
    "<|endoftext|> 12345678901234567890 ½²Ⅷ ́é ﻿�",
    "Привет, мир! こんにちは世界。 مرحبا 👩‍👩‍👧‍👦",
    "aaaaaaa " * 3 + "a" * 511 + " " + "a" * 512 + " " * 700 + "=" * 1001,
    "".join(random.Random(0).choices("etaoinshr", k=1500)),
    "ab" * 40_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(word_table, "N_BUCKETS", 400)
    reference = tiktoken.Encoding(
        "test",
        pat_str=GPT2_REFERENCE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rows = [
        *read_sample_rows("documents", "doc_id", "text")[:60],
        *enumerate(EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES),
        (None, "no id"),
    ]
    rows += rows[:2]
    encoded_df = bpe.encode_documents(documents(spark, rows), vocabulary)
    result_df = jobs.with_token_digests(encoded_df, vocabulary)

    def build_expected_row(doc_id, text):
        token_ids = reference.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            token_ids,
        )

    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        build_expected_row(*row) for row in rows
    )
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        "from_json" not in final_plan
        and final_plan.count("zip_with(") == final_plan.count("on_batch(") == 1
    )


def test_lookup_encodes_frequent_words_and_returns_unmatched_words(spark, monkeypatch):
    monkeypatch.setattr(word_table, "N_BUCKETS", 1)
    monkeypatch.setattr(word_table, "WORDS_PER_BUCKET", 3)
    docs_df = documents(spark, enumerate([" a\nrare  a \n!\n?", None, "a"]))
    lookup = word_table.build_frequent_word_lookup(
        docs_df, lambda word: array(F.ascii(word), length(word))
    )
    expected_first = [[32, 2, 10, 1], [32, 1, 32, 2, 32, 1, 10, 1], [10, 1], []], [
        "rare",
        "!",
        "?",
    ]
    assert [tuple(row[0]) for row in docs_df.select(lookup("text")).collect()] == [
        expected_first,
        ([[]], []),
        ([[], []], ["a"]),
    ]


@settings(max_examples=500)
@given(st.lists(st.text("'' \n\xa0\x1cstrevmld漢1½!🙂", max_size=20), max_size=5))
def test_split_words_matches_gpt2_regex(texts):
    words, counts = split_words(pa.array(texts, pa.string()))
    expected = [regex.findall(GPT2_REFERENCE_PATTERN, text) for text in texts]
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_every_token_ranks_after_its_parts(vocabulary):
    """Rank-by-rank merging of long words relies on this invariant."""
    ranks = vocabulary.ranks
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            merged_rank, i = min(pairs)
            assert merged_rank <= rank
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_empty_table_and_unknown_ids(spark):
    small_vocabulary = bpe.Vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"ab": 300}
    )
    assert bpe.encode_documents(documents(spark, []), small_vocabulary).collect() == []
    ids_df = spark.sql("VALUES (array(300, 299, -1, NULL, 999, 255)), (NULL)")
    assert [
        row[0] for row in ids_df.select(bpe.decode("col1", small_vocabulary)).collect()
    ] == [b"ab\xff", b""]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_physical_plan_does_not_inline_vocabulary(spark, vocabulary):
    encoded_df = bpe.encode_documents(
        documents(spark, [(1, "a few words")]), vocabulary
    )
    assert len(physical_plan(jobs.with_token_digests(encoded_df, vocabulary))) < 100_000


def test_vocabularies_are_isolated_within_a_session(spark):
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    first, second = (
        bpe.Vocabulary({**single_bytes, token: 256}) for token in (b"ab", b"bc")
    )
    decoded = [
        bpe.decode(array(lit(256)), vocabulary) for vocabulary in (first, second, first)
    ]
    assert tuple(spark.range(1).select(*decoded).first()) == (b"ab", b"bc", b"ab")
