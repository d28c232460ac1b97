"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word is encoded by applying merges to its bytes, lowest rank first, with ranks stored in a map literal. Spark map
lookups are linear scans, so the literal is split into an array of small maps, bucketed by key hash.

Word frequencies are counted across the corpus, and frequent words are encoded once into a bounded lookup table. The
remaining words rarely repeat, so they are encoded inline with the same logic, which avoids shuffling the text.
"""

import base64
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    call_function,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    format_string,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from tallyfit.llm.constants import large_constant
from tallyfit.llm.word_table import build_frequent_word_lookup
from tallyfit.session import repartition_across_cores

RANK_BUCKETS = 1 << 15
LONG_WORD_BYTES = 512

RankLookup = Callable[[Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank. A rank is both the token id and its merge order in BPE training."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and token ``ids``, keeping duplicates and null doc ids.

    Null or empty text produces no tokens. Special token strings are treated as ordinary text. Merges never cross
    the word boundaries found by ``word_split``.
    """
    texts = repartition_across_cores(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )
    rank_map = _build_rank_map(docs.sparkSession, vocabulary)

    def encode_words(words: Column) -> Column:
        word_bytes = words.cast("array<binary>")
        return _with_rank_lookup(
            rank_map,
            lambda get_rank: transform(
                word_bytes, lambda word: _encode_word(word, get_rank)
            ),
        )

    lookup_words = build_frequent_word_lookup(
        texts, lambda word: encode_words(array(word))[0]
    )
    lookup_results = texts.select("doc_id", lookup_words(col("text")).alias("found"))
    rare_word_ids = array_append(
        encode_words(col("found.unlisted")), array().cast("array<int>")
    )
    interleaved = zip_with(
        "found.listed",
        rare_word_ids,
        lambda cached_ids, rare_ids: array(cached_ids, rare_ids),
    )
    return lookup_results.select("doc_id", flatten(flatten(interleaved)).alias("ids"))


def decode(
    ids: Column | str, vocabulary: Vocabulary, spark: SparkSession | None = None
) -> Column:
    """Decode an array of token ids to bytes. A null array is treated as empty; null and unknown ids are skipped.

    Use the returned column with DataFrames from ``spark``, which defaults to the active session.
    """
    base64_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    ordered_tokens = list(map(base64_by_rank.get, range(max(base64_by_rank) + 1)))
    # Casts between binary and string preserve the bytes, and string concatenation runs in linear time.
    tokens_by_id = large_constant(
        spark or SparkSession.active(), ordered_tokens, "array<binary>", "array<string>"
    )
    return concat_ws(
        "", transform(ids, lambda token_id: get(tokens_by_id, token_id))
    ).cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated only once, even if ``body`` references it multiple times."""
    return transform(array(value), body)[0]


def _if(condition: Column, true_value: Column, false_value: Column) -> Column:
    """Build a SQL ``if`` expression, which is cheaper than ``when`` in interpreted mode."""
    return call_function("if", condition, true_value, false_value)


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    buckets = [{} for _ in range(RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        buckets[zlib.crc32(token) % RANK_BUCKETS][token.hex().upper()] = rank
    return large_constant(spark, buckets, "array<map<string, int>>")


def _with_rank_lookup(rank_map: Column, body: Callable[[RankLookup], Column]) -> Column:
    """Call ``body`` with a rank lookup (null for unknown tokens), embedding the map in the query plan only once."""

    def apply_body(buckets: Column) -> Column:
        return body(
            lambda token: buckets[crc32(token).bitwiseAND(RANK_BUCKETS - 1)][
                F.hex(token)
            ]
        )

    return _let(rank_map, apply_body)


def _encode_word(word: Column, get_rank: RankLookup) -> Column:
    """Encode a word's bytes as token ids, skipping merges if the word is already in the vocabulary."""
    is_short = length(word) <= LONG_WORD_BYTES
    merged = _if(
        is_short,
        _merge_pairs_sequentially(word, get_rank),
        _merge_pairs_by_rank(word, get_rank),
    )
    return transform(_if(get_rank(word).isNull(), merged, array(word)), get_rank)


def _merge_pairs_sequentially(word: Column, get_rank: RankLookup) -> Column:
    """Tokenize a word one merge at a time. The state holds the token boundaries and the merge rank at each one."""

    def slice_word(boundaries: Column, start: Column, end: Column) -> Column:
        return substr(
            substr(word, lit(1), get(boundaries, end)), get(boundaries, start) + 1
        )

    def remove_boundary(boundaries: Column, ranks: Column, i: Column) -> Column:
        adjacent_ranks = transform(
            array(
                slice_word(boundaries, i - 2, i + 1),
                slice_word(boundaries, i - 1, i + 2),
            ),
            get_rank,
        )
        new_ranks = flatten(
            array(
                F.slice(ranks, 1, i - 1),
                adjacent_ranks,
                F.slice(ranks, i + 3, LONG_WORD_BYTES),
            )
        )
        return struct(
            array_remove(boundaries, boundaries[i]).alias("cuts"),
            new_ranks.alias("ranks"),
        )

    def merge(state: Column, _: Column) -> Column:
        best_index = (
            array_position(state["ranks"], array_min(state["ranks"])).cast("int") - 1
        )
        return _let(
            best_index,
            lambda i: _if(
                i.isNull(), state, remove_boundary(state["cuts"], state["ranks"], i)
            ),
        )

    def extract_tokens(state: Column) -> Column:
        return transform(
            array_remove(state["cuts"], 0),
            lambda _, i: slice_word(state["cuts"], i, i + 1),
        )

    pair_ranks = transform(
        sequence(lit(1), length(word) - 1),
        lambda pos: get_rank(substring(word, pos, 2)),
    )
    padding = array(lit(None).cast("int"))
    ranks = flatten(array(padding, pair_ranks, padding))
    initial_state = struct(
        sequence(lit(0), length(word)).alias("cuts"), ranks.alias("ranks")
    )
    return aggregate(
        array_repeat(lit(0), length(word) - 1), initial_state, merge, extract_tokens
    )


def _merge_pairs_by_rank(word: Column, get_rank: RankLookup) -> Column:
    """Tokenize a word by merging all occurrences of the lowest-ranked pair at once, so long runs need few passes.

    The state stores each token as hex in angle brackets. The result matches sequential merging: a token ranks after
    its parts, so no merge can create a pair that takes priority over the remaining occurrences of the current pair.
    """

    def extract_tokens(hex_tokens: Column) -> Column:
        return transform(
            regexp_extract_all(hex_tokens, lit(r"\w+"), 0), lambda token: unhex(token)
        )

    def find_best_pair(tokens: Column) -> Column:
        def rank_pair(left: Column, i: Column) -> Column:
            right = get(tokens, i + 1)
            return struct(
                get_rank(concat(left, right)).alias("rank"),
                left.alias("left"),
                right.alias("right"),
            )

        return array_min(
            F.filter(
                transform(tokens, rank_pair), lambda pair: pair["rank"].isNotNull()
            )
        )

    def merge_all(hex_tokens: Column, pair: Column) -> Column:
        hex_pair = F.hex(pair["left"]), F.hex(pair["right"])
        merged = replace(
            hex_tokens,
            format_string("<%s><%s>", *hex_pair),
            format_string("<%s%s>", *hex_pair),
        )
        return struct(merged.alias("spelt"), pair.isNull().alias("done"))

    def merge(state: Column, _: Column) -> Column:
        next_state = _let(
            _let(extract_tokens(state["spelt"]), find_best_pair),
            lambda pair: merge_all(state["spelt"], pair),
        )
        return when(state["done"], state).otherwise(next_state)

    initial_state = struct(
        regexp_replace(F.hex(word), "..", "<$0>").alias("spelt"),
        lit(False).alias("done"),
    )
    return aggregate(
        array_repeat(lit(0), length(word)),
        initial_state,
        merge,
        lambda state: extract_tokens(state["spelt"]),
    )
