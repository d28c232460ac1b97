"""Substring deduplication: remove long passages that already occur in an earlier document.

Reference passages are partitioned into shards of bounded size, and a suffix automaton is built for each shard. Suspect
passages (candidate duplicates) are streamed through their shard's automaton to compute matching statistics, and
maximal matches that reach the length threshold are removed. The most heavily queried automata are broadcast, up to a
fixed limit, so duplicates of common passages are matched without a shuffle. The remaining automata are built in the
tasks that their suspect passages are shuffled to.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
)

from tallyfit.functions.numbers import quoted
from tallyfit.functions.ragged import to_list_array, lengths_to_offsets
from tallyfit.llm.broadcasts import broadcast_table
from tallyfit.llm.kernels import (
    Columns,
    explode_salts,
    map_groups,
    map_partitions,
    hash_salt,
    iter_text_chunks,
    make_text_udf,
)
from tallyfit.llm.shared_passages import Passages, find_shared_passages
from tallyfit.llm.suffix_automaton import SuffixAutomaton
from tallyfit.llm.words import Words
from tallyfit.operators.joins import lookup_join
from tallyfit.session import compute_task_count
from tallyfit.storage import checkpoint_measured

DEFAULT_MIN_WORDS = 50
SHARD_WORDS = 50_000
# Shards over twice the target size are not broadcast, which caps the total at 128 MB (typically about 40 MB).
MAX_BROADCAST_SHARDS = 16
SUSPECT_WORDS_PER_TASK = 1_000_000

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_MATCH_SCHEMA = "doc_id long, variant int, start int, stop int"
_AUTOMATON_SCHEMA = (
    "shard long, first_move array<int>, symbols array<long>, targets array<int>, "
    "suffix_link array<int>, longest array<int>, earliest array<long>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = DEFAULT_MIN_WORDS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower ``doc_id``.

    Returns, for every row, ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and the
    ``removed`` spans (zero-based word offsets, ``[start, stop)``). Words are split on ASCII whitespace and compared
    by 64-bit hash, without normalisation. Duplicates are detected against the original input, and repeats within a
    single document are ignored. Each span is removed with its trailing whitespace; all other bytes are preserved,
    and null text stays null. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching and left unchanged.
    """
    return _remove_matched_spans(docs, min_words).drop("others")


def deduplicate_passages(
    docs: DataFrame, min_words: int = DEFAULT_MIN_WORDS
) -> DataFrame:
    """Apply :func:`remove_repeated_passages`, keeping all input columns and dropping rows with every word removed."""
    deduped = _remove_matched_spans(docs, min_words).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _remove_matched_spans(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("A repeated passage needs at least one word")
    other_columns = struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias("others")
    rows = docs.select(
        col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
        "text",
        other_columns,
    )
    matches = _find_matches(
        find_shared_passages(
            rows.drop("others").filter("doc_id IS NOT NULL"), min_words
        ),
        min_words,
    )
    spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
    docs_with_spans = rows.join(
        matches.groupBy("doc_id", "variant").agg(spans), ["doc_id", "variant"], "left"
    )
    remove_udf = make_text_udf(
        _remove_spans,
        f"struct<text: string, n_words: long, n_removed: long, removed: {_SPANS_TYPE}>",
    )
    # Wrap the UDF in a generator (inline) so that downstream filters do not evaluate it a second time.
    return docs_with_spans.select(
        "doc_id", inline(F.array(remove_udf("text", "spans"))), "others"
    )


def _find_matches(levels: list[Passages], min_words: int) -> DataFrame:
    """Return the spans of suspect passages that also occur in an earlier reference passage."""
    passages = reduce(
        DataFrame.union,
        (_assign_shards(level, i, len(levels)) for i, level in enumerate(levels)),
    )
    word_counts = (
        expr(f"sum(if(is_{role}, n_words, 0)) AS {role}_words")
        for role in ("reference", "suspect")
    )
    shard_stats, totals = checkpoint_measured(
        passages.groupBy("shard").agg(*word_counts),
        n_shards=count("*"),
        suspect_words=F.sum("suspect_words"),
    )
    small_shards = shard_stats.filter(col("reference_words") <= 2 * SHARD_WORDS).select(
        "shard", "suspect_words"
    )
    broadcast_shards = dict(
        small_shards.orderBy(desc("suspect_words"), "shard").take(MAX_BROADCAST_SHARDS)
    )
    is_broadcast = col("shard").isin(list(broadcast_shards))
    broadcast_words = sum(broadcast_shards.values())
    matches = _match_by_broadcast(
        passages.filter(is_broadcast), broadcast_words, min_words
    )
    if totals["n_shards"] == len(broadcast_shards):
        return matches
    shuffle_words = totals["suspect_words"] - broadcast_words
    return matches.union(
        _match_by_shuffle(
            passages.filter(~is_broadcast), shard_stats, shuffle_words, min_words
        )
    )


def _assign_shards(passages: Passages, level: int, n_levels: int) -> DataFrame:
    n_shards = max(1, math.ceil(passages.reference_words / SHARD_WORDS))
    shard = pmod("home", lit(n_shards)) * n_levels + level
    return (
        passages.rows.filter("is_reference OR is_suspect")
        .withColumn("shard", shard)
        .drop("home")
    )


def _match_by_broadcast(
    passages: DataFrame, suspect_words: int, min_words: int
) -> DataFrame:
    def build_automaton_row(shard: pa.Table) -> Columns:
        arrays = _build_automaton(shard)._asdict()
        return {
            "shard": shard["shard"][:1],
            **{
                name: to_list_array([len(array)], array)
                for name, array in arrays.items()
            },
        }

    spark = passages.sparkSession
    references = passages.filter("is_reference")
    n_build_tasks = min(
        spark.sparkContext.defaultParallelism, max(1, MAX_BROADCAST_SHARDS)
    )
    automata = broadcast_table(
        map_groups(
            references, ["shard"], n_build_tasks, build_automaton_row, _AUTOMATON_SCHEMA
        )
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            for shard, *arrays in zip(*automata().columns):
                automaton = SuffixAutomaton(
                    *(array.values.to_numpy() for array in arrays)
                )
                yield _find_maximal_matches(
                    automaton, chunk.filter(pc.equal(chunk["shard"], shard)), min_words
                )

    n_tasks = compute_task_count(spark, suspect_words, SUSPECT_WORDS_PER_TASK)
    return map_partitions(
        passages.filter("is_suspect").coalesce(n_tasks), match_partition, _MATCH_SCHEMA
    )


def _match_by_shuffle(
    passages: DataFrame, shard_stats: DataFrame, suspect_words: int, min_words: int
) -> DataFrame:
    """Match passages by shuffling on shard. Skewed shards are salted: suspects are split, references replicated."""

    def match_tile(tile: pa.Table) -> Columns:
        automaton = _build_automaton(tile.filter(tile["is_reference"]))
        return _find_maximal_matches(
            automaton, tile.filter(tile["is_suspect"]), min_words
        )

    n_parts = ceil(col("suspect_words") / SUSPECT_WORDS_PER_TASK).alias("n_parts")
    salted = lookup_join(
        passages,
        shard_stats.select("shard", n_parts).filter("n_parts > 1"),
        "shard",
        "left",
    )
    salted = salted.fillna({"n_parts": 1}).withColumn(
        "own_part", hash_salt("n_parts", "doc_id", "start")
    )
    replicated = salted.withColumn(
        "copy", explode_salts(expr("if(is_reference, n_parts, 1)"))
    )
    tiles = replicated.withColumns(
        {
            "part": expr("(own_part + copy) % n_parts"),
            "is_suspect": expr("is_suspect AND copy = 0"),
        }
    )
    n_tasks = compute_task_count(
        passages.sparkSession, suspect_words, SUSPECT_WORDS_PER_TASK
    )
    return map_groups(
        tiles.drop("n_parts", "own_part", "copy"),
        ["shard", "part"],
        n_tasks,
        match_tile,
        _MATCH_SCHEMA,
    )


def _iter_symbols(
    passages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, list[int]]]:
    words = Words.of(passages["text"])
    hashes_by_passage = np.split(words.hashes().view(np.int64), words.first_word[1:-1])
    return zip(
        passages["doc_id"].to_pylist(), map(np.ndarray.tolist, hashes_by_passage)
    )


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    distinct = references.group_by("text", use_threads=False).aggregate(
        [("doc_id", "min")]
    )
    return SuffixAutomaton.of(
        _iter_symbols(
            distinct.rename_columns({"doc_id_min": "doc_id"}).sort_by("doc_id")
        )
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, suspects: pa.Table | pa.RecordBatch, min_words: int
) -> Columns:
    """Return matches of at least ``min_words`` words that cannot be extended by the next word."""
    statistics = []
    for doc_id, passage in _iter_symbols(suspects):
        statistics += automaton.matching_statistics(passage, doc_id)
    lengths = np.array([*statistics, 0])
    offsets = lengths_to_offsets(suspects["n_words"].to_numpy())
    ends = np.flatnonzero((lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1]))
    row = np.searchsorted(offsets, ends, side="right") - 1
    stop = suspects["start"].to_numpy()[row] + ends - offsets[row] + 1
    doc_keys = {name: suspects[name].take(row) for name in ("doc_id", "variant")}
    return {**doc_keys, "start": stop - lengths[ends], "stop": stop}


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    removed = [_merged(spans or []) for spans in matches.to_pylist()]
    cleaned = [
        _text_outside_spans(words, row, spans) for row, spans in enumerate(removed)
    ]
    columns = {
        "text": pa.array(
            cleaned, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [sum(stop - start for start, stop in spans) for spans in removed],
        "removed": pa.array(
            removed, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _merged(matches: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent matches into maximal spans. ``matches`` must be sorted by start."""
    spans = []
    for match in matches:
        if spans and match["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], match["stop"])
        else:
            spans.append((match["start"], match["stop"]))
    return spans


def _text_outside_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    begin = words.text_starts[row]
    end = words.text_starts[row + 1] - 1
    starts = words.starts[words.first_word[row] : words.first_word[row + 1]]
    boundaries = [
        begin,
        *(
            starts[word] if word < len(starts) else end
            for span in spans
            for word in span
        ),
        end,
    ]
    return b"".join(
        words.written[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
