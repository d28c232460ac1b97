"""Find candidate duplicate passages in a corpus and assign each a partition key for matching.

A window's anchor is the minimum hash of its short n-grams, so identical windows have identical anchors (winnowing;
Schleimer et al., 2003). A window whose anchor appears in no other document cannot be a duplicate. The rest get a
partition key, ``home``, which identifies a block of the first document containing the anchor. Identical windows
therefore share a key, as do most adjacent windows, so those can be shuffled as a single passage.

A hot anchor (one with too many occurrences) would make its partition unbounded. Its windows are re-anchored on their
full text, after which only the first occurrence is needed as a reference. The most frequent of these windows are
merged, where adjacent, before keys are assigned, so each copy of a common passage needs one lookup, not one per word.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    desc,
    expr,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyfit.functions.ragged import (
    to_list_array,
    flatten_fields,
    flatten_values,
    list_lengths,
    find_in_sorted,
    spans,
)
from tallyfit.llm.kernels import Columns, map_chunks, map_partitions
from tallyfit.llm.words import Words, ngram_hashes, row_sums
from tallyfit.operators.joins import salted_join
from tallyfit.session import repartition_across_cores
from tallyfit.storage import checkpoint, checkpoint_measured

ANCHOR_WORDS = 16
MAX_WORDS_PER_ANCHOR = 4096
HOME_WORDS = 512
COMMON_FROM_COPIES = 8
MAX_COMMON_WINDOWS = 200_000

_TEXT_KEY = ["doc_id", "variant", "start"]
_TEXT_SCHEMA = "doc_id long, variant int, start int"
_RUNS_SCHEMA = (
    f"{_TEXT_SCHEMA}, anchor array<long>, at array<int>, n_windows array<int>"
)


class Passages(NamedTuple):
    """Checkpointed passages (``doc_id``, ``variant``, ``start``, ``n_words``, ``text``, ``home``) and word totals.

    ``is_reference`` marks passages that a later document may duplicate. ``is_suspect`` marks passages that may
    duplicate an earlier document.
    """

    rows: DataFrame
    reference_words: int
    crowded_words: int


def find_shared_passages(texts: DataFrame, min_words: int) -> list[Passages]:
    """Return one table of candidate passages per anchor level, given ``doc_id``, ``variant`` and ``text``.

    Every window that also occurs in an earlier document is covered by a suspect passage, and by a reference passage
    from an earlier document with the same ``home`` key in the same table.
    """
    levels = [
        _build_passages(
            texts.withColumn("start", lit(0)), min_words, min(ANCHOR_WORDS, min_words)
        )
    ]
    if levels[0].crowded_words:
        hot_passages = (
            levels[0]
            .rows.filter("NOT is_reference AND NOT is_suspect")
            .select(*_TEXT_KEY, "text")
        )
        levels.append(_build_passages(hot_passages, min_words, min_words))
    return levels


def _build_passages(texts: DataFrame, min_words: int, anchor_words: int) -> Passages:
    compute_runs = partial(
        _compute_anchor_runs, min_words=min_words, anchor_words=anchor_words
    )
    anchor_runs = checkpoint(
        map_chunks(repartition_across_cores(texts), compute_runs, _RUNS_SCHEMA)
    )
    shared_anchors = _find_shared_anchors(_explode_runs(anchor_runs), min_words)
    if anchor_words == min_words:
        anchor_runs = _merge_common_windows(anchor_runs, shared_anchors, min_words)
    run = struct("at", "n_windows", "home", "is_reference", "is_suspect")
    by_text = _assign_home_partitions(
        _explode_runs(anchor_runs), shared_anchors, min_words, anchor_words
    ).groupBy(*_TEXT_KEY)
    texts_with_runs = texts.join(
        by_text.agg(sort_array(collect_set(run)).alias("runs")), _TEXT_KEY
    )
    schema = f"{_TEXT_SCHEMA}, n_words int, text string, home long, is_reference boolean, is_suspect boolean"
    rows, word_counts = checkpoint_measured(
        map_chunks(
            texts_with_runs, partial(_extract_passages, min_words=min_words), schema
        ),
        reference_words=expr("sum(if(is_reference, n_words, 0))"),
        crowded_words=expr("sum(if(is_reference OR is_suspect, 0, n_words))"),
    )
    return Passages(rows, **word_counts)


def _explode_runs(anchor_runs: DataFrame) -> DataFrame:
    return anchor_runs.select(
        *_TEXT_KEY, inline(arrays_zip("anchor", "at", "n_windows"))
    )


def _home_partition_key() -> Column:
    return expr(f"xxhash64(first_doc, first_at DIV {HOME_WORDS})")


def _find_shared_anchors(runs: DataFrame, min_words: int) -> DataFrame:
    """Return one row per anchor that occurs in more than one document."""
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        min_by("at", "doc_id").alias("first_at"),
        F.sum(col("n_windows") + min_words - 1).alias("anchored_words"),
    )
    # Checkpoint so that a retried task cannot break a tie for `first_at` differently.
    return checkpoint(anchor_stats.filter("first_doc < last_doc"))


def _merge_common_windows(
    anchor_runs: DataFrame, shared_anchors: DataFrame, min_words: int
) -> DataFrame:
    """Merge adjacent runs of the most frequent windows.

    The choice of windows does not affect the resulting passages; unmerged windows simply remain separate runs.
    """
    common_anchors = shared_anchors.filter(
        col("anchored_words") >= COMMON_FROM_COPIES * min_words
    )
    top_anchors = common_anchors.orderBy(desc("anchored_words"), "anchor").limit(
        MAX_COMMON_WINDOWS
    )
    windows = (
        top_anchors.select("anchor", "first_doc", _home_partition_key().alias("home"))
        .toArrow()
        .sort_by("anchor")
    )
    if not len(windows):
        return anchor_runs
    windows_bc = anchor_runs.sparkSession.sparkContext.broadcast(
        [values.to_numpy() for values in windows.columns]
    )

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_merge_adjacent_runs(batch, *windows_bc.value) for batch in batches)

    return map_partitions(anchor_runs, merge_runs, _RUNS_SCHEMA)


def _merge_adjacent_runs(
    batch: pa.RecordBatch,
    common_anchors: np.ndarray,
    first_doc: np.ndarray,
    home: np.ndarray,
) -> Columns:
    """Merge adjacent runs that duplicate common windows with the same ``home``, keeping the first run's anchor."""
    anchor, offset, n_windows = (
        flatten_values(batch[name]) for name in ("anchor", "at", "n_windows")
    )
    row = np.repeat(np.arange(len(batch)), list_lengths(batch["anchor"]))
    window, is_common = find_in_sorted(common_anchors, anchor)
    is_duplicate = is_common & (first_doc[window] < batch["doc_id"].to_numpy()[row])
    extends_run = np.zeros(len(row), dtype=bool)
    extends_run[1:] = (
        is_duplicate[1:]
        & is_duplicate[:-1]
        & (row[1:] == row[:-1])
        & (home[window[1:]] == home[window[:-1]])
    )
    run_starts = np.flatnonzero(~extends_run)
    n_runs = np.bincount(row[run_starts], minlength=len(batch))
    return {
        **{name: batch[name] for name in _TEXT_KEY},
        "anchor": to_list_array(n_runs, anchor[run_starts]),
        "at": to_list_array(n_runs, offset[run_starts]),
        "n_windows": to_list_array(n_runs, np.add.reduceat(n_windows, run_starts)),
    }


def _assign_home_partitions(
    runs: DataFrame, shared_anchors: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the runs with a shared anchor, adding ``home``, ``is_reference`` and ``is_suspect``.

    Both flags are false for hot-anchor runs that need re-anchoring.
    """
    shared_runs = salted_join(runs, shared_anchors, ["anchor"])
    home = _home_partition_key()
    is_later = expr("doc_id > first_doc")
    if anchor_words == min_words:
        is_first = ~is_later & expr("at = first_at")
        n_windows = when(is_later, col("n_windows")).otherwise(1)
        return shared_runs.withColumns(
            {
                "home": home,
                "is_reference": is_first,
                "is_suspect": is_later,
                "n_windows": n_windows,
            }
        )
    within_limit = col("anchored_words") <= MAX_WORDS_PER_ANCHOR
    flags = {
        "is_reference": within_limit & expr("doc_id < last_doc"),
        "is_suspect": within_limit & is_later,
    }
    return shared_runs.withColumns(
        {"home": when(within_limit, home).otherwise(0), **flags}
    )


def _compute_anchor_runs(
    chunk: pa.RecordBatch, min_words: int, anchor_words: int
) -> Columns:
    """Return each text's runs of consecutive windows that share an anchor."""
    words = Words.of(chunk["text"])
    min_hashes = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
    n_covered = 1
    while step := min(n_covered, min_words - anchor_words + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    n_windows = np.maximum(words.counts - min_words + 1, 0)
    anchors = min_hashes[spans(words.first_word[:-1], n_windows)]
    offset = spans(np.zeros_like(n_windows), n_windows)
    is_run_start = (offset == 0) | (anchors != np.roll(anchors, 1))
    run_starts = np.flatnonzero(is_run_start)
    n_runs = row_sums(is_run_start, n_windows)
    return {
        **{name: chunk[name] for name in _TEXT_KEY},
        "anchor": to_list_array(n_runs, anchors[run_starts]),
        "at": to_list_array(
            n_runs, offset[run_starts] + np.repeat(chunk["start"].to_numpy(), n_runs)
        ),
        "n_windows": to_list_array(n_runs, np.diff(run_starts, append=len(anchors))),
    }


def _extract_passages(chunk: pa.RecordBatch, min_words: int) -> Columns:
    """Merge adjacent runs with the same ``home`` and extract the text covered by their windows."""
    fields = flatten_fields(
        chunk["runs"], "at", "n_windows", "home", "is_reference", "is_suspect"
    )
    offset, n_windows, home, is_reference, is_suspect = fields
    row = np.repeat(np.arange(len(chunk)), list_lengths(chunk["runs"]))
    extends_passage = (
        (row[1:] == row[:-1])
        & (home[1:] == home[:-1])
        & (offset[1:] == (offset + n_windows)[:-1])
    )
    first_runs = np.flatnonzero(np.append(True, ~extends_passage))
    row = row[first_runs]
    start = offset[first_runs]
    n_words = np.add.reduceat(n_windows, first_runs) + min_words - 1
    words = Words.of(chunk["text"])
    first_word = words.first_word[row] + start - chunk["start"].to_numpy()[row]
    texts = [
        words.written[begin:end]
        for begin, end in zip(*words.byte_ranges(first_word, first_word + n_words))
    ]
    return {
        "doc_id": chunk["doc_id"].take(row),
        "variant": chunk["variant"].take(row),
        "start": start,
        "n_words": n_words,
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "home": home[first_runs],
        "is_reference": np.logical_or.reduceat(is_reference, first_runs),
        "is_suspect": np.logical_or.reduceat(is_suspect, first_runs),
    }
