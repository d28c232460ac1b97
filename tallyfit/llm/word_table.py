"""Broadcast lookup table of precomputed token ids, so each frequent word is encoded only once."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    octet_length,
    row_number,
    shiftright,
    size,
)

from tallyfit.functions.ragged import (
    to_list_array,
    flatten_values,
    coalesce_batches,
    list_lengths,
    find_in_sorted,
    lengths_to_offsets,
    spans,
)
from tallyfit.llm.broadcasts import broadcast_table
from tallyfit.llm.kernels import (
    Columns,
    map_partitions,
    iter_text_chunks,
    make_text_udf,
)
from tallyfit.llm.word_split import split_words
from tallyfit.llm.words import Words, row_sums
from tallyfit.operators.tiles import hash_bucket
from tallyfit.storage import checkpoint

N_BUCKETS = 1 << 16
WORDS_PER_BUCKET = 16
MAX_ENTRY_BYTES = 48
WORDS_PER_TALLY = 1_000_000

ColumnFunction = Callable[[Column], Column]


def build_frequent_word_lookup(
    texts: DataFrame, encode: ColumnFunction
) -> ColumnFunction:
    """Encode the most frequent words in the ``text`` column and broadcast them as a lookup table of at most 64 MB.

    Returns a function that maps a text to a struct: ``unlisted`` holds the words missing from the table, and
    ``listed`` holds the runs of token ids before, between and after those words.
    """
    partial_counts = map_partitions(
        texts.select("text"), _count_words, "word string, n long"
    )
    rank = row_number().over(
        Window.partitionBy(hash_bucket(N_BUCKETS, "word")).orderBy(desc("n"), "word")
    )
    ranked_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
    )
    top_words = ranked_words.filter(col("place") <= WORDS_PER_BUCKET).withColumn(
        "key", make_text_udf(_hash_words, "long")("word")
    )
    # Range-partition by key so the collected table is globally sorted.
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    partition_id = shiftright(
        (shiftright("key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    sorted_words = (
        top_words.select("key", "word")
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("key")
    )
    ids_within_limit = F.filter(
        array(encode(col("word"))), lambda ids: _entry_bytes(ids) <= MAX_ENTRY_BYTES
    )
    # Checkpoint to drop the shuffle from the plan, so the encoder's fold and large literal aren't replanned every stage.
    get_table = broadcast_table(
        checkpoint(sorted_words).withColumn("ids", explode(ids_within_limit))
    )
    return_type = "struct<listed: array<array<int>>, unlisted: array<string>>"
    return make_text_udf(lambda chunk: _lookup_words(chunk, get_table()), return_type)


def _entry_bytes(ids: Column) -> Column:
    return octet_length("word") + 4 * size(ids)


def _hash_words(words: pa.Array) -> np.ndarray:
    return Words.whole(words).hashes().view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunk_counts = (
        split_words(chunk["text"])[0].value_counts()
        for chunk in iter_text_chunks(batches)
    )
    for buffered_counts in coalesce_batches(
        map(pa.RecordBatch.from_struct_array, chunk_counts), WORDS_PER_TALLY
    ):
        for totals in (
            buffered_counts.group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
            .to_batches()
        ):
            short_words = totals.filter(
                pc.less(pc.binary_length(totals["values"]), MAX_ENTRY_BYTES)
            )
            yield {"word": short_words["values"], "n": short_words["counts_sum"]}


def _lookup_rows(table: pa.Table, keys: np.ndarray) -> pa.Table:
    """Return the row for each key, or nulls if missing. Searches per batch, as concatenating would copy the table."""
    sorted_keys = np.sort(keys)
    batches = [batch for batch in table.to_batches() if len(batch)]
    keys_by_batch = np.split(
        sorted_keys,
        np.searchsorted(
            sorted_keys, [batch["key"][0].as_py() for batch in batches[1:]]
        ),
    )
    candidate_batches = [
        batch.take(find_in_sorted(batch["key"].to_numpy(), batch_keys)[0])
        for batch, batch_keys in zip(batches, keys_by_batch)
    ]
    candidates = pa.Table.from_batches(candidate_batches, table.schema)
    row_idx, has_key = find_in_sorted(candidates["key"].to_numpy(), keys)
    return candidates.take(pa.array(row_idx, mask=~has_key))


def _lookup_words(texts: pa.Array, table: pa.Table) -> pa.StructArray:
    words, n_words = split_words(texts)
    dict_encoded = words.dictionary_encode()
    entries = _lookup_rows(table, _hash_words(dict_encoded.dictionary))
    word_idx = dict_encoded.indices.to_numpy()
    is_hit = (
        pc.equal(entries["word"], dict_encoded.dictionary).fill_null(False).to_numpy()
    )
    lengths = list_lengths(entries["ids"])
    n_ids = (lengths * is_hit)[word_idx]
    ids = flatten_values(entries["ids"])[
        spans(lengths_to_offsets(lengths)[word_idx], n_ids)
    ]

    miss_idx = np.flatnonzero(n_ids == 0)
    n_misses = row_sums(n_ids == 0, n_words)
    run_ends = lengths_to_offsets(n_ids)[np.sort(np.append(miss_idx, n_words.cumsum()))]
    runs = to_list_array(n_misses + 1, to_list_array(np.diff(run_ends, prepend=0), ids))
    return pa.StructArray.from_arrays(
        [runs, to_list_array(n_misses, words.take(miss_idx))], ["listed", "unlisted"]
    )
