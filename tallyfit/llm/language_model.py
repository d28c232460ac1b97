"""Train a maximum-entropy language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are identified by 64-bit
hashes. The most frequent tokens each get a dedicated softmax slot. All other tokens share slots by prefix hash, and
each gets a fraction of its slot's probability proportional to its count plus one. Each shared slot also reserves one
count for unknown tokens.

The token count table grows with the corpus and stays on the executors. Only a bounded number of its rows are
broadcast; the remaining tokens are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    max_by,
    monotonically_increasing_id,
    pmod,
)

from tallyfit.functions.ragged import to_list_array, coalesce_batches
from tallyfit.llm.kernels import Columns, map_chunks, map_partitions, iter_text_chunks
from tallyfit.llm.maxent import MAX_WEIGHT, N_SLOTS, WIDTH, Contexts, MaxEnt
from tallyfit.llm.words import GOLDEN, LOWER_CASE_TABLE, Words, row_sums
from tallyfit.operators.joins import salted_join
from tallyfit.operators.tiles import hash_bucket
from tallyfit.session import repartition_across_cores
from tallyfit.storage import checkpoint

# Context offsets for each feature: a bigram, a trigram, and bigrams that skip one and two words.
DEFAULT_CONTEXTS = ((1,), (1, 2), (2,), (3,))
END_TOKEN = 1
OWN_SLOTS = N_SLOTS // 2
SPELLING_BYTES = 3
LEXICON_CELLS = 1 << 20
TOKENS_PER_TALLY = 2_000_000
WEIGHT_SHARDS = 16
WEIGHT_UNIT = MAX_WEIGHT / 16_000
TASKS_PER_MERGE = 256

_SHARD_SCHEMA = "shard long, visits binary, changes binary"


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of the most frequent token in each hash bucket, with the smoothed count of every slot.

    ``listed`` holds those tokens and their counts in descending count order. It is broadcast once for all passes.
    """

    listed: Broadcast
    spelling_slots: np.ndarray
    slot_mass: np.ndarray

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return token hashes, slots, corpus counts (0 if not in the lexicon) and the number of tokens per text."""
        (tokens, prefix_buckets, n_tokens), (vocab, counts) = (
            _tokenize(texts),
            self.listed.value,
        )
        indices = self._place_in_cell[tokens & (LEXICON_CELLS - 1)]
        in_vocab = vocab[indices] == tokens
        slots = np.where(
            in_vocab & (indices < OWN_SLOTS),
            indices,
            self.spelling_slots[prefix_buckets],
        )
        return tokens, slots, counts[indices] * in_vocab, n_tokens

    @cached_property
    def _place_in_cell(self) -> np.ndarray:
        vocab = self.listed.value[0]
        indices = np.zeros(LEXICON_CELLS, dtype=np.int32)
        indices[vocab & (LEXICON_CELLS - 1)] = np.arange(len(vocab))
        return indices


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds every training ``token`` with its ``count``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    maxent: MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the full text for each row.

        ``score`` comes from the model and ``base_score`` from a unigram baseline with add-one smoothing. A null or
        empty text is scored as just the end token. Duplicate rows and null ids are scored like any other row.
        """
        lexicon, maxent = self.lexicon, self.maxent

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            tokens, slots, counts, n_tokens = lexicon.read(chunk["text"])
            log_per_count = (
                maxent.log10_probabilities(slots, n_tokens)
                - np.log10(lexicon.slot_mass)[slots]
            )
            n_in_vocab = row_sums(counts > 0, n_tokens)
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "n_listed": n_in_vocab,
                "log_listed": row_sums(np.log10(counts + 1), n_tokens),
                "log_per_count": row_sums(log_per_count, n_tokens),
                "unlisted": to_list_array(n_tokens - n_in_vocab, tokens[counts == 0]),
            }

        texts = repartition_across_cores(
            docs.select(col("doc_id").cast("long"), "text")
        )
        sums_schema = (
            "n_tokens long, n_listed long, log_listed double, log_per_count double"
        )
        scored = map_chunks(
            texts, score_chunk, f"doc_id long, {sums_schema}, unlisted array<long>"
        )
        scored = checkpoint(scored.withColumn("row", monotonically_increasing_id()))
        rare_counts = salted_join(
            scored.select("row", explode("unlisted").alias("token")),
            self.counts,
            ["token"],
        )
        # Sum as decimals so the result does not depend on aggregation order.
        log_rare = F.sum(log10(col("count") + 1).cast("decimal(18, 15)")).cast("double")
        rare_counts = rare_counts.groupBy("row").agg(
            count("*").alias("n_rare"), log_rare.alias("log_rare")
        )
        log_counts = col("log_listed") + coalesce("log_rare", lit(0.0))
        return scored.join(rare_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_listed + coalesce(n_rare, 0) AS n_known"),
            (
                log_counts
                - col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            (log_counts + col("log_per_count")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    contexts: Contexts = DEFAULT_CONTEXTS,
    table_bits: int = 16,
    n_steps: int = 3,
) -> LanguageModel:
    """Fit a language model on all tokens in ``docs``. Empty input gives a uniform distribution over slots.

    The corpus is hashed into ``n_steps`` splits. For each split, every task runs gradient steps on its partition,
    starting from the current weights, and the updates are averaged (iterative parameter mixing; McDonald et al.,
    2010). The weights therefore depend slightly on the input partitioning.
    """
    texts = docs.select("doc_id", "text")
    partial_counts = map_partitions(
        repartition_across_cores(texts.select("text")),
        _count_tokens,
        "token long, spelling short, count long",
    )
    counts = checkpoint(
        partial_counts.groupBy("token").agg(
            expr("min(spelling) spelling"), expr("sum(count) count")
        )
    )
    totals = (
        counts.groupBy("spelling")
        .agg(expr("sum(count) n_tokens"), expr("count(*) n_distinct"))
        .toArrow()
    )
    prefix_buckets, n_tokens, n_distinct = (
        column.to_numpy() for column in totals.columns
    )
    lexicon = _build_lexicon(
        counts, np.bincount(prefix_buckets, n_tokens + n_distinct, N_SLOTS - OWN_SLOTS)
    )
    maxent = MaxEnt.untrained(contexts, lexicon.slot_mass, table_bits)
    for step in range(n_steps):
        maxent = _train_step(
            texts.filter(hash_bucket(n_steps, "doc_id") == step).select("text"),
            lexicon,
            maxent,
        )
    return LanguageModel(
        counts.drop("spelling"),
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        lexicon,
        maxent,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and prefix bucket, and the number of tokens per text."""
    words = Words.of(texts, LOWER_CASE_TABLE)
    prefix_buckets = (words.prefixes(SPELLING_BYTES) * np.uint64(GOLDEN) >> 48) * (
        N_SLOTS - OWN_SLOTS
    ) >> 16
    tokens = np.insert(words.hashes().view(np.int64), words.first_word[1:], END_TOKEN)
    return (
        tokens,
        np.insert(prefix_buckets.astype(np.int16), words.first_word[1:], 0),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    token_batches = (
        pa.record_batch(list(_tokenize(chunk["text"])[:2]), ["token", "spelling"])
        for chunk in iter_text_chunks(batches)
    )
    for batch in coalesce_batches(token_batches, TOKENS_PER_TALLY):
        counts = batch.group_by(["token", "spelling"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield {
            name.removesuffix("_all"): counts[name].combine_chunks()
            for name in counts.column_names
        }


def _build_lexicon(counts: DataFrame, prefix_mass: np.ndarray) -> Lexicon:
    """Build a lexicon from the most frequent token in each hash bucket.

    Slots are numbered by frequency, so each softmax class holds slots of similar frequency.
    """
    # Counts are integers, so a fraction derived from the token hash serves as a tie-breaker.
    sort_key = col("count") + col("token") / 2.0**65
    buckets = counts.groupBy(pmod("token", lit(LEXICON_CELLS)))
    vocab = buckets.agg(
        *(max_by(name, sort_key).alias(name) for name in counts.columns)
    ).select(*counts.columns)
    vocab = vocab.toArrow().sort_by([("count", "descending"), ("token", "ascending")])
    tokens, prefix_buckets, token_counts = (
        vocab[name].to_numpy() for name in ("token", "spelling", "count")
    )

    dedicated_mass = np.ones(OWN_SLOTS)
    n_dedicated = min(OWN_SLOTS, len(tokens))
    dedicated_mass[:n_dedicated] += token_counts[:n_dedicated]
    shared_mass = (
        prefix_mass
        + 1
        - np.bincount(
            prefix_buckets[:n_dedicated], dedicated_mass[:n_dedicated], len(prefix_mass)
        )
    )
    descending_order = np.argsort(-shared_mass, kind="stable")
    prefix_slots = (OWN_SLOTS + np.argsort(descending_order)).astype(np.int16)
    broadcast_vocab = counts.sparkSession.sparkContext.broadcast(
        (tokens, token_counts) if n_dedicated else np.zeros((2, 1), dtype=np.int64)
    )
    return Lexicon(
        broadcast_vocab,
        prefix_slots,
        np.append(dedicated_mass, shared_mass[descending_order]),
    )


def _train_step(texts: DataFrame, lexicon: Lexicon, start: MaxEnt) -> MaxEnt:
    """Train on each partition and average the weight deltas, weighted by each weight row's update count.

    The deltas are merged by tree aggregation with bounded fan-in.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = replace(
            start, weights=start.weights.copy(), visits=start.visits.copy()
        )
        for chunk in iter_text_chunks(batches):
            _, slots, _, n_tokens = lexicon.read(chunk["text"])
            local_model.learn(slots, n_tokens)
        if (visits := local_model.visits - start.visits).any():
            yield _serialize_shards(
                range(WEIGHT_SHARDS),
                visits,
                (local_model.weights - start.weights) / WEIGHT_UNIT,
            )

    n_tasks = n_merges = max(
        texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism
    )
    updates = map_partitions(
        repartition_across_cores(texts), train_partition, _SHARD_SCHEMA
    )
    while n_merges > 1:
        n_merges = math.ceil(n_merges / TASKS_PER_MERGE)
        groups = updates.withColumn("merge", hash_bucket(n_merges, "visits")).groupBy(
            "shard", "merge"
        )
        updates = groups.applyInArrow(_average_updates, _SHARD_SCHEMA)
    trained = replace(start, weights=start.weights.copy(), visits=start.visits.copy())
    for shard, visits, deltas in _deserialize_shards(updates.toArrow().to_batches()):
        np.split(trained.visits, WEIGHT_SHARDS)[shard] += visits // n_tasks
        np.split(trained.weights, WEIGHT_SHARDS)[shard] += deltas * np.float32(
            WEIGHT_UNIT
        )
    return trained


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the weighted average of one shard's deltas.

    Deltas are quantized to integers, so their sum does not depend on aggregation order.
    """
    total_visits, weighted_sum = 0, 0
    for shard, visits, deltas in _deserialize_shards(batches):
        total_visits = total_visits + visits
        weighted_sum = weighted_sum + visits[:, None] * deltas
    yield pa.record_batch(
        _serialize_shards(
            [shard], total_visits, weighted_sum / np.maximum(total_visits, 1)[:, None]
        )
    )


def _serialize_shards(
    shards: Sequence[int], visits: np.ndarray, changes: np.ndarray
) -> Columns:
    return {
        "shard": list(shards),
        "visits": [part.tobytes() for part in np.split(visits, len(shards))],
        "changes": [
            part.tobytes()
            for part in np.split(np.rint(changes).astype(np.int16), len(shards))
        ],
    }


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            deltas = np.frombuffer(row["changes"], np.int16).reshape(-1, WIDTH)
            yield row["shard"], np.frombuffer(row["visits"], np.int64), deltas
