"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lowercased word without ASCII punctuation, or a short byte prefix of one, which lets inflections of the
same insult share weights. The model learns pairwise interactions as well as per-term weights, so an insult that
co-occurs with a mention of a group can contribute more than the two terms do separately.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, make_valid_utf8, signum, when

from tallyfit.functions.ragged import find_equal_runs, find_in_sorted, numbered
from tallyfit.llm.factorization_machine import FactorizationMachine
from tallyfit.llm.kernels import (
    Columns,
    map_chunks,
    map_partitions,
    iter_text_chunks,
    make_text_udf,
)
from tallyfit.llm.labelled import sample_ids_by_class, get_texts_by_id
from tallyfit.llm.logistic import sigmoid
from tallyfit.llm.words import NO_PUNCTUATION_TABLE, Words, mix, row_sums
from tallyfit.session import repartition_across_cores
from tallyfit.storage import checkpoint

DEFAULT_THRESHOLD = 0.5
STEM_BYTES = (4, 5, 6, 7)
MAX_TERM_COUNT = 4
N_DISCRIMINATIVE_TERMS = 1536
N_COMMON_TERMS = 256
MIN_G_STATISTIC = 15.0
TOXIC_WEIGHT = 2.0
FILTER_CELLS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes and a factorization machine fitted on their counts."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored from the bias term only."""

        def predict_proba(texts: pa.Array) -> np.ndarray:
            return sigmoid(
                self.machine.margins(term_counts(texts, self.terms).astype(np.float64))
            ).round(12)

        return make_text_udf(predict_proba, "double")(make_valid_utf8(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_per_class: int = 10_000,
    n_factors: int = 8,
) -> ToxicityModel:
    """Fit a model on at most ``max_per_class`` documents per class of ``label_col``, sampled by a hash of their id.

    Terms are counted on the executors, and ``max_per_class`` bounds the size of the collected feature matrix. Toxic
    documents get double weight, which biases borderline texts towards rejection. Unless both classes are present,
    the model returns a constant score, which is high only if all labels are 1.
    """
    non_toxic_ids, toxic_ids = sample_ids_by_class(labels, label_col, max_per_class)
    sample = checkpoint(get_texts_by_id(docs, {*non_toxic_ids, *toxic_ids}))
    toxic_ids = np.array(toxic_ids, dtype=np.int64)
    sample = sample.withColumn("text", make_valid_utf8("text"))
    targets = np.isin(
        np.sort(sample.select("doc_id").toArrow()["doc_id"].to_numpy()), toxic_ids
    )
    if targets.all() or not targets.any():
        machine = FactorizationMachine(
            np.array([2.0 if targets.any() else -2.0]), np.zeros(0), np.zeros((0, 0))
        )
        return ToxicityModel(np.zeros(0, dtype=np.int64), machine)
    terms, scales = _select_terms(sample, toxic_ids, int(targets.sum()), len(targets))

    def encode(chunk: pa.RecordBatch) -> Columns:
        rows = term_counts(chunk["text"], terms)
        return {
            "doc_id": chunk["doc_id"],
            "counts": [zlib.compress(sparse_row) for sparse_row in rows],
        }

    features = np.empty((len(targets), len(terms)), dtype=np.uint8)
    encoded = (
        map_chunks(sample, encode, "doc_id long, counts binary")
        .toArrow()
        .sort_by("doc_id")
    )
    for row, counts in zip(features, encoded["counts"], strict=True):
        row[:] = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(features, targets, scales, n_factors, TOXIC_WEIGHT),
    )


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, keeping all columns. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)


def term_counts(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Return the document-term matrix for sorted ``terms``. Counts are capped, not diluted by length normalization."""
    hash_filter = np.zeros(FILTER_CELLS, dtype=bool)
    hash_filter[terms & (FILTER_CELLS - 1)] = True
    flat_indices = []
    for hashes, counts in _iter_term_hashes(texts):
        candidates = np.flatnonzero(hash_filter[hashes & (FILTER_CELLS - 1)])
        term_idx, in_vocab = find_in_sorted(terms, hashes[candidates])
        flat_indices.append(
            (
                np.searchsorted(counts.cumsum(), candidates, side="right") * len(terms)
                + term_idx
            )[in_vocab]
        )
    flat_counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * len(terms)
    )
    return (
        np.minimum(flat_counts, MAX_TERM_COUNT)
        .astype(np.uint8)
        .reshape(len(texts), len(terms))
    )


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened term hashes and per-text term counts, first for whole words and then for each stem length."""
    words = Words.of(pc.utf8_lower(texts), NO_PUNCTUATION_TABLE)
    yield words.hashes().view(np.int64), words.counts
    prefixes = words.prefixes(8)
    for n_bytes in STEM_BYTES:
        is_longer = words.lengths > n_bytes
        stems = prefixes[is_longer] & np.uint64(256**n_bytes - 1)
        yield mix(stems).view(np.int64), row_sums(is_longer, words.counts)


def _select_terms(
    sample: DataFrame, toxic_ids: np.ndarray, n_toxic: int, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the terms most predictive of toxicity, plus the most frequent words, which may matter only in interactions.

    Returns the terms and the expected scale of each weight, based on its log-count ratio (Wang and Manning, 2012).
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            is_toxic = np.isin(chunk["doc_id"].to_numpy(), toxic_ids)
            for term_type, (hashes, counts) in enumerate(
                _iter_term_hashes(chunk["text"])
            ):
                terms, term_codes = numbered(hashes)
                flat_indices = np.sort(
                    term_codes * len(chunk) + np.repeat(np.arange(len(chunk)), counts)
                )
                run_starts, freqs = find_equal_runs(flat_indices)
                (term_idx, row_idx), freqs = np.divmod(
                    flat_indices[run_starts], len(chunk)
                ), np.minimum(freqs, MAX_TERM_COUNT)
                sums = {
                    "n_all": np.bincount(term_idx, freqs),
                    "n_toxic": np.bincount(term_idx, freqs * is_toxic[row_idx]),
                }
                yield {
                    "term": terms,
                    "is_word": np.full(len(terms), term_type == 0),
                    **sums,
                }

    toxic_rate = n_toxic / n_docs
    successes = col("n_toxic")
    trials = col("n_all")
    log_ratio = log(
        (successes / toxic_rate + 1) / ((trials - successes) / (1 - toxic_rate) + 1)
    )
    g_stat = _g_statistic(
        successes, trials, MAX_TERM_COUNT * n_toxic, MAX_TERM_COUNT * n_docs
    )
    partial_counts = map_partitions(
        repartition_across_cores(sample),
        count_terms,
        "term long, is_word boolean, n_all long, n_toxic long",
    )
    term_stats = partial_counts.groupBy("term", "is_word").agg(
        F.sum(trials).alias("n_all"), F.sum(successes).alias("n_toxic")
    )
    score_cols = {
        "evidence": g_stat * signum(log_ratio),
        "scale": F.abs(log_ratio) / 4 + 0.01,
    }
    term_stats = checkpoint(term_stats.filter(trials > 1).withColumns(score_cols))
    discriminative = term_stats.filter(col("evidence") >= MIN_G_STATISTIC).orderBy(
        desc("evidence"), "term"
    )
    common = term_stats.filter("is_word").orderBy(desc("n_all"), "term")
    selected = sorted(
        {
            (row.term, row.scale)
            for row in discriminative.take(N_DISCRIMINATIVE_TERMS)
            + common.take(N_COMMON_TERMS)
        }
    )
    return np.array([term for term, _ in selected], dtype=np.int64), np.array(
        [scale for _, scale in selected]
    )


def _g_statistic(
    successes: Column, trials: Column, total_successes: int, total_trials: int
) -> Column:
    """Compute the likelihood-ratio statistic for independence of term occurrence and label (Dunning, 1993)."""

    def log_likelihood(count: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0.0)
            for n in (count, total - count)
        )

    alt_log_likelihood = log_likelihood(successes, trials) + log_likelihood(
        total_successes - successes, total_trials - trials
    )
    return 2 * (
        alt_log_likelihood - log_likelihood(lit(total_successes), lit(total_trials))
    )
