"""Document quality scoring with a Bradley-Terry model of pairwise preferences.

A document's strength is a linear function of its text features, and the log odds that one document is preferred to
another equal the difference of their strengths. Strengths are only relative, so the threshold between low and high
quality is set at a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from tallyfit.functions.ragged import lists_to_matrix, find_in_sorted
from tallyfit.llm.kernels import make_text_udf
from tallyfit.llm.labelled import sample_ids_by_class, get_texts_by_id, get_valid_labels
from tallyfit.llm.logistic import fit_logistic, sigmoid
from tallyfit.llm.sampling import hash_sample
from tallyfit.llm.text_features import extract_text_features
from tallyfit.session import repartition_across_cores
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.storage import checkpoint

MAX_PAIRS = 30_000
RIDGE_PER_PAIR = 3e-5
STRENGTH_STEP = 1e-3


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per text feature."""

    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the full text's strength in integer units of ``STRENGTH_STEP``. Null text is treated as empty."""
        return make_text_udf(
            lambda texts: np.rint(
                extract_text_features(texts) @ self.weights / STRENGTH_STEP
            ),
            "long",
        )(text)


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on a hash sample of at most ``max_pairs`` (``winner_id``, ``loser_id``) pairs.

    Minimises logistic loss on the difference between the two texts' features. Pairs with a null or unknown id are
    skipped. If there are no pairs, all texts get the same strength.
    """
    pairs = preferences.selectExpr(
        "bigint(winner_id) AS winner_id", "bigint(loser_id) AS loser_id"
    ).dropna()
    pair_ids = np.array(
        [
            column.to_numpy()
            for column in hash_sample(pairs, max_pairs, *pairs.columns).columns
        ]
    )
    features_udf = make_text_udf(
        lambda texts: list(extract_text_features(texts)), "array<double>"
    )
    doc_features = get_texts_by_id(docs, set(pair_ids.ravel().tolist())).select(
        "doc_id", features_udf("text").alias("features")
    )
    doc_features = doc_features.toArrow().sort_by("doc_id")
    features = lists_to_matrix(
        doc_features["features"], extract_text_features(pa.array([""])).shape[1]
    )
    rows, is_known = find_in_sorted(doc_features["doc_id"].to_numpy(), pair_ids)
    winners, losers = rows[:, is_known.all(axis=0)]
    ridge = RIDGE_PER_PAIR * max(1, len(winners))
    return Ranker(
        fit_logistic(features[winners] - features[losers], np.ones(len(winners)), ridge)
    )


def score_by_quantile(
    docs: DataFrame, ranker: Ranker, poor_share: float, pass_mark: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= pass_mark``) for every row.

    The lowest-ranked ``poor_share`` of rows fail, or the closest fraction possible without splitting ties. The score
    is the Bradley-Terry win probability against a baseline, calibrated so that a document exactly at the threshold
    scores ``pass_mark``.
    """
    strengths = _compute_strengths(docs, ranker)
    return _strengths_to_scores(
        strengths, _quantile(*_histogram(strengths), poor_share), pass_mark
    )


def score_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    pass_mark: float = 0.7,
    max_per_class: int = 10_000,
) -> DataFrame:
    """Score like :func:`score_by_quantile`, training on at most ``max_per_class`` documents per label in ``column``.

    Training pairs prefer documents labelled 1 to random documents labelled 0. The low-quality fraction is estimated
    over the whole corpus by modelling the probability of label 0 as a function of strength. All rows pass unless
    both labels are present. Null and empty texts, null ids and duplicate rows are scored like any other row.
    """
    spark = docs.sparkSession
    rng = np.random.default_rng(0)
    negative_ids, positive_ids = sample_ids_by_class(labels, column, max_per_class)
    n_pairs = min(MAX_PAIRS, len(negative_ids) * len(positive_ids))
    pairs = zip(
        *(
            rng.permutation(np.resize(ids, n_pairs)).tolist()
            for ids in (positive_ids, negative_ids)
        )
    )
    strengths = _compute_strengths(
        docs,
        fit_ranker(
            docs, create_small_dataframe(spark, pairs, "winner_id long, loser_id long")
        ),
    )
    values, counts = _histogram(strengths)
    poor_share = (
        counts
        @ _estimate_low_quality_probability(
            strengths, get_valid_labels(labels, column), values
        )
        / max(1, counts.sum())
    )
    return _strengths_to_scores(
        strengths, _quantile(values, counts, poor_share), pass_mark
    )


def _compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    texts = repartition_across_cores(docs.select("doc_id", "text"))
    return checkpoint(texts.select("doc_id", ranker.strength("text").alias("strength")))


def _histogram(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct strengths and their counts.

    Features and weights are bounded, so the number of distinct quantised strengths is bounded too.
    """
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    return histogram["strength"].to_numpy(), histogram["count"].to_numpy()


def _estimate_low_quality_probability(
    strengths: DataFrame, labels: DataFrame, values: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on the strengths of all labelled documents and predict P(label = 0) at ``values``."""
    label_counts = (
        strengths.join(labels, "doc_id").groupBy("strength", "label").count().toArrow()
    )
    label_counts = label_counts.sort_by(
        [("strength", "ascending"), ("label", "ascending")]
    )
    strength, label, count = (column.to_numpy() for column in label_counts.columns)
    if label.all() or not label.any():
        return np.zeros(len(values))
    coefficients = fit_logistic(
        np.vander(strength * STRENGTH_STEP, 2), 1 - label, ridge=0.01, counts=count
    )
    return sigmoid(np.polyval(coefficients, values * STRENGTH_STEP))


def _quantile(values: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the threshold between observed strengths that comes closest to having ``fraction`` of rows below it."""
    thresholds = np.concatenate(
        [values[:1] - 0.5, (values[:-1] + values[1:]) / 2, values[-1:] + 0.5, [0.0]]
    )
    return float(
        thresholds[
            np.abs(np.append(0, counts.cumsum()) - fraction * counts.sum()).argmin()
        ]
    )


def _strengths_to_scores(
    strengths: DataFrame, threshold: float, pass_mark: float
) -> DataFrame:
    log_odds = (col("strength") - threshold) * STRENGTH_STEP + math.log(
        pass_mark / (1 - pass_mark)
    )
    score = 1 / (1 + exp(-log_odds))
    return strengths.select(
        "doc_id",
        score.alias("score"),
        (score >= pass_mark).cast("int").alias("predicted"),
    )
