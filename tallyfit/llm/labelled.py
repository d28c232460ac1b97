"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyfit.llm.sampling import hash_sample
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.storage import checkpoint


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, non-binary labels and ids with conflicting labels."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("int").alias("label")
    )
    by_id = typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    return by_id.agg(
        expr("if(min(label) = max(label), min(label), NULL) AS label")
    ).dropna()


def sample_ids_by_class(
    labels: DataFrame, label_column: str, max_per_class: int
) -> tuple[list[int], list[int]]:
    """Return the negative and positive ids with valid labels, up to ``max_per_class`` of each, in hash order."""
    valid_labels = checkpoint(get_valid_labels(labels, label_column))
    samples = (
        hash_sample(valid_labels.filter(col("label") == label), max_per_class, "doc_id")
        for label in (0, 1)
    )
    negative_ids, positive_ids = (sample["doc_id"].to_pylist() for sample in samples)
    return negative_ids, positive_ids


def get_texts_by_id(docs: DataFrame, ids: set[int]) -> DataFrame:
    """Return one ``text`` per ``doc_id`` for a bounded set of ids, which is broadcast to avoid shuffling the corpus."""
    ids_df = broadcast(
        create_small_dataframe(docs.sparkSession, zip(sorted(ids)), "doc_id long")
    )
    matched_docs = docs.select(col("doc_id").cast("long"), "text").join(
        ids_df, "doc_id", "left_semi"
    )
    return matched_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
