"""Pipeline that converts raw documents into a tokenized training mix.

Removes toxic documents, then near duplicates, then passages duplicated from an earlier document. The remaining
documents are resampled by source weight and tokenized. Each stage writes Parquet output that the next stage reads.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length

from tallyfit.llm import bpe
from tallyfit.llm.jobs import (
    SOURCE_WEIGHTS,
    load_default_vocabulary,
    with_token_digests,
)
from tallyfit.llm.memory import release_session_memory
from tallyfit.llm.minhash import MinHash
from tallyfit.llm.mixing import cycling_weights, mix_sources
from tallyfit.llm.near_duplicates import remove_near_duplicates
from tallyfit.llm.substring_dedup import deduplicate_passages
from tallyfit.llm.toxicity import fit_toxicity_model, remove_toxic_documents
from tallyfit.session import build_session
from tallyfit.sources.tables import read_table
from tallyfit.storage import OutputFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Release memory before a stage runs, so that usage does not accumulate in the shared session."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_session_memory(spark)
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_memory_release
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return remove_toxic_documents(docs, model)


@_with_memory_release
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return remove_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


@_with_memory_release
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and update ``n_chars`` if present."""
    deduped = deduplicate_passages(docs, min_words=50)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        coalesce(length("text").cast(deduped.schema["n_chars"].dataType), "n_chars"),
    )


@_with_memory_release
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, targeting the same total word count. Each document appears zero to three times."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS), max_copies=3)


@_with_memory_release
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text."""
    vocabulary = load_default_vocabulary()
    return with_token_digests(bpe.encode_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage handles nulls, blank text and duplicate rows as documented by its operator, passes extra columns through,
    and returns empty output for empty input. Without ``output_dir``, tables are written to the session's shared folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = OutputFolder(spark, output_dir)
    for name, stage in STAGES:
        docs = output.table(name).replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    options = parser.parse_args()
    run(build_session(), options.data, options.output).agg(
        count("*"), F.sum("n_tokens")
    ).show()
