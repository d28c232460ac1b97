"""Jobs that run the corpus operators on a directory of tables. Each processes a full table with per-row results."""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from tallyfit.llm import bpe
from tallyfit.llm.embedding_dedup import find_embedding_duplicates
from tallyfit.llm.kernels import Columns, map_partitions, make_text_udf
from tallyfit.llm.language_model import fit_language_model
from tallyfit.llm.minhash import MinHash
from tallyfit.llm.mixing import cycling_weights, plan_mix
from tallyfit.llm.near_duplicates import find_near_duplicate_groups
from tallyfit.llm.nearest_neighbours import VectorIndex
from tallyfit.llm.quality import score_by_labels
from tallyfit.llm.substring_dedup import remove_repeated_passages
from tallyfit.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_model
from tallyfit.llm.words import text_bytes
from tallyfit.session import repartition_across_cores
from tallyfit.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label vectors with cosine similarity >= 0.93."""
    result = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )
    return result.rows.withColumn("audited_recall", lit(result.recall))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is a multiple of 100. ``score`` is the distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    result = VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return result.rows.withColumnRenamed("distance", "score").withColumn(
        "audited_recall", lit(result.recall)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a maximum-entropy language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, n_folds=7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages repeated from an earlier document, and hash the other words."""

    def hash_texts(texts: pa.Array) -> list[str]:
        return [
            hashlib.sha256(b" ".join(text.split())).hexdigest()
            for text in text_bytes(texts)
        ]

    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        make_text_udf(hash_texts, "string")("text").alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return with_token_digests(encoded, vocabulary).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, min_percent=85),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on labels from three of four folds. The pass threshold is 0.7."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, n_folds=4)
    scored = score_by_labels(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), pass_mark=0.7
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on labels from four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, n_folds=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = repartition_across_cores(docs.select("doc_id", "text")).withColumn(
        "score", model.score("text")
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        cycling_weights(SOURCE_WEIGHTS),
        max_copies=3,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def with_token_digests(encoded: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids) and ``decoded_sha256`` to encoded documents."""

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            digests = [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch["ids"]
            ]
            columns = dict(zip(batch.column_names, batch.columns))
            yield {
                **columns,
                "n_tokens": batch["ids"].value_lengths(),
                "ids_sha256": digests,
            }

    decoded = encoded.withColumn(
        "decoded_sha256", sha2(bpe.decode("ids", vocabulary, encoded.sparkSession), 256)
    )
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    return map_partitions(decoded, add_digests, schema)
