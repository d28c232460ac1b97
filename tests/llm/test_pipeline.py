"""End-to-end tests for the corpus pipeline, using a corpus seeded with known cases for each stage."""

import hashlib
import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tallyfit.storage import OutputFolder
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    to_sorted_tuples,
    split_into_words,
)
from tests.support import write


def write_corpus(folder, rows, toxic_ids):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    columns = {
        "doc_id": ids,
        "text": texts,
        "source": pa.array(
            [["a", "b", None][i % 3] for i in range(len(rows))], pa.string()
        ),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
        **dict.fromkeys(CONFLICTING_COLUMNS, ids),
    }
    labels = pa.table(
        {
            "doc_id": range(200),
            "toxic": [int(doc_id in toxic_ids) for doc_id in range(200)],
        }
    )
    return write(folder, documents=pa.table(columns), labels=labels)


def test_each_stage_changes_only_the_expected_documents(spark, tmp_path):
    # All text is synthetic, including the toxic examples.
    rng = random.Random(5)
    texts, toxic_ids = {doc_id: generate_words(rng, 150) for doc_id in range(300)}, set(
        range(0, 300, 10)
    )
    for doc_id in toxic_ids:
        texts[doc_id] += rng.sample(["numbskull", "Blockhead!", "dunce", "nitwit"], 2)
    texts |= {
        301: texts[1],
        302: replace_random_words(rng, texts[2], 1),
        303: texts[3][20:80] + ["own", *generate_words(rng, 90)],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    rows += [*enumerate(EDGE_CASE_TEXTS, 400), (None, "no id")]
    data_dir = write_corpus(tmp_path / "in", rows + rows[5:6], toxic_ids)

    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    output = OutputFolder(spark, str(tmp_path / "out"))
    stage_dfs = [output.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    non_toxic, doc_deduped, passage_deduped, mixed = (df.collect() for df in stage_dfs)
    expected = {doc_id: text for doc_id, text in rows if doc_id not in toxic_ids}
    assert {row.doc_id for row in non_toxic} == set(expected)
    del expected[301], expected[302]
    assert to_sorted_tuples(row[:2] for row in doc_deduped) == to_sorted_tuples(
        expected.items()
    )
    expected[303] = " ".join(texts[303][60:])
    assert to_sorted_tuples(row[:2] for row in passage_deduped) == to_sorted_tuples(
        expected.items()
    )
    assert all(row.n_chars == len(row.text or "") for row in passage_deduped)

    assert set(mixed) <= set(passage_deduped) and max(Counter(mixed).values()) <= 3
    n_words = sum(len(split_into_words(row.text)) for row in passage_deduped)
    for weight, source in enumerate(["a", "b", None], start=1):
        assert (
            abs(
                sum(
                    len(split_into_words(row.text))
                    for row in mixed
                    if row.source == source
                )
                - n_words * weight / 6
            )
            < 100
        )
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.decoded_sha256) for row in result
    ) == to_sorted_tuples(digests)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {1})).collect() == []
