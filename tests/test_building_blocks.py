"""Tests for parsing, train/test splits, joins, ranking, summaries and table storage."""

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from tallyfit.functions.features import design_row, one_hot
from tallyfit.functions.numbers import parse_integer, parse_number
from tallyfit.operators import joins, split
from tallyfit.operators.prepare import columns_with_prefix
from tallyfit.operators.ranking import number_rows, top_k, top_k_per_group
from tallyfit.operators.split import train_test_split
from tallyfit.operators.summaries import compute_histogram
from tallyfit.storage import (
    OutputFolder,
    Table,
    checkpoint,
    shared_folder,
    table,
    workspace,
)
from tests import brute_force, made_up
from tests.support import assert_same_rows, expected_holdout_ids, physical_plan


def test_number_parsing_matches_reference(spark):
    rng = np.random.default_rng(13)
    fuzz_cases = [
        "".join(rng.choice(list("0019.+-eE \td"), rng.integers(1, 7)))
        for _ in range(3_000)
    ]
    edge_cases = [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 50_000 + "x"]
    texts = [
        *made_up.VALID_NUMBER_STRINGS,
        *made_up.INVALID_NUMBER_STRINGS,
        *fuzz_cases,
        *edge_cases,
    ]
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [
        (text, brute_force.number(text), brute_force.integer(text)) for text in texts
    ]
    assert_same_rows(
        input_df.select("text", parse_number("text"), parse_integer("text")),
        expected,
        tolerance=0,
    )


def test_feature_expressions(spark):
    terms = array(*design_row([lit(2), lit(3)], degree=2))
    row = spark.range(1).select(terms, one_hot(lit(2), 4), one_hot(lit(4), 4)).first()
    assert tuple(row) == ([1, 2, 3, 4, 9, 6], [0, 0, 1, 0], None)
    flags_df = spark.range(1).selectExpr("0 soil_10", "0 soil_2", "0 other")
    assert columns_with_prefix(flags_df, "soil_") == ["soil_2", "soil_10"]


@pytest.mark.parametrize("n_rows", [0, 1, 5, 11, 15, 4_000])
def test_split_returns_expected_sizes_and_rows(spark, n_rows):
    result = train_test_split(spark.range(-3, n_rows - 3).repartition(3), "id")
    assert {row.id for row in result.test.collect()} == expected_holdout_ids(
        range(-3, n_rows - 3)
    )
    assert (result.n_train, result.n_test) == (result.train.count(), (n_rows + 4) // 5)


@pytest.mark.parametrize(
    "lopsided", ["true", "md5(concat('42:', id)) < '1'", "md5(concat('42:', id)) > 'e'"]
)
def test_multi_pass_split_handles_skewed_digests(spark, monkeypatch, lopsided):
    monkeypatch.setattr(split, "MAX_LISTED_DIGESTS", 3)
    monkeypatch.setattr(split, "DIGITS_PER_PASS", 1)
    df = spark.range(9_000).filter(lopsided)
    expected = expected_holdout_ids(row.id for row in df.collect())
    assert {row.id for row in train_test_split(df, "id").test.collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, monkeypatch, how):
    facts_df = spark.range(900).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END) AS key"
    )
    lookup_df = spark.range(30).selectExpr("id % 20 AS key", "string(id) AS name")
    assert "Broadcast" in physical_plan(
        joins.lookup_join(facts_df, lookup_df, "key", how)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    salted_df = joins.lookup_join(facts_df, lookup_df, "key", how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


def test_rankings_round_scores_and_put_nulls_last(spark):
    scores = [(0, 4, None), (0, 3, 1 + 1e-12), (0, 2, 1.0), (0, 1, 0.5), (0, 5, None)]
    scores_df = spark.createDataFrame(scores, "g int, id int, score double")
    expected = [(1, 2), (2, 3), (3, 1), (4, 4)]
    assert_same_rows(top_k(scores_df, "score", "id", 4).select("rank", "id"), expected)
    assert_same_rows(
        top_k_per_group(scores_df, ["g"], "score", "id", 4).select("rank", "id"),
        expected,
    )


@pytest.mark.parametrize("at_most", [None, 5_000])
def test_row_numbers_are_consecutive_across_range_partitions(spark, at_most):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys_df = spark.range(5_000).selectExpr("-3 * id AS key")
    numbered_df = number_rows(keys_df, ["key"], "number", start=10, at_most=at_most)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(numbered_df, [(3 * (i - 4_999), i + 10) for i in range(5_000)])


@pytest.mark.parametrize(
    ("values", "filled"),
    [([0, 5, 10], [1, 11, 20]), ([0, 0.3, 2], [1, 4, 20]), ([4], [11])],
)
def test_histogram_bin_edges(spark, values, filled):
    histogram_df = compute_histogram(
        spark.createDataFrame([(float(value),) for value in values], "x double"), "x"
    )
    assert_same_rows(
        histogram_df.select("bin_no", "n_rows"),
        [(bin_no, filled.count(bin_no)) for bin_no in range(1, 21)],
    )


def test_table_reads_only_committed_writes_and_retains_old_files(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    target_table.replace(spark.range(3))
    initial_files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stopped"):
        target_table.replace(
            spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) AS id")
        )
    assert target_table.read().count() == 3
    target_table.replace(spark.range(1))
    for _ in range(2):
        target_table.append(spark.range(7, 8), version=9)
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(0,), (7,)])
    assert target_table.read(as_of=0).count() == 3 and initial_files <= set(
        tmp_path.rglob("*")
    )


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MAX_UNMERGED_UPSERTS", 3)
    target_table = Table(spark, str(tmp_path), key=["id"])
    expected = {}
    for version in range(6):
        ids = range(version, 12, version + 1) if version else range(5_000)
        target_table.upsert(
            spark.range(ids.start, ids.stop, ids.step, 1).withColumn(
                "seen", lit(version)
            )
        )
        expected |= dict.fromkeys(ids, version)
        assert_same_rows(target_table.read(), expected.items())
    assert [
        folder.rpartition("/")[2][9] for folder in target_table.superseded_folders()
    ] == ["1", "2", "3"]


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark).startswith(f"file:{checkpoint_dir}/") and OutputFolder(
        spark
    ).path.startswith(f"file:{checkpoint_dir}/")
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._create_temp_dir(master)
