"""Test the file readers and CLI against text files on disk. All data is synthetic."""

import re
from pathlib import Path

import pytest

from tallyfit.cli import main
from tallyfit.plans import exams
from tallyfit.sources.files import (
    find_file,
    read_csv,
    read_file_lines,
    read_movie_file,
    read_rating_file,
)
from tallyfit.storage import OutputFolder
from tests import made_up
from tests.support import assert_same_rows, read_records


@pytest.fixture
def tiny_splits(spark):
    """Split each file into many input partitions to simulate reading large files."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def movie_folder(tmp_path):
    folder = tmp_path / "movies"
    folder.mkdir()
    (folder / "u.data").write_text(
        "1\t10\t5\t0\n1\t20\t3\t0\n2\t10\t4\t0\n2\t30\t2\t\n3\t20\t2\t0\n3\t30\t4\t7\n"
    )
    (folder / "u.item").write_bytes(
        b'10|Ten|x|0\n20|"A | ""B"""|x|1\n30|Caf\xe9 (1995)|x|0\n40||x|0\n'
    )
    return folder


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args, output="output") -> OutputFolder:
        main([*map(str, args), "--output", str(tmp_path / output)])
        return OutputFolder(spark, str(tmp_path / output))

    return run_command


def test_reads_rating_and_movie_files(spark, movie_folder):
    ratings_df = read_rating_file(spark, f"{movie_folder}/u.data")
    assert_same_rows(
        ratings_df.where("user_id = 2"), [(3, 2, 10, 4.0, 0), (4, 2, 30, 2.0, None)]
    )
    expected_titles = [(10, "Ten"), (20, 'A | "B"'), (30, "Café (1995)"), (40, None)]
    assert_same_rows(read_movie_file(spark, f"{movie_folder}/u.item"), expected_titles)


def test_read_csv_infers_schema_and_assigns_ids_in_file_order(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "b.csv").write_text("other\n1\n")
    csv_body = "".join(f'{n},{n / 2 or "NA"},"a, ""b"""\n' for n in range(60))
    (tmp_path / "Z.csv").write_text("n,Income (k$),note\n" + csv_body)
    df = read_csv(spark, find_file(spark, str(tmp_path)), "id")
    assert df.dtypes == [
        ("n", "int"),
        ("Income (k$)", "double"),
        ("note", "string"),
        ("id", "bigint"),
    ]
    assert_same_rows(df, [(n, n / 2 or None, 'a, "b"', n + 1) for n in range(60)])
    with pytest.raises(FileNotFoundError, match="no z.csv"):
        find_file(spark, str(tmp_path), "z.csv")


def test_read_file_lines_preserves_raw_bytes(spark, made_up_dir, tmp_path, tiny_splits):
    lines = [
        line
        for line in read_records(made_up_dir, "file_lines")
        if line["feed"] in ("ratings", "movies")
    ]
    for line in lines:
        line["folder"] = tmp_path / f"in + {line['folder']}"
        line["folder"].mkdir(exist_ok=True)
        with open(line["folder"] / line["file_name"], "ab") as file:
            file.write(line["line_bytes"] + b"\n")
    expected = sorted(
        (f"file:{x['folder']}", x["file_name"], x["line_no"], x["line_bytes"])
        for x in lines
    )
    actual_df = read_file_lines(spark, f"{tmp_path}/in*", "mixed")
    assert_same_rows(
        actual_df,
        [(line_id, "mixed", *line) for line_id, line in enumerate(expected, start=1)],
    )


def test_recommend_and_evaluate_from_text_files(run, movie_folder):
    output = run(
        "recommend",
        "--log",
        movie_folder,
        "--catalogue",
        movie_folder / "u.item",
        "--method",
        "item_based",
    )
    recs_df = output.table("recommendations").read()
    assert_same_rows(
        recs_df.where("user_id = 1"),
        [(1, 1, 30, "Café (1995)", 3.720485)],
        tolerance=1e-6,
    )
    precision_df = (
        run("evaluate", "--log", movie_folder, "--method", "svd", "--k", 2)
        .table("precision")
        .read()
    )
    assert precision_df.columns[-1] == "precision_at_2" and precision_df.first()[
        :2
    ] == (4, 2)
    even_split_output = run(
        "evaluate",
        "--log",
        movie_folder,
        "--method",
        "item_based",
        "--test-share",
        0.5,
        "--seed",
        7,
    )
    assert even_split_output.table("precision").read().first()[:2] == (3, 3)


def test_recommend_for_single_user(run, movie_folder):
    input_args = ["--log", movie_folder, "--catalogue", movie_folder]
    output = run(
        "recommend",
        *input_args,
        "--method",
        "item_based",
        "--pick",
        "Ten",
        2,
        "--pick",
        "Unknown",
        5,
        "--k",
        1,
    )
    assert_same_rows(
        output.table("recommendations").read(), [(1, 1, 20, 'A | "B"', 2.0)]
    )


def test_train_from_csv_files_and_score(spark, run, made_up_dir, tmp_path):
    (tmp_path / "delivery").mkdir()
    csv_body = "".join(f"{hours},{hours % 3},{50 + 2 * hours}\n" for hours in range(20))
    (tmp_path / "delivery" / "scores.csv").write_text(
        "Hours_Studied,Sleep_Hours,Exam_Score\n" + csv_body
    )
    single_file_output = run(
        "train-exam",
        "--students",
        tmp_path / "delivery",
        "--extras",
        "sleep_hours",
        "absent",
        output="one",
    )
    assert exams.load_models(spark, single_file_output.path)[
        "poly"
    ].scaler.features == ("hours_studied", "sleep_hours")
    pooled_output = run(
        "train-exam-from-files", "--folders", tmp_path / "deliv*", output="pooled"
    )
    output = run(
        "score-exam",
        "--model",
        pooled_output.path,
        "--requests",
        f"{made_up_dir}/score_requests.parquet",
    )
    assert_same_rows(
        output.table("answers").read().where("request_id = 0"),
        [(0, "linear", 74.0, None)],
    )
    output = run(
        "score-exam", "--model", pooled_output.path, "--field", "hours_studied", "1.5"
    )
    assert_same_rows(output.table("answers").read(), [(1, "linear", 53.0, None)])


def test_train_from_files_respects_extras_test_share_and_seed(spark, run, tmp_path):
    (tmp_path / "delivery").mkdir()
    csv_body = "".join(
        f"{hours},{hours % 3},{50 + 2 * hours + 5 * (hours % 3)}\n"
        for hours in range(20)
    )
    (tmp_path / "delivery" / "scores.csv").write_text(
        "Hours_Studied,Sleep_Hours,Exam_Score\n" + csv_body
    )
    train_args = [
        "--folders",
        tmp_path / "delivery",
        "--extras",
        "sleep_hours",
        "--test-share",
        0.4,
    ]
    holdout_ids = []
    for seed in (1, 2):
        output = run(
            "train-exam-from-files", *train_args, "--seed", seed, output=f"seed{seed}"
        )
        holdout_ids.append(
            {row.line_id for row in output.table("test_predictions").read().collect()}
        )
    assert exams.load_models(spark, output.path)["linear"].scaler.features == (
        "hours_studied",
        "sleep_hours",
    )
    assert output.table("metrics").read().toPandas().mse.max() < 1e-12
    assert (
        len(holdout_ids[0]) == len(holdout_ids[1]) == 8
        and holdout_ids[0] != holdout_ids[1]
    )


def test_segment_shoppers_from_csv(run, tmp_path):
    csv_body = "".join(
        f"{i},{20 + 80 * (i % 2) + i / 50},{10 + 70 * (i % 2)}\n" for i in range(1, 21)
    )
    (tmp_path / "Mall_Customers.csv").write_text(
        "CustomerID,Annual Income (k$),Spending Score (1-100)\n" + csv_body
    )
    labelled_df = (
        run("segment", "--shoppers", tmp_path, "--max-segments", 4)
        .table("shoppers")
        .read()
    )
    expected = [(i, 2, i % 2, 1 - i % 2) for i in range(1, 21)]
    assert_same_rows(
        labelled_df.select("shopper_id", "k", "segment", "density_cluster"), expected
    )


def test_train_classifier_from_csv_and_classify(run, made_up_dir, tmp_path):
    plots_df = (
        made_up.forest_plots()
        .to_pandas()
        .drop(columns="plot_id")
        .rename(columns=str.title)
    )
    plots_df[20:].to_csv(tmp_path / "plots.csv")
    model_output = run(
        "train-cover",
        "--plots",
        tmp_path / "plots.csv",
        "--trees",
        4,
        "--depth",
        3,
        output="model",
    )
    tables_by_flag = {
        "--requests": "cover_requests",
        "--soil-types": "soil_types",
        "--cover-types": "cover_types",
    }
    input_args = (
        f"{flag}={made_up_dir}/{name}.parquet" for flag, name in tables_by_flag.items()
    )
    output = run("classify-cover", "--model", model_output.path, *input_args)
    assert_same_rows(
        output.table("answers").read().where("request_id = 0"), [(0, 0, "Tree 1", None)]
    )


def test_run_job_by_name(run, made_up_dir, tmp_path):
    assert (
        run("run", "exam_score_histogram", "--data", made_up_dir)
        .table("result")
        .read()
        .count()
        == 20
    )
    assert (
        run("run", "rating_cells", "--data", made_up_dir)
        .table("quarantine")
        .read()
        .count()
        == 8
    )
    with pytest.raises(SystemExit, match="no input at"):
        run("run", "rating_cells", "--data", tmp_path / "absent")
