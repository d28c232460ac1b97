"""Check least-squares regression against a NumPy solution using the full design matrix."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tallyfit.operators.regression import (
    NormalEquations,
    models_from_table,
    models_to_table,
)
from tallyfit.plans import exams
from tallyfit.storage import OutputFolder
from tallyfit.streaming.exams import stream_exam_scoring
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    expected_holdout_ids,
    read,
    read_records,
    write,
)

HABIT_FEATURES = ["hours_studied", "sleep_hours", "attendance"]
DEGREES = {"linear": 1, "poly": 2}


def split(
    students: pd.DataFrame, features, id_column="student_id"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    valid_df = students[
        np.isfinite(students[[*features, "exam_score"]].astype(float)).all(axis=1)
    ]
    is_test = valid_df[id_column].isin(expected_holdout_ids(valid_df[id_column]))
    return valid_df[~is_test], valid_df[is_test]


def build_design_matrix(
    df: pd.DataFrame, train: pd.DataFrame, features, degree
) -> np.ndarray:
    x_train = train[features].to_numpy(float)
    z = (
        (df[features].to_numpy(float) - x_train.mean(0))
        / np.where(np.ptp(x_train, axis=0) > 0, x_train.std(0), 1)
    ).T
    quadratic = [*z**2, *(a * b for a, b in itertools.combinations(z, 2))]
    return np.column_stack([np.ones(len(df)), *z, *(quadratic if degree == 2 else [])])


def weights(train, features, degree) -> np.ndarray:
    return np.linalg.pinv(
        build_design_matrix(train, train, features, degree), rcond=1e-10
    ) @ train.exam_score.to_numpy(float)


def compute_expected_metrics(
    train, test, features, degree
) -> tuple[float, float, float]:
    residuals = test.exam_score.to_numpy(float) - build_design_matrix(
        test, train, features, degree
    ) @ weights(train, features, degree)
    return (
        np.mean(residuals**2),
        np.mean(np.abs(residuals)),
        1 - np.mean(residuals**2) / test.exam_score.var(ddof=0),
    )


def test_weights_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0), (1.0, 2.0), (2.0, 5.0), (3.0, 10.0)], "`x (h.)` double, y double"
    )
    equations = NormalEquations.of(df, ["x (h.)", "x (h.)"], "y")
    assert equations.solve(1, [0]).weights == pytest.approx((4.5, 3.354102))
    assert equations.solve(2, [0]).weights == pytest.approx((3.25, 3.354102, 1.25))
    assert equations.solve(1).weights == pytest.approx((4.5, 1.677051, 1.677051))
    with pytest.raises(ValueError, match="1 or 2"):
        equations.solve(3)


@pytest.mark.parametrize(
    "hours",
    [[0.1] * 7, [0.1, 0.7, 0.7], [5.0], 1e6 + np.arange(9) / 10, [1, 2, 3, 5, 9e4]],
)
def test_degenerate_and_badly_scaled_features(spark, hours):
    train = pd.DataFrame(
        {
            "hours_studied": np.array(hours, float),
            "exam_score": 50.0 + np.arange(len(hours)) ** 2,
        }
    )
    model = NormalEquations.of(
        spark.createDataFrame(train), ["hours_studied"], "exam_score"
    ).solve(2)
    np.testing.assert_allclose(
        model.weights, weights(train, ["hours_studied"], 2), rtol=1e-6, atol=1e-6
    )


def test_merged_normal_equations_match_full_dataset(spark, made_up_dir):
    students_df, features = exams.filter_valid_students(
        exams.read_students(spark, made_up_dir), HABIT_FEATURES[1:]
    )
    conditions = [
        "true",
        "hours_studied < 15",
        "hours_studied BETWEEN 15 AND 399",
        "hours_studied > 399",
        "false",
    ]
    expected, *partials = (
        NormalEquations.of(students_df.where(condition), features, "exam_score")
        for condition in conditions
    )
    merged = NormalEquations.from_table(sum(partials[1:], partials[0]).to_table(spark))
    np.testing.assert_allclose(merged.gram, expected.gram, atol=1e-8)
    np.testing.assert_allclose(merged.moments, expected.moments)
    np.testing.assert_allclose(merged.scaler.deviations, expected.scaler.deviations)


def test_model_table_matches_numpy_and_round_trips(spark, data_dir, tmp_path):
    train, _ = split(read(data_dir, "students"), HABIT_FEATURES)
    terms = [
        "bias",
        *HABIT_FEATURES,
        *(f"{name}^2" for name in HABIT_FEATURES),
        *map("*".join, itertools.combinations(HABIT_FEATURES, 2)),
    ]
    feature_stats = {
        name: (train[name].mean(), train[name].std(ddof=0)) for name in HABIT_FEATURES
    }
    expected = [
        (
            model,
            term_index,
            term,
            degree,
            weight,
            *feature_stats.get(term, (None, None)),
        )
        for model, degree in DEGREES.items()
        for term_index, (term, weight) in enumerate(
            zip(terms, weights(train, HABIT_FEATURES, degree))
        )
    ]
    assert_same_rows(
        exams.exam_model_table(spark, data_dir, str(tmp_path)), expected, tolerance=1e-8
    )
    models = exams.load_models(spark, str(tmp_path))
    assert models_from_table(models_to_table(spark, models)) == models


def test_duplicate_features_share_weight_equally(spark, data_dir):
    features = ["hours_studied", "hours_studied", "attendance"]
    train, _ = split(read(data_dir, "students"), features)
    assert_same_rows(
        exams.exam_collinear_fit(spark, data_dir),
        enumerate(weights(train, features, 1)),
    )


def test_feature_set_comparison(spark, data_dir):
    train, test = split(
        read(data_dir, "students"), ["hours_studied", *exams.ALL_EXTRA_FEATURES]
    )
    extra_feature_sets = (
        extras
        for size in range(5)
        for extras in itertools.combinations(exams.ALL_EXTRA_FEATURES, size)
    )
    expected = [
        (
            ",".join(subset),
            model,
            *compute_expected_metrics(train, test, subset, degree),
        )
        for subset in (["hours_studied", *extras] for extras in extra_feature_sets)
        for model, degree in DEGREES.items()
    ]
    assert_same_rows(
        exams.exam_feature_set_comparison(spark, data_dir), expected, tolerance=1e-8
    )


def test_training_from_files(spark, data_dir, tmp_path):
    column_parsers = {
        "Hours_Studied": brute_force.number,
        "Exam_Score": brute_force.number,
    }
    parsed_rows = brute_force.parse_csv_feed(
        read_records(data_dir, "file_lines"), "students", column_parsers
    )
    parsed_df = pd.DataFrame(
        parsed_rows, columns=["line_id", "hours_studied", "exam_score", "status"]
    )
    train, test = split(parsed_df, ["hours_studied"], "line_id")
    split_sizes = len(train), len(test)
    expected = [
        (
            model,
            *split_sizes,
            *compute_expected_metrics(train, test, ["hours_studied"], degree),
        )
        for model, degree in DEGREES.items()
    ]
    assert_same_rows(
        exams.train_exam_models_from_files(spark, data_dir, str(tmp_path)), expected
    )
    output = OutputFolder(spark, str(tmp_path))
    assert output.table("quarantine").read().count() == (parsed_df.status != "ok").sum()
    assert output.table("test_predictions").read().count() == 2 * len(test)


def test_streaming_requests_are_scored_with_three_features(spark, data_dir):
    train, _ = split(read(data_dir, "students"), HABIT_FEATURES)
    requests_df = read(data_dir, "score_requests").drop_duplicates("request_id")
    features_df = requests_df[HABIT_FEATURES].map(brute_force.number).astype(float)
    scores = {
        name: build_design_matrix(features_df, train, HABIT_FEATURES, degree)
        @ weights(train, HABIT_FEATURES, degree)
        for name, degree in DEGREES.items()
    }
    expected = []
    for i, request in enumerate(requests_df.itertuples()):
        model = "linear" if request.model_choice == "linear" else "poly"
        response = (
            (None, "bad_number")
            if features_df.iloc[i].isna().any()
            else (scores[model][i], None)
        )
        expected.append((request.request_id, model, *response))
    assert_same_rows(stream_exam_scoring(spark, data_dir), expected, tolerance=1e-8)


def test_undefined_metrics_are_null(spark, tmp_path):
    single_row_dir = write(
        tmp_path / "alone",
        students=made_up.make_student_table([(1, 5, 80, 7, 70, 1, 60)]),
    )
    assert_same_rows(
        exams.train_exam_models(spark, single_row_dir),
        [(model, 0, 1, None, None, None) for model in DEGREES],
    )
    constant_score_table = made_up.make_student_table(
        [(1, hours, 80, 7, 70, 1, 60.1) for hours in range(15)]
    )
    constant_score_dir = write(tmp_path / "alike", students=constant_score_table)
    assert_same_rows(
        exams.train_exam_models(spark, constant_score_dir),
        [(model, 12, 3, 0.0, 0.0, None) for model in DEGREES],
    )


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input at"):
        exams.train_exam_models(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the needed columns: exam_score"):
        exams.train_exam_models(
            spark,
            write(tmp_path, students=made_up.students().drop_columns("exam_score")),
        )
    with pytest.raises(FileNotFoundError, match="No table"):
        exams.load_models(spark, str(tmp_path))


def test_per_delivery_models_use_available_features(spark, data_dir):
    lines = read_records(data_dir, "file_lines")
    expected = []
    column_parsers = dict.fromkeys(
        ["Hours_Studied", "Sleep_Hours", "Attendance", "Exam_Score"], brute_force.number
    )
    parsed_rows = brute_force.parse_csv_feed(
        lines, "students", column_parsers, optional=["Sleep_Hours", "Attendance"]
    )
    valid_df = pd.DataFrame(
        [row[:-1] for row in parsed_rows if row[-1] == "ok"],
        columns=["line_id", *HABIT_FEATURES, "exam_score"],
    )
    for folder, delivery_df in valid_df.groupby(
        valid_df.line_id.map({line["line_id"]: line["folder"] for line in lines})
    ):
        features = [name for name in HABIT_FEATURES if delivery_df[name].notna().all()]
        train, test = split(delivery_df, features, "line_id")
        for name, degree in DEGREES.items() if len(train) else ():
            with np.errstate(divide="ignore", invalid="ignore"):
                metrics = [
                    value if np.isfinite(value) else None
                    for value in compute_expected_metrics(train, test, features, degree)
                ]
            expected.append(
                (
                    folder,
                    name,
                    ",".join(features).title(),
                    len(train),
                    len(test),
                    *metrics,
                )
            )
    assert_same_rows(
        exams.train_exam_models_per_delivery(spark, data_dir), expected, tolerance=1e-7
    )


def test_deliveries_without_a_model_are_reported(spark, made_up_dir, tmp_path):
    exams.train_exam_models_per_delivery(spark, made_up_dir, str(tmp_path))
    reasons_df = (
        OutputFolder(spark, str(tmp_path))
        .table("unusable_folders")
        .read()
        .select("folder", "reason")
    )
    missing_inputs = [
        ("t3", "missing_file"),
        ("t5", "missing_column"),
        ("t6", "missing_column"),
    ]
    assert_same_rows(
        reasons_df,
        [*missing_inputs, ("t2", "no_training_lines"), ("t4", "no_training_lines")],
    )
