"""Predict exam scores from study habits using linear and quadratic regression."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, lit, stack, when

from tallyfit.functions.features import design_row, polynomial_terms, term_name
from tallyfit.functions.numbers import any_of, column, parse_number
from tallyfit.operators.grouped_regression import fit_per_group, predict_per_group
from tallyfit.operators.metrics import regression_errors
from tallyfit.operators.prepare import complete_rows, present_columns, require_columns
from tallyfit.operators.regression import (
    METRICS_SCHEMA,
    NormalEquations,
    PolynomialModel,
    evaluate_models,
    fit_linear_per_group,
    models_from_table,
    models_to_table,
)
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    Split,
    assign_fold,
    split_per_group,
    train_test_split,
)
from tallyfit.operators.summaries import compute_grid_counts, compute_histogram
from tallyfit.plans.deliveries import (
    select_rejected_lines,
    select_valid_rows,
    read_delivery_lines,
)
from tallyfit.sources.deliveries import STUDENT_FIELDS, CsvFeed
from tallyfit.sources.tables import read_table, create_small_dataframe
from tallyfit.storage import OutputFolder, checkpoint

HOURS, SCORE = "hours_studied", "exam_score"
MODEL_DEGREES = {"linear": 1, "poly": 2}
MODEL_TABLE = "models"
N_FOLDS = 5

HABIT_EXTRA_FEATURES = ("sleep_hours", "attendance")
ALL_EXTRA_FEATURES = (
    "sleep_hours",
    "attendance",
    "previous_score",
    "tutoring_sessions",
)
# Configured features are matched case-sensitively; any that are missing from the table are skipped.
CONFIGURED_EXTRA_FEATURES = (
    "sleep_hours",
    "tutoring_sessions",
    "Attendance",
    "commute_minutes",
)

Models = Mapping[str, PolynomialModel]


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all student records, including incomplete ones."""
    return read_table(spark, data_dir, "students")


def filter_valid_students(
    students: DataFrame, extras: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return records with finite score and feature values, plus the feature names (hours and available extras)."""
    features = [HOURS, *present_columns(students, extras)]
    return complete_rows(students, [*features, SCORE], keep=["student_id"]), features


def fit_linear_and_quadratic(
    equations: NormalEquations, feature_indices: Sequence[int] | None = None
) -> dict[str, PolynomialModel]:
    """Solve the normal equations for the linear and quadratic models."""
    return {
        name: equations.solve(degree, feature_indices)
        for name, degree in MODEL_DEGREES.items()
    }


def train_models(
    students: DataFrame,
    extras: Sequence[str] = (),
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean, split and fit. Write ``models``, ``test_predictions`` and ``metrics``, and return ``metrics``."""
    valid_df, features = filter_valid_students(students, extras)
    split = train_test_split(valid_df, "student_id", test_share, seed)
    return _train_and_report(
        split, "student_id", features, OutputFolder(students.sparkSession, output_dir)
    )


def train_models_from_lines(
    lines: DataFrame,
    extras: Sequence[str] = (),
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train as in :func:`train_models` on delivered CSV files, also writing ``quarantine`` and ``unusable_folders``.

    Extra features outside the feed schema are skipped. A file missing any other requested feature is unusable.
    """
    required_fields = (
        field
        for field in STUDENT_FIELDS
        if not field.is_optional or field.name in extras
    )
    feed = CsvFeed(
        lines,
        "students",
        [field._replace(is_optional=False) for field in required_fields],
    )
    parsed_df = checkpoint(feed.parse(lines))
    output = OutputFolder(lines.sparkSession, output_dir)
    split = train_test_split(select_valid_rows(parsed_df), "line_id", test_share, seed)
    features = [
        HOURS,
        *(name for name in dict.fromkeys(extras) if name in HABIT_EXTRA_FEATURES),
    ]
    reports = {
        "quarantine": select_rejected_lines(parsed_df),
        "unusable_folders": feed.unusable_folders(),
    }
    return _train_and_report(split, "line_id", features, output, **reports)


def train_models_per_folder(
    lines: DataFrame,
    extras: Sequence[str] = HABIT_EXTRA_FEATURES,
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split and fit each delivered folder independently, using hours studied and any ``extras`` in its file.

    Writes ``metrics``, ``models``, ``test_predictions``, ``quarantine`` and ``unusable_folders``, and returns
    ``metrics``. Each model's ``weights`` align with its ``terms``; terms of a missing feature have weight 0.
    """
    output = OutputFolder(lines.sparkSession, output_dir)
    fields = [
        field
        for field in STUDENT_FIELDS
        if not field.is_optional or field.name in extras
    ]
    features, headers = zip(
        *((field.name, field.header) for field in fields if field.name != SCORE)
    )
    feed = CsvFeed(lines, "students", fields)
    parsed_df = checkpoint(feed.parse(lines))
    valid_df = parsed_df.filter("status = 'ok'").select(
        "folder", "line_id", *features, SCORE
    )
    split_df = split_per_group(valid_df, "folder", "line_id", test_share, seed)

    present_headers = array_join(
        F.filter(lit(list(headers)), lambda _, i: col("means")[i].isNotNull()), ","
    )
    terms = lit(
        [term_name(term, features) for term in polynomial_terms(len(features), 2)]
    )
    fitted_df = fit_per_group(
        split_df.filter("NOT is_test"), "folder", features, SCORE, MODEL_DEGREES
    )
    annotated_df = fitted_df.withColumns(
        {"features": present_headers, "terms": F.slice(terms, 1, F.size("weights"))}
    )
    models = output.table(MODEL_TABLE).replace(annotated_df)
    unusable_df = feed.unusable_folders()
    untrained_df = feed.input_files().join(
        models.select("folder").union(unusable_df.select("folder")),
        "folder",
        "left_anti",
    )
    predictions = output.publish(
        test_predictions=predict_per_group(
            split_df.filter("is_test").drop("is_test"), models, "folder", features
        ),
        quarantine=select_rejected_lines(parsed_df),
        unusable_folders=unusable_df.union(
            untrained_df.withColumn("reason", lit("no_training_lines"))
        ),
    )["test_predictions"]
    key_columns = ["folder", "model_name"]
    metric_exprs = regression_errors(SCORE, "predicted")
    metrics_df = predictions.groupBy(*key_columns).agg(
        count("*").alias("n_test"), *metric_exprs
    )
    return output.table("metrics").replace(
        models.select(*key_columns, "features", "n_train").join(
            metrics_df, key_columns, "left"
        )
    )


def fit_and_save_models(
    students: DataFrame, extras: Sequence[str], output: OutputFolder
) -> DataFrame:
    """Fit both models on the training set and write only the ``models`` table."""
    _, models = _split_and_fit(students, extras)
    return output.table(MODEL_TABLE).replace(models_to_table(output.spark, models))


def load_models(spark: SparkSession, model_dir: str) -> dict[str, PolynomialModel]:
    """Load the models saved in a training job's output folder."""
    return models_from_table(OutputFolder(spark, model_dir).table(MODEL_TABLE).read())


def predict_exam_scores(models: Models, requests: DataFrame) -> DataFrame:
    """Score each request in a batch or streaming DataFrame. Requests with unparseable numbers get an error code."""
    features = list(dict.fromkeys(models["linear"].scaler.features))
    require_columns(requests, ["request_id", "model_choice", *features])
    model_name = F.expr("if(model_choice <=> 'linear', 'linear', 'poly') AS model_name")
    parsed_df = requests.select(
        "request_id", model_name, *(parse_number(name).alias(name) for name in features)
    )
    is_linear = col("model_name") == "linear"
    score = when(is_linear, models["linear"].prediction()).otherwise(
        models["poly"].prediction()
    )
    error_code = when(any_of(column(name).isNull() for name in features), "bad_number")
    return parsed_df.select(
        "request_id",
        "model_name",
        score.alias("predicted_score"),
        error_code.alias("error_code"),
    )


def score_and_save_requests(
    model_dir: str, requests: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the saved models and write the deduplicated results to ``answers``."""
    predictions = predict_exam_scores(
        load_models(requests.sparkSession, model_dir), requests
    ).distinct()
    return (
        OutputFolder(requests.sparkSession, output_dir)
        .table("answers")
        .replace(predictions)
    )


def train_exam_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both models on hours studied, save them, and return their test metrics."""
    return train_models(read_students(spark, data_dir), (), output_dir)


def train_exam_models_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models on hours studied using the combined CSV files of all student deliveries."""
    return train_models_from_lines(
        read_delivery_lines(spark, data_dir), output_dir=output_dir
    )


def train_exam_models_per_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save both models for each delivered folder, using the extra features in its file."""
    return train_models_per_folder(
        read_delivery_lines(spark, data_dir), output_dir=output_dir
    )


def score_exam_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save both models on hours studied, then reload them to score the requests."""
    output = OutputFolder(spark, output_dir)
    fit_and_save_models(read_students(spark, data_dir), (), output)
    return score_and_save_requests(
        output.path, read_table(spark, data_dir, "score_requests"), output.path
    )


def clean_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete records, with the score and available configured features cast to double."""
    valid_df, _ = filter_valid_students(
        read_students(spark, data_dir), CONFIGURED_EXTRA_FEATURES
    )
    return OutputFolder(spark, output_dir).table("students").replace(valid_df)


def student_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaler statistics for hours, sleep and attendance, fitted on the training set only."""
    split, features = _split_students(
        read_students(spark, data_dir), HABIT_EXTRA_FEATURES
    )
    return Scaler.fit(split.train, features).to_table(spark).drop("feature_no")


def student_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-term quadratic design matrix. Both training and test rows are scaled with training statistics."""
    split, features = _split_students(
        read_students(spark, data_dir), HABIT_EXTRA_FEATURES
    )
    terms = array(
        *design_row(Scaler.fit(split.train, features).standardized(), degree=2)
    )
    return split.rows.select("student_id", "is_test", terms.alias("terms"), SCORE)


def exam_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both models on hours, sleep and attendance, and publish them as one self-contained table for scoring."""
    return fit_and_save_models(
        read_students(spark, data_dir),
        HABIT_EXTRA_FEATURES,
        OutputFolder(spark, output_dir),
    ).drop("n_rows")


def exam_collinear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear weights with the hours feature duplicated. The collinear copies share the weight equally."""
    _, models = _split_and_fit(read_students(spark, data_dir), (HOURS, "attendance"))
    return models_to_table(spark, {"linear": models["linear"]}).select(
        "term_no", "weight"
    )


def exam_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test scores per model, with the actual score range for plotting the identity line."""
    split, models = _split_and_fit(read_students(spark, data_dir))
    score_range = (
        split.test.agg(
            F.min(SCORE).alias("actual_min"), F.max(SCORE).alias("actual_max")
        )
        .first()
        .asDict()
    )
    range_columns = {
        name: lit(value).cast("double") for name, value in score_range.items()
    }
    return _stack_predictions(split.test, "student_id", models).withColumns(
        range_columns
    )


def exam_prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of predicted vs. actual test scores per model, small enough to plot."""
    split, models = _split_and_fit(read_students(spark, data_dir))
    predictions = _stack_predictions(split.test, "student_id", models).filter(
        "predicted IS NOT NULL"
    )
    axes = {"actual_bin": "actual", "predicted_bin": "predicted"}
    return compute_grid_counts(predictions, axes, by=["model_name"], count="n_students")


def exam_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of exam scores with 20 equal-width bins."""
    valid_df, _ = filter_valid_students(read_students(spark, data_dir))
    return compute_histogram(valid_df, SCORE, count="n_students")


def hours_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of exam score vs. hours studied."""
    valid_df, _ = filter_valid_students(read_students(spark, data_dir))
    return compute_grid_counts(
        valid_df, {"hours_bin": HOURS, "score_bin": SCORE}, count="n_students"
    )


def exam_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' test metrics for every subset of four extra features. All 32 fits share one aggregation."""
    split, features = _split_students(
        read_students(spark, data_dir), ALL_EXTRA_FEATURES
    )
    equations = NormalEquations.of(split.train, features, SCORE)
    extra_indices = range(1, len(features))
    subsets = [
        (0, *indices)
        for size in range(len(features))
        for indices in itertools.combinations(extra_indices, size)
    ]
    models = {
        (",".join(features[i] for i in subset), name): model
        for subset in subsets
        for name, model in fit_linear_and_quadratic(equations, subset).items()
    }
    model_metrics = evaluate_models(split.test, list(models.values()), SCORE)
    rows = ((*model_key, *metrics) for model_key, metrics in zip(models, model_metrics))
    return create_small_dataframe(
        spark, rows, f"feature_set string, model_name string, {METRICS_SCHEMA}"
    )


def exam_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation for both models. Each fit uses the summed normal equations of the other folds."""
    valid_df, features = filter_valid_students(read_students(spark, data_dir))
    fold_expr = assign_fold("student_id", N_FOLDS)
    fold_equations = NormalEquations.per_fold(
        valid_df, features, SCORE, fold_expr, N_FOLDS
    )
    models = {
        (fold, name, model.scaler.n_rows, held_out.scaler.n_rows): model
        for fold, held_out in enumerate(fold_equations)
        if held_out.scaler.n_rows
        for name, model in fit_linear_and_quadratic(
            sum(
                fold_equations[:fold] + fold_equations[fold + 1 :],
                NormalEquations.empty(features),
            )
        ).items()
    }
    model_metrics = evaluate_models(
        valid_df.withColumn("fold", fold_expr),
        list(models.values()),
        SCORE,
        [fold for fold, *_ in models],
    )
    rows = ((*model_key, *metrics) for model_key, metrics in zip(models, model_metrics))
    return create_small_dataframe(
        spark,
        rows,
        f"fold int, model_name string, n_train bigint, n_test bigint, {METRICS_SCHEMA}",
    )


def exam_models_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of exam score on hours studied per school, whether it has one student or millions."""
    valid_df = complete_rows(
        read_students(spark, data_dir), [HOURS, SCORE], keep=["school_id"]
    )
    return fit_linear_per_group(
        valid_df.filter("school_id IS NOT NULL"),
        "school_id",
        HOURS,
        SCORE,
        count="n_students",
    )


def _split_students(
    students: DataFrame, extras: Sequence[str]
) -> tuple[Split, list[str]]:
    valid_df, features = filter_valid_students(students, extras)
    return train_test_split(valid_df, "student_id"), features


def _split_and_fit(
    students: DataFrame, extras: Sequence[str] = ()
) -> tuple[Split, Models]:
    split, features = _split_students(students, extras)
    return split, fit_linear_and_quadratic(
        NormalEquations.of(split.train, features, SCORE)
    )


def _stack_predictions(df: DataFrame, id_column: str, models: Models) -> DataFrame:
    stack_exprs = [
        expr
        for name, model in models.items()
        for expr in (lit(name), col(SCORE), model.prediction())
    ]
    return df.select(
        id_column,
        stack(lit(len(models)), *stack_exprs).alias(
            "model_name", "actual", "predicted"
        ),
    )


def _train_and_report(
    split: Split,
    id_column: str,
    features: Sequence[str],
    output: OutputFolder,
    **reports: DataFrame,
) -> DataFrame:
    spark = output.spark
    models = fit_linear_and_quadratic(NormalEquations.of(split.train, features, SCORE))
    model_metrics = evaluate_models(split.test, list(models.values()), SCORE)
    rows = (
        (name, split.n_train, split.n_test, *metrics)
        for name, metrics in zip(models, model_metrics)
    )
    metrics_df = create_small_dataframe(
        spark,
        rows,
        f"model_name string, n_train bigint, n_test bigint, {METRICS_SCHEMA}",
    )
    predictions = _stack_predictions(split.test, id_column, models)
    tables = {
        MODEL_TABLE: models_to_table(spark, models),
        "test_predictions": predictions,
    }
    return output.publish(**tables, **reports, metrics=metrics_df)["metrics"]
