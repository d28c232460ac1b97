"""Streaming exam score prediction and incremental refitting of the exam models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.regression import NormalEquations, models_to_table
from tallyfit.plans.exams import (
    HABIT_EXTRA_FEATURES,
    MODEL_TABLE,
    SCORE,
    predict_exam_scores,
    fit_linear_and_quadratic,
    load_models,
    read_students,
    fit_and_save_models,
    filter_valid_students,
)
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import stream_table
from tallyfit.storage import OutputFolder
from tallyfit.streaming.sinks import append_all, drain, first_of_each_request


def score_request_stream(
    requests: DataFrame, model_dir: str, output: OutputFolder
) -> DataFrame:
    """Append one prediction or error per distinct request to ``answers``, using the models saved in ``model_dir``."""
    predictions = predict_exam_scores(load_models(output.spark, model_dir), requests)
    return append_all(first_of_each_request(predictions), output, "answers").read()


def maintain_exam_models(
    students: DataFrame, output: OutputFolder, extra_features: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``models`` after each micro-batch with models fitted to all valid records so far.

    The only state is the normal equations. Accumulating them across batches is equivalent to a full refit.
    """
    valid_students, features = filter_valid_students(students, extra_features)
    spark = output.spark
    equations_table = output.table("normal_equations")
    models_table = output.table(MODEL_TABLE)

    def refit_models(batch_df: DataFrame, batch_id: int) -> None:
        equations = NormalEquations.of(batch_df, features, SCORE)
        if equations_table.exists(as_of=batch_id - 1):
            equations += NormalEquations.from_table(
                equations_table.read(as_of=batch_id - 1)
            )
        run_concurrently(
            spark,
            partial(equations_table.replace, equations.to_table(spark), batch_id),
            partial(
                models_table.replace,
                models_to_table(spark, fit_linear_and_quadratic(equations)),
                batch_id,
            ),
        )

    drain(valid_students, output, MODEL_TABLE, refit_models)
    return models_table.read()


def stream_exam_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the saved models on hours, sleep and attendance, training them first if missing."""
    output = OutputFolder(spark, output_dir)
    if not output.table(MODEL_TABLE).exists():
        fit_and_save_models(
            read_students(spark, data_dir), HABIT_EXTRA_FEATURES, output
        )
    return score_request_stream(
        stream_table(spark, data_dir, "score_requests"), output.path, output
    )


def stream_exam_model_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit both hours-studied models and return their weights, row count and scaling parameters."""
    models = maintain_exam_models(
        stream_table(spark, data_dir, "students"), OutputFolder(spark, output_dir)
    )
    scaling_exprs = (
        f"max({name}) OVER (PARTITION BY model_name) AS {name}"
        for name in ("mean_value", "scale_value")
    )
    return models.selectExpr(
        "model_name", "term_no", "weight", "n_rows", *scaling_exprs
    )
