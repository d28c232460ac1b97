"""Run a job from the command line. Inputs are Parquet tables, or the text files that each job describes."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit import plans, streaming
from tallyfit.operators.cluster.dbscan import DEFAULT_MIN_POINTS, DEFAULT_RADIUS
from tallyfit.operators.recommend.ratings import MIN_LIKED_RATING
from tallyfit.operators.recommend.recommenders import LIST_LENGTH, METHODS
from tallyfit.operators.split import DEFAULT_SEED, DEFAULT_TEST_SHARE
from tallyfit.plans import cover, exams, recommendations, recommender_quality, segments
from tallyfit.session import build_session
from tallyfit.sources.deliveries import FEED_FILES, SHOPPER_FIELDS
from tallyfit.sources.files import (
    find_file,
    read_csv,
    read_file_lines,
    read_movie_file,
    read_rating_file,
)
from tallyfit.sources.tables import read_path, create_small_dataframe
from tallyfit.storage import OutputFolder
from tallyfit.storage.filesystem import glob_paths

MAX_DISPLAY_ROWS = 20
PROFILE_SCHEMA = "request_id bigint, rec_method string, picks array<struct<title: string, rating: int>>"

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(build_session(options.master), options).show(
            MAX_DISPLAY_ROWS, truncate=60
        )
    except (FileNotFoundError, ValueError) as problem:
        raise SystemExit(f"tallyfit: {problem}") from problem


def get_folder_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that need only a session and a data folder, by name."""
    jobs = {}
    for package in (plans, streaming):
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                importlib.import_module(found.name), inspect.isfunction
            ):
                takes_folder = list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    takes_folder
                    and job.__module__ == found.name
                    and not name.startswith(("_", "read_"))
                ):
                    jobs[name] = job
    return jobs


def _recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recommend unseen movies to all users of a log, to the new viewers in --requests, or to one with --pick."""
    log = _read_input(spark, options.log, FEED_FILES["ratings"], read_rating_file)
    catalogue = _read_input(
        spark, options.catalogue, FEED_FILES["movies"], read_movie_file
    )
    if options.requests:
        requests = read_path(spark, options.requests)
    elif options.pick:
        picks = [(title, int(rating)) for title, rating in options.pick]
        requests = create_small_dataframe(
            spark, [(1, options.method, picks)], PROFILE_SCHEMA
        )
    else:
        return recommendations.recommend_to_all_users(
            log, catalogue, options.method, options.output, options.k
        )
    return recommendations.recommend_to_profiles(
        log, catalogue, requests, options.method, options.output, options.k
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure a recommender's precision on a held-out part of a log."""
    log = _read_input(spark, options.log, FEED_FILES["ratings"], read_rating_file)
    choices = options.k, options.liked_from, options.users
    return recommender_quality.evaluate_recommender(
        log, options.method, options.output, *choices, **_get_split_options(options)
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure all three recommenders on each of several splits of a log."""
    log = _read_input(spark, options.log, FEED_FILES["ratings"], read_rating_file)
    splits = options.split or recommender_quality.COMPARISON_SPLITS
    return recommender_quality.compare_methods(log, splits, options.output)


def _train_exam(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save the linear and the quadratic exam-score model. CSV headers are read in lower case."""
    students = _read_csv_input(spark, options.students, "student_id")
    return exams.train_models(
        students, options.extras, options.output, **_get_split_options(options)
    )


def _train_exam_from_files(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Fit and save both exam-score models from the first CSV file of every folder that matches a pattern."""
    lines = read_file_lines(spark, options.folders, "students")
    train = (
        exams.train_models_per_folder if options.each else exams.train_models_from_lines
    )
    return train(lines, options.extras, options.output, **_get_split_options(options))


def _score_exam(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer typed forms with saved exam-score models."""
    return exams.score_and_save_requests(
        options.model,
        _load_forms(spark, options, model_choice="linear"),
        options.output,
    )


def _segment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Group shoppers by income and spending, with k-means and with DBSCAN."""
    shoppers = _read_csv_input(
        spark, options.shoppers, "shopper_id", FEED_FILES["shoppers"]
    )
    choices = (
        range(2, options.max_segments + 1),
        options.radius,
        options.min_points,
        options.seed,
    )
    return segments.segment_customers(shoppers, options.output, *choices)


def _train_cover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and save the cover classifier. Run again with the same output folder to resume after a stop."""
    settings = replace(
        cover.FULL_MODEL, n_rounds=options.trees, max_depth=options.depth
    )
    plots = _read_csv_input(spark, options.plots, "plot_id")
    return cover.train_classifier(
        plots, options.output, settings, **_get_split_options(options)
    )


def _classify_cover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer typed forms with a saved cover classifier."""
    code_lists = read_path(spark, options.soil_types), read_path(
        spark, options.cover_types
    )
    return cover.classify_forms(
        options.model, _load_forms(spark, options), *code_lists, options.output
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run any job or stream by name on a folder of Parquet tables. One that stores nothing itself writes `result`."""
    job = get_folder_jobs()[options.job]
    choices = {"model_dir": options.model, "refresh": options.refresh}
    accepted = inspect.signature(job).parameters
    given = {name: value for name, value in choices.items() if value}
    if unknown := given.keys() - accepted:
        raise ValueError(f"{options.job} takes no {' or '.join(sorted(unknown))}")
    if "output_dir" in accepted:
        return job(spark, options.data, options.output, **given)
    return (
        OutputFolder(spark, options.output)
        .table("result")
        .replace(job(spark, options.data, **given))
    )


def _get_split_options(options: argparse.Namespace) -> dict[str, float]:
    return {"test_share": options.test_share, "seed": options.seed}


def _load_forms(
    spark: SparkSession, options: argparse.Namespace, **defaults: str
) -> DataFrame:
    """The table of forms, or the one form that was typed on the command line."""
    if options.requests:
        return read_path(spark, options.requests)
    fields = {
        name: lit(text) for name, text in (defaults | dict(options.field)).items()
    }
    return spark.range(1, 2).toDF("request_id").withColumns(fields)


def _read_input(
    spark: SparkSession,
    path: str,
    pattern: str,
    read_text: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """A Parquet table, a text file, or the text file in a folder whose name matches the pattern."""
    contents = glob_paths(spark, f"{path}/*")
    if any(
        name.endswith(".parquet") for name in [path.rstrip("/"), *contents]
    ) or not glob_paths(spark, path):
        return read_path(spark, path)
    return read_text(spark, find_file(spark, path, pattern) if contents else path)


def _read_csv_input(
    spark: SparkSession, path: str, id_column: str, pattern: str = "*.csv"
) -> DataFrame:
    def read_renamed(session: SparkSession, file: str) -> DataFrame:
        rows = read_csv(session, file, "_position")
        known = {field.header: field.name for field in SHOPPER_FIELDS}
        renamed = rows.toDF(*(known.get(name, name.lower()) for name in rows.columns))
        if id_column in renamed.columns:
            return renamed.drop("_position")
        return renamed.withColumnRenamed("_position", id_column)

    return _read_input(spark, path, pattern, read_renamed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for path in (*paths, "output"):
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        added.add_argument(
            "--master", help="for example local[8]; leave out under spark-submit"
        )
        added.set_defaults(command=command)
        return added

    recommend = add(_recommend, "log", "catalogue")
    evaluate = add(_evaluate, "log")
    for command in (recommend, evaluate):
        command.add_argument("--method", choices=METHODS, required=True)
        command.add_argument(
            "--k", type=int, default=LIST_LENGTH, help="length of each list"
        )
    viewers = recommend.add_mutually_exclusive_group()
    viewers.add_argument("--requests", metavar="PATH")
    viewers.add_argument(
        "--pick",
        nargs=2,
        action="append",
        metavar=("TITLE", "RATING"),
        help="may be repeated",
    )
    evaluate.add_argument(
        "--liked-from",
        type=float,
        default=MIN_LIKED_RATING,
        help="lowest rating that counts as liked",
    )
    evaluate.add_argument(
        "--users",
        type=int,
        help="for a quick look, only this many users with the lowest ids",
    )

    split = {
        "nargs": 2,
        "type": int,
        "action": "append",
        "metavar": ("SEED", "TEST_PERCENT"),
    }
    add(_compare, "log").add_argument("--split", **split, help="may be repeated")

    exam_trainers = add(_train_exam, "students"), add(_train_exam_from_files, "folders")
    exam_trainers[1].add_argument(
        "--each", action="store_true", help="fit each folder alone"
    )
    for command in exam_trainers:
        command.add_argument(
            "--extras", nargs="*", default=[], help="features besides hours_studied"
        )

    segment = add(_segment, "shoppers")
    segment.add_argument(
        "--max-segments", type=int, default=max(segments.SEGMENT_COUNTS)
    )
    segment.add_argument(
        "--radius", type=float, default=DEFAULT_RADIUS, help="in standard deviations"
    )
    segment.add_argument("--min-points", type=int, default=DEFAULT_MIN_POINTS)

    train_cover = add(_train_cover, "plots")
    train_cover.add_argument(
        "--trees", type=int, default=cover.FULL_MODEL.n_rounds, help="per class"
    )
    train_cover.add_argument("--depth", type=int, default=cover.FULL_MODEL.max_depth)

    for command in (evaluate, *exam_trainers, train_cover):
        command.add_argument(
            "--test-share",
            type=float,
            default=DEFAULT_TEST_SHARE,
            help="share of rows held out",
        )
    for command in (evaluate, *exam_trainers, train_cover, segment):
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    for command in (
        add(_score_exam, "model"),
        add(_classify_cover, "model", "soil-types", "cover-types"),
    ):
        forms = command.add_mutually_exclusive_group(required=True)
        forms.add_argument("--requests", metavar="PATH")
        forms.add_argument(
            "--field",
            nargs=2,
            action="append",
            metavar=("NAME", "TEXT"),
            help="one field of one form",
        )

    run = add(_run, "data")
    run.add_argument(
        "job",
        choices=sorted(get_folder_jobs()),
        metavar="JOB",
        help="one of %(choices)s",
    )
    run.add_argument(
        "--model",
        metavar="PATH",
        help="for cover jobs, the folder of a saved classifier",
    )
    run.add_argument(
        "--refresh",
        action="store_true",
        help="for the profile stream, compute the similarities anew",
    )
    return parser
