"""Load delivered text files and merge them into stored tables. Invalid lines are quarantined, never dropped."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, struct

from tallyfit.operators.cluster.segments import SegmentModel
from tallyfit.operators.joins import Lookup
from tallyfit.operators.recommend.ratings import aggregate_ratings
from tallyfit.plans.ratings import read_catalogue, read_rating_log
from tallyfit.plans.segments import build_reference_model, read_shopper_points
from tallyfit.session import run_concurrently
from tallyfit.sources.deliveries import (
    SHOPPER_FIELDS,
    STUDENT_FIELDS,
    CsvFeed,
    Field,
    infer_column_types,
    is_feed_file,
    select_input_files,
    parse_movie_lines,
    parse_rating_lines,
)
from tallyfit.sources.ledger import STARTING_VERSION, iter_pending_batches
from tallyfit.sources.tables import read_table
from tallyfit.storage import OutputFolder, Table, checkpoint

# Parses raw lines into typed columns and adds a status to each row.
ParseFn = Callable[[DataFrame], DataFrame]
# Writes the valid rows of a versioned batch to a table.
ApplyBatchFn = Callable[[Table, DataFrame, int], object]


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all delivered files."""
    return read_table(spark, data_dir, "file_lines")


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the parsed values of each valid line."""
    return parsed_df.filter("status = 'ok'").drop(
        "folder", "file_name", "line_no", "line_bytes", "status"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their source location, raw bytes and rejection reason (``status``)."""
    return parsed_df.filter("status <> 'ok'")


def locate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered folder with its input file, including folders that have none."""
    return select_input_files(read_delivery_lines(spark, data_dir))


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered CSV file to detect schema drift before loading."""
    return infer_column_types(read_delivery_lines(spark, data_dir))


def load_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new rating lines to ``ratings`` or ``quarantine`` and return all lines with their status."""
    output = OutputFolder(spark, output_dir)
    lines = read_delivery_lines(spark, data_dir)
    ratings = output.table("ratings")
    quarantine = _ingest_new_lines(
        lines, "ratings", parse_rating_lines, output, ratings, Table.append
    )
    return _union_line_statuses(ratings.read(), quarantine.read())


def load_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load catalogue IDs and titles into ``movies`` or ``quarantine`` and return all lines with their status."""
    return _load_parsed_lines(
        parse_movie_lines(read_delivery_lines(spark, data_dir)),
        "movies",
        OutputFolder(spark, output_dir),
    )


def load_shopper_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load shopper files by header name into ``shoppers``, ``quarantine`` and ``unusable_folders``."""
    return _load_csv_feed(
        read_delivery_lines(spark, data_dir),
        "shoppers",
        SHOPPER_FIELDS,
        OutputFolder(spark, output_dir),
    )


def load_student_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each student folder's first CSV file into ``students``, ``quarantine`` and ``unusable_folders``."""
    return _load_csv_feed(
        read_delivery_lines(spark, data_dir),
        "students",
        STUDENT_FIELDS,
        OutputFolder(spark, output_dir),
    )


def merge_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered ratings into ``cells``, applying each line exactly once to keep the averages correct."""
    output = OutputFolder(spark, output_dir)
    cells = output.table("cells", key=["user_id", "movie_id"])
    cells.replace(
        aggregate_ratings(read_rating_log(spark, data_dir)).selectExpr(
            "*", "0L AS n_delivered"
        ),
        STARTING_VERSION,
    )
    _ingest_new_lines(
        read_delivery_lines(spark, data_dir),
        "ratings",
        parse_rating_lines,
        output,
        cells,
        _upsert_rating_aggregates,
    )
    change_kind = "CASE n_delivered WHEN 0 THEN 'kept' WHEN n_ratings THEN 'inserted' ELSE 'updated' END AS change_kind"
    return cells.read().selectExpr(
        "user_id", "movie_id", "rating", "n_ratings", change_kind
    )


def merge_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered titles into ``catalogue``, keeping the latest line per ID even if its title is null."""
    output = OutputFolder(spark, output_dir)
    catalogue = output.table("catalogue", key=["movie_id"])
    initial_df = read_catalogue(spark, data_dir).selectExpr(
        "*", "bigint(NULL) AS line_id"
    )
    baseline_df = catalogue.replace(initial_df, STARTING_VERSION).selectExpr(
        "movie_id", "title AS old_title", "true AS known"
    )
    _ingest_new_lines(
        read_delivery_lines(spark, data_dir),
        "movies",
        parse_movie_lines,
        output,
        catalogue,
        _upsert_latest_records,
    )
    comparison_df = catalogue.read().join(baseline_df, "movie_id", "left")
    change_kind = "CASE WHEN known IS NULL THEN 'inserted' WHEN title <=> old_title THEN 'kept' ELSE 'updated' END"
    return comparison_df.selectExpr(
        "movie_id", "title", f"{change_kind} AS change_kind"
    )


def merge_shopper_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign delivered shoppers to existing segments using the saved scaler, and upsert them into ``segments``."""
    output = OutputFolder(spark, output_dir)
    points = read_shopper_points(spark, data_dir)
    lines = read_delivery_lines(spark, data_dir)
    segments = output.table("segments", key=["shopper_id"])

    def initialize_segments() -> tuple[SegmentModel, DataFrame]:
        saved_model = (
            SegmentModel.load(output)
            if SegmentModel.is_saved(output)
            else build_reference_model(points).save(output)
        )
        labelled_df = saved_model.assign(points).selectExpr(
            "shopper_id", "segment", "bigint(NULL) AS line_id"
        )
        return saved_model, segments.replace(labelled_df, STARTING_VERSION)

    (model, baseline_df), feed = run_concurrently(
        spark, initialize_segments, partial(CsvFeed, lines, "shoppers", SHOPPER_FIELDS)
    )

    def upsert_segments(table: Table, shoppers: DataFrame, version: int) -> None:
        _upsert_latest_records(
            table,
            model.assign(shoppers).select("shopper_id", "segment", "line_id"),
            version,
        )

    _ingest_new_lines(
        feed.ready_lines(lines),
        "shoppers",
        feed.parse,
        output,
        segments,
        upsert_segments,
    )
    comparison_df = segments.read().join(
        baseline_df.selectExpr("shopper_id", "segment AS old_segment"),
        "shopper_id",
        "left",
    )
    return comparison_df.select("shopper_id", "old_segment", "segment")


def _load_parsed_lines(
    parsed_df: DataFrame, table_name: str, output: OutputFolder, **reports: DataFrame
) -> DataFrame:
    parsed_df = checkpoint(parsed_df)
    published = output.publish(
        **{table_name: select_valid_rows(parsed_df)},
        quarantine=select_rejected_lines(parsed_df),
        **reports,
    )
    return _union_line_statuses(published[table_name], published["quarantine"])


def _load_csv_feed(
    lines: DataFrame, feed_name: str, fields: Sequence[Field], output: OutputFolder
) -> DataFrame:
    feed = CsvFeed(lines, feed_name, fields)
    return _load_parsed_lines(
        feed.parse(lines), feed_name, output, unusable_folders=feed.unusable_folders()
    )


def _union_line_statuses(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return valid_df.withColumn("status", lit("ok")).unionByName(
        rejected_df.select(*valid_df.columns, "status")
    )


def _ingest_new_lines(
    lines: DataFrame,
    feed_name: str,
    parse: ParseFn,
    output: OutputFolder,
    table: Table,
    apply_batch: ApplyBatchFn,
) -> Table:
    """Route feed lines not yet ingested into ``output`` to ``table`` or quarantine. Return the quarantine table."""
    ledger = output.table("ledger")
    quarantine = output.table("quarantine")
    for version, batch in iter_pending_batches(
        lines.filter(is_feed_file(feed_name)), ledger, [table, quarantine]
    ):
        parsed_df = checkpoint(parse(batch))
        run_concurrently(
            output.spark,
            partial(apply_batch, table, select_valid_rows(parsed_df), version),
            partial(quarantine.append, select_rejected_lines(parsed_df), version),
        )
    return quarantine


def _union_with_existing_rows(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Union incoming rows with existing rows that share their keys. The rest of the table is only scanned."""
    changes = Lookup.of(incoming_df)
    return changes.rows.unionByName(
        changes.attach(table.read(), table.key, "left_semi")
    )


def _upsert_rating_aggregates(cells: Table, ratings: DataFrame, version: int) -> None:
    combined_df = _union_with_existing_rows(
        cells, aggregate_ratings(ratings, count("*").alias("n_delivered"))
    )
    merged_df = combined_df.groupBy(*cells.key).agg(
        expr("sum(rating * n_ratings) / sum(n_ratings) AS rating"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("n_delivered").alias("n_delivered"),
    )
    cells.upsert(merged_df, version)


def _upsert_latest_records(table: Table, rows: DataFrame, version: int) -> None:
    def get_latest_per_key(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*rows.columns), "line_id")
        return df.groupBy(*table.key).agg(latest_row.alias("row")).select("row.*")

    table.upsert(
        get_latest_per_key(_union_with_existing_rows(table, get_latest_per_key(rows))),
        version,
    )
