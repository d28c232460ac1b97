"""Readers for text files on disk or in an object store.

The CSV readers expect clean files and fail on unparseable values. For input that may be malformed,
:func:`read_file_lines` builds the table of raw lines that ``sources.deliveries`` validates line by line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tallyfit.functions.delimited import null_if_missing
from tallyfit.functions.numbers import column
from tallyfit.operators.joins import lookup_join
from tallyfit.operators.ranking import number_rows
from tallyfit.storage.filesystem import glob_paths


def find_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> str:
    """Return the first file in ``folder`` that matches ``pattern``, in code point order."""
    matches = glob_paths(spark, f"{folder.rstrip('/')}/{pattern}")
    if not matches:
        raise FileNotFoundError(f"There is no {pattern} in {folder}")
    return matches[0]


def read_csv(spark: SparkSession, path: str, id_column: str | None = None) -> DataFrame:
    """Read a CSV file with a header and infer its schema. ``id_column`` adds a 1-based row number."""
    df = spark.read.csv(path, header=True, inferSchema=True, escape='"', nullValue="NA")
    return _add_row_numbers(df, id_column).drop("_file") if id_column else df


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, tab-separated rating log, adding the row number as ``rating_id``."""
    schema = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
    df = spark.read.csv(path, schema, sep="\t", nullValue="NA", mode="FAILFAST")
    return _add_row_numbers(df, "rating_id").select("rating_id", *df.columns)


def read_movie_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``movie_id`` and ``title``, the first two fields of a headerless, pipe-separated Latin-1 catalogue."""
    df = spark.read.csv(
        path,
        "movie_id string, title string",
        sep="|",
        encoding="ISO-8859-1",
        escape='"',
    )
    return df.select(
        column("movie_id").cast("bigint"),
        null_if_missing(column("title")).alias("title"),
    )


def read_file_lines(spark: SparkSession, input_path: str, feed: str) -> DataFrame:
    """Read a feed's files under ``input_path``, which may be a glob pattern, as one row per undecoded line."""
    if not glob_paths(spark, input_path):
        raise FileNotFoundError(f"There is no input at {input_path}")
    raw_lines = spark.read.text(input_path, lineSep="\n").select(
        col("value").cast("binary").alias("line_bytes")
    )
    lines = _add_row_numbers(raw_lines, "line_id")
    first_line_ids = lines.groupBy("_file").agg(F.min("line_id").alias("first_line_id"))
    path_expr = "url_decode(replace(_file, '+', '%2B'))"
    return lookup_join(lines, first_line_ids, "_file").select(
        "line_id",
        lit(feed).alias("feed"),
        expr(f"regexp_replace({path_expr}, '/[^/]*$', '') AS folder"),
        expr(f"substring_index({path_expr}, '/', -1) AS file_name"),
        expr("line_id - first_line_id + 1 AS line_no"),
        "line_bytes",
    )


def _add_row_numbers(df: DataFrame, id_column: str) -> DataFrame:
    """Number the rows of a file scan by file path and position, regardless of how the files are partitioned."""
    order_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    return number_rows(
        df.withColumns(order_cols), list(order_cols), id_column, start=1
    ).drop("_block", "_row")
