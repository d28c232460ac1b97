"""Parse delivered text files into typed rows. The input is a table with one row per raw, undecoded line.

The table has ``line_id``, ``feed``, ``folder``, ``file_name``, ``line_no`` and ``line_bytes``. Lines are parsed
independently: headers come from a lookup join, so a file never has to be collected into a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tallyfit.functions.delimited import (
    decode_line,
    has_unclosed_quote,
    null_if_missing,
    split_raw_fields,
    unquote,
    strip_byte_order_mark,
)
from tallyfit.functions.numbers import any_of, parse_integer, parse_number
from tallyfit.operators.joins import Lookup
from tallyfit.operators.recommend.ratings import rating_rejection_reason

LINE_COLUMNS = ("line_id", "folder", "file_name", "line_no", "line_bytes")


class Field(NamedTuple):
    """A numeric input field: its output column name, source header name and type."""

    name: str
    header: str | None = None
    is_integer: bool = False
    is_optional: bool = False

    def parse(self, text: Column) -> Column:
        """Return the typed value, or null if the text cannot be parsed."""
        return parse_integer(text) if self.is_integer else parse_number(text)


# Expected file name and fields to extract for each feed. Student files may have any name.
FEED_FILES = {"ratings": "u.data", "movies": "u.item", "shoppers": "Mall_Customers.csv"}
RATING_FIELDS = (
    Field("user_id", is_integer=True),
    Field("movie_id", is_integer=True),
    Field("rating"),
    Field("rated_epoch", is_integer=True),
)
SHOPPER_FIELDS = (
    Field("shopper_id", "CustomerID", is_integer=True),
    Field("annual_income", "Annual Income (k$)"),
    Field("spending_score", "Spending Score (1-100)"),
)
STUDENT_FIELDS = (
    Field("hours_studied", "Hours_Studied"),
    Field("sleep_hours", "Sleep_Hours", is_optional=True),
    Field("attendance", "Attendance", is_optional=True),
    Field("exam_score", "Exam_Score"),
)


def is_feed_file(feed: str) -> Column:
    """Return whether a line belongs to a candidate input file for the feed. File names are case-sensitive."""
    file_name = col("file_name")
    return (col("feed") == feed) & (
        file_name.endswith(".csv")
        if feed == "students"
        else file_name == FEED_FILES[feed]
    )


def select_input_files(lines: DataFrame) -> DataFrame:
    """Return each folder's input file, its line count and the number of files in the folder.

    If several files qualify, the first in code point order is selected.
    """
    files = lines.groupBy("feed", "folder", "file_name").count()
    candidate = when(
        any_of(map(is_feed_file, [*FEED_FILES, "students"])), col("file_name")
    )
    return files.groupBy("feed", "folder").agg(
        F.min(candidate).alias("file_name"),
        (count(candidate) > 0).alias("is_found"),
        count("*").alias("n_files"),
        coalesce(min_by("count", candidate), lit(0)).alias("n_lines"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse the non-empty lines of tab-separated rating files into typed rows with a ``status``.

    The status is ``malformed`` (all values are set to null), ``incomplete``, ``out_of_range`` or ``ok``.
    """
    split_lines = _decode_lines(lines.filter(is_feed_file("ratings"))).withColumn(
        "fields", split("text", "\t")
    )
    raw_values = {field: get("fields", i) for i, field in enumerate(RATING_FIELDS)}
    parsed = _parse_fields(
        split_lines.withColumn(
            "fault", when(size("fields") > len(RATING_FIELDS), "malformed")
        ),
        raw_values,
    )
    return parsed.withColumn(
        "status", coalesce("fault", rating_rejection_reason(), lit("ok"))
    ).drop("fault")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id`` and ``title`` from non-empty Latin-1 catalogue lines, with status ``ok`` or ``malformed``."""
    decoded = _decode_lines(lines.filter(is_feed_file("movies")), "ISO-8859-1")
    split_lines = decoded.withColumn(
        "fields", F.slice(split_raw_fields(col("text"), "|"), 1, 2)
    )
    unquoted = split_lines.withColumns(
        {"id_text": unquote(get("fields", 0)), "title": unquote(get("fields", 1))}
    )
    with_id = unquoted.withColumn(
        "movie_id", when(~_has_unclosed_quote(), parse_integer("id_text"))
    )
    is_valid = isnotnull("movie_id")
    title = when(is_valid, null_if_missing(col("title")))
    status = when(is_valid, "ok").otherwise("malformed")
    return with_id.select(
        *LINE_COLUMNS, "movie_id", title.alias("title"), status.alias("status")
    )


class CsvFeed:
    """Parser for a feed with one CSV input file per folder. Columns are resolved from each file's own header."""

    def __init__(self, lines: DataFrame, feed: str, fields: Sequence[Field]):
        self.feed, self.fields = feed, fields
        is_input = is_feed_file(feed)
        files = lines.filter(col("feed") == feed).select(
            "folder",
            when(is_input, col("file_name")).alias("file_name"),
            when(is_input & (col("line_no") == 1), col("line_bytes")).alias(
                "line_bytes"
            ),
        )
        first_with_header = "min(struct(file_name, isnull(line_bytes), line_bytes))"
        first_file = expr(
            f"{first_with_header} FILTER (WHERE file_name IS NOT NULL) AS file"
        )
        selected_files = files.distinct().groupBy("folder").agg(first_file)
        headers = selected_files.select(
            "folder", "file.*", parse_header(col("file.line_bytes")).alias("names")
        )
        position_cols = (
            (array_position("names", field.header) - 1)
            .cast("int")
            .alias(f"{field.name}_at")
            for field in fields
        )
        metadata_cols = isnotnull("line_bytes").alias("has_header"), size(
            "names"
        ).alias("n_fields")
        self._layouts = Lookup.of(
            headers.select("folder", "file_name", *metadata_cols, *position_cols)
        )

    def input_files(self) -> DataFrame:
        """Return every ``folder`` of the feed with its selected ``file_name``, if any."""
        return self._layouts.rows.select("folder", "file_name")

    def ready_lines(self, lines: DataFrame) -> DataFrame:
        """Return the lines of files whose header has arrived. Other lines cannot be validated yet."""
        return (
            self._layouts.attach(lines, ["folder", "file_name"])
            .filter("has_header")
            .select(*lines.columns)
        )

    def unusable_folders(self) -> DataFrame:
        """Return folders without usable input, with a ``reason`` of ``missing_file`` or ``missing_column``."""
        reason = when(isnull("file_name"), "missing_file").otherwise("missing_column")
        return self._layouts.rows.filter(self._lacks_column()).select(
            "folder", "file_name", reason.alias("reason")
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the non-empty data lines into typed rows with a ``status``.

        ``missing_column`` and ``malformed`` set all values to null. ``incomplete`` means that a column present in the
        header is empty on this line. An optional column absent from the header is null and does not affect the status.
        """
        data_lines = _decode_lines(
            lines.filter(is_feed_file(self.feed) & (col("line_no") != 1))
        )
        split_lines = self._layouts.attach(
            data_lines, ["folder", "file_name"]
        ).withColumn("fields", split_raw_fields(col("text"), ","))
        parse_error = when(self._lacks_column(), "missing_column").when(
            _is_malformed_line(), "malformed"
        )
        raw_values = {
            field: unquote(get("fields", col(f"{field.name}_at")))
            for field in self.fields
        }
        position_cols = [f"{field.name}_at" for field in self.fields]
        parsed = _parse_fields(
            split_lines.withColumn("fault", parse_error), raw_values, position_cols
        )
        has_missing_value = expr(
            " OR ".join(
                f"({field.name}_at >= 0 AND {field.name} IS NULL)"
                for field in self.fields
            )
        )
        status = coalesce(
            "fault", when(has_missing_value, "incomplete").otherwise("ok")
        )
        return parsed.withColumn("status", status).drop("fault", *position_cols)

    def _lacks_column(self) -> Column:
        return expr(
            " OR ".join(
                f"{field.name}_at < 0" for field in self.fields if not field.is_optional
            )
        )


def parse_header(line_bytes: Column) -> Column:
    """Return the column names in a CSV header line, or an empty array if the line is empty or missing."""
    text = strip_byte_order_mark(decode_line(line_bytes))
    return when(text != "", transform(split_raw_fields(text, ","), unquote)).otherwise(
        array().cast("array<string>")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the column types of each CSV file from all of its well-formed lines.

    A column is ``bigint`` if it has only non-null integers, ``double`` if only numbers and nulls, otherwise ``string``.
    """
    file_key = ["folder", "file_name"]
    csv_lines = lines.filter(col("file_name").endswith(".csv"))
    headers = csv_lines.filter("line_no = 1").select(
        *file_key, parse_header(col("line_bytes")).alias("names")
    )
    header_lookup = Lookup.of(headers.withColumn("n_fields", size("names")))
    data_lines = header_lookup.attach(
        _decode_lines(csv_lines.filter("line_no <> 1")), file_key
    )
    well_formed = data_lines.withColumn(
        "fields", split_raw_fields(col("text"), ",")
    ).filter(~_is_malformed_line())
    padded_fields = expr(
        "posexplode(concat(fields, array_repeat('', n_fields - size(fields)))) AS (position, field)"
    )
    values = well_formed.select(*file_key, padded_fields).withColumn(
        "value", null_if_missing(unquote(col("field")))
    )
    counts = values.groupBy(*file_key, "position").agg(
        count("*").alias("n_lines"),
        count("value").alias("n_values"),
        count(parse_number("value")).alias("n_numbers"),
        count(parse_integer("value")).alias("n_integers"),
    )
    columns = header_lookup.rows.select(
        *file_key, posexplode("names").alias("position", "column_name")
    )
    return columns.join(counts, [*file_key, "position"], "left").selectExpr(
        *file_key,
        "position + 1 AS column_no",
        "column_name",
        "CASE WHEN n_integers = n_lines THEN 'bigint' WHEN n_numbers = n_values THEN 'double' ELSE 'string' END"
        " AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_lines - n_values, 0) AS n_nulls",
    )


def _decode_lines(lines: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    non_empty = lines.filter("line_bytes NOT IN (X'', X'0D')")
    return non_empty.select(
        *LINE_COLUMNS, decode_line(col("line_bytes"), encoding).alias("text")
    )


def _has_unclosed_quote() -> Column:
    return has_unclosed_quote(try_element_at("fields", lit(-1)))


def _is_malformed_line() -> Column:
    return (size("fields") > col("n_fields")) | _has_unclosed_quote()


def _parse_fields(
    lines: DataFrame,
    raw_values: Mapping[Field, Column],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse each field, marking lines with an unparseable value as ``malformed`` unless ``fault`` is already set.

    All values are set to null on lines with a ``fault``.
    """
    raw = lines.withColumns(
        {
            f"{field.name}_text": null_if_missing(text)
            for field, text in raw_values.items()
        }
    )
    parsed = raw.withColumns(
        {field.name: field.parse(col(f"{field.name}_text")) for field in raw_values}
    )
    has_parse_error = " OR ".join(
        f"({field.name}_text IS NOT NULL AND {field.name} IS NULL)"
        for field in raw_values
    )
    validated = parsed.withColumn(
        "fault", expr(f"coalesce(fault, if({has_parse_error}, 'malformed', NULL))")
    )
    value_exprs = (
        f"if(fault IS NULL, {field.name}, NULL) AS {field.name}" for field in raw_values
    )
    return validated.selectExpr(*LINE_COLUMNS, *value_exprs, "fault", *passthrough_cols)
