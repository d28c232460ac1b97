"""Tests for file ingestion against the standard library's CSV reader, and for merge recovery and idempotency."""

import numpy as np
import pytest

from tallyfit.plans import deliveries, deliveries_sql
from tallyfit.plans.segments import REFERENCE_CENTROIDS
from tallyfit.storage import OutputFolder, Table
from tests import made_up
from tests.brute_force import (
    parse_csv_feed,
    parse_csv_files,
    field,
    integer,
    number,
    split_line,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read,
    read_records,
    write,
)

SHOPPER_FIELDS = {
    "CustomerID": integer,
    "Annual Income (k$)": number,
    "Spending Score (1-100)": number,
}


def expected_movie_lines(data_dir) -> list[tuple]:
    rows = []
    for line in read_records(data_dir, "file_lines"):
        text = line["line_bytes"].decode("latin-1").removesuffix("\r")
        if text and (line["feed"], line["file_name"]) == ("movies", "u.item"):
            fields, has_unclosed_quote = split_line(text, "|")
            movie_id = (
                None if has_unclosed_quote and len(fields) <= 2 else integer(fields[0])
            )
            values = (
                (None, None, "malformed")
                if movie_id is None
                else (movie_id, field(fields, 1), "ok")
            )
            rows.append((line["line_id"], *values))
    return sorted(rows)


def test_load_movie_files(spark, data_dir):
    assert_same_rows(
        deliveries.load_movie_files(spark, data_dir), expected_movie_lines(data_dir)
    )


def test_load_shopper_files(spark, data_dir):
    expected = parse_csv_feed(
        read_records(data_dir, "file_lines"), "shoppers", SHOPPER_FIELDS
    )
    assert_same_rows(deliveries.load_shopper_files(spark, data_dir), expected)


def test_load_student_files(spark, data_dir):
    field_parsers = dict.fromkeys(
        ["Hours_Studied", "Sleep_Hours", "Attendance", "Exam_Score"], number
    )
    expected = parse_csv_feed(
        read_records(data_dir, "file_lines"),
        "students",
        field_parsers,
        optional=["Sleep_Hours", "Attendance"],
    )
    assert_same_rows(deliveries.load_student_files(spark, data_dir), expected)


def test_reports_unusable_folders_and_quarantines_malformed_lines(
    spark, made_up_dir, tmp_path
):
    deliveries.load_shopper_files(spark, made_up_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    expected_folders = [
        ("s2", "Mall_Customers.csv", "missing_column"),
        ("s3", None, "missing_file"),
    ]
    assert_same_rows(output.table("unusable_folders").read(), expected_folders)
    unclosed_quote_df = (
        output.table("quarantine").read().filter("folder = 's1' AND line_no = 8")
    )
    assert_same_rows(
        unclosed_quote_df.select("line_bytes", "status"),
        [(b'11,"F,30,1,2', "malformed")],
    )


def test_infer_csv_schemas(spark, data_dir):
    expected = []
    for (_, folder, file_name), (header, rows) in parse_csv_files(
        read_records(data_dir, "file_lines")
    ).items():
        for col_index, name in enumerate(header):
            texts = [
                field(fields, col_index) for _, fields in rows if fields is not None
            ]
            values = [text for text in texts if text is not None]
            if not texts or None in map(number, values):
                data_type = "string"
            else:
                data_type = "double" if None in map(integer, texts) else "bigint"
            expected.append(
                (
                    folder,
                    file_name,
                    col_index + 1,
                    name,
                    data_type,
                    len(values),
                    len(texts) - len(values),
                )
            )
    assert_same_rows(deliveries.infer_csv_schemas(spark, data_dir), expected)


def test_merge_movie_files_is_correct_and_idempotent(spark, data_dir, tmp_path):
    old_titles = {
        row["movie_id"]: row["title"] for row in read_records(data_dir, "movies")
    }
    final_titles = old_titles | {
        movie_id: title
        for _, movie_id, title, status in expected_movie_lines(data_dir)
        if status == "ok"
    }
    change_types = dict.fromkeys(final_titles, "inserted")
    change_types |= {
        key: "kept" if old_titles[key] == final_titles[key] else "updated"
        for key in old_titles
    }
    for _ in range(2):
        merged_df = deliveries.merge_movie_files(spark, data_dir, str(tmp_path))
        assert_same_rows(
            merged_df,
            [(key, final_titles[key], change_types[key]) for key in final_titles],
        )
    assert OutputFolder(spark, str(tmp_path)).table("catalogue").versions() == [0, 1]


def test_merge_shopper_segments_is_correct_and_idempotent(spark, data_dir, tmp_path):
    points = read(data_dir, "shoppers").set_index("shopper_id")[
        ["annual_income", "spending_score"]
    ]
    points = points[np.isfinite(points).all(axis=1)]
    scales = points.std(ddof=0).to_numpy()

    def assign_segment(*point):
        return int(
            np.linalg.norm(np.subtract(REFERENCE_CENTROIDS, point) / scales, axis=1)
            .round(9)
            .argmin()
        )

    old_segments = {key: assign_segment(*point) for key, *point in points.itertuples()}
    lines = sorted(
        parse_csv_feed(read_records(data_dir, "file_lines"), "shoppers", SHOPPER_FIELDS)
    )
    final_segments = old_segments | {
        key: assign_segment(*point)
        for _, key, *point, status in lines
        if status == "ok"
    }
    for _ in range(2):
        merged_df = deliveries.merge_shopper_segments(spark, data_dir, str(tmp_path))
        assert_same_rows(
            merged_df,
            [
                (key, old_segments.get(key), final_segments[key])
                for key in final_segments
            ],
        )


@pytest.mark.parametrize(
    ("job", "sql", "failing"),
    [
        (deliveries.load_rating_files, deliveries_sql.LOAD_RATING_FILES, "ratings"),
        (
            deliveries.merge_rating_files,
            deliveries_sql.MERGE_RATING_FILES,
            "quarantine",
        ),
    ],
    ids=["load", "merge"],
)
def test_lines_are_ingested_exactly_once_after_partial_failure(
    spark, tmp_path, monkeypatch, job, sql, failing
):
    lines = made_up.file_lines()
    output_dir = str(tmp_path / "output")
    original_append = Table.append
    data_dir = write(
        tmp_path / "data", movie_ratings=made_up.movie_ratings(), file_lines=lines[:7]
    )

    def append_or_fail(table, *args):
        if table.path.endswith(failing):
            raise OSError("stopped")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "append", append_or_fail)
        job(spark, data_dir, output_dir)
    write(data_dir, file_lines=lines)
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql)


@pytest.mark.parametrize(
    "job",
    [
        deliveries.load_rating_files,
        deliveries.merge_rating_files,
        deliveries.merge_movie_files,
        deliveries.merge_shopper_segments,
    ],
)
def test_out_of_order_lines_are_ingested_exactly_once(
    spark, made_up_dir, tmp_path, job
):
    lines = made_up.file_lines()
    tables = {name: builder() for name, builder in made_up.TABLE_BUILDERS.items()}
    line_numbers = lines["line_no"].to_numpy()
    output_dirs = [str(tmp_path / name) for name in ("in_pieces", "at_once")]
    for arrived_mask in (
        line_numbers > 6,
        (line_numbers > 6) | (line_numbers < 3),
        line_numbers > 0,
    ):
        result = job(
            spark,
            write(
                tmp_path / "data", **tables | {"file_lines": lines.filter(arrived_mask)}
            ),
            output_dirs[0],
        )
    assert_same_rows(result, job(spark, made_up_dir, output_dirs[1]))
    assert_same_rows(
        *(
            OutputFolder(spark, output_dir).table("quarantine").read()
            for output_dir in output_dirs
        )
    )
