"""Small synthetic tables for the tests. Many rows are deliberately corrupted."""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa

from tests.support import write

NAN, INF = math.nan, math.inf
NOON = datetime(2025, 6, 1, 12)
REQUEST_BASE_SCHEMA = {"request_id": "int64", "submitted_at": pa.timestamp("us")}
VALID_NUMBER_STRINGS = [
    "12",
    " 7.5 ",
    "\t3",
    "+8",
    "-2.25",
    "5.",
    ".5",
    "1e1",
    "2.5E-1",
    "007",
    "1e-999",
    "4\n",
]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    " ",
    "1 2",
    *"12,5 7d 0x1A nan inf -Infinity 1e999 1_0 ٣ . 1e +-1".split(),
]


def write_all_tables(folder) -> str:
    return write(
        folder, **{name: builder() for name, builder in TABLE_BUILDERS.items()}
    )


def table(schema: dict, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )


def make_rating_log(rows) -> pa.Table:
    """Build a rating log from ``(user_id, movie_id, rating)`` rows, with ``rated_epoch`` as an optional fourth value."""
    schema = {
        "rating_id": "int64",
        "user_id": "int64",
        "movie_id": "int64",
        "rating": "double",
        "rated_epoch": "int64",
    }
    return table(
        schema,
        [
            (rating_id, *row, 1_750_000_000 + 9_000 * rating_id)[:5]
            for rating_id, row in enumerate(rows, start=1)
        ],
    )


def make_shopper_table(points) -> pa.Table:
    schema = {
        "shopper_id": "int64",
        "annual_income": "double",
        "spending_score": "double",
    }
    ids = np.random.default_rng(0).permutation(len(points)) * 3 - 7
    return table(schema, [(row_id, *point) for row_id, point in zip(ids, points)])


def make_student_table(rows) -> pa.Table:
    """Build a student table from ``(school, hours, attendance, sleep, previous score, tutoring, exam score)`` rows."""
    double_fields = dict.fromkeys(
        ["hours_studied", "attendance", "sleep_hours", "previous_score"], "double"
    )
    id_fields = {"student_id": "int64", "school_id": "int64"}
    schema = {
        **id_fields,
        **double_fields,
        "tutoring_sessions": "int32",
        "exam_score": "double",
    }
    return table(
        schema, [(student_id, *row) for student_id, row in enumerate(rows, start=1)]
    )


def make_line_table(files) -> pa.Table:
    """Build a table with one row per line from a mapping of ``(feed, folder, file name)`` to the file's bytes."""
    file_fields = dict.fromkeys(["feed", "folder", "file_name"], "string")
    lines = [
        (*file_key, *line)
        for file_key, content in files.items()
        for line in enumerate(content.split(b"\n"), start=1)
    ]
    schema = {
        "line_id": "int64",
        **file_fields,
        "line_no": "int64",
        "line_bytes": "binary",
    }
    return table(
        schema, [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    )


def movie_ratings() -> pa.Table:
    rng = np.random.default_rng(1)
    pairs = (
        (user, movie)
        for user in range(-3, 60)
        for movie in rng.integers(2, 45, user % 9)
    )
    rows = [(*pair, rng.integers(1, 6)) for pair in pairs]
    rows += [(user, 1, rng.integers(3, 6)) for user in range(100)]
    rows += [(7, rng.integers(1, 45), rng.integers(2, 11) / 2) for _ in range(200)]
    rows += [(user, movie, 4) for user in range(200, 215) for movie in (1, 5, 6)]
    rows += [
        (300, 900, 2),
        (301, 2**40, 5),
        (301, -4, 1),
        (2**50, 2, 3.3),
        (2**50 + 1, 2, 9),
    ]
    rows += [
        (None, 1, 3),
        (1, None, 3),
        (1, 2, None),
        (1, 2, NAN),
        (1, 2, INF),
        (1, 2, 0.99),
        (1, 2, 5.01),
    ]
    rows += [
        (2, 3, 4, epoch)
        for epoch in (
            None,
            0,
            -5,
            1,
            86_399,
            86_400,
            253_402_300_799,
            253_402_300_800,
            2**62,
        )
    ]
    return make_rating_log(rows[i] for i in rng.permutation(len(rows)))


def movies() -> pa.Table:
    rows = [(movie, f"Film {movie}") for movie in range(1, 48) if movie % 11]
    rows += [
        (50, "Film 3"),
        (51, "film 4"),
        (52, "Film 5 "),
        (53, None),
        (54, "Café"),
        (55, ""),
        (900, "Island"),
    ]
    return table({"movie_id": "int64", "title": "string"}, rows)


def profile_requests() -> pa.Table:
    profiles = [
        [("Film 1", 5), ("Film 2", 1), ("Film 3", None)],
        [
            ("Film 4", 2),
            ("Film 4", 5),
            ("Film 4", 9),
            ("film 4", 1),
            ("FILM 4", 3),
            (None, 4),
            None,
        ],
        [("Film 47", 4)],
        [("Island", 2), ("Café", 5), ("Cafe\N{COMBINING ACUTE ACCENT}", 5), ("", 1)],
        [(f"Film {movie}", 1 + movie % 5) for movie in range(1, 45)],
        [("Unknown", 3), ("Film 2", 0)],
        [],
        None,
    ]
    methods = ["user_based", "item_based", "svd", "Item_Based", None]
    rows = [
        (10 * i + j, NOON, method, picks)
        for i, picks in enumerate(profiles)
        for j, method in enumerate(methods)
    ]
    pick_type = pa.struct({"title": pa.string(), "rating": pa.int32()})
    schema = {
        **REQUEST_BASE_SCHEMA,
        "rec_method": "string",
        "picks": pa.list_(pick_type),
    }
    return table(schema, rows + rows[::3] + rows[:1] * 30)


def students() -> pa.Table:
    rng = np.random.default_rng(2)
    rows = []
    for i in range(240):
        hours, attendance, sleep, previous_score = rng.normal(
            [20, 80, 7, 70], [6, 9, 1, 12]
        ).round(1)
        score = 20 + 2 * hours - 0.02 * hours**2 + 0.2 * attendance + rng.normal(0, 3)
        rows.append(
            (
                1 if i % 3 else 2 + i % 17,
                hours,
                attendance,
                sleep,
                previous_score,
                i % 2,
                round(score),
            )
        )
    for col_index, invalid_value in enumerate([None, NAN, INF, -INF, None, None, NAN]):
        rows.append((*rows[0][:col_index], invalid_value, *rows[0][col_index + 1 :]))
    rows += rows[:5] + [
        (30, 400, 80, 7, 70, 1, 130),
        (31, 0.1, 80, 7, 70, 1, 50),
        (31, 0.1, 70, 6, 70, 0, 60),
    ]
    return make_student_table(
        rows + [(32, hours, 80, 7, 70, 0, 66.6) for hours in (1, 2, 3)]
    )


def score_requests() -> pa.Table:
    texts = VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS
    model_choices = ["linear", "poly", "Linear", None, "linear"]
    payloads = [(text, "7", "80") for text in texts] + [
        ("20", text, text) for text in texts
    ]
    rows = [
        (request_id, NOON, model_choices[request_id % 5], *payload)
        for request_id, payload in enumerate(payloads)
    ]
    input_fields = dict.fromkeys(
        ["model_choice", "hours_studied", "sleep_hours", "attendance"], "string"
    )
    return table({**REQUEST_BASE_SCHEMA, **input_fields}, rows + rows[::4])


def shoppers() -> pa.Table:
    rng = np.random.default_rng(3)
    centroids = [(25, 20), (28, 80), (105, 15), (110, 85)]
    points = [
        rng.normal(centroid, 4).round() for centroid in centroids for _ in range(30)
    ]
    points += (
        [(60, 50)] * 70
        + [(income, 50) for income in (5, 10, 130, 150)]
        + [(400, 3), (250, 99), (60, 63)]
    )
    return make_shopper_table(
        points + [(None, 5), (5, None), (NAN, 5), (5, INF), (-INF, NAN)]
    )


def forest_plots() -> pa.Table:
    rng, n_plots = np.random.default_rng(4), 420
    features = {
        "elevation": rng.integers(-150, 1250, n_plots).astype(float),
        "slope": rng.integers(0, 8, n_plots).astype(float),
        "horizontal_distance_to_roadways": rng.normal(900, 300, n_plots),
        "horizontal_distance_to_hydrology": np.full(n_plots, 30.0),
        "hillshade_9am": rng.choice([-0.0, 0.0, 200, NAN], n_plots),
    }
    areas = rng.integers(0, 4, n_plots)
    soils = rng.integers(0, 12, n_plots)
    labels = (
        (1 + (features["elevation"] + 150) // 350 + 3 * (areas == 2))
        .astype(int)
        .tolist()
    )
    labels[:8] = [None, 0, 8, -1, 99, 1, 7, None]
    features["elevation"][10:16] = [NAN, INF, -INF, NAN, 1e300, NAN]
    columns = {
        name: pa.array(values, mask=rng.random(n_plots) < 0.01)
        for name, values in features.items()
    }
    flags = {f"wilderness_area_{i}": areas == i for i in range(4)}
    flags |= {f"soil_type_{i}": soils == i for i in range(40)}
    flags["soil_type_39"] = areas > 0
    for name in sorted(flags):
        columns[name] = pa.array(
            flags[name].astype("int32"), mask=np.arange(n_plots) % 97 == 20
        )
    return pa.table(
        {
            "plot_id": np.arange(n_plots) + 1,
            **columns,
            "cover_type": pa.array(labels, "int32"),
        }
    )


def cover_requests() -> pa.Table:
    payloads = [
        (text, "3", "900", "30", "200", "0 - North", "Soil 1")
        for text in VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS
    ]
    for area in (
        "2 - South",
        "12 - East",
        "3",
        "4 - Far",
        " 1 - Padded",
        "West",
        "",
        None,
        "²",
    ):
        for soil in ("Soil 2", "Soil 40", "soil 2", "Soil 2 ", None):
            payloads += [
                ("800", "3", "900", "30", hillshade, area, soil)
                for hillshade in ("200", "bright")
            ]
    input_columns = [*forest_plots().column_names[1:6], "wilderness", "soil_label"]
    rows = [(request_id, NOON, *payload) for request_id, payload in enumerate(payloads)]
    return table(
        {**REQUEST_BASE_SCHEMA, **dict.fromkeys(input_columns, "string")},
        rows + rows[::5],
    )


def soil_types() -> pa.Table:
    rows = [
        (code, "Soil 2" if code == 26 else f"Soil {code}") for code in range(40, 0, -1)
    ]
    return table({"soil_code": "int64", "soil_label": "string"}, rows)


def cover_types() -> pa.Table:
    return table(
        {"cover_code": "int64", "cover_label": "string"},
        [(code, f"Tree {code}") for code in range(1, 7)],
    )


def file_lines() -> pa.Table:
    ratings = (
        b"1\t2\t3\t4\n1\t2\t5\t4\r\n\n\r\n 007 \t+1\t4.5e0\t\n9\t9\t6\t1\n9\t9\t.5\n9\t9\n9\t9\t3\t1\t\nNA\t1\t3\t1\n"
        b'1.0\t1\t3\t1\n9223372036854775807\t1\t3\tNaN\n9223372036854775808\t1\t3\t1\n1\t1\tnan\t1\n"1"\t1\t3\t1\n'
        b"1\t1\t3\t\xff\n \n1\t1\t3\t4\r\r\n1\t1\t NA\t4\n\t\t\t"
    )
    titles = (
        b'1|Film 1|x|y\n2|Caf\xe9 "Noir" |x\r\n3|"A | ""B"""|x\n4|"Open|x\n5|NA|x\n'
        b'60\n 61 ||\nx|No id\n|No id\n"62"|"Cut"off|"\n'
        b'1|Film 1 again\n1|Film 1\n53|\n63|""\n64|"Ends in ""\n\n65|\x85\xa0|\n"66|x\n"67'
    )
    header = b"CustomerID,Gender,Age,Annual Income (k$),Spending Score (1-100)"
    customers = (
        b"\xef\xbb\xbf"
        + header
        + b'\r\n0002,F,30,30.5,80\r\n5,"M, ""Jr""",x,"100",20\r\n\r\n8,F,30,NA,20\n9,F,30\n'
        b'10,F,30,1,2,3\n11,"F,30,1,2\n12.0,F,30,1,2\n2,\xff,30,110,85\n5,F,30,?,2\n900,5\'11",30,30,50\n'
        + header
    )
    student_lines = b"\n".join(
        b"%d,%d,,7,%d" % (hours, 60 + hours, 40 + 2 * hours - hours % 5)
        for hours in range(1, 30)
    )
    long_remark = b'"' + b'so, ""so"" ' * 20_000 + b'"'
    return make_line_table(
        {
            ("ratings", "r1", "u.data"): ratings,
            ("ratings", "r1", "notes.txt"): b"1\t2\t3\t4",
            ("movies", "m1", "u.item"): titles,
            ("shoppers", "s1", "Mall_Customers.csv"): customers,
            (
                "students",
                "t1",
                "Zeta.csv",
            ): b"Hours_Studied,Attendance,Remark,Sleep_Hours,Exam_Score\n"
            + student_lines,
            ("students", "t1", "alpha.csv"): b"Hours_Studied,Exam_Score\n1,2",
            ("ratings", "r2", "U.DATA"): b"1\t2\t3\t4",
            ("ratings", "r3", "u.data"): b"1\t2\t1\t4\n7\t1\t2\t4\n500\t1\t2\t4",
            ("movies", "m2", "u.item"): b"2|Second delivery\n60|Named later\n6|Film 6",
            ("movies", "m2", "u.data"): b"1\t2\t3\t4",
            (
                "shoppers",
                "s2",
                "Mall_Customers.csv",
            ): b"customerid,Annual Income (k$),Spending Score (1-100)\n1,2,3",
            ("shoppers", "s3", "mall_customers.csv"): header + b"\n1,F,30,1,2",
            ("shoppers", "s4", "Mall_Customers.csv"): (
                b'"Spending Score (1-100)","CustomerID","Annual Income (k$)",CustomerID\n25,2,30,x\n20,901,99,'
            ),
            ("students", "t2", "b.csv"): b"Exam_Score,Remark,Hours_Studied\n70,"
            + long_remark
            + b",21\n71,,\n72,x,4d",
            ("students", "t3", "c.CSV"): b"Hours_Studied,Exam_Score\n1,2",
            (
                "students",
                "t4",
                "d.csv",
            ): b"Hours_Studied,Sleep_Hours,Exam_Score\n9,zz,55\n10,NaN,58",
            ("students", "t5", "e.csv"): b"\nHours_Studied,Exam_Score\n1,2",
            ("students", "t6", "f.csv"): b"Only,A,,Header",
            (
                "weather",
                "w1",
                "g.csv",
            ): b"whole,gappy,none,huge\n1,1,,1\n-2,,NA,99999999999999999999",
        }
    )


TABLE_BUILDERS = {
    builder.__name__: builder
    for builder in (
        movie_ratings,
        movies,
        profile_requests,
        students,
        score_requests,
        shoppers,
        forest_plots,
        cover_requests,
        soil_types,
        cover_types,
        file_lines,
    )
}
