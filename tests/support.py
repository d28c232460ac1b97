"""Test helpers for reading, writing and comparing small tables."""

import hashlib
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame


def read(data_dir, name) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def read_records(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write(folder, **tables: pa.Table) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match as multisets. Rows are aligned by sorting, and floats may differ by ``tolerance``."""

    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, (float, list))
        ]
        return repr(exact_values), repr(
            [round(value, 5) for value in row if isinstance(value, float)]
        )

    actual, expected = sorted(rows_of(actual), key=sort_key), sorted(
        rows_of(expected), key=sort_key
    )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir, sql):
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual.columns] == [
        column.type.id for column in expected.columns
    ]
    assert_same_rows(actual, expected)


def expected_holdout_ids(ids, seed=42, percent=20) -> set[int]:
    """Return the given percentage of ids, rounded up, with the lowest seeded MD5 digests."""
    sorted_ids = sorted(
        ids, key=lambda row_id: hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
    )
    return set(sorted_ids[: (len(sorted_ids) * percent + 99) // 100])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected


def collect_task_metrics(spark, action) -> dict[str, int]:
    """Run ``action`` and return its total shuffle write bytes (``shuffled``) and task result bytes (``returned``)."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return max(
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()
        )

    start_stage_id = run_marker_stage()
    action()
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage)
        for stage in range(start_stage_id + 1, run_marker_stage())
    ]
    return {
        "shuffled": sum(stage.shuffleWriteBytes() for stage in stages),
        "returned": sum(stage.resultSize() for stage in stages),
    }
