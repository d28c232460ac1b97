"""Batch and streaming readers for stored tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.storage.filesystem import glob_paths

STREAM_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_path(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path``, raising ``FileNotFoundError`` if it does not exist."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")
    return spark.read.format(file_format).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_path(spark, table_path(data_dir, name))


def stream_path(
    spark: SparkSession, path: str, bytes_per_batch: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet table as a stream using its existing schema. Files added later arrive as new rows."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(read_path(spark, path).schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or a glob pattern. Use a glob because the table may be a single file.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a stream."""
    return stream_path(spark, table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from small local data, such as model parameters.

    The data is converted through Arrow, so reading the DataFrame does not need a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
