"""Helpers for running NumPy kernels on size-bounded text chunks or groups of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyfit.functions.ragged import slice_by_budget
from tallyfit.llm.memory import release_memory

CHUNK_BYTES = 1 << 20
BYTES_PER_ROW = 256
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Columns = Mapping[str, Any]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, each small enough for its working arrays to fit in the CPU cache."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + BYTES_PER_ROW, CHUNK_BYTES
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    return (batch[rows] for batch in batches for rows in chunk_slices(batch["text"]))


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's batches. It yields name-to-column mappings, which are cast to ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in kernel(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each chunk of a DataFrame with a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(kernel, iter_text_chunks(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    kernel: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must bound the group size.

    The partition count is fixed because adaptive query execution would coalesce small but compute-heavy partitions.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    groups = df.repartition(n_tasks, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(kernel(group), schema=arrow_schema), schema
    )


def make_text_udf(
    kernel: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a kernel that takes a chunk of texts and the matching rows of any additional columns."""
    _limit_arrow_batch_size(SparkSession.active())
    dtype = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        release_memory()
        chunks = [
            pa.array(kernel(*(column[rows] for column in columns)), dtype)
            for rows in chunk_slices(columns[0])
        ]
        return pa.chunked_array(chunks, dtype).combine_chunks()

    return arrow_udf(process_batch, result_type)


def salt_bucket_count(weight: Column, max_bucket_weight: int) -> Column:
    """Return an aggregate for the number of salt buckets needed to keep each roughly within ``max_bucket_weight``."""
    return ceil(coalesce(F.sum(weight), lit(0)) / max_bucket_weight).cast("int")


def hash_salt(n_buckets: Column | str, *keys: Column | str) -> Column:
    """Assign each row a salt bucket by hashing its key columns."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")


def explode_salts(n_buckets: Column) -> Column:
    """Replicate each row once per salt bucket. ``n_buckets`` must be at least 1."""
    return explode(sequence(lit(0), n_buckets - 1))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
