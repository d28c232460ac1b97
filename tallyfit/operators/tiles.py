"""Helpers for applying a NumPy kernel to tiles: groups of rows whose size is bounded by the caller."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

TASKS_PER_CORE = 16
MAX_TILES_PER_TASK = 8


def hash_bucket(n_buckets: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed bucket id in ``0 .. n_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int) -> Column:
    """Replicate each row once per bucket id in ``0 .. n_buckets - 1``."""
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def get_tile_task_count(df: DataFrame, n_tiles: int) -> int:
    """Return the number of tasks to run: one per tile, or one per few tiles when there are many.

    Results of tiles in the same task can be combined before a shuffle. The work per task stays bounded regardless of
    how many cores the cluster currently has.
    """
    target_tasks = min(
        n_tiles, TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return max(target_tasks, math.ceil(n_tiles / MAX_TILES_PER_TASK))


def map_tiles(
    df: DataFrame,
    n_tiles: int,
    kernel: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``kernel`` once for each value of the integer column ``tile``.

    Tiles are assigned to partitions round-robin. Hash partitioning would give some tasks several tiles and others
    none, and adaptive query execution would coalesce partitions that are small but compute-heavy.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(pa.Table.from_batches(list(batches)))

    return (
        df.repartitionById(get_tile_task_count(df, n_tiles), "tile")
        .groupBy("tile")
        .applyInArrow(apply_kernel, schema)
    )
