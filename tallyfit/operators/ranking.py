"""Top-k selection and row numbering that avoid sorting a large table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyfit.functions.numbers import rank_key
from tallyfit.storage import checkpoint

MAX_ROWS_IN_ONE_RANGE = 1_000_000


def _ranking_order(score: str, tie_breaker: str) -> list[Column]:
    return [rank_key(score).desc_nulls_last(), asc(tie_breaker)]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    tie_breaker: str,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group.

    Rows are ordered by descending score (rounded to nine decimals, nulls last), then by ascending ``tie_breaker``.
    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows even for a large group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_ranking_order(score, tie_breaker))
    )
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def top_k(
    df: DataFrame, score: str, tie_breaker: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows, using the same ordering as :func:`top_k_per_group`."""
    top_rows = df.orderBy(*_ranking_order(score, tie_breaker)).limit(k)
    entry = struct(
        isnull(score),
        -rank_key(score),
        col(tie_breaker),
        struct(*df.columns).alias("row"),
    )
    ranked = top_rows.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked.select((col("pos") + 1).alias(rank), "col.row.*")


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    start: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by a unique key.

    Rows are numbered within range partitions, and only the partition sizes are collected to the driver. Passing a
    small upper bound on the row count as ``at_most`` skips the passes needed for range partitioning.
    """
    if at_most is not None and at_most <= MAX_ROWS_IN_ONE_RANGE:
        sorted_df = df.repartition(1).sortWithinPartitions(*order_cols)
        return sorted_df.withColumn(output_col, monotonically_increasing_id() + start)
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id())
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = [start]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)) - 1
    )
    return partitioned_df.withColumn(output_col, partition_offset + local_index).drop(
        "_range"
    )
