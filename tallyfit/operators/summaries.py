"""Histograms and grid counts for charts. Output size does not grow with the number of input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, try_divide

from tallyfit.functions.numbers import RANK_SCALE, column
from tallyfit.sources.tables import create_small_dataframe

DEFAULT_BINS = 20


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[float, float] | None]:
    """Return each finite column's (min, max), widened by 0.5 on both sides if equal, or None if there are no rows."""
    ranges = []
    for low, high in df.agg(
        *(array(F.min(column(name)), F.max(column(name))) for name in columns)
    ).first():
        if low is None:
            ranges.append(None)
        else:
            ranges.append((low, high) if low < high else (low - 0.5, high + 0.5))
    return ranges


def bin_number(value: Column | str, low: float, high: float, n_bins: int) -> Column:
    """Return a value's 1-based equal-width bin. Bins are left-closed, and the last one also includes ``high``."""
    position = try_divide(n_bins * (column(value) - low), lit(high - low))
    return least(floor(position + 0.5 / RANK_SCALE) + 1, lit(n_bins)).cast("int")


def compute_histogram(
    df: DataFrame, column_name: str, n_bins: int = DEFAULT_BINS, count: str = "n_rows"
) -> DataFrame:
    """Return ``bin_no``, ``lower_edge``, ``upper_edge`` and the row count for every bin, including empty bins."""
    (bounds,) = compute_value_ranges(df, [column_name])
    low, high = bounds or (0.0, 1.0)
    bins = range(1, n_bins + 1) if bounds else ()
    zero_counts = create_small_dataframe(
        df.sparkSession, ((bin_no, 0) for bin_no in bins), "bin_no int, n bigint"
    )
    binned = df.select(
        bin_number(column_name, low, high, n_bins).alias("bin_no"), lit(1).alias("n")
    )
    counts = (
        binned.unionByName(zero_counts).groupBy("bin_no").agg(F.sum("n").alias(count))
    )
    lower, upper = _bin_edges("bin_no", low, high, n_bins)
    return counts.select(
        "bin_no", lower.alias("lower_edge"), upper.alias("upper_edge"), count
    )


def compute_grid_counts(
    df: DataFrame,
    axes: Mapping[str, str],
    by: Sequence[str] = (),
    n_bins: int = DEFAULT_BINS,
    count: str = "n_rows",
    with_edges: bool = False,
) -> DataFrame:
    """Count rows per non-empty grid cell and group. ``axes`` maps each output column to the column it bins.

    ``with_edges`` adds the bin edges as ``<axis>_from`` and ``<axis>_to`` columns.
    """
    ranges = {
        axis: bounds or (0.0, 1.0)
        for axis, bounds in zip(axes, compute_value_ranges(df, list(axes.values())))
    }
    bins = (
        bin_number(name, *ranges[axis], n_bins).alias(axis)
        for axis, name in axes.items()
    )
    counts = df.groupBy(*bins, *by).agg(F.count("*").alias(count))
    for axis in axes if with_edges else ():
        counts = counts.withColumns(
            dict(
                zip(
                    (f"{axis}_from", f"{axis}_to"),
                    _bin_edges(axis, *ranges[axis], n_bins),
                )
            )
        )
    return counts


def _bin_edges(bin_column: str, low: float, high: float, n_bins: int) -> list[Column]:
    return [
        low + (col(bin_column) - offset) * (high - low) / n_bins for offset in (1, 0)
    ]
