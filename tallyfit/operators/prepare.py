"""Helpers for selecting feature columns and filtering out invalid rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallyfit.functions.numbers import all_of, column, is_finite


def require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any missing required columns. Matching is case-sensitive."""
    existing_cols = df.columns
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"The input lacks the needed columns: {', '.join(missing_cols)}"
        )


def present_columns(df: DataFrame, requested_cols: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, in the requested order. Matching is case-sensitive."""
    existing_cols = df.columns
    return [name for name in requested_cols if name in existing_cols]


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the columns that start with ``prefix``, in natural sort order (``soil_2`` before ``soil_10``)."""

    def natural_sort_key(name: str) -> list[str | int]:
        return [
            int(part) if i % 2 else part
            for i, part in enumerate(re.split("([0-9]+)", name))
        ]

    matching_cols = sorted(
        (name for name in df.columns if name.startswith(prefix)), key=natural_sort_key
    )
    if not matching_cols:
        raise ValueError(f"The input lacks the needed columns: {prefix}*")
    return matching_cols


def all_finite(names: Sequence[str]) -> Column:
    """Build a predicate that is true when all the named columns are finite."""
    return all_of(is_finite(name) for name in names)


def complete_rows(
    df: DataFrame, numeric_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``numeric_cols``, casting the latter to double and keeping rows where they are all finite."""
    numeric_cols = list(dict.fromkeys(numeric_cols))
    require_columns(df, [*keep, *numeric_cols])
    double_cols = (column(name).cast("double").alias(name) for name in numeric_cols)
    return df.select(*map(column, keep), *double_cols).filter(all_finite(numeric_cols))
