"""Feature standardisation using the mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallyfit.functions.numbers import double_literal, quoted
from tallyfit.sources.tables import create_small_dataframe

SCALER_SCHEMA = "feature_no int, feature string, n_rows bigint, mean_value double, std_value double, scale_value double"


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature.

    MLlib's ``StandardScaler`` divides by ``n - 1``, which would change weights, inertia and radii.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    n_rows: int

    @classmethod
    def empty(cls, features: Sequence[str]) -> "Scaler":
        """Return the scaler for an empty dataset, which leaves values unchanged."""
        zeros = (0.0,) * len(features)
        return cls(tuple(features), zeros, zeros, 0)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler in one aggregation. Feature values must be finite."""
        return cls.per_fold(df, features, lit(0), 1)[0]

    @classmethod
    def per_fold(
        cls, df: DataFrame, features: Sequence[str], fold: Column, n_folds: int
    ) -> list["Scaler"]:
        """Fit a scaler for each fold in ``0 .. n_folds - 1``, in one aggregation."""
        exprs = [f"double({quoted(name)})" for name in features]
        # Use min() for constant columns: avg() can have rounding error, so they would not scale to exactly 0.
        means = ", ".join(f"if(min({x}) < max({x}), avg({x}), min({x}))" for x in exprs)
        stddevs = ", ".join(
            f"if(min({x}) < max({x}), stddev_pop({x}), 0D)" for x in exprs
        )
        stats_df = df.groupBy(fold.alias("fold")).agg(
            expr(f"array({means})"), expr(f"array({stddevs})"), count("*")
        )
        scalers = [cls.empty(features)] * n_folds
        for fold_id, fold_means, fold_stddevs, n_rows in stats_df.collect():
            scalers[fold_id] = cls(
                tuple(features), tuple(fold_means), tuple(fold_stddevs), n_rows
            )
        return scalers

    @property
    def scales(self) -> tuple[float, ...]:
        """The divisor for each feature: its standard deviation, or 1 if it is constant."""
        return tuple(stddev or 1.0 for stddev in self.deviations)

    def __add__(self, other: "Scaler") -> "Scaler":
        """Merge two scalers into the scaler for their combined data."""
        if not self.n_rows or not other.n_rows:
            return self if self.n_rows else other
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / n_rows
        deltas = np.subtract(other.means, self.means)
        within_variance = (1 - weight) * np.square(
            self.deviations
        ) + weight * np.square(other.deviations)
        stddevs = np.sqrt(within_variance + weight * (1 - weight) * deltas**2)
        return Scaler(
            self.features,
            tuple((self.means + weight * deltas).tolist()),
            tuple(stddevs.tolist()),
            n_rows,
        )

    def restricted(self, indices: Sequence[int]) -> "Scaler":
        """Return a scaler for the features at ``indices``."""
        fields = (
            tuple(field[i] for i in indices)
            for field in (self.features, self.means, self.deviations)
        )
        return Scaler(*fields, self.n_rows)

    def standardized_sql(self) -> list[str]:
        """Return each standardised feature as a SQL string, which is cheap to compose into long expressions."""
        stats = zip(self.features, self.means, self.scales)
        return [
            f"(({quoted(x)} - {double_literal(mean)}) / {double_literal(scale)})"
            for x, mean, scale in stats
        ]

    def standardized(self) -> list[Column]:
        """Return each standardised feature as a column."""
        return [expr(sql) for sql in self.standardized_sql()]

    def to_scaled(self, points: Sequence[Sequence[float]]) -> np.ndarray:
        """Standardise a small set of points, such as cluster centres."""
        return (np.asarray(points, dtype=float) - self.means) / self.scales

    def to_original(self, points: Sequence[Sequence[float]]) -> np.ndarray:
        """Convert standardised points back to their original units."""
        return np.asarray(points, dtype=float) * self.scales + self.means

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to one row per feature. The statistics are null if there were no training rows."""
        stats = zip(self.means, self.deviations, self.scales)
        rows = [
            (i, feature, self.n_rows, *(values if self.n_rows else [None] * 3))
            for i, (feature, values) in enumerate(zip(self.features, stats))
        ]
        return create_small_dataframe(spark, rows, SCALER_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        """Load a scaler serialised by :meth:`to_table`."""
        rows = sorted(df.collect(), key=lambda row: row.feature_no)
        return cls(
            *zip(
                *(
                    (row.feature, row.mean_value or 0.0, row.std_value or 0.0)
                    for row in rows
                )
            ),
            rows[0].n_rows,
        )
