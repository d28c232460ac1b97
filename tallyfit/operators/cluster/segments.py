"""Segmentation model that assigns rows to segments using a scaler and cluster centres."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tallyfit.functions.numbers import double_literal
from tallyfit.operators.cluster.lloyd import TIE_TOLERANCE
from tallyfit.operators.prepare import all_finite
from tallyfit.operators.scaling import Scaler
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.storage import OutputFolder


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centres in the scaled feature space of ``scaler``, indexed from 0."""

    scaler: Scaler
    centres: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest centre as ``segment``, along with the ``squared_distance`` to it in scaled units.

        Ties go to the lowest index. Both columns are null unless all features are finite. Supports streaming input.
        """
        scaled = self.scaler.standardized_sql()
        temp_cols = [f"_square{i}" for i in range(len(self.centres))]
        sq_dists = (
            " + ".join(
                f"pow({feature} - {double_literal(coord)}, 2)"
                for feature, coord in zip(scaled, centre)
            )
            for centre in self.centres
        )
        tie_threshold = f"sqrt(squared_distance) + {TIE_TOLERANCE}"
        candidates = (
            f"if(sqrt({name}) <= {tie_threshold}, {i}, NULL)"
            for i, name in enumerate(temp_cols)
        )
        min_sq_dist = when(
            all_finite(self.scaler.features),
            expr(f"least({', '.join(temp_cols)}, NULL)"),
        )
        scored = df.withColumns(dict(zip(temp_cols, map(expr, sq_dists)))).withColumn(
            "squared_distance", min_sq_dist
        )
        return scored.withColumn(
            "segment", expr(f"coalesce({', '.join(candidates)})")
        ).drop(*temp_cols)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the model as ``scaler`` and ``centres`` DataFrames."""
        centres = zip(
            range(len(self.centres)),
            self.scaler.to_original(self.centres).tolist(),
            self.centres.tolist(),
        )
        schema = "segment int, centre array<double>, scaled_centre array<double>"
        return {
            "scaler": self.scaler.to_table(spark),
            "centres": create_small_dataframe(spark, centres, schema),
        }

    def save(self, output: OutputFolder) -> "SegmentModel":
        """Write the model's tables and return the model."""
        output.publish(**self.tables(output.spark))
        return self

    @staticmethod
    def is_saved(output: OutputFolder) -> bool:
        """Return whether both model tables exist in the output folder."""
        return output.table("scaler").exists() and output.table("centres").exists()

    @classmethod
    def load(cls, output: OutputFolder) -> "SegmentModel":
        """Load a saved model from the output folder."""
        scaler = Scaler.from_table(output.table("scaler").read())
        centres = [
            row.scaled_centre
            for row in sorted(output.table("centres").read().collect())
        ]
        return cls(scaler, np.reshape(centres, (-1, len(scaler.features))))
