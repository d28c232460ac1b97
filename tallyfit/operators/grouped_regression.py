"""Per-group linear and quadratic regression for any number of groups.

Each group is pre-aggregated into moments and sums of products before the shuffle, so large groups do not cause skew.
The resulting small systems of normal equations are solved on the executors.
"""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, lit, struct

from tallyfit.functions.features import polynomial_terms
from tallyfit.functions.numbers import quoted
from tallyfit.functions.ragged import lists_to_matrix
from tallyfit.operators.joins import Lookup, lookup_join
from tallyfit.operators.regression import solve_min_norm, build_product_sql


def fit_per_group(
    train_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target: str,
    degrees: Mapping[str, int],
) -> DataFrame:
    """Fit one model per group and ``model_name``.

    Each row has ``n_train``, the feature ``means`` and ``scales``, and the minimum-norm ``weights``. A feature that
    is entirely null within a group gets a null mean and is ignored for that group. All other values must be finite.
    """
    quoted_features = list(map(quoted, features))
    means = ", ".join(
        f"if(min({x}) < max({x}), avg({x}), min({x}))" for x in quoted_features
    )
    scales = ", ".join(
        f"if(min({x}) < max({x}), stddev_pop({x}), 1D)" for x in quoted_features
    )
    moments = (
        expr("count(*) AS n_train"),
        expr(f"array({means}) AS means"),
        expr(f"array({scales}) AS scales"),
    )
    scalers = Lookup.of(train_df.groupBy(group_col).agg(*moments))

    terms = polynomial_terms(len(features), 2)
    equations = [
        [
            *(build_product_sql("1D", row + column) for column in terms),
            build_product_sql("_y", row),
        ]
        for row in terms
    ]
    products = list(dict.fromkeys(itertools.chain(*equations)))
    scaled = _standardize_features(
        scalers.attach(train_df, group_col), features
    ).withColumn("_y", col(quoted(target)))
    sums_df = scaled.groupBy(group_col).agg(
        expr(f"array({', '.join(f'sum({sql})' for sql in products)}) AS sums")
    )
    sum_indices = np.vectorize(products.index)(equations)

    def fit_weights(degree: int) -> Column:
        n_terms = len(polynomial_terms(len(features), degree))

        @arrow_udf("array<double>")
        def solve(sums: pa.Array) -> pa.Array:
            systems = lists_to_matrix(sums, len(products))[:, sum_indices[:n_terms]]
            return pa.array(
                [
                    solve_min_norm(system[:, :n_terms], system[:, -1])
                    for system in systems
                ],
                pa.list_(pa.float64()),
            )

        return solve("sums").alias("weights")

    models = array(
        *(
            struct(lit(name).alias("model_name"), fit_weights(degree))
            for name, degree in degrees.items()
        )
    )
    return scalers.attach(sums_df, group_col).select(
        *scalers.rows.columns, inline(models)
    )


def predict_per_group(
    df: DataFrame, models: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model in its group, adding ``model_name`` and ``predicted``."""
    terms = enumerate(polynomial_terms(len(features), 2))
    prediction_sql = " + ".join(
        build_product_sql(f"coalesce(get(weights, {i}), 0D)", term) for i, term in terms
    )
    joined = lookup_join(
        df,
        models.select(group_col, "model_name", "means", "scales", "weights"),
        group_col,
    )
    return _standardize_features(joined, features).selectExpr(
        *map(quoted, df.columns), "model_name", f"{prediction_sql} AS predicted"
    )


def _standardize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    scaled = (
        f"coalesce(({quoted(x)} - means[{i}]) / scales[{i}], 0D) AS _z{i}"
        for i, x in enumerate(features)
    )
    return df.selectExpr("*", *scaled)
