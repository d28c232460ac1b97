"""Linear and quadratic least-squares regression from a single aggregation.

The sums of products of the standardised features are sufficient statistics for a fit. These few hundred values
can be merged across folds or batches and reused for either degree and any subset of the features.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyfit.functions.features import polynomial_terms, term_name
from tallyfit.functions.numbers import array_literal, double_literal, quoted
from tallyfit.operators.metrics import regression_errors
from tallyfit.operators.scaling import Scaler
from tallyfit.sources.tables import create_small_dataframe

RANK_TOLERANCE = 1e-11

METRICS_SCHEMA = "mse double, mae double, r2 double"
MODEL_SCHEMA = (
    "model_name string, term_no int, term string, degree int, "
    "weight double, mean_value double, scale_value double, n_rows bigint"
)


@dataclass(frozen=True)
class PolynomialModel:
    """Polynomial regression model on standardised features, with weights in ``polynomial_terms`` order."""

    scaler: Scaler
    degree: int
    weights: tuple[float, ...]

    def prediction(self) -> Column:
        """Return the unclipped prediction from the feature columns, or null if there were no training rows."""
        if not self.scaler.n_rows:
            return lit(None).cast("double")
        scaled = self.scaler.standardized_sql()
        terms = zip(
            self.weights, polynomial_terms(len(scaled), self.degree), strict=True
        )
        return expr(
            " + ".join(
                " * ".join([double_literal(w), *(scaled[i] for i in term)])
                for w, term in terms
            )
        )

    def as_numbers(self, features: Sequence[str]) -> list[float]:
        """Flatten to a quadratic model on a superset of the features: each one's mean and scale, then the weights."""
        indices = [features.index(name) for name in self.scaler.features]
        terms = polynomial_terms(len(features), 2)
        scaling = np.tile([0.0, 1.0], (len(features), 1))
        weights = np.zeros(len(terms))
        scaling[indices] = np.column_stack([self.scaler.means, self.scaler.scales])
        for term, weight in zip(
            polynomial_terms(len(indices), self.degree), self.weights
        ):
            weights[terms.index(tuple(sorted(indices[i] for i in term)))] += weight
        return [*scaling.ravel(), *weights]


@dataclass(frozen=True)
class NormalEquations:
    """``X^T X`` and ``X^T y`` for the quadratic terms of features standardised by ``scaler``."""

    scaler: Scaler
    gram: np.ndarray
    moments: np.ndarray

    @classmethod
    def empty(cls, features: Sequence[str]) -> "NormalEquations":
        """Return the all-zero equations of an empty dataset."""
        n_terms = len(polynomial_terms(len(features), 2))
        return cls(
            Scaler.empty(features), np.zeros((n_terms, n_terms)), np.zeros(n_terms)
        )

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> "NormalEquations":
        """Fit the scaler and aggregate the sums, in one pass each. Features and target must be finite."""
        return cls.per_fold(df, features, target, lit(0), 1)[0]

    @classmethod
    def per_fold(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        fold: Column,
        n_folds: int,
    ) -> list["NormalEquations"]:
        """Compute the equations for each fold in ``0 .. n_folds - 1``, in two passes in total."""
        scalers = Scaler.per_fold(df, features, fold, n_folds)
        scaled = [
            f"CASE _fold {' '.join(f'WHEN {fold_id} THEN {sql}' for fold_id, sql in enumerate(by_fold))} END AS _z{i}"
            for i, by_fold in enumerate(
                zip(*(scaler.standardized_sql() for scaler in scalers))
            )
        ]
        terms = polynomial_terms(len(features), 2)
        gram = [
            [build_product_sql("1D", row + column) for column in terms] for row in terms
        ]
        moments = [build_product_sql("_y", term) for term in terms]
        unique_exprs = list(dict.fromkeys(itertools.chain(*gram, moments)))
        scaled_df = df.withColumn("_fold", fold).selectExpr(
            "_fold", f"{quoted(target)} AS _y", *scaled
        )
        sums_df = scaled_df.groupBy("_fold").agg(
            expr(f"array({', '.join(f'sum({sql})' for sql in unique_exprs)})")
        )
        equations = [cls.empty(features)] * n_folds
        for fold_id, values in sums_df.collect():
            lookup_sums = np.vectorize(dict(zip(unique_exprs, values)).get)
            equations[fold_id] = cls(
                scalers[fold_id], lookup_sums(gram), lookup_sums(moments)
            )
        return equations

    def __add__(self, other: "NormalEquations") -> "NormalEquations":
        """Merge the equations of two datasets, standardised by their combined statistics."""
        scaler = self.scaler + other.scaler
        parts = [(part._terms_under(scaler), part) for part in (self, other)]
        gram = sum(transform @ part.gram @ transform.T for transform, part in parts)
        return NormalEquations(
            scaler, gram, sum(transform @ part.moments for transform, part in parts)
        )

    def solve(
        self, degree: int, indices: Sequence[int] | None = None
    ) -> PolynomialModel:
        """Return the minimum-norm least-squares model on all features, or on those at ``indices``."""
        n_features = len(self.scaler.features)
        indices = range(n_features) if indices is None else indices
        all_terms = polynomial_terms(n_features, 2)
        terms = (
            tuple(sorted(indices[i] for i in term))
            for term in polynomial_terms(len(indices), degree)
        )
        term_indices = [all_terms.index(term) for term in terms]
        weights = solve_min_norm(
            self.gram[np.ix_(term_indices, term_indices)], self.moments[term_indices]
        )
        return PolynomialModel(
            self.scaler.restricted(indices), degree, tuple(weights.tolist())
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to the scaler's table with the sums repeated on every row, for later incremental updates."""
        sums = {
            "gram": lit(self.gram.ravel().tolist()),
            "moments": lit(self.moments.tolist()),
        }
        return self.scaler.to_table(spark).withColumns(sums)

    @classmethod
    def from_table(cls, df: DataFrame) -> "NormalEquations":
        """Load equations serialised by :meth:`to_table`."""
        gram, moments = df.select("gram", "moments").first()
        return cls(
            Scaler.from_table(df),
            np.reshape(gram, (len(moments), -1)),
            np.array(moments),
        )

    def _terms_under(self, scaler: Scaler) -> np.ndarray:
        """Return the change-of-basis matrix to the terms of ``scaler``; each new feature is ``slope * old + shift``."""
        slopes = np.divide(self.scaler.scales, scaler.scales)
        shifts = np.subtract(self.scaler.means, scaler.means) / scaler.scales
        terms = polynomial_terms(len(slopes), 2)
        transform = np.zeros((len(terms), len(terms)))
        for row, term in enumerate(terms):
            for mask in itertools.product((True, False), repeat=len(term)):
                factors = [
                    slopes[i] if use_slope else shifts[i]
                    for i, use_slope in zip(term, mask)
                ]
                transform[
                    row, terms.index(tuple(itertools.compress(term, mask)))
                ] += np.prod(factors)
        return transform


def evaluate_models(
    df: DataFrame,
    models: Sequence[PolynomialModel],
    target: str,
    folds: Sequence[int] | None = None,
) -> list[tuple[float | None, ...]]:
    """Compute each model's ``METRICS_SCHEMA`` values in one pass, on all rows or on the model's own ``fold``.

    Models are encoded as parameter arrays read by one shared expression, so the generated code does not grow with
    the number of models.
    """
    features = list(
        dict.fromkeys(name for model in models for name in model.scaler.features)
    )
    terms, metrics = polynomial_terms(len(features), 2), {}
    model_structs = [
        f"struct({model_id}, {folds[model_id] if folds else 0}, {array_literal(model.as_numbers(features))})"
        for model_id, model in enumerate(models)
        if model.scaler.n_rows
    ]
    if model_structs:
        exploded_df = df.selectExpr(
            "*", f"inline(array({', '.join(model_structs)})) AS (_no, _fold, _model)"
        )
        scaled = (
            f"({quoted(x)} - _model[{2 * i}]) / _model[{2 * i + 1}] AS _z{i}"
            for i, x in enumerate(features)
        )
        predicted = " + ".join(
            build_product_sql(f"_model[{i}]", term)
            for i, term in enumerate(terms, 2 * len(features))
        )
        eval_df = exploded_df.filter("fold = _fold" if folds else "true")
        scored_df = eval_df.selectExpr("*", *scaled).withColumn(
            "_predicted", expr(predicted)
        )
        metrics_df = scored_df.groupBy("_no").agg(
            *regression_errors(target, "_predicted")
        )
        metrics = {
            model_id: tuple(values) for model_id, *values in metrics_df.collect()
        }
    return [
        metrics.get(model_id, (None, None, None)) for model_id in range(len(models))
    ]


def fit_linear_per_group(
    df: DataFrame, group: str, feature: str, target: str, count: str = "n_rows"
) -> DataFrame:
    """Fit a least-squares line per group: ``intercept`` and ``slope`` in original units, with ``mse`` and ``r2``.

    Moments are partially aggregated before the shuffle, so large groups do not cause skew. A constant feature
    gives a slope of 0; a constant target gives a null ``r2``.
    """
    x, y = quoted(feature), quoted(target)
    slope = (
        f"if(min({x}) < max({x}), try_divide(covar_pop({x}, {y}), var_pop({x})), 0D)"
    )
    mse = f"greatest(var_pop({y}) - {slope} * covar_pop({x}, {y}), 0D)"
    return df.groupBy(group).agg(
        F.count("*").alias(count),
        expr(f"avg({y}) - {slope} * avg({x}) AS intercept"),
        expr(f"{slope} AS slope"),
        expr(f"{mse} AS mse"),
        expr(
            f"if(min({y}) < max({y}), 1 - try_divide({mse}, var_pop({y})), NULL) AS r2"
        ),
    )


def models_to_table(
    spark: SparkSession, models: Mapping[str, PolynomialModel]
) -> DataFrame:
    """Serialise to one row per model and term. Linear terms also store the scaler, so scoring needs only this table."""
    rows = []
    for name, model in models.items():
        scaler = model.scaler
        for term_no, term in enumerate(
            polynomial_terms(len(scaler.features), model.degree)
        ):
            scaling = (
                (scaler.means[term[0]], scaler.scales[term[0]])
                if len(term) == 1
                else (None, None)
            )
            values = (
                (model.weights[term_no], *scaling)
                if scaler.n_rows
                else (None, None, None)
            )
            rows.append(
                (
                    name,
                    term_no,
                    term_name(term, scaler.features),
                    model.degree,
                    *values,
                    scaler.n_rows,
                )
            )
    return create_small_dataframe(spark, rows, MODEL_SCHEMA)


def models_from_table(df: DataFrame) -> dict[str, PolynomialModel]:
    """Load models serialised by :func:`models_to_table`."""
    models = {}
    sorted_rows = sorted(df.collect(), key=lambda row: (row.model_name, row.term_no))
    for name, (*rows,) in itertools.groupby(
        sorted_rows, key=lambda row: row.model_name
    ):
        degree = rows[0].degree
        n_features = next(
            n
            for n in itertools.count()
            if len(polynomial_terms(n, degree)) >= len(rows)
        )
        feature_stats = (
            (row.term, row.mean_value or 0.0, row.scale_value or 0.0)
            for row in rows[1 : 1 + n_features]
        )
        scaler = Scaler(*zip(*feature_stats), rows[0].n_rows)
        models[name] = PolynomialModel(
            scaler, degree, tuple(row.weight or 0.0 for row in rows)
        )
    return models


def build_product_sql(coefficient: str, indices: Sequence[int]) -> str:
    """Build SQL for ``coefficient`` times the standardised features (``_z0``, ``_z1``, ...) at ``indices``."""
    return " * ".join([coefficient, *(f"_z{i}" for i in sorted(indices))])


def solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    Terms are scaled to unit norm before the rank is determined, so that a large term cannot mask a small one.
    """
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    directions = eigenvectors / norms[:, None]
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    basis = directions[:, is_nonzero]
    null_space = np.linalg.qr(directions[:, ~is_nonzero]).Q
    weights = basis @ (basis.T @ moments / eigenvalues[is_nonzero])
    return weights - null_space @ (null_space.T @ weights)
