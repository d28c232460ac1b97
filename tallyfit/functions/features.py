"""Column expressions for feature engineering."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, concat, expr, lit, when

from tallyfit.functions.numbers import quoted

# A term holds the indices of the features it multiplies: () is the bias, (0,) is a, (0, 1) is a*b.
Term = tuple[int, ...]


def polynomial_terms(n_features: int, degree: int) -> list[Term]:
    """Return the bias and linear terms, followed by the squared and pairwise interaction terms for degree 2."""
    if degree not in (1, 2):
        raise ValueError(f"The degree must be 1 or 2, not {degree}")
    indices = range(n_features)
    terms = [(), *((i,) for i in indices)]
    if degree == 2:
        terms += [*((i, i) for i in indices), *itertools.combinations(indices, 2)]
    return terms


def term_name(term: Term, features: Sequence[str]) -> str:
    """Format a term as ``bias``, ``a``, ``a^2`` or ``a*b``."""
    if len(term) == 2 and term[0] == term[1]:
        return f"{features[term[0]]}^2"
    return "*".join(features[i] for i in term) or "bias"


def design_row(features: Sequence[Column], degree: int) -> list[Column]:
    """Build a design matrix row with one column per polynomial term, starting with the constant 1."""
    row = []
    for term in polynomial_terms(len(features), degree):
        factors = [features[i] for i in term] or [lit(1.0)]
        row.append(factors[0] if len(factors) == 1 else factors[0] * factors[1])
    return row


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a zero-based ``index`` as an array of length ``size``. Returns null if it is out of range."""
    zero = lit(0.0)
    encoded = concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - 1 - index)
    )
    return when(index.between(0, size - 1), encoded)


def feature_array(column_names: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles, replacing non-finite values with null."""
    casts_sql = ", ".join(f"double({quoted(name)})" for name in column_names)
    # Use one check inside a lambda: a check per column would generate a method too large for the JVM to compile.
    return expr(
        f"transform(array({casts_sql}), value -> if(abs(value) < double('inf'), value, NULL))"
    )
