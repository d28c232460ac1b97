"""Helpers for handling missing values and parsing numeric strings."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when

# Spark's cast also accepts '7d', '0x1p3', 'nan' and 'inf', so validate with a regex first.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"

# Compare scores at nine decimal places so that floating-point summation order cannot change a ranking.
RANK_SCALE = 1e9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable[float]) -> str:
    """Format numbers as a SQL array of double literals."""
    return f"array({', '.join(map(double_literal, values))})"


def column(value: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null and supports Parquet predicate pushdown."""
    value = column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = column(value).cast("double")
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column | str) -> Column:
    """Parse an ASCII decimal string as a double. Returns null if it is invalid or non-finite."""
    text = column(text)
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits with optional sign and whitespace as a bigint. Returns null on invalid input or overflow."""
    text = column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def leading_digit(label: Column | str) -> Column:
    """Extract the leading digit of a label such as ``'2 - North Ridge'``. Returns null if there is none."""
    digit = F.ascii(column(label)) - ord("0")
    return when(digit.between(0, 9), digit)


def rank_key(score: Column | str) -> Column:
    """Return a sort key that orders by the score rounded to nine decimal places."""
    return rint(column(score) * RANK_SCALE)
