"""Deterministic hash-based splits that depend only on row ids, not on row order or partitioning."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    expr,
    left,
    lit,
    md5,
    row_number,
    substring,
)

from tallyfit.functions.numbers import column
from tallyfit.operators.joins import lookup_join

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2

DIGEST_DIGITS = 32
AFTER_ANY_DIGIT = "g"
BAND_DEVIATIONS = 4
DIGITS_PER_PASS = 4
MAX_LISTED_DIGESTS = 100_000


@dataclass(frozen=True)
class Split:
    """A DataFrame with an ``is_test`` flag, and its training and test row counts."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter("NOT is_test").drop("is_test")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter("is_test").drop("is_test")


def row_hash(id_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 digest of ``'<seed>:<id>'``, which gives the same pseudorandom order in every engine."""
    return md5(concat(lit(f"{seed}:"), column(id_column).cast("string")))


def assign_fold(id_column: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a cross-validation fold from the first eight hex digits of its hash."""
    prefix_value = conv(substring(row_hash(id_column, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (prefix_value % n_folds).cast("int")


def train_test_split(
    df: DataFrame,
    id_column: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out exactly the ``ceil(test_share * n)`` rows with the lowest id hashes. Ids must be unique."""
    is_test, n_train, n_test = build_holdout_condition(df, id_column, test_share, seed)
    return Split(df.withColumn("is_test", is_test), n_train, n_test)


def split_per_group(
    df: DataFrame,
    group: str,
    id_column: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test`` for a stratified split, equivalent to :func:`train_test_split` within each group.

    Rows are counted by hash prefix, so only those that share the cutoff's prefix need to be sorted.
    """
    fraction = _to_exact_fraction(test_share)
    digest = row_hash(id_column, seed)
    hashes = df.select(
        group,
        digest.alias("digest"),
        left(digest, lit(DIGITS_PER_PASS)).alias("prefix"),
    )
    n_rows, cum_count = (
        F.sum("count").over(Window.partitionBy(group).orderBy(*order))
        for order in ([], ["prefix"])
    )
    ceil_numerator = n_rows.cast("decimal(19)") * fraction.numerator + (
        fraction.denominator - 1
    )
    n_test = call_function("div", ceil_numerator, lit(fraction.denominator))
    cutoff_rank = (n_test - cum_count + col("count")).alias("needed")
    boundaries = (
        hashes.groupBy(group, "prefix")
        .count()
        .select("*", cutoff_rank)
        .filter("needed BETWEEN 1 AND count")
    )
    rank = row_number().over(Window.partitionBy(group).orderBy("digest"))
    cutoffs = (
        lookup_join(hashes, boundaries, [group, "prefix"])
        .withColumn("place", rank)
        .filter("place = needed")
    )
    joined_df = lookup_join(
        df, cutoffs.select(group, col("digest").alias("_cut")), group, "left"
    )
    return joined_df.withColumn("is_test", digest <= coalesce("_cut", lit(""))).drop(
        "_cut"
    )


def build_holdout_condition(
    df: DataFrame,
    id_column: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[Column, int, int]:
    """Return the predicate that selects test rows, along with the training and test row counts.

    Hashes are uniformly distributed, so the cutoff lies in a narrow range around the ``test_share`` quantile. One pass
    counts the rows below that range and collects the hashes in it. If there are too many, or the cutoff falls outside
    the range, further passes count rows by hash prefix. Only counts are shuffled.
    """
    fraction = _to_exact_fraction(test_share)
    n_rows = df.count()
    n_test = math.ceil(n_rows * fraction)
    if n_test in (0, n_rows):
        return lit(n_test > 0), n_rows - n_test, n_test

    digest = row_hash(id_column, seed)
    hashes = df.select(digest.alias("digest"))
    margin = BAND_DEVIATIONS * 0.5 / math.sqrt(n_rows)
    low, high = (_hash_at_quantile(test_share + sign * margin) for sign in (-1, 1))
    n_in_range = 2 * margin * n_rows
    known_digits = max(0, int(-math.log(2 * margin, 16)))
    while True:
        n_digits = (
            DIGEST_DIGITS
            if n_in_range <= MAX_LISTED_DIGESTS
            else known_digits + DIGITS_PER_PASS
        )
        prefix, n_in_range, cum_count = _find_prefix_at_rank(
            hashes, low, high, n_digits, n_test
        )
        if prefix and (cum_count == n_test or len(prefix) == DIGEST_DIGITS):
            return digest < prefix + AFTER_ANY_DIGIT, n_rows - cum_count, cum_count
        if not prefix and (low, high) == ("", AFTER_ANY_DIGIT):
            raise RuntimeError(
                f"The input changed while it was being split, or {id_column} has nulls"
            )
        low = prefix
        high = prefix + AFTER_ANY_DIGIT
        known_digits = len(prefix)
        n_in_range = n_in_range if prefix else n_rows


def _to_exact_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return Fraction(str(test_share))


def _hash_at_quantile(quantile: float) -> str:
    """Return the hex boundary at the given quantile of the hash space."""
    return (
        AFTER_ANY_DIGIT if quantile >= 1 else f"{int(max(quantile, 0) * 16**12):012x}"
    )


def _find_prefix_at_rank(
    hashes: DataFrame, low: str, high: str, n_digits: int, rank: int
) -> tuple[str, int, int]:
    """Return the prefix of the hash at ``rank``, its row count, and the cumulative count up to and including it.

    The prefix is empty if that hash lies outside ``[low, high)``.
    """
    bucket = expr(
        f"if(digest < '{low}', '', if(digest < '{high}', left(digest, {n_digits}), NULL))"
    )
    cum_count = 0
    for prefix, count in sorted(
        tuple(row)
        for row in hashes.groupBy(bucket).count().collect()
        if row[0] is not None
    ):
        cum_count += count
        if cum_count >= rank:
            return prefix, count, cum_count
    return "", 0, 0
