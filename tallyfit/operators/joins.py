"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from tallyfit.functions.numbers import quoted
from tallyfit.storage import checkpoint, checkpoint_measured

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 2_000_000
SAMPLED_ROWS_PER_SALT = 40
MAX_HOT_KEYS = 100_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a smaller lookup table, avoiding skew from hot keys."""
    return Lookup.of(lookup).attach(facts, on, how)


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with size statistics, reusable across joins to larger tables."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame and record its row count and estimated size in bytes."""
        checkpointed, metrics = checkpoint_measured(
            rows, n_rows=count("*"), n_bytes=F.sum(_estimate_row_bytes(rows))
        )
        return cls(checkpointed, **metrics)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        """Return a copy of the lookup with the given columns renamed."""
        return replace(self, rows=self.rows.withColumnsRenamed(dict(column_mapping)))

    def attach(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this lookup with an inner, left, semi or anti join.

        Broadcasts the lookup if it is small enough. Otherwise uses a salted join, or a plain join for streaming input.
        """
        on = [on] if isinstance(on, str) else list(on)
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return facts.join(broadcast(self.rows), on, how)
        return (
            facts.join(self.rows, on, how)
            if facts.isStreaming
            else salted_join(facts, self.rows, on, how)
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys in the fact table and replicates their lookup rows for each salt.

    Hot keys are detected from a sample, and only the top ``MAX_HOT_KEYS`` are salted to keep the key list bounded.
    All other keys join as usual, so the result does not depend on which keys are salted.
    """
    key_hash = xxhash64(*(col(name).cast(facts.schema[name].dataType) for name in on))
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    n_salts = ceil(count("*") / (fraction * ROWS_PER_SALT)).alias("_n_salts")
    skewed_keys = (
        facts.sample(fraction, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg(n_salts)
        .filter("_n_salts > 1")
    )
    hot_keys = broadcast(
        checkpoint(skewed_keys.orderBy(desc("_n_salts"), "_key").limit(MAX_HOT_KEYS))
    )
    n_buckets = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_n_salts")

    salted_facts = add_salt(
        facts, pmod(xxhash64(*map(quoted, facts.columns)), n_buckets)
    )
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif not isinstance(field.dataType, (NumericType, BooleanType)):
            # A nested value takes at least 3 characters as a string and at most 16 more bytes in binary form.
            size_exprs.append(f"8L * coalesce(octet_length(string({name})), 0)")
    return expr(" + ".join(size_exprs))
