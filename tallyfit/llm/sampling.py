"""Fixed-size sampling for fitting small models and evaluating results."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def hash_sample(df: DataFrame, size: int, *key_columns: str, seed: int = 0) -> pa.Table:
    """Return up to ``size`` rows with the lowest key hashes, in hash order and independent of partitioning.

    Rows with hashes well above the expected cutoff are filtered out first, so that each task does not have to send
    its own top ``size`` rows.
    """
    fraction = (size + 10 * math.sqrt(size) + 100) / max(1, df.count())
    key_hash = xxhash64(lit(seed), *key_columns)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(size)
        .toArrow()
    )
