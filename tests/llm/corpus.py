"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.sources.tables import create_small_dataframe

# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = "key row count start variant others size score ids bucket component_id n_words part a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One TWO",
    "é ü 漢字 🙂\x00\x1c\x85 end",
    "x" * 5000,
    "la " * 3000,
]


def sample_dir(name: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_sample_rows(table: str, *columns: str, folder: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(folder)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased if lower else text or "")


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**6)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return component_ids


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
