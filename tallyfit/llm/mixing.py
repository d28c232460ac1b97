"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with probability 0.4.
The extra copies are sampled with the cube method, so the token and document counts both match their expected totals
to within about one small document. Independent sampling would be off by the square root of the source's size.

Each source is partitioned into blocks of bounded size. The flight phase leaves at most two documents undecided per
block. These are regrouped and the flight phase repeats until one block remains, which then runs the landing phase.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm import cube
from tallyfit.llm.kernels import Columns, map_groups, hash_salt
from tallyfit.llm.words import word_count
from tallyfit.operators.joins import Lookup
from tallyfit.operators.ranking import number_rows
from tallyfit.session import compute_task_count
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.storage import checkpoint, checkpoint_measured

UNITS_PER_BLOCK = 20_000
UNITS_PER_TASK = 1_000_000

# Duplicate rows form one sampling unit. `source_key` wraps the source in an array to make the join key null-safe.
_UNIT_KEY = ["doc_id", "source_key", "text_hash"]
_UNIT_SCHEMA = (
    "doc_id long, source_key array<string>, text_hash long, size long, n_rows long, "
    "source_size long, target double, n_blocks long, whole_copies long, chance double"
)

Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Sources missing from ``weights`` get a weight of zero."""
    if not all(0 <= weight < np.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = broadcast(
            create_small_dataframe(
                sources.sparkSession, weights.items(), "name string, weight double"
            )
        )
        return (
            sources.join(weights_df, expr("source <=> name"), "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", isnull("source"))
        ranked = number_rows(
            flagged, ["is_null", "source"], "place", at_most=sources.count()
        )
        return ranked.select(
            *sources.columns,
            lit([*map(float, cycle)])[col("place") % len(cycle)].alias("weight"),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, per-source ``target`` and ``copies``.

    Sizes are word counts. The budget, ``budget_share`` of all words, is allocated to sources by weight. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources. Null is
    treated as a regular source. A null or blank text has size 0 and still counts as a document, but a source with no
    words is never sampled. Rows with the same id, source and text share one sampling decision. The result depends on
    the seed, not on the partitioning.
    """
    units = _sample_units(docs, weighting, budget_share, max_copies, seed)
    return _repeat_rows(units, col("n_rows")).selectExpr(
        "doc_id", "source_key[0] AS source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` with the copy counts given by :func:`plan_mix`, preserving all columns."""
    sampled = _sample_units(docs, weighting, budget_share, max_copies, seed).filter(
        "copies > 0"
    )
    rows = docs.select(struct(*_unit_key()).alias("unit"), struct("*").alias("row"))
    matched = rows.join(
        sampled.select(struct(*_UNIT_KEY).alias("unit"), "copies"), "unit"
    )
    return _repeat_rows(matched, col("copies")).select("row.*")


def _unit_key() -> list[Column]:
    key_cols = (
        col("doc_id").cast("long"),
        array(col("source").cast("string")),
        xxhash64("text"),
    )
    return [column.alias(name) for column, name in zip(key_cols, _UNIT_KEY)]


def _repeat_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times (must be at least 1), exploding in two steps to avoid huge arrays."""
    chunks = rows.withColumn(
        "done", explode(sequence(lit(0), n_copies - 1, lit(UNITS_PER_BLOCK)))
    )
    chunk_size = least(n_copies - col("done"), lit(UNITS_PER_BLOCK))
    return chunks.withColumn("done", explode(sequence(lit(1), chunk_size))).drop("done")


def _sample_units(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and a document must be allowed one copy"
        )
    doc_sizes = docs.select(*_unit_key(), word_count("text").alias("size"))
    units = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
    )
    sources = units.groupBy("source_key").agg(
        expr("sum(size * n_rows) source_size"), expr("count(*) n_units")
    )
    sources, totals = checkpoint_measured(
        sources, size=F.sum("source_size"), n_units=F.sum("n_units")
    )
    weighted = checkpoint(weighting(sources.withColumn("source", col("source_key")[0])))
    rate = _sampling_rate(weighted, budget_share * totals["size"], max_copies)
    quotas = weighted.select(
        "source_key",
        "source_size",
        (rate * col("source_size")).alias("target"),
        ceil(col("n_units") / UNITS_PER_BLOCK).alias("n_blocks"),
        floor(rate).alias("whole_copies"),
        (rate % 1).alias("chance"),
    )
    pending = Lookup.of(quotas).attach(units, "source_key")
    n_pending = totals["n_units"]
    decided = []
    is_undecided = expr("chance > 0 AND chance < 1")
    while n_pending or not decided:
        blocks = pending.withColumn(
            "order", xxhash64(lit(seed), lit(len(decided)), *_UNIT_KEY)
        )
        blocks = blocks.withColumn("block", hash_salt("n_blocks", "order"))
        n_tasks = compute_task_count(docs.sparkSession, n_pending, UNITS_PER_TASK)
        updated = map_groups(
            blocks, ["source_key", "block"], n_tasks, _run_flight_phase, _UNIT_SCHEMA
        )
        updated, metrics = checkpoint_measured(updated, n_flying=count_if(is_undecided))
        decided.append(updated.filter(~is_undecided))
        next_n_blocks = ceil(col("n_blocks") * cube.N_CONSTRAINTS / UNITS_PER_BLOCK)
        pending = updated.filter(is_undecided).withColumn("n_blocks", next_n_blocks)
        n_pending = metrics["n_flying"]
    return reduce(DataFrame.union, decided).withColumn(
        "copies", expr("whole_copies + bigint(chance)")
    )


def _sampling_rate(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Return each source's sampling rate: its target divided by its size.

    Uses water-filling: the words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    max_words = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        prev_n_capped, (n_capped, capped_words, uncapped_weight) = (
            n_capped,
            sources.agg(*aggs).first(),
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return when(max_words == 0, 0.0).otherwise(
                least(weight * words_per_weight / col("source_size"), lit(max_copies))
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _run_flight_phase(block: pa.Table) -> Columns:
    block = block.sort_by("order")
    n_rows, size, order = (
        block[name].to_numpy() for name in ("n_rows", "size", "order")
    )
    balancing_vars = np.column_stack([n_rows, n_rows * size]).astype(float)
    sample_fn = cube.fly_and_land if block["n_blocks"][0].as_py() == 1 else cube.fly
    probs = sample_fn(
        block["chance"].to_numpy(),
        balancing_vars,
        np.random.default_rng(order[:1].view(np.uint64)),
    )
    return {**dict(zip(block.column_names, block.columns)), "chance": probs}
