"""Rows cached as NumPy blocks, for iterative algorithms that make many passes over the same data.

Like MLlib's own trainers, these algorithms use an RDD: this avoids query planning and row conversion on each pass,
and the model-sized partial results are combined with a tree aggregation.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from tallyfit.functions.ragged import coalesce_batches

ROWS_PER_BLOCK = 65_536
PARTIALS_PER_MERGE = 32

Block = TypeVar("Block")
Total = TypeVar("Total")
Result = TypeVar("Result")


def to_arrow_blocks(df: DataFrame) -> RDD[pa.Table]:
    """Convert a DataFrame's partitions to an RDD of Arrow tables with bounded row counts."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, ROWS_PER_BLOCK):
            yield pa.record_batch(
                {"block": pa.array([_serialize_table(table)], pa.binary())}
            )

    return df.mapInArrow(serialize_batches, "block binary").rdd.map(
        lambda row: pa.ipc.open_stream(row[0]).read_all()
    )


def from_arrow_blocks(tables: RDD[pa.Table], schema: str) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame. The inverse of :func:`to_arrow_blocks`."""

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(block.as_py())

    return (
        tables.map(lambda table: (_serialize_table(table),))
        .toDF("block binary")
        .mapInArrow(deserialize_batches, schema)
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def aggregate_blocks(
    blocks: RDD[Block],
    map_fn: Callable[[Block], Total],
    merge_fn: Callable[[Total, Total], Total],
) -> Total:
    """Apply ``map_fn`` to each block and combine the results with ``merge_fn``. Requires at least one block."""
    return aggregate_partitions(
        blocks, lambda partition: reduce(merge_fn, map(map_fn, partition)), merge_fn
    )


def aggregate_partitions(
    blocks: RDD[Block],
    map_fn: Callable[[Iterator[Block]], Total],
    merge_fn: Callable[[Total, Total], Total],
) -> Total:
    """Apply ``map_fn`` to each non-empty partition and tree-reduce the results with bounded fan-in."""
    return reduce(merge_fn, _reduce_partials(blocks, map_fn, merge_fn).collect())


def aggregate_and_finalize(
    blocks: RDD[Block],
    map_fn: Callable[[Iterator[Block]], Total],
    merge_fn: Callable[[Total, Total], Total],
    finalize_fn: Callable[[Total], Result],
) -> Result:
    """Aggregate persisted blocks as in :func:`aggregate_partitions`, then apply ``finalize_fn``.

    The aggregate stays on the executors; only the finalized result is collected.
    """

    def merge_in_order(
        indexed_partials: Iterable[tuple[int, Total]],
    ) -> Iterator[Total]:
        yield reduce(
            merge_fn,
            (partial for _, partial in sorted(indexed_partials, key=itemgetter(0))),
        )

    partials = _reduce_partials(blocks, map_fn, merge_fn)
    if partials.getNumPartitions() == 1:
        return partials.map(finalize_fn).collect()[0]
    indexed_partials = partials.mapPartitionsWithIndex(
        lambda idx, partition: ((idx, partial) for partial in partition)
    )
    finalized = (
        indexed_partials.partitionBy(1, int)
        .mapPartitions(merge_in_order)
        .map(finalize_fn)
    )
    result = finalized.collect()[0]
    # Otherwise Spark keeps each pass's shuffle files until a later garbage collection.
    finalized.cleanShuffleDependencies()
    return result


def _reduce_partials(
    blocks: RDD[Block],
    map_fn: Callable[[Iterator[Block]], Total],
    merge_fn: Callable[[Total, Total], Total],
) -> RDD[Total]:
    def map_non_empty_partition(partition: Iterable[Block]) -> Iterator[Total]:
        partition = iter(partition)
        for first in partition:
            yield map_fn(itertools.chain([first], partition))

    partials = blocks.mapPartitions(map_non_empty_partition)
    while (n_merges := math.ceil(partials.getNumPartitions() / PARTIALS_PER_MERGE)) > 1:
        keyed = partials.mapPartitionsWithIndex(
            lambda idx, partition: (
                (idx // PARTIALS_PER_MERGE, partial) for partial in partition
            )
        )
        partials = keyed.reduceByKey(merge_fn, n_merges, partitionFunc=int).values()
    return partials
