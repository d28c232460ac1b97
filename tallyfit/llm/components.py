"""Connected components of the duplicate graph, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from tallyfit.functions.ragged import coalesce_batches, numbered
from tallyfit.llm.kernels import Columns, map_partitions
from tallyfit.operators.joins import salted_join
from tallyfit.storage import checkpoint, checkpoint_measured

LINKS_PER_TASK = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each non-root ``node`` with its ``root``, the minimum id in its component.

    Each iteration contracts the edges in each partition into stars, then points every edge at its root's root. This
    is the alternating small-star/large-star algorithm (Kiveris et al., 2014), so chains converge in O(log n)
    iterations. Edges are partitioned by their higher endpoint so that a very large star does not cause skew. Once
    fewer than ``LINKS_PER_TASK`` edges remain, a final contraction runs in a single task.
    """
    metrics = {
        "n_links": count("*"),
        "checksum": F.sum(xxhash64("node", "root").cast("decimal(38)")),
    }
    stars, stats = checkpoint_measured(
        _contract_edges(edges.selectExpr("a AS node", "b AS root")), **metrics
    )
    while True:
        n_tasks = stats["n_links"] // LINKS_PER_TASK + 1
        previous_stats = stats
        if n_tasks == 1:
            return checkpoint(_contract_edges(stars.coalesce(1)))
        compressed = _compress_paths(stars).repartition(n_tasks, "node")
        stars, stats = checkpoint_measured(_contract_edges(compressed), **metrics)
        if stats == previous_stats:
            return stars


def with_component_id(
    rows: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id``, the root of the row's component, defaulting to the row's own id."""
    roots = components.select(
        col("node").alias(id_column), col("root").alias("component_id")
    )
    return rows.join(roots, id_column, "left").withColumn(
        "component_id", coalesce("component_id", id_column)
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, given edges ``(src, dst)`` between zero-indexed nodes."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    max_batch_rows = 4 * LINKS_PER_TASK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, max_batch_rows):
            nodes, endpoints = numbered(
                np.concatenate([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
            yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}

    return map_partitions(edges, contract, "node long, root long")


def _compress_paths(stars: DataFrame) -> DataFrame:
    parents = stars.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("grandparent")
    )
    return salted_join(stars, parents, ["root"], "left").selectExpr(
        "node", "coalesce(grandparent, root) AS root"
    )
