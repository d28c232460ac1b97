"""Connected components of several graphs at once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tallyfit.operators.joins import Lookup, lookup_join
from tallyfit.storage import checkpoint_measured

MAX_LOCAL_EDGES = 200_000
BYTES_PER_NODE = 32


def connected_components(edges: DataFrame) -> Lookup:
    """Given edges ``(graph, a, b)``, map each ``(graph, node)`` to ``root``, the minimum node id in its component.

    Large graphs are contracted by alternating large-star and small-star steps (Kiveris et al., 2014), which takes
    a logarithmic number of passes even for long chains. Once at most ``MAX_LOCAL_EDGES`` edges remain, the
    computation finishes in memory on the driver.
    """
    prev_metrics = None
    links = edges.selectExpr(
        "graph", "greatest(a, b) AS node", "least(a, b) AS root"
    ).filter("node <> root")
    while True:
        checksum = bit_xor(xxhash64("graph", "node", "root"))
        links, metrics = checkpoint_measured(
            links.distinct(), n_links=count("*"), checksum=checksum
        )
        if metrics["n_links"] <= MAX_LOCAL_EDGES:
            roots = _local_components(links.toArrow())
            return Lookup(
                edges.sparkSession.createDataFrame(roots),
                len(roots),
                BYTES_PER_NODE * len(roots),
            )
        if metrics == prev_metrics:
            return Lookup.of(
                links.union(links.select("graph", "root", "root").distinct())
            )
        prev_metrics = metrics
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    min_neighbours = links.groupBy("graph", col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(links, min_neighbours, ["graph", "root"], "left")
    return joined.selectExpr("graph", "node", "coalesce(lowest, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("graph", "node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(links, min_neighbours, ["graph", "node"])
    return joined.selectExpr(
        "graph", "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _local_components(links: pa.Table) -> pa.Table:
    graphs, src_ids, dst_ids = (
        links[name].to_numpy() for name in ("graph", "node", "root")
    )
    endpoints = np.column_stack(
        [np.tile(graphs, 2), np.concatenate([src_ids, dst_ids])]
    )
    nodes, node_idx = np.unique(endpoints, axis=0, return_inverse=True)
    (src, dst), roots = node_idx.reshape(2, -1), np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table(
        {
            "graph": nodes[:, 0].astype(graphs.dtype),
            "node": nodes[:, 1],
            "root": nodes[roots, 1],
        }
    )
