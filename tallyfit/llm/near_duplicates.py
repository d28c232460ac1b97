"""Find and remove near-duplicate documents with b-bit MinHash.

Documents with identical shingle sets are deduplicated first. Sets that share an LSH band become candidates, which are
filtered on their packed signatures and then verified on the full sets. Buckets are never expanded into all pairs.
Instead, each member is compared with one pivot, which connects nearly all true groups. Only members that remain in
different components are compared pairwise, in tiles of bounded size that emit only the edges that merge components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyfit.functions.ragged import (
    flatten_values,
    matrix_to_lists,
    numbered,
    lengths_to_offsets,
    spans,
)
from tallyfit.llm.components import find_connected_components, with_component_id
from tallyfit.llm.kernels import (
    Columns,
    explode_salts,
    map_chunks,
    map_groups,
    hash_salt,
    salt_bucket_count,
)
from tallyfit.llm.minhash import MinHash
from tallyfit.llm.words import mix, row_sums
from tallyfit.operators.joins import salted_join
from tallyfit.session import repartition_across_cores, compute_task_count
from tallyfit.storage import checkpoint, checkpoint_measured

BLOCK_BYTES = 4 << 20
BYTES_PER_MEMBER = 2048

_LINK_SCHEMA = "a long, b long"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its group) and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle length yields one shingle,
    and a null or blank text yields none. Rows with no shingles or a null id match nothing and are kept. Rows that
    share an id are treated as one document, with the matches of all its texts.
    """
    sketches = _compute_sketches(docs, minhash)
    grouped = with_component_id(
        sketches.select("doc_id", "n_shingles"),
        "doc_id",
        _find_components(docs, sketches, minhash),
    )
    return grouped.withColumn("kept", expr("doc_id <=> component_id"))


def remove_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns and exactly one row with the lowest id from each group."""
    duplicate_ids = _find_components(
        docs, _compute_sketches(docs, minhash), minhash
    ).selectExpr("node AS doc_id")
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.hash("row.text"))
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _add_text_keys(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add a hash ``key`` that distinguishes texts with the same id."""
    return docs.select(col("doc_id").cast("long"), "text").withColumn(
        "key", xxhash64("doc_id", "text")
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, sizes = minhash.shingle_sets(chunk["text"])
        minima = minhash.minima(shingles, sizes)
        digests = np.column_stack(
            [row_sums(shingles, sizes), row_sums(mix(shingles), sizes)]
        )
        return {
            "doc_id": chunk["doc_id"],
            "key": chunk["key"],
            "n_shingles": sizes,
            "digest": [digest.tobytes() for digest in digests],
            "bands": matrix_to_lists(minhash.band_keys(minima)),
            "bits": matrix_to_lists(minhash.packed(minima)),
        }

    schema = "doc_id long, key long, n_shingles long, digest binary, bands array<long>, bits array<long>"
    return checkpoint(
        map_chunks(repartition_across_cores(_add_text_keys(docs)), sketch_chunk, schema)
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representative = F.min(struct("doc_id", "key", "bands", "bits")).alias("first")
    deduplicated = eligible.groupBy("digest").agg(
        representative, count("*").alias("n_copies")
    )
    unique_sets = checkpoint(deduplicated.select("digest", "n_copies", "first.*"))
    canonical_ids = unique_sets.filter("n_copies > 1").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = salted_join(
        eligible.selectExpr("digest", "doc_id AS a"), canonical_ids, ["digest"]
    ).select("a", "b")

    members = _bucket_members(unique_sets)
    candidate_sets = unique_sets.join(
        members.selectExpr("explode(array(key, pivot)) AS key").distinct(),
        "key",
        "left_semi",
    )
    texts = (
        _add_text_keys(docs)
        .filter("doc_id IS NOT NULL")
        .join(candidate_sets.select("key", "bands", "bits"), "key")
    )
    candidates = checkpoint(texts.dropDuplicates(["key", "doc_id"]))
    pivot_edges = checkpoint(_link_to_pivots(members, candidates, minhash))
    unresolved = _find_unresolved_members(
        members,
        find_connected_components(pivot_edges.selectExpr("key AS a", "pivot AS b")),
    )
    remaining_edges = _find_remaining_links(unresolved.join(candidates, "key"), minhash)
    return find_connected_components(
        exact_edges.union(pivot_edges.select("a", "b")).union(remaining_edges)
    )


def _bucket_members(unique_sets: DataFrame) -> DataFrame:
    """Return one row per LSH ``bucket`` and non-pivot ``key``, with the bucket's lowest key as ``pivot``."""
    entries = unique_sets.select("key", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("key").alias("pivot"), count("*").alias("size")
    )
    return checkpoint(
        salted_join(
            entries, buckets.filter("size > 1").drop("size"), ["bucket"]
        ).filter("key <> pivot")
    )


def _link_to_pivots(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        pivots = candidates.selectExpr(
            "key AS pivot", *(f"{name} AS pivot_{name}" for name in columns)
        )
        return salted_join(
            pairs.join(candidates.select("key", *columns), "key"), pivots, ["pivot"]
        )

    def verify_pairs(chunk: pa.RecordBatch) -> Columns:
        (shingles, sizes), (pivot_shingles, pivot_sizes) = (
            minhash.shingle_sets(chunk[name]) for name in ("text", "pivot_text")
        )
        pairs = zip(
            np.split(shingles, sizes.cumsum()[:-1]),
            np.split(pivot_shingles, pivot_sizes.cumsum()[:-1]),
        )
        n_common = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        matches = chunk.filter(minhash.is_link(n_common, sizes, pivot_sizes))
        return {
            "a": matches["doc_id"],
            "b": matches["pivot_doc_id"],
            "key": matches["key"],
            "pivot": matches["pivot"],
        }

    with_signatures = join_columns(members.select("key", "pivot").distinct(), "bits")
    likely_pairs = with_signatures.filter(
        minhash.estimate_column("bits", "pivot_bits") >= minhash.least_estimate()
    )
    with_texts = join_columns(
        checkpoint(likely_pairs.select("key", "pivot")), "doc_id", "text"
    )
    return map_chunks(with_texts, verify_pairs, f"{_LINK_SCHEMA}, key long, pivot long")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    Members are deduplicated per ``host``, the id of their bucket's largest component.
    """
    labeled = checkpoint(
        with_component_id(members.select("bucket", "key"), "key", components)
    )
    component_sizes = labeled.groupBy("bucket", "component_id").count()
    largest = F.max(struct("count", "component_id"))["component_id"]
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest.alias("host"), count("*").alias("n_components")
    )
    unresolved = salted_join(
        labeled, bucket_stats.filter("n_components > 1"), ["bucket"]
    )
    return unresolved.select("host", "key", "component_id").distinct()


def _find_remaining_links(unresolved: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare members outside the ``host`` component with each other and with the members inside it.

    Pairs within the ``host`` component are already connected and are skipped.
    """
    row_bytes = octet_length("text") + BYTES_PER_MEMBER
    is_external = expr("component_id <> host")
    rows, metrics = checkpoint_measured(unresolved, n_bytes=F.sum(row_bytes))

    def count_blocks(condition: Column) -> Column:
        return salt_bucket_count(when(condition, row_bytes), BLOCK_BYTES)

    block_counts = rows.groupBy("host").agg(
        count_blocks(is_external).alias("n_guest"),
        count_blocks(~is_external).alias("n_own"),
    )
    block = when(is_external, hash_salt("n_guest", "key")).otherwise(
        col("n_guest") + hash_salt("n_own", "key")
    )
    paired_block = explode_salts(
        col("n_guest") + when(is_external, col("n_own")).otherwise(0)
    )
    replicated = salted_join(rows, block_counts, ["host"]).select(
        *rows.columns, block.alias("block"), paired_block.alias("partner")
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    n_tasks = compute_task_count(rows.sparkSession, metrics["n_bytes"], BLOCK_BYTES)
    return map_groups(
        tiles,
        ["host", "low", "high"],
        n_tasks,
        partial(_find_cross_component_links, minhash=minhash),
        _LINK_SCHEMA,
    )


def _find_cross_component_links(tile: pa.Table, minhash: MinHash) -> Columns:
    """Compare candidates across a tile's two blocks and return one verified edge per component merge."""
    bands, signatures = (
        flatten_values(tile[name]).reshape(len(tile), -1) for name in ("bands", "bits")
    )
    doc_ids, block_ids, component_ids = (
        tile[name].to_numpy().copy() for name in ("doc_id", "block", "component_id")
    )
    shingles, sizes = minhash.shingle_sets(tile["text"])
    unique_shingles, shingles = numbered(shingles)
    offsets = lengths_to_offsets(sizes)
    last_seen_in = np.full(len(unique_shingles), -1, dtype=np.int32)
    min_estimate = minhash.least_estimate()
    is_pending = block_ids == tile["high"][0].as_py()
    edges = []
    for probe in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_pending[probe] = False
        candidates = np.flatnonzero(
            is_pending & (component_ids != component_ids[probe])
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        candidates = candidates[
            minhash.estimate(signatures[candidates], signatures[probe]) >= min_estimate
        ]
        last_seen_in[shingles[offsets[probe] : offsets[probe + 1]]] = probe
        n_common = row_sums(
            last_seen_in[shingles[spans(offsets[candidates], sizes[candidates])]]
            == probe,
            sizes[candidates],
        )
        candidates = candidates[
            minhash.is_link(n_common, sizes[probe], sizes[candidates])
        ]
        matched_components, first_indices = np.unique(
            component_ids[candidates], return_index=True
        )
        component_ids[np.isin(component_ids, matched_components)] = component_ids[probe]
        edges += [
            (doc_ids[probe], match_id)
            for match_id in doc_ids[candidates[first_indices]]
        ]
    return dict(zip("ab", np.array(edges, dtype=np.int64).reshape(-1, 2).T))
