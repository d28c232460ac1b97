"""Build and search a flat, robust-pruned proximity graph over unit vectors (Subramanya et al., 2019).

A graph is a matrix with one row of out-neighbours per node. Unused slots are padded with the node's own index, which a
search will always have seen already. All queries in a batch advance together, one hop per step.
"""

from dataclasses import dataclass

import numpy as np

from tallyfit.functions.ragged import find_equal_runs, spans

MAX_VALUES_PER_BATCH = 1 << 18
LARGEST_BATCH_SHARE = 8


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and search parameters.

    Each vector is assigned to ``overlap`` shards, with up to ``degree`` out-edges in each. ``beam`` is the search
    beam width. An edge is pruned if an already selected neighbour is ``alpha`` times closer to its target.
    """

    overlap: int = 3
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the unit vector with the smallest total squared distance to the others."""
    return int(np.argmax(points @ points.sum(axis=0)))


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph by inserting points in batches of increasing size.

    For each point, run a greedy search from the medoid, prune the visited nodes and add reverse edges.
    """
    points, medoid = points.astype(np.float32), find_medoid(points)
    graph = np.repeat(np.arange(len(points))[:, None], settings.degree, axis=1)
    order = np.random.default_rng(0).permutation(len(points))
    n_inserted = 0
    while n_inserted < len(points):
        batch = order[
            n_inserted : n_inserted
            + max(4, min(n_inserted, len(points) // LARGEST_BATCH_SHARE))
        ]
        n_inserted += len(batch)
        visited = greedy_search(
            points,
            graph,
            points[batch],
            np.full((len(batch), 1), medoid),
            settings.beam,
        )
        graph[batch] = robust_prune(
            points, batch, np.hstack([visited, graph[batch]]), settings
        )
        targets, sources = adjacency_rows(
            graph[batch].ravel(), np.repeat(batch, settings.degree)
        )
        n_sources = (sources != targets[:, None]).sum(axis=1)
        for start in range(0, n_sources.max(initial=0), settings.degree):
            nodes = targets[n_sources > start]
            candidates = sources[n_sources > start, start : start + settings.degree]
            graph[nodes] = robust_prune(
                points, nodes, np.hstack([graph[nodes], candidates]), settings
            )
    return graph


def adjacency_rows(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct sources and a row of targets for each, padded with the source. Self-loops are ignored."""
    order = np.flatnonzero(sources != targets)
    order = order[np.argsort(sources[order], kind="stable")]
    starts, lengths = find_equal_runs(sources[order])
    nodes = sources[order[starts]]
    rows = np.repeat(nodes[:, None], lengths.max(initial=1), axis=1)
    rows[np.repeat(np.arange(len(nodes)), lengths), spans(0 * starts, lengths)] = (
        targets[order]
    )
    return nodes, rows


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-neighbours from its candidates.

    Repeatedly pick the nearest candidate and discard those that are ``alpha`` times closer to it than to the node.
    """
    neighbours = np.repeat(nodes[:, None], settings.degree, axis=1)
    for batch in _batch_slices(len(nodes), candidates.shape[1] * points.shape[1]):
        batch_candidates = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        vectors = points.take(batch_candidates, axis=0)
        distances = np.maximum(1 - (vectors @ points[nodes[batch], :, None])[..., 0], 0)
        distances[batch_candidates == nodes[batch, None]] = np.inf
        scaled_pair_distances = settings.alpha**2 * (
            1 - vectors @ vectors.transpose(0, 2, 1).copy()
        )
        for slot in range(settings.degree):
            nearest = distances.argmin(axis=1)
            selected = np.where(
                distances[rows, nearest] < np.inf,
                batch_candidates[rows, nearest],
                nodes[batch],
            )
            neighbours[batch, slot] = selected
            distances[
                (scaled_pair_distances[rows, nearest] <= distances)
                | (batch_candidates == selected[:, None])
            ] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search and return the nodes expanded for each query, padded with the query's first seed.

    Each step expands the nearest open node, until the ``beam`` nearest nodes found have all been expanded.
    """
    seen = np.zeros((len(queries), len(points)), dtype=bool)
    active = np.arange(len(queries))
    candidates = seeds
    visited = []
    nodes = np.zeros((len(queries), beam), dtype=np.int64)
    distances = np.full((len(queries), beam), np.float32("inf"))
    is_open = np.zeros(nodes.shape, dtype=bool)
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        new_distances = np.empty(candidates.shape, dtype=np.float32)
        seen[active[:, None], candidates] = True
        for batch in _batch_slices(len(active), candidates.shape[1] * points.shape[1]):
            new_distances[batch] = -(
                points.take(candidates[batch], axis=0) @ queries[active[batch], :, None]
            )[..., 0]
        merged = np.hstack([distances, np.where(is_new, new_distances, np.inf)])
        best = (
            np.argsort(merged, axis=1)[:, :beam]
            + np.arange(len(active))[:, None] * merged.shape[1]
        )
        is_open = np.hstack([is_open, is_new]).take(best)
        has_open = is_open.any(axis=1)
        active = active[has_open]
        best = best[has_open]
        is_open = is_open[has_open]
        nodes = np.hstack([nodes, candidates]).take(best)
        distances = merged.take(best)
        nearest_open = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[nearest_open] = False
        visited.append(seeds[:, 0].copy())
        visited[-1][active] = nodes[nearest_open]
        candidates = graph[nodes[nearest_open]]
    return np.column_stack(visited)


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    query_idx: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-node mask of the matches found with cosine similarity of at least ``min_cosine``.

    Matches are verified in double precision. The graph covers the first ``len(graph)`` points, while ``query_idx``
    may refer to any point. If the greedy search gets close enough to another point, the beam limit is lifted: all
    nodes within or slightly beyond the range are expanded, following edges in both directions, until no new nodes
    are found.
    """
    points32 = points.astype(np.float32)
    queries = points[query_idx]
    points = points[: len(graph)]
    visited = greedy_search(
        points32[: len(graph)], graph, points32[query_idx], seeds, beam
    )
    expand_threshold = 2 * min_cosine - 1 - 1e-4
    is_match = np.zeros((len(queries), len(points)), dtype=bool)
    is_near = visited != query_idx[:, None]
    for batch in _batch_slices(len(queries), visited.shape[1] * points.shape[1]):
        is_near[batch] &= (
            points32.take(visited[batch], axis=0) @ points32[query_idx[batch], :, None]
        )[..., 0] >= expand_threshold
    queries_to_expand = np.flatnonzero(is_near.any(axis=1))
    edges = np.zeros((len(points), len(points)), dtype=bool)
    edges[np.arange(len(points))[:, None], graph] = edges[
        graph, np.arange(len(points))[:, None]
    ] = True
    packed_edges = np.packbits(edges, axis=1)
    for query in queries_to_expand:
        unseen = np.ones(len(points), dtype=bool)
        frontier = np.unique(visited[query])
        while len(frontier):
            unseen[frontier], cosines = False, points[frontier] @ queries[query]
            is_match[query, frontier] = cosines >= min_cosine
            neighbour_bits = np.bitwise_or.reduce(
                packed_edges[frontier[cosines >= expand_threshold]], axis=0
            )
            frontier = np.flatnonzero(
                np.unpackbits(neighbour_bits, count=len(points)).view(bool) & unseen
            )
    return is_match


def _batch_slices(n_rows: int, values_per_row: int) -> list[slice]:
    step = max(1, MAX_VALUES_PER_BATCH // values_per_row)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
