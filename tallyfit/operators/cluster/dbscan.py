"""Exact grid-based DBSCAN that runs in linear time in the number of points (based on Gan and Tao, 2015).

Standardised data gets denser as it grows, so the number of neighbouring pairs is quadratic. These pairs are never
materialised. The cell diagonal equals the radius, so every point in a dense cell is a core point, and only the few
points in sparse cells need a neighbour count. Clusters are then connected components of cells rather than points.
The full dataset is only scanned and aggregated, never shuffled. The grid is best suited to low-dimensional data.
"""

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tallyfit.functions.numbers import array_literal, double_literal
from tallyfit.operators.cluster.components import connected_components
from tallyfit.operators.joins import Lookup
from tallyfit.operators.ranking import number_rows

DEFAULT_RADIUS = 0.5
DEFAULT_MIN_POINTS = 5
NOISE = -1

BOXES_PER_SIDE = 4
# At this level the box width reaches the limit of double precision.
MAX_GRID_LEVEL = 26


class DensityClusters:
    """DBSCAN clustering for one or more radii. Points must have finite coordinates and unique ids.

    A core point has at least ``min_points`` points, including itself, within the radius. Core points within the radius
    of each other share a cluster. A non-core point is assigned to the lowest-numbered cluster that has a core point
    within the radius, and never connects clusters.
    """

    def __init__(
        self,
        points: DataFrame,
        id_column: str,
        coordinates: Sequence[Column],
        radii: Sequence[float] = (DEFAULT_RADIUS,),
        min_points: int = DEFAULT_MIN_POINTS,
    ):
        if min(radii) <= 0:
            raise ValueError("A radius must be above 0")
        self._columns = points.columns
        self._grid = _Grid(len(coordinates), radii)
        self._points = self._grid.place(points, id_column, coordinates)
        self._fringe = self._find_fringe(min_points)
        self._cores = self._fringe.attach(self._points, ["graph", "_id"], "left_anti")
        self._cell_roots = self._link_cells()

    def roots(self) -> DataFrame:
        """Return one row per point and ``radius_no``, with ``point_role`` and ``root`` (its cluster's min core id)."""
        return self._label(self._cell_roots).withColumnRenamed("graph", "radius_no")

    def numbered(self, name: str = "density_cluster") -> DataFrame:
        """Label points with ``point_role`` and their cluster at the first radius, numbered from 0 by min core id."""
        cells = self._cell_roots.rows.filter("graph = 0")
        labels = number_rows(
            cells.select("root").distinct(),
            ["root"],
            "number",
            at_most=self._cell_roots.n_rows,
        )
        cell_labels = (
            Lookup.of(labels)
            .attach(cells, "root")
            .selectExpr(*self._grid.cell, "number AS root")
        )
        labelled = self._label(
            Lookup(cell_labels, self._cell_roots.n_rows, self._cell_roots.n_bytes)
        ).filter("graph = 0")
        return labelled.select(
            *self._columns, coalesce("root", lit(NOISE)).alias(name), "point_role"
        )

    def _find_fringe(self, min_points: int) -> Lookup:
        """Find the non-core points. Each point is joined to fewer than ``min_points`` candidates per nearby cell."""
        grid = self._grid
        sparse_cells = Lookup.of(
            self._points.groupBy(*grid.cell)
            .count()
            .filter(f"count < {min_points}")
            .drop("count")
        )
        candidates = sparse_cells.attach(self._points, grid.cell, "left_semi")
        neighbours = self._within_reach(candidates, self._points).groupBy(
            "graph", "visitor"
        )
        return Lookup.of(
            neighbours.count()
            .filter(f"count < {min_points}")
            .select("graph", "visitor.*")
        )

    def _within_reach(self, query_points: DataFrame, points: DataFrame) -> DataFrame:
        """Join each point to the query points within the radius, adding each match as a ``visitor`` struct."""
        grid = self._grid
        queries = query_points.select(
            *grid.cell, struct("_id", *grid.cell[1:], *grid.axes).alias("visitor")
        )
        candidate_pairs = Lookup.of(grid.moved(queries, grid.offsets)).attach(
            points, grid.cell
        )
        return candidate_pairs.filter(
            grid.is_within_radius(f"{axis} - visitor.{axis}" for axis in grid.axes)
        )

    def _link_cells(self) -> Lookup:
        """Map each cell that contains core points to the minimum core id of its cluster.

        Core points are aggregated into boxes, each with its bounds and a representative point. Two cells are connected
        if they have representatives within the radius of each other. Boxes from different clusters whose bounds are
        within the radius are subdivided until no such pair remains; usually no subdivision is needed.
        """
        grid = self._grid
        base_boxes = grid.boxes(self._cores, 1).withColumn(
            "node", F.min("_id").over(Window.partitionBy(*grid.cell))
        )
        boxes = Lookup.of(base_boxes)
        forward_offsets = [
            offset for offset in grid.offsets if offset > (0,) * len(offset)
        ]
        shifted_boxes = grid.moved(
            boxes.rows.select(*grid.cell, struct("*").alias("a")), forward_offsets
        )
        pairs = shifted_boxes.join(
            boxes.rows.select(*grid.cell, struct("*").alias("b")), grid.cell
        )
        roots = None
        for level in range(2, MAX_GRID_LEVEL + 2):
            connected_pairs = pairs.filter(
                grid.is_within_radius(f"a.{axis} - b.{axis}" for axis in grid.axes)
            )
            edges = connected_pairs.selectExpr("graph", "a.node AS a", "b.node AS b")
            roots = connected_components(
                edges if roots is None else edges.union(roots.rows)
            )
            gaps = (
                f"greatest(a.low{axis} - b.high{axis}, b.low{axis} - a.high{axis}, 0D)"
                for axis in grid.axes
            )
            unresolved = self._across_clusters(
                pairs.filter(grid.is_within_radius(gaps)), roots
            )
            if not unresolved.n_rows:
                break
            pairs = self._finer_pairs(unresolved, level)
        cells = roots.attach(boxes.rows.filter("_id = node"), ["graph", "node"], "left")
        return Lookup(
            cells.selectExpr(*grid.cell, "coalesce(root, node) AS root"),
            boxes.n_rows,
            boxes.n_bytes,
        )

    def _across_clusters(self, pairs: DataFrame, roots: Lookup) -> Lookup:
        """Return the box pairs that are currently in different clusters, with the node and box of each side."""
        keys = pairs.selectExpr(
            "graph",
            "a.node AS node_a",
            "a.box AS box_a",
            "b.node AS node_b",
            "b.box AS box_b",
        )
        for side in "ab":
            side_roots = roots.renamed({"node": f"node_{side}", "root": f"root_{side}"})
            keys = side_roots.attach(keys, ["graph", f"node_{side}"], "left")
        return Lookup.of(
            keys.filter("coalesce(root_a, node_a) <> coalesce(root_b, node_b)").drop(
                "root_a", "root_b"
            )
        )

    def _finer_pairs(self, unresolved: Lookup, level: int) -> DataFrame:
        """Subdivide both boxes of each unresolved pair and return all pairs of their child boxes."""
        parent_sql = "inline(array(struct(node_a AS node, box_a AS parent), struct(node_b AS node, box_b AS parent)))"
        parents = Lookup.of(unresolved.rows.selectExpr("graph", parent_sql).distinct())
        cores = parents.attach(
            self._cores.withColumn("parent", self._grid.box(level - 1)),
            ["graph", "parent"],
        )
        boxes = Lookup.of(self._grid.boxes(cores, level, "parent", "node"))
        pairs = unresolved.rows
        for side in "ab":
            children = boxes.rows.select(
                "graph", col("parent").alias(f"box_{side}"), struct("*").alias(side)
            )
            pairs = pairs.join(children, ["graph", f"box_{side}"])
        return pairs.select("graph", "a", "b")

    def _label(self, cell_roots: Lookup) -> DataFrame:
        keys = self._grid.cell
        nearby_cores = cell_roots.attach(
            self._within_reach(self._fringe.rows, self._cores), keys
        )
        null_roots = self._fringe.rows.selectExpr(
            "graph", "_id", "bigint(NULL) AS root"
        )
        roots = nearby_cores.select("graph", "visitor._id", "root").union(null_roots)
        non_core = roots.groupBy("graph", "_id").agg(
            F.min("root").alias("nearby_root"), expr("true AS is_fringe")
        )
        joined = Lookup.of(non_core).attach(
            cell_roots.attach(self._points, keys, "left"), ["graph", "_id"], "left"
        )
        role_sql = "CASE WHEN is_fringe IS NULL THEN 'core' WHEN nearby_root IS NULL THEN 'noise' ELSE 'border' END"
        root_col = expr("if(is_fringe, nearby_root, root) AS root")
        return joined.select(
            *self._columns, "graph", root_col, expr(role_sql).alias("point_role")
        )


class _Grid:
    """Expression builder for one grid per radius. ``graph`` is the radius index and the first cell key column."""

    def __init__(self, n_axes: int, radii: Sequence[float]):
        self.axes = [f"_x{i}" for i in range(n_axes)]
        self.cell = ["graph", *(f"_c{i}" for i in range(n_axes))]
        self._n_radii = len(radii)
        self._squared_radius = _lookup_by_graph(radius**2 for radius in radii)
        # Keep the diagonal just below the radius so that points in the same cell remain neighbours despite rounding.
        self._side = _lookup_by_graph(
            radius / math.sqrt(n_axes) * (1 - 1e-9) for radius in radii
        )
        axis_offsets = range(-math.isqrt(n_axes) - 1, math.isqrt(n_axes) + 2)
        candidates = itertools.product(axis_offsets, repeat=n_axes)
        self.offsets = [
            steps
            for steps in candidates
            if sum(max(abs(step) - 1, 0) ** 2 for step in steps) <= n_axes
        ]

    def place(
        self, points: DataFrame, id_column: str, coordinates: Sequence[Column]
    ) -> DataFrame:
        """Return one row per point and radius, with its ``_id``, coordinates and cell key."""
        with_axes = points.withColumns(
            {"_id": col(id_column).cast("bigint"), **dict(zip(self.axes, coordinates))}
        )
        copies = with_axes.selectExpr(
            "*", f"explode(sequence(0, {self._n_radii - 1})) AS graph"
        )
        return copies.selectExpr(
            "*",
            *(
                f"floor({x} / {self._side}) AS {c}"
                for x, c in zip(self.axes, self.cell[1:])
            ),
        )

    def moved(self, df: DataFrame, offsets: Sequence[tuple[int, ...]]) -> DataFrame:
        """Replicate each row once per offset, shifting its cell key by that offset."""
        offsets_sql = ", ".join(
            f"array({', '.join(map(str, offset))})" for offset in offsets
        )
        shifted = {
            name: expr(f"{name} + _step[{i}]") for i, name in enumerate(self.cell[1:])
        }
        return (
            df.selectExpr("*", f"explode(array({offsets_sql})) AS _step")
            .withColumns(shifted)
            .drop("_step")
        )

    def box(self, level: int) -> Column:
        """Return a point's box key after splitting its cell ``level`` times into ``BOXES_PER_SIDE`` parts per axis."""
        scale = double_literal(BOXES_PER_SIDE**level)
        steps = (
            f"floor(({x} / {self._side} - {c}) * {scale}) AS step{c}"
            for x, c in zip(self.axes, self.cell[1:])
        )
        return expr(f"struct({', '.join([*self.cell[1:], *steps])})")

    def boxes(self, points: DataFrame, level: int, *extra_keys: str) -> DataFrame:
        """Return each non-empty box with its bounds and the id and coordinates of its lowest-id point."""
        agg_exprs = ["min(_id) AS _id"]
        for x in self.axes:
            agg_exprs += [
                f"min_by({x}, _id) AS {x}",
                f"min({x}) AS low{x}",
                f"max({x}) AS high{x}",
            ]
        return points.groupBy(
            *self.cell, *extra_keys, self.box(level).alias("box")
        ).agg(*map(expr, agg_exprs))

    def is_within_radius(self, differences: Iterable[str]) -> str:
        """Build a SQL predicate that checks whether the Euclidean norm of ``differences`` is at most the radius."""
        return f"{' + '.join(f'pow({difference}, 2)' for difference in differences)} <= {self._squared_radius}"


def _lookup_by_graph(values: Iterable[float]) -> str:
    return f"{array_literal(values)}[graph]"
