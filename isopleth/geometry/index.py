"""Spatial joins implemented as equi-joins on the cells of a square grid.

For each cell that a polygon intersects, the index stores the edges passing through the cell and a summary of the
ray crossings east of it. A single join on the cell key then gives an exact point-in-polygon result from few or no
edges, with no further aggregation. Points are not shuffled as long as the index is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from isopleth.geometry.planar import bind, position, ring_edges
from isopleth.joins import join_lookup
from isopleth.scratch import materialize

CELL_KEY = ["cell_x", "cell_y"]

_EDGES_PER_SLICE = 3
_MAX_SLICES = 16


@dataclass(frozen=True)
class Mesh:
    """A grid of square cells of side ``size``. Cell indices are clamped to within ``reach`` of the origin."""

    size: float
    reach: int = 256

    def cell(self, coordinate: str) -> str:
        """Return SQL for the cell index of a coordinate."""
        return f"int(floor(greatest(-{self.reach}d, least({self.reach}d, ({coordinate}) / {self.size}d))))"

    def bands(self, edges: DataFrame, margin: float = 0) -> DataFrame:
        """Explode each edge into one record per grid row ``cell_y`` within ``margin`` of it.

        ``first_x`` and ``last_x`` bound the cells that the edge spans in that grid row.
        """
        padding = f"{margin + self.size * 1e-6}d"

        def interpolate_x(y: str, x_if_horizontal: str) -> str:
            return f"if(y1 = y2, {x_if_horizontal}, x1 + (x2 - x1) * greatest(0, least(1, ({y} - y1) / (y2 - y1))))"

        y_range = f"sequence({self.cell(f'least(y1, y2) - {padding}')}, {self.cell(f'greatest(y1, y2) + {padding}')})"
        x_bounds = f"{interpolate_x(f'cell_y * {self.size}d - {padding}', 'x1')}, {interpolate_x(f'(cell_y + 1) * {self.size}d + {padding}', 'x2')}"
        first_x = self.cell(f"least({x_bounds}) - {padding}")
        last_x = self.cell(f"greatest({x_bounds}) + {padding}")
        edge_bands = edges.selectExpr("*", f"explode({y_range}) AS cell_y")
        return edge_bands.selectExpr(
            "*", f"{first_x} AS first_x", f"{last_x} AS last_x"
        )

    def cells(self, edges: DataFrame, margin: float = 0) -> DataFrame:
        """Explode each edge into one row per cell within ``margin`` of it."""
        cell_x_sql = "explode(sequence(first_x, last_x)) AS cell_x"
        return self.bands(edges, margin).selectExpr(
            *edges.columns, cell_x_sql, "cell_y"
        )

    def neighbours(
        self,
        edges: DataFrame,
        other_edges: DataFrame,
        margin: float,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``edges`` to ``other_edges``, as the struct ``other``, where their bounding boxes are within ``margin``.

        Only edges in the same cell are compared, and a pair appears once per shared cell. Skewed cells are split
        across tasks. A left join keeps every edge, with a null ``other`` in non-matching rows.
        """
        bboxes_overlap = " AND ".join(
            f"least({a}{axis}1, {a}{axis}2) <= greatest({b}{axis}1, {b}{axis}2) + {margin}d"
            for axis in "xy"
            for a, b in (("", "other."), ("other.", ""))
        )
        edge_lookup = materialize(
            self.cells(other_edges, margin).selectExpr(
                *CELL_KEY, "struct(x1, y1, x2, y2) AS other"
            ),
            "edges",
        )
        pairs = join_lookup(self.cells(edges), edge_lookup, CELL_KEY, how)
        return (
            pairs.filter(bboxes_overlap)
            if how == "inner"
            else pairs.withColumn("other", expr(f"if({bboxes_overlap}, other, NULL)"))
        )


DEGREE_MESH = Mesh(1.0)
METRE_MESH = Mesh(200_000.0)


def build_cell_entries(
    polygons: DataFrame, keys: Sequence[str], mesh: Mesh
) -> DataFrame:
    """Return ``edges``, ``odd`` and ``levels`` for each polygon (identified by ``keys``) and cell that it intersects.

    Edges east of the cell are summarised instead of listed. ``odd`` is the parity of their crossings with the
    grid line at the top of the cell. Below that line, the parity flips at each of the ``levels``: the y coordinates
    at which those edges connect to one of the cell's own edges.
    """
    edge_bands = mesh.bands(polygons.selectExpr(*keys, f"inline({ring_edges()})"))
    crosses_top = f"({mesh.cell('y1')} > cell_y) != ({mesh.cell('y2')} > cell_y)"
    grid_rows = edge_bands.groupBy(*keys, "cell_y").agg(
        expr(
            "collect_list(struct(first_x, last_x, struct(x1, y1, x2, y2) AS edge)) AS passing"
        ),
        expr(f"collect_list(if({crosses_top}, first_x, NULL)) AS exits"),
        expr("sequence(min(first_x), max(last_x)) AS reached"),
    )
    entry = """struct(
        x AS cell_x,
        filter(passing, e -> e.first_x <= x AND x <= e.last_x).edge AS edges,
        size(filter(exits, exit -> exit > x)) % 2 AS odd)"""
    cells = grid_rows.selectExpr(
        *keys, "cell_y", f"inline(transform(reached, x -> {entry}))"
    )
    levels = " || ".join(
        f"filter(edges, e -> {mesh.cell(f'e.x{end}')} > cell_x AND {mesh.cell(f'e.y{end}')} = cell_y).y{end}"
        for end in (1, 2)
    )
    return cells.filter("odd = 1 OR size(edges) > 0").selectExpr(
        "*", f"{levels} AS levels"
    )


def position_in_cell(x: str, y: str, entry_prefix: str = "") -> str:
    """Return SQL for the ``planar.position`` of a point, using a polygon's index entry for the point's cell."""
    parity = f"aggregate({entry_prefix}levels, {entry_prefix}odd, (flips, level) -> if(level > {y}, flips ^ 1, flips))"
    return position(x, y, f"{entry_prefix}edges", parity)


class PolygonIndex:
    """A materialized spatial index of ``polygons``, with ``keys`` as their identifier and attribute columns.

    Cells with many edges are split into horizontal slices, each storing only the edges that overlap its y range.
    """

    def __init__(self, polygons: DataFrame, keys: Sequence[str], mesh: Mesh):
        self.keys = list(keys)
        self.mesh = mesh
        cells = (
            build_cell_entries(polygons, keys, mesh)
            .groupBy(*CELL_KEY)
            .agg(
                expr(
                    f"collect_list(struct(struct({', '.join(keys)}) AS owner, odd, levels, edges)) AS entries"
                ),
                expr(
                    f"int(least({_MAX_SLICES}, sum(size(edges)) div {_EDGES_PER_SLICE} + 1)) AS slices"
                ),
            )
        )
        self.cells = materialize(
            cells.selectExpr(*CELL_KEY, f"{self._sliced_entries()} AS _slices"),
            "polygon-index",
        )

    def locate(
        self, points: DataFrame, x: Column, y: Column, output_col: str = "hits"
    ) -> DataFrame:
        """Add an array of the polygons that cover each point. The array is empty if either coordinate is null.

        Each hit has the polygon's ``keys`` and the point's ``place``: 1 if strictly inside, greater on the boundary.
        """
        key_fields = ", ".join(f"p.owner.{key} AS {key}" for key in self.keys)
        positions = f"transform(_entries, p -> struct({key_fields}, {position_in_cell('_x', '_y', 'p.')} AS place))"
        keyed_points = points.withColumns({"_x": x, "_y": y}).selectExpr(
            "*",
            f"if(_x + _y IS NULL, NULL, {self.mesh.cell('_x')}) AS cell_x",
            f"{self.mesh.cell('_y')} AS cell_y",
        )
        entries = f"coalesce(_slices[{self._slice('_y', 'size(_slices)')}], array()) AS _entries"
        joined = (
            join_lookup(keyed_points, self.cells, CELL_KEY, "left")
            .selectExpr("*", entries)
            .drop(*CELL_KEY, "_slices")
        )
        # Wrap the array in a generator so it is evaluated once, however many downstream filters and projections use it.
        hits = (
            f"explode(array(filter({positions}, hit -> hit.place > 0))) AS {output_col}"
        )
        return joined.selectExpr("* EXCEPT (_x, _y, _entries)", hits)

    def _slice(self, y: str, num_slices: str) -> str:
        return f"int(greatest(0, least({num_slices} - 1, ({y} / {self.mesh.size}d - cell_y) * {num_slices})))"

    def _sliced_entries(self) -> str:
        first_slice, last_slice = (
            self._slice(f"{sql_func}(e.y1, e.y2)", "slices")
            for sql_func in ("least", "greatest")
        )
        spans = f"transform(entries, p -> transform(p.edges, e -> struct({first_slice} AS low, {last_slice} AS high, e AS edge)))"
        slice_edges = (
            "filter(spans[i], span -> span.low <= slice AND slice <= span.high).edge"
        )
        entry = f"struct(p.owner AS owner, p.odd AS odd, p.levels AS levels, {slice_edges} AS edges)"
        entries_by_slice = f"transform(sequence(0, slices - 1), slice -> transform(entries, (p, i) -> {entry}))"
        return (
            f"if(slices = 1, array(entries), {bind('spans', spans, entries_by_slice)})"
        )
