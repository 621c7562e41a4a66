"""Index of polygons by grid cell, in which a cell holds only the edges that matter there.

Whether a polygon contains a point depends on how many edges a ray from the point toward
growing longitude crosses.  For the points of one cell,

* edges to the left of the cell are never crossed and are left out,
* edges that reach into the cell's columns and rows are stored with the cell,
* edges to the right of the cell are crossed by every ray between their latitudes.  Where two
  of them meet, the ray crosses the one or the other, so only the ends of each chain of
  such edges count.  Sorted by latitude, each pair of ends makes one vertical edge far away.

A cell inside a polygon thus has a single edge, however detailed the polygon is.  A cell with
many edges is cut into slices of equal height, and a point is tested against its own slice only.
The tests use the given coordinates and the same formula as ``functions.geometry``, so
the index changes no result, for points on an edge neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.geometry import edge_crosses, grid_cell

MARGIN = 1e-9  # degrees; more than rounding can move the crossing of a ray and an edge
FAR = 1e300  # longitude beyond every point
SLICE_EDGES = 32  # edges in a slice of a crowded cell, about

CELL = ["neighbourhood", "cell_x", "cell_y"]


def _polygon_edges(shapes: DataFrame, cell_size: float) -> DataFrame:
    """One row per ring with its ``edges`` and, for each edge, the first column it may reach."""
    def position(k: Column, axis: int) -> Column:
        return F.get(F.get("ring", k), F.lit(axis))

    def edge(k: Column) -> Column:
        return F.struct(position(k, 0).alias("x1"), position(k, 1).alias("y1"),
                        position(k + 1, 0).alias("x2"), position(k + 1, 1).alias("y2"))

    def first_column(e: Column) -> Column:
        known = e.x1.isNotNull() & e.y1.isNotNull() & e.x2.isNotNull() & e.y2.isNotNull()
        return F.when(known, grid_cell(F.least(e.x1, e.x2) - MARGIN, cell_size))

    return (shapes.where("neighbourhood IS NOT NULL").select("neighbourhood", "rings").distinct()
            .select("neighbourhood", F.xxhash64("rings").alias("polygon"),
                    F.array_min(F.transform(F.flatten("rings"), lambda p: F.get(p, F.lit(0))))
                    .alias("left"), F.explode("rings").alias("ring"))
            .where(F.size("ring") >= 2)
            .withColumn("edges", F.transform(F.sequence(F.lit(0), F.size("ring") - 2), edge))
            .withColumn("columns", F.transform("edges", first_column))
            .withColumn("left", grid_cell(F.col("left") - MARGIN, cell_size)))


def _edges_in_cells(rings: DataFrame, cell_size: float) -> DataFrame:
    """Each edge under all cells that its bounding box touches."""
    low, high = F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")
    right = grid_cell(F.greatest("edge.x1", "edge.x2") + MARGIN, cell_size)
    return (rings.select("neighbourhood", "polygon",
                         F.explode(F.arrays_zip("edges", "columns")).alias("each"))
            .select("neighbourhood", "polygon", F.col("each.edges").alias("edge"),
                    F.col("each.columns").alias("column"))
            .where(F.col("column").isNotNull() & (F.col("edge.y1") != F.col("edge.y2")))
            .select("*", F.explode(F.sequence("column", right)).alias("cell_x"))
            .select("neighbourhood", "polygon", "cell_x", F.explode(F.sequence(
                grid_cell(low, cell_size), grid_cell(high, cell_size))).alias("cell_y"), "edge"))


def _edges_to_the_right(rings: DataFrame, cell_size: float) -> DataFrame:
    """For each column of cells, vertical edges that stand for all edges to its right."""
    def chain_end(k: Column) -> Column:
        before, after = (F.coalesce(F.get("columns", at), "left") for at in (k - 1, k))
        return F.struct(F.get(F.get("ring", k), F.lit(1)).alias("y"),
                        F.least(before, after).alias("from"), F.greatest(before, after).alias("to"))

    ends = F.transform(F.sequence(F.lit(0), F.size("ring") - 1), chain_end)
    pair = F.transform(F.sequence(F.lit(0), F.size("ys") - 1, F.lit(2)), lambda k: F.struct(
        F.lit(FAR).alias("x1"), F.get("ys", k).alias("y1"),
        F.lit(FAR).alias("x2"), F.get("ys", k + 1).alias("y2")))
    return (rings.select("neighbourhood", "polygon", F.explode(ends).alias("end"))
            .where("end.y IS NOT NULL AND end.from < end.to")
            .select("neighbourhood", "polygon", F.col("end.y").alias("y"), F.explode(
                F.sequence(F.col("end.from"), F.col("end.to") - 1)).alias("cell_x"))
            .groupBy("neighbourhood", "polygon", "cell_x")
            .agg(F.sort_array(F.collect_list("y")).alias("ys"))
            .select("neighbourhood", "polygon", "cell_x", F.explode(pair).alias("edge"))
            .where("edge.y1 < edge.y2")
            .select("neighbourhood", "polygon", "cell_x", F.explode(F.sequence(
                grid_cell(F.col("edge.y1"), cell_size), grid_cell(F.col("edge.y2"), cell_size)))
                .alias("cell_y"), "edge"))


def _height(y: Column, cell_size: float) -> Column:
    """Height in the cell, 0 at its lower and 1 at its upper border; beyond them the border."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), y / F.lit(cell_size) - F.col("cell_y")))


def _slice(y: Column, slices: Column, cell_size: float) -> Column:
    return F.least(F.floor(_height(y, cell_size) * slices), slices - 1).cast("int")


def index_polygons(shapes: DataFrame, cell_size: float) -> DataFrame:
    """(neighbourhood, cell_x, cell_y, polygons, edges): one row per cell and neighbourhood.

    ``shapes`` is the output of ``sources.geojson.parse_shapes``.  ``polygons`` has for each
    polygon its slices of edges, and ``edges`` is how many edges the row holds.  Rings must be
    closed, as in GeoJSON.  Repeated polygons count once; those without a neighbourhood are left out.
    """
    rings = _polygon_edges(shapes, cell_size)
    edges = _edges_in_cells(rings, cell_size).unionByName(_edges_to_the_right(rings, cell_size))
    low = F.least("edge.y1", "edge.y2")
    high = F.greatest("edge.y1", "edge.y2")
    of_cell = Window.partitionBy(*CELL, "polygon")
    # High edges are copied to many slices, so the more there are, the fewer slices there may be.
    heights = F.sum(_height(high, cell_size) - _height(low, cell_size)).over(of_cell)
    slices = F.floor(F.count(F.lit(1)).over(of_cell) / F.greatest(F.lit(SLICE_EDGES), heights))
    sliced = (edges.repartition(*CELL)
              .withColumn("slices", F.greatest(F.lit(1), slices).cast("int"))
              .withColumn("slice", F.explode(F.sequence(_slice(low, F.col("slices"), cell_size),
                                                        _slice(high, F.col("slices"), cell_size))))
              .groupBy(*CELL, "polygon", "slices", "slice")
              .agg(F.collect_list("edge").alias("edges")))
    by_slice = F.map_from_entries(F.collect_list(F.struct("slice", "edges")))
    return (sliced.groupBy(*CELL, "polygon", "slices")
            .agg(by_slice.alias("by_slice"), F.sum(F.size("edges")).alias("edges"))
            .withColumn("by_slice", F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                                                lambda k: F.try_element_at("by_slice", k)))
            .groupBy(*CELL).agg(F.collect_list("by_slice").alias("polygons"),
                                F.sum("edges").alias("edges")))


def indexed_polygon_contains(polygons: Column, x: Column, y: Column, cell_size: float) -> Column:
    """True when a polygon of an index row contains a point of the row's cell."""
    def contains(slices: Column) -> Column:
        near = F.get(slices, _slice(y, F.size(slices), cell_size))
        crossed = F.size(F.filter(near, lambda e: edge_crosses(e.x1, e.y1, e.x2, e.y2, x, y)))
        return near.isNotNull() & (crossed % 2 == 1)

    return F.exists(polygons, contains)
