"""Planar point-in-polygon tests as Spark expressions.

A polygon is ``array<array<array<double>>>``: rings (outer first, then holes),
each a list of [longitude, latitude] positions with the closing position kept.
A point is inside when a ray from it toward growing longitude crosses the
rings an odd number of times.  An edge counts when exactly one of its ends
lies above the point's latitude and the point's longitude is below the edge's
longitude at that latitude, which makes edges half-open and never divides by a
horizontal edge.

The tests use higher-order functions (``aggregate``, ``filter``), so they stay
in the JVM; ``operators.polygon_index`` first narrows the candidates to the
polygons and edges that matter in the point's grid cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge_crosses(x1: Column, y1: Column, x2: Column, y2: Column, x: Column, y: Column) -> Column:
    """True when the ray from (x, y) crosses the edge from (x1, y1) to (x2, y2)."""
    straddles = (y1 > y) != (y2 > y)
    edge_x = (x2 - x1) * (y - y1) / (y2 - y1) + x1
    return F.when(straddles, x < edge_x).otherwise(F.lit(False))


def _edge_crosses(ring: Column, i: Column, x: Column, y: Column) -> Column:
    start, end = F.get(ring, i), F.get(ring, i + 1)
    return edge_crosses(F.get(start, F.lit(0)), F.get(start, F.lit(1)),
                        F.get(end, F.lit(0)), F.get(end, F.lit(1)), x, y)


def ring_crossings(ring: Column, x: Column, y: Column) -> Column:
    """Number of ring edges the ray from (x, y) crosses."""
    edges = F.sequence(F.lit(0), F.size(ring) - 2)
    crossing = F.size(F.filter(edges, lambda i: _edge_crosses(ring, i, x, y)))
    return F.when(F.size(ring) >= 2, crossing).otherwise(F.lit(0))


def polygon_contains(rings: Column, x: Column, y: Column) -> Column:
    """True when the polygon contains the point; NULL when the point is NULL."""
    total = F.aggregate(rings, F.lit(0), lambda acc, ring: acc + ring_crossings(ring, x, y))
    inside = (total % 2) == 1
    return F.when(x.isNotNull() & y.isNotNull(), inside)


def any_polygon_contains(polygons: Column, x: Column, y: Column) -> Column:
    """True when any polygon of a multi-polygon contains the point."""
    return F.exists(polygons, lambda rings: F.coalesce(polygon_contains(rings, x, y), F.lit(False)))


def grid_cell(value: Column, cell_size: float) -> Column:
    """Index of the grid cell holding a coordinate (NULL stays NULL)."""
    return F.floor(value / F.lit(cell_size)).cast("bigint")
