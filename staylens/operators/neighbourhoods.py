"""Neighbourhood reports: labels joined to listings, and listings placed in
neighbourhood polygons by their coordinates.

Placing points in polygons is a theta join.  Instead of a nested-loop join of
every listing with every polygon, polygons are indexed by grid cell
(``operators.polygon_index``) and each listing computes its own cell; an
equi-join on the cell finds the few candidates, and the exact ray-casting test
runs only on the edges near the listing.  The index has one row per (cell,
neighbourhood) and is broadcast only when its rows and edges are checked to be
under the bounds below; otherwise it is shuffled on the cell key, and adaptive
execution splits a cell that holds a large share of listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.geometry import any_polygon_contains, grid_cell
from staylens.functions.money import parse_currency, strip_space
from staylens.operators.polygon_index import index_polygons, indexed_polygon_contains
from staylens.session import shared_root

DEFAULT_CELL_SIZE = 0.1  # degrees
# Broadcast bounds for polygon tables: rows, and positions or edges summed over rows
# (up to 56 bytes each, so 1M are about 56 MB before compression).
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_POSITIONS = 1_000_000


def listings_with_neighbourhood(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """id, amenities and the label, for every pair of rows sharing an id."""
    left = listings.select("id", "amenities")
    right = labels.select(F.col("id").alias("_label_id"), "neighbourhood")
    return (left.join(right, left["id"] == right["_label_id"], "inner")
            .select("id", "amenities", "neighbourhood"))


def amenity_sets_by_neighbourhood(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct whole amenities texts per neighbourhood label (NULL amenities not counted)."""
    joined = listings_with_neighbourhood(listings, labels)
    return joined.groupBy("neighbourhood").agg(F.countDistinct("amenities").alias("amenity_sets"))


def sized_for_broadcast(polygons: DataFrame, positions: Column) -> DataFrame:
    """Mark a polygon table for broadcast only when its rows and their ``positions`` are
    checked to be under the bounds; otherwise leave the join to shuffle on its key."""
    stats = polygons.agg(F.count(F.lit(1)).alias("rows"), F.sum(positions).alias("positions")).first()
    small = stats["rows"] <= MAX_BROADCAST_ROWS and (stats["positions"] or 0) <= MAX_BROADCAST_POSITIONS
    return F.broadcast(polygons) if small else polygons


def place_points(points: DataFrame, shapes: DataFrame,
                 cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Left join of ``points`` (with longitude, latitude) to every containing neighbourhood.

    A point inside no polygon, or with NULL coordinates, keeps one row with a
    NULL neighbourhood; overlapping neighbourhoods give one row each.
    """
    shared_root(points.sparkSession)
    cells = sized_for_broadcast(index_polygons(shapes, cell_size).checkpoint(), F.col("edges"))
    keyed = points.select("*", grid_cell(F.col("longitude"), cell_size).alias("_cx"),
                          grid_cell(F.col("latitude"), cell_size).alias("_cy"))
    condition = ((keyed["_cx"] == cells["cell_x"]) & (keyed["_cy"] == cells["cell_y"])
                 & indexed_polygon_contains(cells["polygons"], keyed["longitude"],
                                            keyed["latitude"], cell_size))
    joined = keyed.join(cells, condition, "left")
    return joined.select(*points.columns, "neighbourhood")


def neighbourhood_match(listings: DataFrame, shapes: DataFrame,
                        cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    points = listings.select("id", "longitude", "latitude")
    return place_points(points, shapes, cell_size)


def neighbourhood_price_summary(listings: DataFrame, shapes: DataFrame,
                                cell_size: float = DEFAULT_CELL_SIZE,
                                names: DataFrame | None = None) -> DataFrame:
    """Listings and mean parsed price per neighbourhood, placing listings by coordinates.

    Every neighbourhood of ``names`` appears (0 listings allowed), plus one row
    with a NULL neighbourhood for listings placed nowhere.  ``names`` defaults to
    ``shapes``, which has no row for a neighbourhood without polygons.
    """
    points = listings.select("longitude", "latitude", parse_currency("price").alias("price"))
    placed = place_points(points, shapes, cell_size)
    stats = placed.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listings"),
                                                F.avg("price").alias("avg_price"))
    names = ((shapes if names is None else names)
             .select("neighbourhood").where("neighbourhood IS NOT NULL").distinct()
             .unionByName(placed.sparkSession.range(1).select(
                 F.lit(None).cast("string").alias("neighbourhood"))))
    return (names.join(stats, names["neighbourhood"].eqNullSafe(stats["neighbourhood"]), "left")
            .select(names["neighbourhood"],
                    F.coalesce(stats["listings"], F.lit(0)).alias("listings"),
                    stats["avg_price"]))


def neighbourhood_label_check(listings: DataFrame, labels: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per distinct (id, label) of a listed id: is the position inside the polygon so named?"""
    positions = listings.select("id", "longitude", "latitude").dropDuplicates(["id"])
    pairs = (labels.select("id", F.col("neighbourhood").alias("label")).distinct()
             .join(positions, "id", "inner"))
    polygons = sized_for_broadcast(
        shapes.groupBy("neighbourhood").agg(F.collect_list("rings").alias("polygons")),
        F.aggregate("polygons", F.lit(0).cast("bigint"),
                    lambda total, rings: total + F.size(F.flatten(rings))))
    joined = pairs.join(polygons, pairs["label"] == polygons["neighbourhood"], "left")
    inside = F.coalesce(any_polygon_contains(F.col("polygons"), F.col("longitude"),
                                             F.col("latitude")), F.lit(False))
    unknown = F.col("longitude").isNull() | F.col("latitude").isNull() | F.col("label").isNull()
    return joined.select("id", "label", F.when(~unknown, inside).alias("matched"))


# Placeholder entries that listing sites emit for untranslated amenity labels.
PLACEHOLDER_AMENITY = r"^missing label: "
# One amenity of a brace list: a quoted item (quotes removed below) or a bare item.
AMENITY_ITEM = r'("[^"]*"|[^,]+)'


def amenity_items(amenities: str = "amenities") -> Column:
    """The single amenities of a brace list such as {TV,"Cable TV",Wifi}, without
    quotes, surrounding spaces or placeholder entries."""
    inner = F.regexp_replace(F.col(amenities), r"^\{|\}$", "")
    items = F.regexp_extract_all(inner, F.lit(AMENITY_ITEM), 1)
    cleaned = F.transform(items, lambda i: F.trim(F.regexp_replace(i, '^"|"$', "")))
    return F.filter(cleaned, lambda i: (i != "") & ~i.rlike(PLACEHOLDER_AMENITY))


def amenity_variety_by_neighbourhood(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled neighbourhood: joined listings rows and distinct single amenities.

    The lists are exploded per listing before the join key is grouped, and
    (neighbourhood, amenity) pairs are de-duplicated map-side, so a
    neighbourhood holding many listings sends few rows to the shuffle.
    """
    joined = listings_with_neighbourhood(listings, labels)
    per_neighbourhood = joined.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listings"))
    items = (joined.select("neighbourhood", F.explode(amenity_items()).alias("amenity"))
             .groupBy("neighbourhood").agg(F.countDistinct("amenity").alias("amenities")))
    return (per_neighbourhood.join(items, per_neighbourhood["neighbourhood"].eqNullSafe(
                items["neighbourhood"]), "left")
            .select(per_neighbourhood["neighbourhood"], "listings",
                    F.coalesce("amenities", F.lit(0)).alias("amenities")))


def listed_amenities(amenities: str = "amenities") -> Column:
    """Distinct single amenities of a brace list, split at commas outside quotes."""
    inner = F.regexp_replace(F.col(amenities), r"^\{|\}$", "")
    items = F.regexp_extract_all(inner, F.lit(r'((?:[^",]|"[^"]*"|")+)'), 1)
    cleaned = F.transform(items, lambda i: strip_space(F.replace(i, F.lit('"'), F.lit(""))))
    return F.array_distinct(F.filter(
        cleaned, lambda i: (i != "") & ~i.startswith("missing label")))


def price_by_amenity(listings: DataFrame) -> DataFrame:
    """Mean parsed price of listings with and without each amenity.

    Listings count once per id; those without amenities or a parsed price are left out.  The
    figures of all listings without an amenity are the total less those with it, so no
    listing is paired with the amenities that it lacks.
    """
    rows = (listings.select("id", "amenities", parse_currency("price").alias("price")).distinct()
            .where("amenities IS NOT NULL AND price IS NOT NULL"))
    total = rows.agg(F.struct(F.count(F.lit(1)).alias("listings"), F.sum("price").alias("sum"))).scalar()
    having = (rows.select("price", F.explode(listed_amenities()).alias("amenity")).groupBy("amenity")
              .agg(F.count(F.lit(1)).alias("listings_with"), F.sum("price").alias("sum_with")))
    without = F.col("listings") - F.col("listings_with")
    return having.withColumn("listings", total["listings"]).withColumn("sum", total["sum"]).select(
        "amenity", "listings_with", (F.col("sum_with") / F.col("listings_with")).alias("avg_price_with"),
        without.alias("listings_without"),
        F.try_divide(F.col("sum") - F.col("sum_with"), without).alias("avg_price_without"))
