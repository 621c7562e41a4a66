"""The nearest alternatives to each listing, found on a grid.

Comparing all listings within reach would square the number of listings in a city centre.
Instead, search widens only as far as it must:

1. Listings of the same size and kind at the same position are one spot.  They tie for every
   searcher, so only its smallest ids can ever be chosen, and a tower with a thousand
   flats costs no more than one flat.
2. Spots look around in a small radius first, in the grid cells that it touches.  Whoever finds
   enough there is done, as nothing outside is nearer.  The others look again in a wider radius, where
   a cell then can't hold many alternatives for them.  The denser the listings, the smaller the
   first radius, so that the pairs to compare grow with the listings and not with their square.
3. Cells are rows of latitude cut into columns that are at least a radius wide, fewer near the
   poles, and the last column touches the first, so the date line and the poles need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group
from staylens.session import shared_root

EARTH_RADIUS_KM = 6371.0
RADII_KM = (0.00032, 0.0016, 0.008, 0.04, 0.2, 1.0, 5.0)
TASK_SPOTS = 10_000  # spots that one task sends to the cells around them
CROWD = 4.0  # listings in the cell of a listing, on average, that the first search may meet
SPOT = ["latitude", "longitude", "room_type", "accommodates"]


def distance_km(latitude: Column, longitude: Column, latitude2: Column, longitude2: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = F.sin(F.radians(latitude2 - latitude) / 2) ** 2 + F.cos(F.radians(latitude)) * F.cos(
        F.radians(latitude2)) * F.sin(F.radians(longitude2 - longitude) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _height(radius: float) -> Column:
    """Degrees of latitude of a row of cells: a little more than the radius."""
    return F.degrees(F.lit(1.001 * radius / EARTH_RADIUS_KM))


def _row(latitude: Column, radius: float) -> Column:
    return F.floor((latitude + 90) / _height(radius))


def _column(row: Column, longitude: Column, radius: float) -> tuple[Column, Column]:
    """Column of a longitude in a row, and how many columns the row has.

    Two positions within the radius, one in this row and one in the next, are at most one column apart.
    """
    edge = F.greatest(F.abs((row - 1) * _height(radius) - 90), F.abs((row + 2) * _height(radius) - 90))
    narrowest = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    ratio = F.lit(1.001 * radius / (2 * EARTH_RADIUS_KM)) / F.greatest(narrowest, F.lit(1e-12))
    columns = F.greatest(F.floor(180 / F.degrees(F.asin(F.least(ratio, F.lit(1.0))))), F.lit(1))
    return F.pmod(F.floor((longitude + 180) / 360 * columns), columns), columns


def _size_class(accommodates: Column) -> Column:
    """Sizes by powers of two, so that a search for large ones skips most smaller ones."""
    return F.floor(F.log2(F.greatest(accommodates, F.lit(1)))).cast("int")


def uncrowded_radii(offered: DataFrame, radii: tuple[float, ...]) -> tuple[float, ...]:
    """The largest radius whose cells are not crowded, and all above it; else all."""
    cells = []
    for at, radius in enumerate(radii):
        row = _row(F.col("latitude"), radius)
        cells.append(F.struct(F.lit(at).alias("at"), row.alias("row"),
                              _column(row, F.col("longitude"), radius)[0].alias("column")))
    crowds = (offered.select("room_type", F.inline(F.array(*cells)))
              .groupBy("at", "row", "column", "room_type").agg(F.count(F.lit(1)).cast("double").alias("n"))
              .groupBy("at").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")))
    return radii[max((r["at"] for r in crowds.collect() if r["crowd"] <= CROWD), default=0):]


def _found(asking: DataFrame, offered: DataFrame, radius: float, k: int) -> DataFrame:
    """The ``k`` nearest of ``offered`` within the radius, for each spot that asks."""
    row = _row(F.col("latitude"), radius)
    column, _ = _column(F.col("row"), F.col("longitude"), radius)
    cells = (offered.withColumn("row", row).withColumn("column", column)
             .withColumn("class", _size_class(F.col("accommodates")))
             .select("row", "column", "class", "room_type",
                     F.col("latitude").alias("latitude2"), F.col("longitude").alias("longitude2"),
                     F.col("accommodates").alias("accommodates2"), "alternative_id"))
    column, columns = _column(F.col("row"), F.col("longitude"), radius)
    around = F.array_distinct(F.array(*(F.pmod(column + step, columns) for step in (-1, 0, 1))))
    # Each spot becomes dozens of rows, so few spots are already much for a task.
    asked = (asking.repartition(asking.count() // TASK_SPOTS + 1).withColumn("row", F.explode(F.array(row - 1, row, row + 1)))
             .withColumn("column", F.explode(around))
             .withColumn("class", F.explode(F.sequence(_size_class(F.col("accommodates")), F.lit(30)))))
    # Few classes exist, so most rows end here.
    classes = cells.select("class").distinct()
    asked = asked.join(F.broadcast(classes), "class", "left_semi")
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("latitude2"), F.col("longitude2"))
    pairs = (asked.join(cells, ["row", "column", "class", "room_type"])
             .where(F.col("accommodates2") >= F.col("accommodates"))
             .withColumn("distance_km", distance).where(F.col("distance_km") <= radius)
             .select("spot", "alternative_id", "distance_km"))
    return top_k_per_group(pairs, ["spot"], [F.col("distance_km"), F.col("alternative_id")], k)


def nearby_alternatives(listings: DataFrame, k: int = 3,
                        radii: tuple[float, ...] = RADII_KM) -> DataFrame:
    """For each listing its ``k`` nearest others of the same room type that hold as many guests.

    Listings count once per id.  Those without a valid position take no part, nor does (0, 0),
    which stands for an unknown one.  Alternatives are at most the last of the rising ``radii``
    away; equal distances go by the smaller id.  Listings without an alternative have no row.
    """
    shared_root(listings.sparkSession)
    placed = (listings.select("id", *SPOT).distinct()
              .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
                     & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
                     & F.col("room_type").isNotNull() & F.col("accommodates").isNotNull()))
    spots = placed.groupBy(*SPOT).agg(F.min("id").alias("spot")).checkpoint()
    # One more than asked for, as a listing may find itself.
    offered = (top_k_per_group(placed, SPOT, [F.col("id")], k + 1)
               .select(*SPOT, F.col("id").alias("alternative_id")).checkpoint())
    asking, results, radii = spots, [], uncrowded_radii(offered, radii)
    for radius in radii:
        found = _found(asking, offered, radius, k + 1).checkpoint()
        enough = found.where(F.col("rank") == k + 1).select("spot")
        results.append(found if radius == radii[-1] else found.join(enough, "spot", "left_semi"))
        asking = asking.join(enough, "spot", "left_anti").checkpoint()
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    nearest = best.groupBy("spot").agg(F.sort_array(F.collect_list(
        F.struct("distance_km", "alternative_id"))).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda a: a["alternative_id"] != F.col("id")), 1, k)
    return (placed.join(spots, SPOT).join(nearest, "spot")
            .select("id", F.posexplode(others).alias("at", "other"))
            .select("id", (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("other.alternative_id"), F.col("other.distance_km")))
