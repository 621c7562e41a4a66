"""Neighbourhood shapes from GeoJSON geometry text.

Polygon and MultiPolygon coordinates nest to different depths, so the type is
read first and the coordinates are parsed with the schema of that type.  Each
polygon becomes one row with its rings as ``array<array<array<double>>>``.
Geometry text that is not a Polygon or MultiPolygon stops the job with an
error raised inside Spark, not on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"


def parse_shapes(shapes: DataFrame, geometry: str = "geometry") -> DataFrame:
    """(neighbourhood, neighbourhood_group, part, rings): one row per polygon."""
    kind = F.get_json_object(F.col(geometry), "$.type")
    coordinates = F.get_json_object(F.col(geometry), "$.coordinates")
    polygons = (F.when(kind == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
                .when(kind == "MultiPolygon", F.from_json(coordinates, MULTI_POLYGON)))
    checked = F.when(polygons.isNotNull() & ~F.exists(polygons, lambda p: p.isNull()), polygons) \
        .otherwise(F.raise_error(F.concat(
            F.lit("not a Polygon or MultiPolygon geometry for neighbourhood "),
            F.coalesce(F.col("neighbourhood"), F.lit("NULL")))))
    return shapes.select(
        "neighbourhood", "neighbourhood_group",
        F.posexplode(checked).alias("part", "rings"),
    ).select("neighbourhood", "neighbourhood_group", F.col("part").cast("int"),
             F.col("rings").cast(POLYGON))


FEATURE_COLLECTION = ("features array<struct<properties: struct<neighbourhood: string, "
                      "neighbourhood_group: string>, geometry: string>>")


def read_feature_collection(spark, path: str) -> DataFrame:
    """(neighbourhood, neighbourhood_group, geometry text) per feature of GeoJSON files.

    Declaring ``geometry`` as a string keeps each geometry's JSON text as
    written, whatever its nesting depth, for ``parse_shapes``.
    """
    collection = spark.read.schema(FEATURE_COLLECTION).option("multiLine", "true").json(path)
    features = collection.select(F.explode("features").alias("f"))
    return features.select(F.col("f.properties.neighbourhood").alias("neighbourhood"),
                           F.col("f.properties.neighbourhood_group").alias("neighbourhood_group"),
                           F.col("f.geometry").alias("geometry"))
