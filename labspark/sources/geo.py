"""Region outlines from GeoJSON.

Polygon and MultiPolygon coordinates differ in nesting depth, and schema inference
over a mix of both yields strings. Coordinates are therefore kept as JSON text,
a Polygon is wrapped in one more bracket, and both parse to the same
``array<array<array<array<double>>>>``: polygons, rings, points, [lon, lat].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def read_geojson(spark: SparkSession, uri: str) -> DataFrame:
    """One row per feature of GeoJSON feature collections (one document per file):
    id, properties, geometry_type and coordinates as JSON text."""
    doc = spark.read.schema(FEATURES_SCHEMA).option("multiLine", "true").json(uri)
    feats = doc.select(F.inline("features"))
    return feats.select(
        "id", "properties", F.col("geometry.type").alias("geometry_type"), F.col("geometry.coordinates").alias("coordinates")
    )


def polygons(coordinates) -> Column:
    """Coordinates text of a Polygon or MultiPolygon as a list of polygons.

    The nesting depth of the text decides (four opening brackets for a
    MultiPolygon, three for a Polygon), so a missing or wrong type label does not
    lose the outline."""
    c = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    multi = c.rlike(r"^\s*\[\s*\[\s*\[\s*\[")
    text = F.when(multi, c).otherwise(F.concat(F.lit("["), c, F.lit("]")))
    return F.from_json(text, POLYGONS)


def parse_polygons(df: DataFrame, geometry_type: str = "geometry_type", coordinates: str = "coordinates") -> DataFrame:
    """Add ``polygons``, ``n_polygons``, ``n_points`` and the bounding box; rows without
    coordinates are dropped."""
    out = df.where(F.col(coordinates).isNotNull()).withColumn("polygons", polygons(coordinates))
    pts = F.flatten(F.flatten("polygons"))
    lon = F.transform(pts, lambda p: p[0])
    lat = F.transform(pts, lambda p: p[1])
    return out.select(
        *[c for c in df.columns if c != coordinates],
        "polygons",
        F.size("polygons").cast("int").alias("n_polygons"),
        F.size(pts).cast("int").alias("n_points"),
        F.array_min(lon).alias("min_lon"),
        F.array_min(lat).alias("min_lat"),
        F.array_max(lon).alias("max_lon"),
        F.array_max(lat).alias("max_lat"),
    )
