"""Measures joined to region outlines, the choropleth table behind a map, and points located in outlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.functions.colors import YL_OR_RD_4
from labspark.operators.charts import color_scale


def join_regions(regions: DataFrame, values: DataFrame, key: str = "region_code") -> DataFrame:
    """Every region with the value stored under its key; regions without a value keep
    a NULL, and values whose key names no region are dropped. Spark broadcasts the
    smaller side when its measured size allows and shuffles otherwise."""
    return regions.join(values, key, "left")


def choropleth_table(
    facts: DataFrame, regions: DataFrame, key: str, measure: str, stops: Sequence[str] = YL_OR_RD_4, agg=F.sum
) -> DataFrame:
    """One value and colour per region: facts aggregated per key, joined to the
    regions, and coloured on a ramp over the range of the shown values."""
    per_key = facts.groupBy(key).agg(agg(measure).alias("value"))
    joined = join_regions(regions, per_key, key)
    return color_scale(joined, "value", stops)


def _edges(ring: Column) -> Column:
    """A closed ring's sides, as pairs of points."""
    n = F.size(ring) - 1
    return F.zip_with(F.slice(ring, F.lit(1), n), F.slice(ring, F.lit(2), n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _on_edge(ring: Column, x: Column, y: Column) -> Column:
    def touches(e: Column) -> Column:
        (x1, y1), (x2, y2) = (e["a"][0], e["a"][1]), (e["b"][0], e["b"][1])
        in_line = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        return in_line & x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(F.least(y1, y2), F.greatest(y1, y2))

    return F.exists(_edges(ring), touches)


def _within(ring: Column, x: Column, y: Column) -> Column:
    """Whether a line to the right of the point crosses the ring an odd number of times."""

    def crosses(e: Column) -> Column:
        (x1, y1), (x2, y2) = (e["a"][0], e["a"][1]), (e["b"][0], e["b"][1])
        return F.when((y1 > y) != (y2 > y), x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)).otherwise(False)

    return F.size(F.filter(_edges(ring), crosses)) % 2 == 1


def outline_contains(polygons: Column, x: Column, y: Column) -> Column:
    """Whether a polygon of the list holds the point: inside its first ring and in no hole, or on
    an edge."""

    def holds(rings: Column) -> Column:
        holes = F.slice(rings, 2, 1 << 30)
        inside = _within(rings[0], x, y) & ~F.exists(holes, lambda r: _within(r, x, y))
        return F.exists(rings, lambda r: _on_edge(r, x, y)) | inside

    return F.exists(polygons, holds)


def locate_points(points: DataFrame, outlines: DataFrame, name: str = "located_codes") -> DataFrame:
    """``points`` (``longitude``, ``latitude``, all rows distinct) with the sorted codes of the
    ``outlines`` that contain them; null where a coordinate is.

    Outlines (as ``parse_polygons`` gives them, with ``region_code``) are listed in every whole
    degree that their bounding box meets, so a point is compared only with those of its own."""
    degrees = lambda low, high: F.explode(F.sequence(F.floor(low), F.floor(high)))
    cells = outlines.select("*", degrees("min_lon", "max_lon").alias("_x"))
    cells = cells.select("region_code", "polygons", "_x", degrees("min_lat", "max_lat").alias("_y"))
    cells = cells.withColumnRenamed("region_code", "_code")
    x, y = F.col("longitude"), F.col("latitude")
    near = points.withColumns({"_x": F.floor(x), "_y": F.floor(y)}).join(cells, ["_x", "_y"], "left")
    code = F.when(outline_contains(F.col("polygons"), x, y), F.col("_code"))
    found = near.groupBy(*points.columns).agg(F.array_sort(F.collect_set(code)).alias(name))
    return found.withColumn(name, F.when(x.isNotNull() & y.isNotNull(), F.col(name)))
