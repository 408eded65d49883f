"""Points on the globe and what lies near them: nearest neighbours and density-based clusters.

Positions are unit vectors, whose straight distance grows with the great-circle distance. Space is
cut into cubes, so near points are found in neighbouring cubes, everywhere on the sphere alike, and no two
tables of points are ever compared whole.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.operators.components import connected_components
from labspark.session import work_path

EARTH_KM = 6371.0
CELL = ["cx", "cy", "cz"]


def chord(km: float) -> float:
    """The straight distance on the unit sphere that belongs to a great-circle distance."""
    return 2 * math.sin(km / (2 * EARTH_KM))


def kilometres(gap: Column) -> Column:
    """The great-circle distance of two points, given their squared straight distance."""
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(gap) / 2, F.lit(1.0)))


def positions(points: DataFrame, id_col: str, *keep: str) -> DataFrame:
    """``id, x, y, z`` of the rows with ``latitude`` and ``longitude``, and the columns ``keep``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.col(id_col).alias("id"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"), *keep
    )


def in_cells(df: DataFrame, side: float) -> DataFrame:
    return df.select("*", *(F.floor(F.col(a) / side).cast("int").alias(c) for a, c in zip("xyz", CELL)))


def to_cells_around(df: DataFrame, reach: int) -> DataFrame:
    """Each row once for every cell up to ``reach`` cells away from its own."""
    steps = F.array(*(F.struct(*(F.lit(s).alias(c) for s, c in zip(step, CELL))) for step in product(range(-reach, reach + 1), repeat=3)))
    return df.withColumn("_s", F.explode(steps)).withColumns({c: F.col(c) + F.col(f"_s.{c}") for c in CELL}).drop("_s")


def squared_gap(a: str = "", b: str = "o") -> Column:
    return sum((F.col(a + c) - F.col(b + c)) * (F.col(a + c) - F.col(b + c)) for c in "xyz")


def others(df: DataFrame, *more: str) -> DataFrame:
    """The columns of ``df`` under other names, for comparing it with points."""
    return df.select(F.col("id").alias("oid"), *(F.col(c).alias("o" + c) for c in "xyz"), *CELL, *more)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, "nearby", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _crowd(placed: DataFrame) -> float:
    """How many points share a cube with a point, on average."""
    sizes = placed.groupBy(*CELL).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return sizes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0


def nearest_points(points: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """``id, rank, oid, km``: the ``k`` nearest ``targets`` of each of ``points`` (:func:`positions`), ties to the
    smaller id. A target with the point's own id is no result; if there are fewer than ``k``, all are returned.

    A point looks in the cubes around its own and is settled once its k-th find is nearer than what could lie
    outside; those that are not look again in cubes twice as large. Cubes are small enough at first that the targets in
    crowded places are spread over many, and a point meets the targets around its cube as one list, so no
    table of pairs is sorted or shuffled."""
    place, nearest = Window.partitionBy("x", "y", "z").orderBy("id"), Window.partitionBy("id").orderBy("gap", "oid")
    points = _written(points.select("id", "x", "y", "z").distinct(), "points")
    # of the targets at one place, only those with the smallest ids can be results
    first = targets.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k + 1).drop("_n")
    targets = _written(first, "targets")
    side = min(2.0, 3 * math.sqrt((k + 1) / max(targets.count(), 1)))
    while side > 1e-6 and _crowd(in_cells(targets, side)) > 8 * (k + 1):
        side /= 2
    found = []
    while True:
        placed = in_cells(points, side)
        around = to_cells_around(in_cells(targets, side), 1).join(placed.select(*CELL).distinct(), CELL, "left_semi")
        around = others(around).groupBy(*CELL).agg(F.collect_list(F.struct("oid", "ox", "oy", "oz")).alias("near"))
        gap = lambda t: sum((F.col(c) - t["o" + c]) * (F.col(c) - t["o" + c]) for c in "xyz")
        finds = F.transform(F.filter("near", lambda t: t["oid"] != F.col("id")), lambda t: F.struct(gap(t).alias("gap"), t["oid"].alias("oid")))
        best = F.array_min(finds) if k == 1 else F.slice(F.array_sort(finds), 1, k)
        best = F.filter(F.array(best), lambda t: t.isNotNull()) if k == 1 else best
        near = placed.join(around, CELL, "left").select("id", "x", "y", "z", best.alias("best"))
        settled = (F.size("best") == k) & (F.try_element_at("best", F.lit(k))["gap"] <= side * side)
        near = _written(near.withColumn("settled", F.coalesce(settled, F.lit(False)) | F.lit(side >= 2)), "near")
        found.append(near.where("settled").select("id", F.explode("best").alias("t")).select("id", "t.gap", "t.oid"))
        points = near.where("NOT settled").select("id", "x", "y", "z")
        if side >= 2 or points.isEmpty():
            break
        side = min(2.0, 2 * side)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    out = out.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return out.select("id", "rank", "oid", kilometres(F.col("gap")).alias("km"))


def density_clusters(points: DataFrame, eps_km: float, min_points: int) -> DataFrame:
    """``id, role, cluster_id, n_points`` of each of ``points`` (:func:`positions`): density-based clusters (DBSCAN).

    A point with ``min_points`` points within ``eps_km``, itself included, is 'core'. Core points that near share a
    cluster, named by its smallest core id. Another point near a core one is 'border' and joins the nearest one's cluster,
    ties to the smaller id; the rest is 'noise', with null in the other columns.

    Points in one cube are always near each other. So a cube with enough points has only core points and is one
    piece; single points are counted only where a cube has few, and cubes are compared as boxes first."""
    eps = chord(eps_km) * (1 + 1e-12)
    placed = _written(in_cells(points, eps / math.sqrt(3)), "placed")
    crowded = placed.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points).select(*CELL)
    sparse = _written(placed.join(crowded, CELL, "left_anti"), "sparse")
    near = to_cells_around(sparse, 2).join(others(placed), CELL).where(squared_gap() <= eps * eps)
    core = near.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points).select("id")
    core = _written(placed.join(crowded, CELL, "left_semi").unionByName(placed.join(core, "id", "left_semi")), "core")

    bounds = [f(c).alias(f"{name}_{c}") for c in "xyz" for name, f in (("low", F.min), ("high", F.max))]
    boxes = _written(core.groupBy(*CELL).agg(F.min("id").alias("node"), *bounds), "boxes")
    right = boxes.select(*CELL, *(F.col(c).alias("o" + c) for c in boxes.columns if c not in CELL))
    both = to_cells_around(boxes, 2).join(right, CELL).where("node < onode")
    apart, across = F.lit(0.0), F.lit(0.0)
    for c in "xyz":
        gap = F.greatest(F.col(f"olow_{c}") - F.col(f"high_{c}"), F.col(f"low_{c}") - F.col(f"ohigh_{c}"), F.lit(0.0))
        span = F.greatest("high_" + c, "ohigh_" + c) - F.least("low_" + c, "olow_" + c)
        apart, across = apart + gap * gap, across + span * span
    both = _written(both.where(apart <= eps * eps).select("node", "onode", (across <= eps * eps).alias("sure")), "pairs")
    in_box = core.join(boxes.select(*CELL, "node"), CELL).select("node", "id", "x", "y", "z")
    other = in_box.select(F.col("node").alias("onode"), *(F.col(c).alias("o" + c) for c in "xyz"))
    doubtful = both.where("NOT sure").join(in_box, "node").join(other, "onode").where(squared_gap() <= eps * eps)
    links = both.where("sure").select("node", "onode").union(doubtful.select("node", "onode")).toDF("a", "b")
    groups = connected_components(links)
    members = in_box.join(groups, "node", "left").select("id", F.coalesce("component", "node").alias("cluster_id"))
    members = _written(members, "members")

    reached = to_cells_around(sparse.join(members, "id", "left_anti"), 2).join(others(core), CELL).where(squared_gap() <= eps * eps)
    border = reached.groupBy("id").agg(F.min(F.struct(squared_gap().alias("gap"), "oid")).alias("n")).select("id", F.col("n.oid").alias("oid"))
    border = border.join(members.withColumnRenamed("id", "oid"), "oid").select("id", F.lit("border").alias("role"), "cluster_id")
    joined = _written(members.select("id", F.lit("core").alias("role"), "cluster_id").union(border), "joined")
    sizes = joined.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"))
    out = points.select("id").join(joined.join(sizes, "cluster_id"), "id", "left")
    return out.select("id", F.coalesce("role", F.lit("noise")).alias("role"), "cluster_id", "n_points")
