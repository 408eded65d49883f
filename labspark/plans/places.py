"""Jobs on where counties, sites and people are: hot spots, dense clusters of sites and catchments."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.operators.nearby import density_clusters, nearest_points, positions
from labspark.plans.common import effective
from labspark.plans.regions import county_case_map
from labspark.plans.reports import region_polygons
from labspark.session import ship_package, table, work_path


def site_density_clusters(spark: SparkSession, data_dir: str, eps_km: float = 25, min_sites: int = 4) -> DataFrame:
    """Dense clusters of sites of any shape (at least ``min_sites`` within ``eps_km``), and the isolated sites outside them."""
    found = density_clusters(positions(table(spark, data_dir, "sites"), "site_id"), eps_km, min_sites)
    return found.withColumnsRenamed({"id": "site_id", "n_points": "n_sites"})


def site_catchment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people living nearest to each site, how far they travel, and the site's positives per 100,000 of them."""
    sites = positions(table(spark, data_dir, "sites"), "site_id")
    cells = positions(table(spark, data_dir, "population_cells"), "cell_id", "population")
    # a cell and a site with equal numbers are different things
    tagged = lambda df, kind: df.select(F.struct(F.lit(kind).alias("kind"), "id").alias("id"), "x", "y", "z")
    nearest = nearest_points(tagged(cells, "cell"), tagged(sites, "site"), 1)
    people = F.coalesce("population", F.lit(0))
    areas = nearest.select(F.col("id.id").alias("id"), F.col("oid.id").alias("site_id"), "km").join(cells, "id").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum(people).alias("population"), F.sum(people * F.col("km")).alias("km")
    )
    cases = effective(spark, data_dir, "positives").groupBy("site_id").agg(F.sum("positives").alias("positives"))
    out = sites.select(F.col("id").alias("site_id")).join(areas, "site_id", "left").join(cases, "site_id", "left")
    out = out.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_cells", "population")})
    some = F.col("population") > 0
    return out.select(
        "site_id", "n_cells", "population", F.when(some, F.col("km") / F.col("population")).alias("mean_km"), "positives",
        F.when(some, F.col("positives") * F.lit(100000.0) / F.col("population")).alias("per_100k"),
    )


def chance_of_lag(z: np.ndarray, own: int, lag: float, k: int, draws: int, seed: int) -> float:
    """How often the mean of ``k`` different values of ``z``, not ``own``, is at least as far from 0 as ``lag``."""
    draw = np.random.default_rng(seed)
    n = len(z) - 1
    if n < 8 * k:
        chosen = draw.permuted(np.tile(np.arange(n), (draws, 1)), axis=1)[:, :k]
    else:
        chosen = draw.integers(0, n, (draws, k))
        while len(again := np.flatnonzero((np.diff(np.sort(chosen, 1), axis=1) == 0).any(1))):
            chosen[again] = draw.integers(0, n, (len(again), k))
    means = z[chosen + (chosen >= own)].mean(1)
    return float((np.abs(means) >= abs(lag) - 1e-12).mean())


def region_hot_spots(spark: SparkSession, data_dir: str, neighbours: int = 8, draws: int = 9999) -> DataFrame:
    """Counties whose recent case rate is high or low together with their neighbours' (local Moran's I).

    ``p_value`` is how often chance alone gives neighbours with a mean rate that far from the average: the share of
    ``draws`` random sets of other counties. Without any difference between rates, only the rate itself is given."""
    ship_package(spark)
    rates = county_case_map(spark, data_dir).where("per_100k IS NOT NULL").select("region_code", "per_100k")
    centre = lambda axis: ((F.col(f"min_{axis}") + F.col(f"max_{axis}")) / 2)
    places = region_polygons(spark, data_dir).select("region_code", centre("lat").alias("latitude"), centre("lon").alias("longitude"))
    counties = rates.join(places, "region_code").where("latitude IS NOT NULL")
    spread = counties.agg(F.avg("per_100k").alias("mean"), F.stddev_pop("per_100k").alias("sd"))
    z = F.when(F.col("sd") > 1e-12 * F.greatest(F.abs("mean"), F.lit(1.0)), (F.col("per_100k") - F.col("mean")) / F.col("sd"))
    path = work_path(spark, "county_rates", fresh=True)
    counties.crossJoin(F.broadcast(spread)).select("region_code", "per_100k", z.alias("z"), "latitude", "longitude").write.parquet(path)
    scored = spark.read.parquet(path)
    points = positions(scored, "region_code")
    near = nearest_points(points, points, neighbours).join(scored.select(F.col("region_code").alias("oid"), F.col("z").alias("oz")), "oid")
    lags = near.groupBy(F.col("id").alias("region_code")).agg(F.avg("oz").alias("lag"), F.count("oz").cast("int").alias("k"))
    known = scored.join(lags, "region_code", "left").select("region_code", "per_100k", "z", "lag", "k")
    listed = F.sort_array(F.collect_list(F.struct("region_code", "z")))
    every = known.agg(listed.alias("every"))  # one row, as long as the list of counties
    own = (F.array_position("every.region_code", F.col("region_code")) - 1).cast("int").alias("own")

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            columns = (frame[c] for c in ("region_code", "own", "lag", "k", "values"))
            chances = [None if pd.isna(lag) else chance_of_lag(z, i, lag, int(k), draws, crc32(code.encode())) for code, i, lag, k, z in zip(*columns)]
            yield frame.drop(columns=["own", "values"]).assign(p_value=pd.Series(chances, frame.index, float))

    spread_out = known.repartition(16, "region_code").crossJoin(F.broadcast(every)).select(*known.columns, own, F.col("every.z").alias("values"))
    judged = spread_out.mapInPandas(judge, "region_code string, per_100k double, z double, lag double, k int, p_value double")
    side = lambda c: F.when(F.col(c) > 0, "high").otherwise("low")
    return judged.select(
        "region_code", "per_100k", "lag", (F.col("z") * F.col("lag")).alias("local_i"),
        F.when(F.col("lag").isNotNull(), F.concat(side("z"), F.lit("-"), side("lag"))).alias("quadrant"), "p_value",
    )
