"""Jobs on the course of each region's epidemic: phases of steady growth, regions with a similar course, and the
range of courses to expect."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.operators.curves import nearest_curves, phases
from labspark.plans.common import SPAN_END
from labspark.plans.series import INFECTIOUSNESS, daily_cases, region_reproduction_number
from labspark.session import ship_package, table, work_path


def weekly_case_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """``region_code, first_day, cases``: each region's cases of the last seven days, a value a day."""
    days = F.sort_array(F.collect_list(F.struct("day", F.col("cases_7d").cast("double").alias("n"))))
    curves = region_reproduction_number(spark, data_dir).groupBy("region_code").agg(days.alias("days"))
    return curves.select("region_code", F.col("days")[0]["day"].alias("first_day"), F.col("days.n").alias("cases"))


def region_trend_breaks(spark: SparkSession, data_dir: str, shortest: int = 14, penalty: float = 5.0) -> DataFrame:
    """Each region's epidemic in phases of steady growth or decline, with the turning points between them.

    Phases are straight lines through ln(1 + cases of seven days) and last ``shortest`` days at least. Of all divisions, the
    one with the least sum of squared residuals plus ``penalty`` for each break is returned."""
    ship_package(spark)

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for code, first, cases in zip(frame["region_code"], frame["first_day"], frame["cases"]):
                cost, found = phases(np.log1p(cases), shortest, penalty)
                day = lambda i: first + dt.timedelta(days=int(i))
                rows.append((code, round(cost, 6), len(found) - 1, [{"first_day": day(a), "last_day": day(b), "slope": s} for a, b, s in found]))
            yield pd.DataFrame(rows, columns=["region_code", "cost", "n_breaks", "phases"])

    schema = "region_code string, cost double, n_breaks int, phases array<struct<first_day:date,last_day:date,slope:double>>"
    return weekly_case_curves(spark, data_dir).mapInPandas(divide, schema)


def similar_region_curves(spark: SparkSession, data_dir: str, k: int = 10, band: int = 14, block: int = 1024) -> DataFrame:
    """The ``k`` regions whose epidemic took the most similar course to each region's, even if up to ``band`` days
    earlier or later.

    Curves are compared in shape: each is scaled to mean 0 and deviation 1, and regions with a constant curve are left out.
    Groups of regions are compared with blocks of others, and only near results leave a task. The share of pairs
    compared in full is kept beside the result, under the shared folder."""
    ship_package(spark)
    curves = weekly_case_curves(spark, data_dir)

    def scale(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[[len(set(c)) > 1 for c in frame["cases"]]]
            yield pd.DataFrame({"code": frame["region_code"], "curve": [(c - c.mean()) / c.std() for c in frame["cases"]]})

    base = work_path(spark, "similar_curves", fresh=True)
    curves.select("region_code", "cases").mapInPandas(scale, "code string, curve array<double>").write.parquet(f"{base}/curves")
    scaled = spark.read.parquet(f"{base}/curves")
    n = scaled.count()
    lots, blocks = -(-n // 32) or 1, -(-n // block) or 1
    spread = lambda parts: F.sequence(F.lit(0), F.lit(parts - 1))
    part = lambda parts: F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int")
    asked = scaled.select("*", part(lots).alias("lot"), F.explode(spread(blocks)).alias("block"))
    others = scaled.select("*", F.explode(spread(lots)).alias("lot"), part(blocks).alias("block"))

    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        matrix, names = np.array(others["curve"].to_list()), others["code"].to_numpy()
        for code, curve in zip(asked["code"], asked["curve"]) if len(others) else ():
            other = names != code
            rows, distance, full = nearest_curves(curve, matrix[other], k, band)
            distance = distance.round(4)
            near = np.lexsort((names[other][rows], distance))[:k]
            found.append(pd.DataFrame({"region_code": code, "similar_code": names[other][rows][near], "distance": distance[near], "compared": full / max(len(near), 1)}))
        return pd.concat(found) if found else pd.DataFrame({"region_code": [], "similar_code": [], "distance": [], "compared": []})

    schema = "region_code string, similar_code string, distance double, compared double"
    near = asked.groupBy("lot", "block").cogroup(others.groupBy("lot", "block")).applyInPandas(compare, schema)
    near.write.parquet(f"{base}/near")
    near = spark.read.parquet(f"{base}/near")
    near.agg((F.sum("compared") / max(n * (n - 1), 1)).alias("share_compared")).write.parquet(f"{base}/share_compared")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("region_code").orderBy("distance", "similar_code")))
    return ranked.where(F.col("rank") <= k).select("region_code", "rank", "similar_code", "distance")


def simulated_cases(recent: np.ndarray, so_far: float, population: int, r: float, days: int, courses: int, seed: int) -> np.ndarray:
    """New cases on each of ``days`` days (columns) in each of ``courses`` possible courses, after the ``recent`` ones."""
    draw = np.random.default_rng(seed)
    weights = np.array(INFECTIOUSNESS[::-1]) / sum(INFECTIOUSNESS)
    cases = np.zeros((courses, len(weights) + days))
    cases[:, : len(weights)] = recent[-len(weights) :]
    left = np.full(courses, max(population - int(so_far), 0))
    for day in range(days):
        pressure = cases[:, day : day + len(weights)] @ weights
        new = draw.binomial(left, -np.expm1(-r * pressure / population))
        cases[:, len(weights) + day], left = new, left - new
    return cases[:, len(weights) :]


def region_case_simulation(spark: SparkSession, data_dir: str, days: int = 28, courses: int = 4000, seed: int = 0) -> DataFrame:
    """The range of daily cases to expect in each county, from many simulated courses of its epidemic.

    Every person not infected yet is infected by chance, which grows with the recent cases and the county's last
    reproduction number. A county's draws depend on its code and ``seed`` alone."""
    ship_package(spark)
    history = F.sort_array(F.collect_list(F.struct("day", F.col("cases").cast("double").alias("n"))))
    curves = daily_cases(spark, data_dir).groupBy("region_code").agg(history.alias("history"))
    last = region_reproduction_number(spark, data_dir).where(F.col("day") == F.lit(SPAN_END)).select("region_code", "r")
    people = table(spark, data_dir, "region_profiles").where("population > 0").select("region_code", "population")

    def simulate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for code, cases, r, population in zip(frame["region_code"], frame["cases"], frame["r"], frame["population"]):
                found = simulated_cases(cases, cases.sum(), population, r, days, courses, crc32(code.encode()) + seed)
                low, middle, high = np.quantile(found, (0.05, 0.5, 0.95), axis=0)
                ahead = range(1, days + 1)
                yield pd.DataFrame({
                    "region_code": code, "h": ahead, "day": [SPAN_END + dt.timedelta(days=h) for h in ahead],
                    "mean": found.mean(0), "p05": low, "p50": middle, "p95": high,
                })

    known = people.join(curves, "region_code").join(last, "region_code").select("region_code", F.col("history.n").alias("cases"), "r", "population")
    return known.repartition("region_code").mapInPandas(simulate, "region_code string, h int, day date, mean double, p05 double, p50 double, p95 double")
