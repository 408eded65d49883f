"""Daily case series per region and site: smoothing, running totals, calendars and reshapes.

Every job starts from the effective reports (latest row per site and day), which is
the only shuffle keyed by the full fact table. Everything after the per-region daily
aggregate is bounded by regions x days, not by the number of reports.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.functions.codes import region_code, utc_date
from labspark.operators.latest import effective_reports
from labspark.operators.series import (
    backtest_forecast,
    fill_calendar,
    holt_forecast,
    index_steps,
    rebase_to_first,
    rolling_mean,
    running_total,
    trailing_sum,
)
from labspark.operators.reshape import wide_to_long
from labspark.plans.common import (
    SPAN_DAYS,
    SPAN_END,
    SPAN_START,
    SQL_EFFECTIVE,
    daily_by_region,
    effective,
    effective_by_region,
    reports,
    sql_code,
)


def region_rolling_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily positives per region over every day of the span."""
    daily = daily_by_region(spark, data_dir, "positives").select(
        "region_code", "day", F.col("positives").alias("daily_positives")
    )
    full = fill_calendar(daily, "region_code", "day", SPAN_START, SPAN_DAYS)
    out = rolling_mean(full, "daily_positives", "day", by="region_code", n=7, suffix="_m7")
    return out.select("region_code", "day", "daily_positives", F.col("daily_positives_m7").alias("mean_7d"))


ROLLING_POSITIVES_SQL = f"""
WITH {SQL_EFFECTIVE},
daily AS (
  SELECT {sql_code('region_code')} AS region_code, report_date AS day,
         CAST(sum(positives) AS BIGINT) AS daily_positives
  FROM eff WHERE region_code IS NOT NULL GROUP BY 1, 2),
spine AS (
  SELECT r.region_code, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT region_code FROM daily) r,
       generate_series(DATE '2020-03-01', DATE '2021-02-28', INTERVAL 1 DAY) t(d)),
joined AS (
  SELECT s.region_code, s.day, d.daily_positives
  FROM spine s LEFT JOIN daily d USING (region_code, day))
SELECT region_code, day, daily_positives,
  CASE WHEN count(daily_positives) OVER w = 7 THEN avg(daily_positives) OVER w END AS mean_7d
FROM joined
WINDOW w AS (PARTITION BY region_code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def region_cumulative_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily positives per region: strict (NULL after a gap) and
    NULL-skipping."""
    daily = daily_by_region(spark, data_dir, "positives").select(
        "region_code", "day", F.col("positives").alias("daily_positives")
    )
    strict = running_total(daily, "daily_positives", "day", by="region_code", suffix="_strict")
    both = running_total(strict, "daily_positives", "day", by="region_code", skip_nulls=True, suffix="_skip")
    return both.select(
        "region_code",
        "day",
        "daily_positives",
        F.col("daily_positives_strict").cast("bigint").alias("cum_positives"),
        F.col("daily_positives_skip").cast("bigint").alias("cum_positives_skip"),
    )


CUMULATIVE_POSITIVES_SQL = f"""
WITH {SQL_EFFECTIVE},
daily AS (
  SELECT {sql_code('region_code')} AS region_code, report_date AS day,
         CAST(sum(positives) AS BIGINT) AS daily_positives
  FROM eff WHERE region_code IS NOT NULL GROUP BY 1, 2)
SELECT region_code, day, daily_positives,
  CASE WHEN max(CASE WHEN daily_positives IS NULL THEN 1 ELSE 0 END) OVER w = 0
       THEN CAST(sum(daily_positives) OVER w AS BIGINT) END AS cum_positives,
  CAST(sum(daily_positives) OVER w AS BIGINT) AS cum_positives_skip
FROM daily
WINDOW w AS (PARTITION BY region_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def site_rebased_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's cumulative positives, rebased to zero on its first report."""
    eff = effective(spark, data_dir, "positives").withColumn("p0", F.coalesce("positives", F.lit(0)))
    cum = running_total(eff, "p0", "report_date", by="site_id", skip_nulls=True, suffix="_cum")
    out = rebase_to_first(cum, "p0_cum", "report_date", "site_id", name="rebased")
    return out.select(
        "site_id", "report_date", F.col("p0_cum").cast("bigint").alias("cum_positives"),
        F.col("rebased").cast("bigint"),
    )


REBASED_POSITIVES_SQL = f"""
WITH {SQL_EFFECTIVE},
c AS (
  SELECT site_id, report_date,
    CAST(sum(coalesce(positives, 0)) OVER (PARTITION BY site_id ORDER BY report_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_positives
  FROM eff)
SELECT site_id, report_date, cum_positives,
  cum_positives - first_value(cum_positives) OVER (PARTITION BY site_id ORDER BY report_date) AS rebased
FROM c
"""


def report_step_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each effective report among its site's reports by date."""
    eff = effective(spark, data_dir)
    return index_steps(eff, "report_date", "site_id").select("site_id", "report_date", "report_id", "step")


STEP_INDEX_SQL = f"""
WITH {SQL_EFFECTIVE}
SELECT site_id, report_date, report_id,
  CAST(row_number() OVER (PARTITION BY site_id ORDER BY report_date) - 1 AS INTEGER) AS step
FROM eff
"""


def region_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full calendar of the span for every reporting region, with zero-filled
    report counts."""
    daily = daily_by_region(spark, data_dir).select("region_code", "day", "n_reports")
    full = fill_calendar(daily, "region_code", "day", SPAN_START, SPAN_DAYS)
    n = F.coalesce("n_reports", F.lit(0)).cast("bigint")
    return full.select("region_code", "day", n.alias("n_reports"), (n > 0).alias("has_report"))


DATE_SPINE_SQL = f"""
WITH {SQL_EFFECTIVE},
daily AS (
  SELECT {sql_code('region_code')} AS region_code, report_date AS day, count(*) AS n
  FROM eff WHERE region_code IS NOT NULL GROUP BY 1, 2),
spine AS (
  SELECT r.region_code, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT region_code FROM daily) r,
       generate_series(DATE '2020-03-01', DATE '2021-02-28', INTERVAL 1 DAY) t(d))
SELECT s.region_code, s.day, CAST(coalesce(d.n, 0) AS BIGINT) AS n_reports,
       coalesce(d.n, 0) > 0 AS has_report
FROM spine s LEFT JOIN daily d USING (region_code, day)
"""


def region_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered (day, positives) trajectory per region, for small multiples.

    A region's list holds one point per reporting day, so its size is bounded by the
    calendar, not by how many reports the region has.
    """
    daily = daily_by_region(spark, data_dir, "positives")
    pts = daily.groupBy("region_code").agg(
        F.array_sort(F.collect_list(F.struct(F.col("day"), F.col("positives")))).alias("points")
    )
    return pts.select("region_code", "points", F.size("points").cast("int").alias("n_points"))


def report_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measure columns of each effective report as long (measure, value) rows."""
    eff = effective(spark, data_dir, "tests", "positives", "deaths", "hospitalized")
    return wide_to_long(
        eff, ["site_id", "report_date"], ["tests", "positives", "deaths", "hospitalized"], "measure", "value"
    )


MEASURES_LONG_SQL = f"""
WITH {SQL_EFFECTIVE}
SELECT site_id, report_date, 'tests' AS measure, tests AS value FROM eff
UNION ALL SELECT site_id, report_date, 'positives', positives FROM eff
UNION ALL SELECT site_id, report_date, 'deaths', deaths FROM eff
UNION ALL SELECT site_id, report_date, 'hospitalized', hospitalized FROM eff
"""


def age_band_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per effective report and age band, with the band's count."""
    eff = effective(spark, data_dir, "age_band_counts")
    return eff.select("report_id", F.posexplode("age_band_counts").alias("band", "n")).select(
        "report_id", F.col("band").cast("int"), F.col("n").cast("bigint")
    )


AGE_BAND_LONG_SQL = f"""
WITH {SQL_EFFECTIVE}
SELECT report_id, CAST(b.i - 1 AS INTEGER) AS band, age_band_counts[b.i] AS n
FROM eff, LATERAL (SELECT unnest(generate_series(1, len(age_band_counts))) AS i) b
WHERE age_band_counts IS NOT NULL AND len(age_band_counts) > 0
"""


def region_positivity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day test positivity per region and day of the span.

    Reports count when both positives and tests are present. The calendar starts six
    days before the span so the first week also sees any earlier reports.
    """
    eff = effective_by_region(spark, data_dir, "positives", "tests").where(
        F.col("positives").isNotNull() & F.col("tests").isNotNull()
    )
    daily = eff.groupBy("region_code", F.col("report_date").alias("day")).agg(
        F.sum("positives").alias("p"), F.sum("tests").alias("t")
    )
    early = SPAN_START - dt.timedelta(days=6)
    full = fill_calendar(daily, "region_code", "day", early, SPAN_DAYS + 6)
    sums = trailing_sum(full, ["p", "t"], "day", by="region_code", n=7, suffix="_7d")
    return sums.where(F.col("day") >= F.lit(SPAN_START)).select(
        "region_code",
        "day",
        F.col("p_7d").alias("positives_7d"),
        F.col("t_7d").alias("tests_7d"),
        F.when(F.col("t_7d") != 0, F.col("p_7d") / F.col("t_7d")).alias("positivity"),
    )


POSITIVITY_SQL = f"""
WITH {SQL_EFFECTIVE},
c AS (
  SELECT {sql_code('region_code')} AS region_code, report_date AS day, positives, tests
  FROM eff WHERE region_code IS NOT NULL AND positives IS NOT NULL AND tests IS NOT NULL),
spine AS (
  SELECT r.region_code, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT region_code FROM c) r,
       generate_series(DATE '2020-03-01', DATE '2021-02-28', INTERVAL 1 DAY) t(d)),
s AS (
  SELECT s.region_code, s.day,
    CAST(coalesce(sum(c.positives), 0) AS BIGINT) AS positives_7d,
    CAST(coalesce(sum(c.tests), 0) AS BIGINT) AS tests_7d
  FROM spine s LEFT JOIN c ON c.region_code = s.region_code
    AND c.day BETWEEN s.day - INTERVAL 6 DAY AND s.day
  GROUP BY 1, 2)
SELECT region_code, day, positives_7d, tests_7d,
  CASE WHEN tests_7d <> 0 THEN positives_7d / tests_7d END AS positivity
FROM s
"""


def region_case_forecast(spark: SparkSession, data_dir: str, horizon: int = 14, alpha: float = 0.5, beta: float = 0.3) -> DataFrame:
    """Each region's daily positives over the span extended ``horizon`` days with
    Holt's linear smoothing (days without a value are skipped)."""
    daily = daily_by_region(spark, data_dir, "positives").where(
        F.col("day").between(F.lit(SPAN_START), F.lit(SPAN_END))
    )
    return holt_forecast(daily, "region_code", "day", "positives", horizon, alpha, beta)


def region_case_forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 14, alpha: float = 0.5, beta: float = 0.3) -> DataFrame:
    """Errors of :func:`region_case_forecast` per region and horizon, forecasting from every past
    day and comparing with the positives observed after it."""
    daily = daily_by_region(spark, data_dir, "positives").where(
        F.col("day").between(F.lit(SPAN_START), F.lit(SPAN_END))
    )
    return backtest_forecast(daily, "region_code", "day", "positives", horizon, alpha, beta)


def region_growth_fit(spark: SparkSession, data_dir: str, start: str = "2021-02-01", end: str = "2021-02-28") -> DataFrame:
    """Growth rate and doubling time per region: least-squares line of ln(1 + mean_7d)
    on days since ``start`` over the smoothed series."""
    smooth = region_rolling_positives(spark, data_dir)
    pts = smooth.where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("mean_7d").isNotNull()
        & (F.col("mean_7d") > -1)
    ).select(
        "region_code",
        F.datediff("day", F.lit(start).cast("date")).cast("double").alias("x"),
        F.log1p("mean_7d").alias("y"),
    )
    fit = pts.groupBy("region_code").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.countDistinct("x").alias("nx"),
    ).where((F.col("n_points") >= 2) & (F.col("nx") >= 2))
    return fit.select(
        "region_code", "slope", "intercept", "n_points",
        F.when(F.col("slope") > 0, F.log(F.lit(2.0)) / F.col("slope")).alias("doubling_days"),
    )


GROWTH_FIT_SQL = "WITH smooth AS (" + ROLLING_POSITIVES_SQL + ")" + """
, pts AS (
  SELECT region_code, CAST(day - DATE '2021-02-01' AS DOUBLE) AS x, ln(1 + mean_7d) AS y
  FROM smooth WHERE day BETWEEN DATE '2021-02-01' AND DATE '2021-02-28'
    AND mean_7d IS NOT NULL AND mean_7d > -1)
SELECT region_code, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CAST(count(*) AS INTEGER) AS n_points,
  CASE WHEN regr_slope(y, x) > 0 THEN ln(2) / regr_slope(y, x) END AS doubling_days
FROM pts GROUP BY region_code HAVING count(*) >= 2 AND count(DISTINCT x) >= 2
"""


# Relative infectiousness 1 to 14 days after infection, before it is scaled to sum to 1.
INFECTIOUSNESS = [s * math.exp(-s / 2.5) for s in range(1, 15)]


def daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``region_code, day, cases`` for every region and day of the span; days without positives, or fewer than none, have 0."""
    daily = daily_by_region(spark, data_dir, "positives").select("region_code", "day", "positives")
    full = fill_calendar(daily, "region_code", "day", SPAN_START, SPAN_DAYS)
    return full.withColumn("cases", F.greatest(F.coalesce("positives", F.lit(0)), F.lit(0)))


def region_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective reproduction number per region and day, from the eighth day of the span.

    New cases of a week are compared with the infection pressure of the cases before them;
    the estimate is the mean (and ``r_sd`` the standard deviation) under a gamma prior with
    shape 1 and mean 5, so a region without cases stays at 5."""
    full = daily_cases(spark, data_dir)
    by_day = Window.partitionBy("region_code").orderBy("day")
    week = by_day.rowsBetween(-6, Window.currentRow)
    scale = sum(INFECTIOUSNESS)
    pressure = sum(F.lag("cases", s, 0).over(by_day) * F.lit(w / scale) for s, w in enumerate(INFECTIOUSNESS, 1))
    sums = full.withColumn("pressure", pressure).select(
        "region_code", "day", F.sum("cases").over(week).alias("cases_7d"), F.sum("pressure").over(week).alias("pressure_7d")
    )
    rate = F.col("pressure_7d") + 0.2
    return sums.where(F.col("day") >= F.lit(SPAN_START + dt.timedelta(days=7))).select(
        "*", ((F.col("cases_7d") + 1) / rate).alias("r"), (F.sqrt(F.col("cases_7d") + 1) / rate).alias("r_sd")
    )


REPRODUCTION_SQL = f"""
WITH {SQL_EFFECTIVE},
daily AS (
  SELECT {sql_code('region_code')} AS region_code, report_date AS day, sum(positives) AS p
  FROM eff WHERE region_code IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT r.region_code, CAST(d AS DATE) AS day, CAST(greatest(coalesce(daily.p, 0), 0) AS BIGINT) AS cases
  FROM (SELECT DISTINCT region_code FROM daily) r
  CROSS JOIN generate_series(DATE '2020-03-01', DATE '2021-02-28', INTERVAL 1 DAY) t(d)
  LEFT JOIN daily ON daily.region_code = r.region_code AND daily.day = CAST(d AS DATE)),
w AS (SELECT s, s * exp(-s / 2.5) / sum(s * exp(-s / 2.5)) OVER () AS weight FROM range(1, 15) t(s)),
p AS (
  SELECT c.region_code, c.day + CAST(w.s AS INTEGER) AS day, sum(w.weight * c.cases) AS pressure
  FROM c, w GROUP BY 1, 2),
x AS (
  SELECT c.region_code, c.day, CAST(sum(cases) OVER k AS BIGINT) AS cases_7d, sum(coalesce(pressure, 0)) OVER k AS pressure_7d
  FROM c LEFT JOIN p USING (region_code, day)
  WINDOW k AS (PARTITION BY c.region_code ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT *, (1 + cases_7d) / (0.2 + pressure_7d) AS r, sqrt(1 + cases_7d) / (0.2 + pressure_7d) AS r_sd
FROM x WHERE day >= DATE '2020-03-08'
"""


NOWCAST_DAYS = 45


def region_nowcast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2021, 3, 1)) -> DataFrame:
    """Expected final positives of the 45 days before ``as_of`` (00:00 UTC) per region.

    Older site days show which share of reports has arrived after how many days; what is known
    of a recent day is divided by the share for its age. Old and recent days are read apart, so
    each report goes through one aggregate only."""
    start = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    rows = reports(spark, data_dir).where(F.col("reported_at") < F.lit(start))
    first_recent = F.lit(as_of - dt.timedelta(days=NOWCAST_DAYS))

    old = rows.where(F.col("report_date") < first_recent).groupBy("site_id", "report_date").agg(F.min("reported_at").alias("first"))
    delay = F.datediff(utc_date("first"), "report_date")
    shares = old.agg(F.array(*[F.avg((delay <= age).cast("int")) for age in range(NOWCAST_DAYS)]).alias("shares"))
    shares = shares.select(F.posexplode("shares").alias("age", "completeness"))

    recent = rows.where((F.col("report_date") >= first_recent) & (F.col("report_date") < F.lit(as_of)))
    latest = effective_reports(recent, ["region_code", "positives"]).withColumn("region_code", region_code("region_code"))
    known = latest.where(F.col("region_code").isNotNull()).groupBy("region_code", F.col("report_date").alias("day")).agg(
        F.sum("positives").alias("known_positives")
    )
    known = known.withColumn("age", F.datediff(F.lit(as_of), "day") - 1)
    return known.join(F.broadcast(shares), "age").select(
        "region_code", "day", "known_positives", "completeness",
        F.when(F.col("completeness") > 0, F.col("known_positives") / F.col("completeness")).alias("estimate"),
    )


NOWCAST_SQL = f"""
WITH pairs AS (
  SELECT site_id, report_date, region_code, positives, DATE '2021-03-01' - report_date - 1 AS age,
         CAST(min(reported_at) OVER (PARTITION BY site_id, report_date) AT TIME ZONE 'UTC' AS DATE) - report_date AS delay
  FROM site_reports WHERE reported_at < TIMESTAMPTZ '2021-03-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY site_id, report_date ORDER BY reported_at DESC, report_id DESC) = 1),
shares AS (
  SELECT a AS age, (SELECT avg(CASE WHEN delay <= a THEN 1.0 ELSE 0.0 END) FROM pairs WHERE age >= 45) AS completeness
  FROM range(0, 45) t(a)),
known AS (
  SELECT {sql_code('region_code')} AS region_code, report_date AS day, age, CAST(sum(positives) AS BIGINT) AS known_positives
  FROM pairs WHERE region_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT region_code, day, known_positives, completeness, known_positives / nullif(completeness, 0) AS estimate
FROM known JOIN shares USING (age)
"""
