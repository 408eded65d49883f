"""Region tables from case reports: state rollups, weekly totals, rankings, maps,
source profiles and the audit of region codes.

Reference tables (regions, region_profiles) are fixed in size; joins to them are left
to Spark, which broadcasts them by measured size and falls back to a shuffle join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.functions.codes import region_code, source_name, utc_date, week_start
from labspark.functions.colors import sql_color_ramp
from labspark.operators.charts import color_scale, hexbin, index_levels, mean_interval, rank_rows
from labspark.plans.common import (
    RECENT_START,
    SPAN_END,
    SQL_EFFECTIVE,
    counties,
    effective,
    effective_by_region,
    reports,
    sql_code,
)
from labspark.session import table, work_path


def state_rollup_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positives and tests per state, rolled up from reports of known counties."""
    eff = effective(spark, data_dir, "region_code", "positives", "tests").withColumn(
        "region_code", region_code("region_code")
    )
    joined = eff.join(counties(spark, data_dir), "region_code")
    return joined.groupBy("state_code", F.col("report_date").alias("day")).agg(
        F.sum("positives").cast("bigint").alias("positives"),
        F.sum("tests").cast("bigint").alias("tests"),
        F.countDistinct("region_code").alias("n_counties"),
    )


STATE_ROLLUP_SQL = f"""
WITH {SQL_EFFECTIVE}
SELECT r.parent_code AS state_code, e.report_date AS day,
  CAST(sum(e.positives) AS BIGINT) AS positives, CAST(sum(e.tests) AS BIGINT) AS tests,
  count(DISTINCT r.region_code) AS n_counties
FROM eff e JOIN regions r ON r.region_code = {sql_code('e.region_code')} AND r.kind = 'county'
GROUP BY 1, 2
"""


def region_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) totals per region."""
    eff = effective_by_region(spark, data_dir, "positives", "tests", "deaths")
    return eff.groupBy("region_code", week_start("report_date").alias("week_start")).agg(
        F.sum("positives").cast("bigint").alias("positives"),
        F.sum("tests").cast("bigint").alias("tests"),
        F.sum("deaths").cast("bigint").alias("deaths"),
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("site_id").alias("n_sites"),
    )


WEEKLY_SUMMARY_SQL = f"""
WITH {SQL_EFFECTIVE}
SELECT {sql_code('region_code')} AS region_code, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
  CAST(sum(positives) AS BIGINT) AS positives, CAST(sum(tests) AS BIGINT) AS tests,
  CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS n_reports, count(DISTINCT site_id) AS n_sites
FROM eff WHERE region_code IS NOT NULL GROUP BY 1, 2
"""


def _recent_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized code: positives of effective reports in the span's last 14 days."""
    eff = effective_by_region(spark, data_dir, "positives").where(
        F.col("report_date").between(F.lit(RECENT_START), F.lit(SPAN_END))
    )
    return eff.groupBy("region_code").agg(F.coalesce(F.sum("positives"), F.lit(0)).cast("bigint").alias("positives_14d"))


def _county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county with its recent positives (0 if none), population and rate per 100k."""
    profiles = table(spark, data_dir, "region_profiles").select("region_code", "population")
    c = counties(spark, data_dir).select("region_code")
    out = c.join(_recent_positives(spark, data_dir), "region_code", "left").join(profiles, "region_code", "left")
    pos = F.coalesce("positives_14d", F.lit(0)).cast("bigint")
    rate = F.when(F.col("population") > 0, pos * F.lit(100000.0) / F.col("population"))
    return out.select("region_code", pos.alias("positives_14d"), "population", rate.alias("per_100k"))


def regions_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All counties ranked by recent cases per 100,000, missing rates last.

    The ranking window runs over the fixed county list, not over reports.
    """
    rates = _county_rates(spark, data_dir)
    return rank_rows(rates, [F.desc_nulls_last("per_100k"), F.asc("region_code")]).select(
        "region_code", "per_100k", "rank"
    )


_RATES_SQL = f"""
WITH {SQL_EFFECTIVE},
recent AS (
  SELECT {sql_code('region_code')} AS region_code, coalesce(sum(positives), 0) AS p
  FROM eff WHERE region_code IS NOT NULL AND report_date BETWEEN DATE '2021-02-15' AND DATE '2021-02-28'
  GROUP BY 1),
rates AS (
  SELECT r.region_code, CAST(coalesce(x.p, 0) AS BIGINT) AS positives_14d, p.population,
    CASE WHEN p.population > 0 THEN coalesce(x.p, 0) * 100000.0 / p.population END AS per_100k
  FROM regions r LEFT JOIN recent x USING (region_code) LEFT JOIN region_profiles p USING (region_code)
  WHERE r.kind = 'county')"""

REGIONS_RANKED_SQL = _RATES_SQL + """
SELECT region_code, per_100k,
  CAST(row_number() OVER (ORDER BY per_100k DESC NULLS LAST, region_code) AS INTEGER) AS rank
FROM rates
"""


def county_case_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """County map table: recent positives per 100,000 and a four-stop colour."""
    rates = _county_rates(spark, data_dir)
    return color_scale(rates, "per_100k").select("region_code", "positives_14d", "population", "per_100k", "color")


COUNTY_CASE_MAP_SQL = _RATES_SQL + f""",
rng AS (SELECT min(per_100k) AS lo, max(per_100k) AS hi FROM rates),
t AS (SELECT rates.*, CASE WHEN per_100k IS NULL THEN NULL WHEN hi = lo THEN 0.0
                           ELSE (per_100k - lo) / (hi - lo) END AS t FROM rates, rng)
SELECT region_code, positives_14d, population, per_100k, {sql_color_ramp('t')} AS color FROM t
"""


def top_regions(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` codes with the most positives in the span's last 14 days (a top-k)."""
    recent = _recent_positives(spark, data_dir)
    top = recent.orderBy(F.desc("positives_14d"), F.asc("region_code")).limit(n)
    return rank_rows(top, [F.desc("positives_14d"), F.asc("region_code")]).select("rank", "region_code", "positives_14d")


TOP_REGIONS_SQL = f"""
WITH {SQL_EFFECTIVE},
recent AS (
  SELECT {sql_code('region_code')} AS region_code, CAST(coalesce(sum(positives), 0) AS BIGINT) AS positives_14d
  FROM eff WHERE region_code IS NOT NULL AND report_date BETWEEN DATE '2021-02-15' AND DATE '2021-02-28'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY positives_14d DESC, region_code) AS INTEGER) AS rank,
  region_code, positives_14d
FROM recent ORDER BY positives_14d DESC, region_code LIMIT 25
"""


def site_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: reporting span, counts and totals, for known sites that never reported
    and for reports from unknown sites alike (a full outer join)."""
    eff = effective(spark, data_dir, "positives")
    agg = eff.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("report_date").alias("first_report"),
        F.max("report_date").alias("last_report"),
        F.sum("positives").cast("bigint").alias("positives"),
    )
    sites = table(spark, data_dir, "sites").select("site_id", "site_kind", F.lit(True).alias("known"))
    out = sites.join(agg, "site_id", "full_outer")
    return out.select(
        "site_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        "site_kind",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reports"),
        "first_report",
        "last_report",
        "positives",
    )


SITE_ACTIVITY_SQL = f"""
WITH {SQL_EFFECTIVE},
a AS (SELECT site_id, count(*) AS n, min(report_date) AS f, max(report_date) AS l,
             CAST(sum(positives) AS BIGINT) AS p FROM eff GROUP BY 1)
SELECT coalesce(s.site_id, a.site_id) AS site_id, s.site_id IS NOT NULL AS known, s.site_kind,
  CAST(coalesce(a.n, 0) AS BIGINT) AS n_reports, a.f AS first_report, a.l AS last_report, a.p AS positives
FROM sites s FULL OUTER JOIN a ON s.site_id = a.site_id
"""


def region_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: first and last reporting day, days reported, missing days in
    between and the longest silent stretch (any report row counts)."""
    days = (
        reports(spark, data_dir)
        .select(region_code("region_code").alias("region_code"), "report_date")
        .where(F.col("region_code").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("region_code").orderBy("report_date")
    gaps = days.withColumn("gap", F.datediff("report_date", F.lag("report_date").over(w)) - 1)
    agg = gaps.groupBy("region_code").agg(
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days_reported"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
    return agg.select(
        "region_code",
        "first_day",
        "last_day",
        "n_days_reported",
        (F.datediff("last_day", "first_day") + 1 - F.col("n_days_reported")).cast("int").alias("n_missing"),
        "longest_gap",
    )


REPORTING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {sql_code('region_code')} AS region_code, report_date
           FROM site_reports WHERE region_code IS NOT NULL),
g AS (SELECT *, report_date - lag(report_date) OVER (PARTITION BY region_code ORDER BY report_date) - 1 AS gap FROM d)
SELECT region_code, min(report_date) AS first_day, max(report_date) AS last_day,
  CAST(count(*) AS INTEGER) AS n_days_reported,
  CAST(max(report_date) - min(report_date) + 1 - count(*) AS INTEGER) AS n_missing,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY 1
"""


def late_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, share arriving more than a day late, worst delay and restated
    (site, day) pairs. Exact resends (same report_id) count once."""
    pair = ["site_id", "report_date"]
    rows = reports(spark, data_dir).select("report_id", *pair, "reported_at", "source").repartition(*pair)
    rows = rows.dropDuplicates([*pair, "report_id"]).withColumn("delay", F.datediff(utc_date("reported_at"), "report_date"))
    # everything up to here and the next two steps stay within the pair's partition
    per_pair = rows.groupBy(*pair, source_name("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("delay") > 1, 1)).alias("late"), F.max("delay").alias("delay")
    )
    per_pair = per_pair.withColumn("restated", F.sum("n").over(Window.partitionBy(*pair)) > 1)
    out = per_pair.groupBy("source").agg(
        F.sum("n").alias("n_rows"),
        F.sum("late").alias("n_late"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("restated"), 1)).alias("n_restated"),
    )
    return out.select(
        "source", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("share_late"), "max_delay_days", "n_restated"
    )


LATE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_reports),
p AS (SELECT site_id, report_date FROM r GROUP BY 1, 2 HAVING count(*) > 1),
x AS (SELECT r.*, lower(trim(source)) AS src,
        CAST(CAST(reported_at AT TIME ZONE 'UTC' AS DATE) - report_date AS INTEGER) AS delay,
        p.site_id IS NOT NULL AS restated
      FROM r LEFT JOIN p USING (site_id, report_date))
SELECT src AS source, count(*) AS n_rows, count(*) FILTER (WHERE delay > 1) AS n_late,
  count(*) FILTER (WHERE delay > 1) / count(*) AS share_late, CAST(max(delay) AS INTEGER) AS max_delay_days,
  count(DISTINCT CASE WHEN restated THEN (site_id, report_date) END) AS n_restated
FROM x GROUP BY 1
"""


def positives_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily positives per feed
    (``percentile_approx``: a mergeable sketch, relative rank error 1/accuracy)."""
    eff = effective(spark, data_dir, "source", "positives").where(F.col("positives").isNotNull())
    q = eff.groupBy(source_name("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("positives", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "source", "n", *[F.col("q")[i].cast("double").alias(a) for i, a in enumerate(["p50", "p90", "p99"])]
    )


def write_daily_sketches(spark: SparkSession, data_dir: str, uri: str, size: int = 1000) -> None:
    """Store a small summary (KLL sketch) of the effective positives of each source and day."""
    eff = effective(spark, data_dir, "source", "positives").where(F.col("positives").isNotNull())
    eff.groupBy(source_name("source").alias("source"), F.col("report_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("positives", size).alias("sketch")
    ).write.parquet(uri)


def range_quantiles(sketches: DataFrame, first: str, last: str, days: int) -> DataFrame:
    """Quantiles of the ``days`` days that end on each day from ``first`` to ``last``, from stored summaries alone."""
    starts, ends = F.greatest("day", F.lit(first).cast("date")), F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    ranges = sketches.where(starts <= ends).select("source", F.explode(F.sequence(starts, ends)).alias("last_day"), "n", "sketch")
    merged = ranges.groupBy("source", "last_day").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double")
    return merged.select("source", "last_day", "n", *(quantile(q).alias(f"p{q * 100:.0f}") for q in (0.5, 0.9, 0.99)))


def positives_sketches(spark: SparkSession, data_dir: str, first: str = "2020-03-28", last: str = "2021-02-28", days: int = 28) -> DataFrame:
    """Median, 90th and 99th percentile of each source's positives over every four weeks, from daily summaries.

    Summaries are stored once, so any range of days can be answered later without the reports. Ranks are within
    one percent."""
    uri = work_path(spark, "positives_sketches", fresh=True)
    write_daily_sketches(spark, data_dir, uri)
    return range_quantiles(spark.read.parquet(uri), first, last, days)


def mean_interval_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 1000) -> DataFrame:
    """Mean daily positives per feed with a 95% Poisson-bootstrap interval."""
    eff = effective(spark, data_dir, "source", "positives").where(F.col("positives").isNotNull())
    eff = eff.withColumn("source", source_name("source"))
    return mean_interval(eff, "source", "positives", replicates=replicates)


def region_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw region code of reports, sites and indicators, its normalized form,
    and whether the raw or only the normalized code names a region."""
    parts = []
    for name in ("site_reports", "sites", "region_indicators"):
        t = table(spark, data_dir, name).select("region_code").where(F.col("region_code").isNotNull())
        parts.append(
            t.groupBy(F.col("region_code").alias("raw_code")).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
                "table", F.lit(name)
            )
        )
    codes = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("normalized", region_code("raw_code"))
    known = table(spark, data_dir, "regions").select("region_code")
    out = codes.join(known.withColumn("exact", F.lit(True)).withColumnRenamed("region_code", "raw_code"), "raw_code", "left")
    out = out.join(
        known.withColumn("fixed", F.lit(True)).withColumnRenamed("region_code", "normalized"), "normalized", "left"
    )
    status = F.when(F.col("exact"), "exact").when(F.col("fixed"), "fixed").otherwise("unknown")
    return out.select("table", "raw_code", "n_rows", "normalized", status.alias("status"))


CODE_AUDIT_SQL = f"""
WITH c AS (
  SELECT 'site_reports' AS "table", region_code AS raw_code, count(*) AS n_rows FROM site_reports WHERE region_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sites', region_code, count(*) FROM sites WHERE region_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'region_indicators', region_code, count(*) FROM region_indicators WHERE region_code IS NOT NULL GROUP BY 2)
SELECT "table", raw_code, n_rows, {sql_code('raw_code')} AS normalized,
  CASE WHEN raw_code IN (SELECT region_code FROM regions) THEN 'exact'
       WHEN {sql_code('raw_code')} IN (SELECT region_code FROM regions) THEN 'fixed' ELSE 'unknown' END AS status
FROM c
"""


def site_hexbin(spark: SparkSession, data_dir: str, width: float = 0.5) -> DataFrame:
    """Sites counted per hexagonal cell of longitude and latitude."""
    return hexbin(table(spark, data_dir, "sites"), "longitude", "latitude", width)


HEXBIN_SQL = """
WITH p AS (SELECT longitude AS x, latitude AS y FROM sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT x, y, ceil(x / 0.5 - 0.5) AS ia, ceil(y / (0.5 * sqrt(3)) - 0.5) AS ja,
             ceil(x / 0.5 - 0.5 - 0.5) AS ib, ceil(y / (0.5 * sqrt(3)) - 0.5 - 0.5) AS jb FROM p),
d AS (SELECT *, (x - ia * 0.5) ** 2 + (y - ja * (0.5 * sqrt(3))) ** 2 AS da,
               (x - (ib + 0.5) * 0.5) ** 2 + (y - (jb + 0.5) * (0.5 * sqrt(3))) ** 2 AS db FROM c),
e AS (SELECT CASE WHEN da <= db THEN 'A' ELSE 'B' END AS lattice,
             CAST(CASE WHEN da <= db THEN ia ELSE ib END AS BIGINT) AS i,
             CAST(CASE WHEN da <= db THEN ja ELSE jb END AS BIGINT) AS j FROM d)
SELECT lattice, i, j, (i + CASE WHEN lattice = 'B' THEN 0.5 ELSE 0.0 END) * 0.5 AS cx,
  (j + CASE WHEN lattice = 'B' THEN 0.5 ELSE 0.0 END) * (0.5 * sqrt(3)) AS cy, count(*) AS n_sites
FROM e GROUP BY 1, 2, 3
"""


def facet_grid_levels(spark: SparkSession, data_dir: str, wrap: int = 4) -> DataFrame:
    """Site kinds numbered as levels and placed in a facet grid ``wrap`` columns wide."""
    kinds = (
        table(spark, data_dir, "sites")
        .where(F.col("site_kind").isNotNull())
        .groupBy("site_kind")
        .agg(F.count(F.lit(1)).alias("n_sites"))
    )
    return index_levels(kinds, "site_kind", wrap=wrap).select("site_kind", "level", "grid_row", "grid_col", "n_sites")


FACET_LEVELS_SQL = """
WITH k AS (SELECT site_kind, count(*) AS n_sites FROM sites WHERE site_kind IS NOT NULL GROUP BY 1),
l AS (SELECT *, CAST(row_number() OVER (ORDER BY site_kind COLLATE C) - 1 AS INTEGER) AS level FROM k)
SELECT site_kind, level, CAST(level // 4 AS INTEGER) AS grid_row, CAST(level % 4 AS INTEGER) AS grid_col, n_sites FROM l
"""


def category_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean case and death rates per 100,000 by urban class, for paired bar charts."""
    eff = effective(spark, data_dir, "region_code", "positives", "deaths").withColumn(
        "region_code", region_code("region_code")
    )
    per_county = eff.groupBy("region_code").agg(F.sum("positives").alias("p"), F.sum("deaths").alias("d"))
    prof = table(spark, data_dir, "region_profiles").where(F.col("population") > 0).select(
        "region_code", "population", "urban_class"
    )
    rates = prof.join(per_county, "region_code").select(
        "urban_class",
        (F.coalesce("p", F.lit(0)) * F.lit(100000.0) / F.col("population")).alias("pos_rate"),
        (F.coalesce("d", F.lit(0)) * F.lit(100000.0) / F.col("population")).alias("death_rate"),
    )
    agg = rates.groupBy("urban_class").agg(
        F.avg("pos_rate").alias("mean_pos_rate"),
        F.avg("death_rate").alias("mean_death_rate"),
        F.count(F.lit(1)).alias("n_regions"),
    )
    return rank_rows(agg, [F.desc_nulls_last("mean_pos_rate"), F.asc_nulls_last("urban_class")], "position")


CATEGORY_RATES_SQL = f"""
WITH {SQL_EFFECTIVE},
c AS (SELECT {sql_code('region_code')} AS region_code, sum(positives) AS p, sum(deaths) AS d FROM eff GROUP BY 1),
r AS (SELECT urban_class, coalesce(p, 0) * 100000.0 / population AS pos_rate,
             coalesce(d, 0) * 100000.0 / population AS death_rate
      FROM region_profiles JOIN c USING (region_code) WHERE population > 0),
a AS (SELECT urban_class, avg(pos_rate) AS mean_pos_rate, avg(death_rate) AS mean_death_rate, count(*) AS n_regions
      FROM r GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_pos_rate DESC NULLS LAST, urban_class NULLS LAST) AS INTEGER) AS position FROM a
"""


def region_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per positive case per region over all effective reports, with the totals
    behind it; NULL when a region has no positives."""
    eff = effective_by_region(spark, data_dir, "positives", "deaths")
    tot = eff.groupBy("region_code").agg(
        F.coalesce(F.sum("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return tot.withColumn("fatality", F.when(F.col("positives") > 0, F.col("deaths") / F.col("positives")))


CASE_FATALITY_SQL = f"""
WITH {SQL_EFFECTIVE},
t AS (SELECT {sql_code('region_code')} AS region_code, CAST(coalesce(sum(positives), 0) AS BIGINT) AS positives,
             CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths, count(*) AS n_reports
      FROM eff WHERE region_code IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN positives > 0 THEN deaths / positives END AS fatality FROM t
"""


def region_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly positives per region beside the previous calendar week's, with the
    change ratio (NULL when the previous week had none or no reports). The window
    runs per region over at most one row per week."""
    weekly = region_weekly_summary(spark, data_dir).select("region_code", "week_start", "positives")
    w = Window.partitionBy("region_code").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(F.date_add(prev_week, 7) == F.col("week_start"), F.lag("positives").over(w))
    out = weekly.withColumn("prev_positives", prev)
    return out.withColumn(
        "change", F.when(F.col("prev_positives") != 0, F.col("positives") / F.col("prev_positives") - 1.0)
    )


WEEK_OVER_WEEK_SQL = "WITH weekly AS (" + WEEKLY_SUMMARY_SQL + """),
x AS (SELECT region_code, week_start, positives,
        CASE WHEN lag(week_start) OVER w + INTERVAL 7 DAY = week_start THEN lag(positives) OVER w END AS prev_positives
      FROM weekly WINDOW w AS (PARTITION BY region_code ORDER BY week_start))
SELECT *, CASE WHEN prev_positives <> 0 THEN positives / prev_positives - 1.0 END AS change FROM x
"""
