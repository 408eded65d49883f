"""Case-report maintenance jobs: validation with quarantine, snapshot rebuilds and
upserts of hourly batches, plus region outlines.

Writes go under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.codes import region_code, source_name
from labspark.operators.latest import EFFECTIVE_REPORT_KEY, EFFECTIVE_REPORT_ORDER, latest_by_key
from labspark.operators.geo import locate_points
from labspark.plans.common import counties, reports
from labspark.session import table, work_path
from labspark.sources.geo import parse_polygons
from labspark.sources.snapshots import publish_version, read_snapshot
from labspark.streaming.merge import append_batch, read_latest

MEASURES = ["tests", "positives", "deaths", "hospitalized"]
ISSUES = ["late", "negative_count", "positives_exceed_tests", "unknown_region", "unknown_site"]


def site_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counties whose outlines hold each site, beside the region code that the site gives."""
    regions = table(spark, data_dir, "regions").where(F.col("kind") == "county")
    outlines = parse_polygons(regions.select("region_code", "geometry_type", "coordinates"))
    sites = table(spark, data_dir, "sites").select(
        "site_id", region_code("region_code").alias("given_code"), "longitude", "latitude"
    )
    return locate_points(sites, outlines).select(
        "site_id", "given_code", "located_codes", F.array_contains("located_codes", F.col("given_code")).alias("agrees")
    )


def region_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region outlines as uniform polygon lists with bounding boxes."""
    regions = table(spark, data_dir, "regions").select("region_code", "geometry_type", "coordinates", "properties")
    out = parse_polygons(regions)
    return out.select(
        "region_code", "geometry_type", "polygons", "n_polygons", "n_points", "min_lon", "min_lat", "max_lon", "max_lat",
        "properties",
    )


def flag_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw report row with the sorted list of rules it breaks."""
    rows = reports(spark, data_dir)
    known_counties = counties(spark, data_dir).select(F.col("region_code").alias("_county"), F.lit(True).alias("_in_county"))
    sites = table(spark, data_dir, "sites").select(F.col("site_id").alias("_site"), F.lit(True).alias("_known_site")).distinct()
    x = rows.withColumn("_code", region_code("region_code"))
    x = x.join(known_counties, x["_code"] == known_counties["_county"], "left").join(
        sites, x["site_id"] == sites["_site"], "left"
    )
    due = F.timestamp_seconds((F.unix_date("report_date").cast("bigint") + 14) * 86400)
    checks = {
        "late": F.col("reported_at") > due,
        "negative_count": F.greatest(*[F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES]),
        "positives_exceed_tests": F.coalesce(F.col("positives") > F.col("tests"), F.lit(False)),
        "unknown_region": F.col("region_code").isNull() | F.col("_in_county").isNull(),
        "unknown_site": F.col("_known_site").isNull(),
    }
    issues = F.filter(F.array(*[F.when(checks[n], F.lit(n)) for n in ISSUES]), lambda v: v.isNotNull())
    flagged = x.withColumn("issues", issues).withColumn("quarantined", F.size("issues") > 0)
    return flagged.drop("_code", "_county", "_in_county", "_site", "_known_site")


def validate_reports(spark: SparkSession, data_dir: str, out_uri: str) -> DataFrame:
    """Write flagged reports once, split by ``quarantined``: the ``quarantined=false``
    folder is the validated table and ``quarantined=true`` the quarantine with its
    issues; also write the count per issue. Returns the written rows."""
    flagged = flag_reports(spark, data_dir)
    flagged.write.partitionBy("quarantined").parquet(f"{out_uri}/reports")
    written = spark.read.parquet(f"{out_uri}/reports").withColumn("quarantined", F.col("quarantined").cast("boolean"))
    issue_counts(written).write.parquet(f"{out_uri}/issue_counts")
    return written


def issue_counts(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule."""
    return flagged.select(F.explode("issues").alias("issue")).groupBy("issue").agg(F.count(F.lit(1)).alias("n_rows"))


def case_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated and quarantined report rows with the rules each breaks."""
    written = validate_reports(spark, data_dir, work_path(spark, "case_report_quarantine", fresh=True))
    return written.select("report_id", "site_id", "report_date", "issues", "quarantined")


QUARANTINE_SQL = """
WITH x AS (
  SELECT r.*, CASE WHEN regexp_full_match(trim(r.region_code), '[0-9]|[0-9]{4}') THEN '0' || trim(r.region_code)
                   ELSE trim(r.region_code) END AS code
  FROM site_reports r),
y AS (
  SELECT x.*, [
    CASE WHEN reported_at > CAST(report_date AS TIMESTAMPTZ) + INTERVAL 14 DAY THEN 'late' END,
    CASE WHEN coalesce(tests < 0, false) OR coalesce(positives < 0, false) OR coalesce(deaths < 0, false)
              OR coalesce(hospitalized < 0, false) THEN 'negative_count' END,
    CASE WHEN coalesce(positives > tests, false) THEN 'positives_exceed_tests' END,
    CASE WHEN region_code IS NULL OR code NOT IN (SELECT region_code FROM regions WHERE kind = 'county')
         THEN 'unknown_region' END,
    CASE WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site' END] AS l
  FROM x)
SELECT report_id, site_id, report_date, list_filter(l, lambda v: v IS NOT NULL) AS issues,
  len(list_filter(l, lambda v: v IS NOT NULL)) > 0 AS quarantined
FROM y
"""


SNAPSHOT_COLUMNS = ["site_id", "report_date", "report_id", "reported_at", "region_code", "source", *MEASURES]


def case_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective report per site and day, codes trimmed and feed names
    normalized, counts as given."""
    raw = reports(spark, data_dir).select(*SNAPSHOT_COLUMNS)
    eff = latest_by_key(raw, EFFECTIVE_REPORT_KEY, EFFECTIVE_REPORT_ORDER)
    return eff.select(
        "site_id", "report_date", "report_id", "reported_at", F.regexp_replace("region_code", r"^\s+|\s+$", "").alias("region_code"),
        source_name("source").alias("source"), *MEASURES,
    )


def snapshot_uri(spark: SparkSession, data_dir: str) -> str:
    import hashlib

    return work_path(spark, "case_snapshot", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def case_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the case snapshot from the whole report table and publish it as a new
    complete version; readers keep the previous version until it is done."""
    uri = snapshot_uri(spark, data_dir)
    publish_version(case_snapshot(spark, data_dir), uri)
    return read_snapshot(spark, uri)


SNAPSHOT_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, report_date ORDER BY reported_at DESC, report_id DESC) AS rn
                          FROM site_reports) WHERE rn = 1)
SELECT site_id, report_date, report_id, reported_at, trim(region_code) AS region_code, lower(trim(source)) AS source,
  tests, positives, deaths, hospitalized FROM e
"""

UPSERT_COLUMNS = ["site_id", "report_date", "report_id", "reported_at", "region_code", *MEASURES]


def site_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hourly report batches into a table keyed by (site_id, report_date) where a later
    (reported_at, report_id) replaces the stored row.

    Batches are appended, and the table is the latest row of each key, so neither their order nor a replay
    matters; here the batches of all hours are appended at once."""
    target = work_path(spark, "site_report_upsert", fresh=True)
    hour = F.floor(F.unix_timestamp("reported_at") / 3600)
    append_batch(reports(spark, data_dir).select(*UPSERT_COLUMNS), target, hour)
    return read_latest(spark, target, EFFECTIVE_REPORT_KEY, EFFECTIVE_REPORT_ORDER).select(*UPSERT_COLUMNS)


UPSERT_SQL = """
SELECT site_id, report_date, report_id, reported_at, region_code, tests, positives, deaths, hospitalized
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, report_date ORDER BY reported_at DESC, report_id DESC) AS rn
      FROM site_reports) WHERE rn = 1
"""
