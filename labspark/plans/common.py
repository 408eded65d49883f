"""Shared pieces of the case-report jobs: the reporting span and the cleaned report views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.codes import region_code
from labspark.operators.latest import effective_reports
from labspark.session import table

# The reporting span: 365 days from 2020-03-01, and its last 14 days.
SPAN_START = dt.date(2020, 3, 1)
SPAN_DAYS = 365
SPAN_END = SPAN_START + dt.timedelta(days=SPAN_DAYS - 1)
RECENT_START = SPAN_END - dt.timedelta(days=13)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "site_reports")


def effective(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Effective reports (latest per site and day) with the listed columns."""
    return effective_reports(reports(spark, data_dir), cols)


def effective_by_region(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Effective reports with a normalized, non-null ``region_code``."""
    eff = effective(spark, data_dir, "region_code", *cols)
    return eff.withColumn("region_code", region_code("region_code")).where(F.col("region_code").isNotNull())


def daily_by_region(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Per region and day, the sums of the measures over effective reports
    (NULL when every value is NULL), plus ``n_reports``."""
    eff = effective_by_region(spark, data_dir, *measures)
    return eff.groupBy("region_code", F.col("report_date").alias("day")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
        F.count(F.lit(1)).alias("n_reports"),
    )


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region codes of kind 'county', with their state."""
    return (
        table(spark, data_dir, "regions")
        .where(F.col("kind") == "county")
        .select("region_code", F.col("parent_code").alias("state_code"))
    )


# DuckDB fragments shared by the reference SQL of the case-report jobs.
SQL_EFFECTIVE = """eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, report_date
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM site_reports) WHERE rn = 1)"""


def sql_code(col: str) -> str:
    """DuckDB form of the region code normalization."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[0-9]|[0-9]{{4}}') "
        f"THEN '0' || trim({col}) ELSE trim({col}) END"
    )
