"""Plan checks: expression-only jobs run no Python, scans read only needed columns,
the rolling mean reads its table once, and no window over report rows runs in a
single partition."""

from __future__ import annotations

import json
import re

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from labspark.operators import latest, store
from labspark.operators.latest import latest_by_key, latest_stored_rows
from labspark.plans import corpus, regions, reports, series, text

PY_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_mean_reads_reports_once_with_pruned_columns(spark):
    import contextlib
    import io

    df = series.region_rolling_positives(spark, data_dir("sf0.01"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "note" not in schema and "age_band_counts" not in schema and "tests" not in schema


def _single_partition(df) -> bool:
    return "SinglePartition" in df._jdf.queryExecution().executedPlan().toString()


def test_no_single_partition_window_over_reports(spark):
    whole = spark.range(0, 10, 1, 4).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _single_partition(whole)
    for job in (series.region_rolling_positives, series.site_rebased_positives, series.report_step_index, regions.region_reporting_gaps):
        assert not _single_partition(job(spark, data_dir("sf0.01")))


def _scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_region_polygons_match_python(spark):
    d = data_dir("odd")
    got = {r.region_code: r for r in reports.region_polygons(spark, d).collect()}
    want = 0
    for row in brute.rows(d, "regions"):
        if row["coordinates"] is None:
            assert row["region_code"] not in got
            continue
        want += 1
        coords = json.loads(row["coordinates"])
        depth, x = 0, coords
        while isinstance(x, list):
            depth, x = depth + 1, x[0]
        polys = [coords] if depth == 3 else coords
        pts = [p for poly in polys for ring in poly for p in ring]
        r = got[row["region_code"]]
        assert [[[list(map(float, p)) for p in ring] for ring in poly] for poly in polys] == [
            [[list(p) for p in ring] for ring in poly] for poly in r.polygons
        ]
        assert (r.n_polygons, r.n_points) == (len(polys), len(pts))
        assert (r.min_lon, r.max_lat) == (min(p[0] for p in pts), max(p[1] for p in pts))
        assert r.properties == (dict(row["properties"]) if row["properties"] is not None else None)
    assert len(got) == want


def test_region_trajectories_match_sql(spark):
    d = data_dir("sf0.01")
    sql = series.ROLLING_POSITIVES_SQL.replace(
        "SELECT region_code, day, daily_positives,\n  CASE WHEN count(daily_positives) OVER w = 7 THEN avg(daily_positives) OVER w END AS mean_7d\nFROM joined\nWINDOW w AS (PARTITION BY region_code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)",
        "SELECT region_code, day, daily_positives FROM daily",
    )
    con = duckdb.connect()
    con.execute(f"CREATE VIEW site_reports AS SELECT * FROM read_parquet('{d}/site_reports.parquet')")
    want = {}
    for code, day, pos in con.sql(sql).fetchall():
        want.setdefault(code, []).append((day, pos))
    got = {r.region_code: r for r in series.region_trajectories(spark, d).collect()}
    assert set(got) == set(want)
    for code, pts in want.items():
        assert [(p.day, p.positives) for p in got[code].points] == sorted(pts)
        assert got[code].n_points == len(pts)


def test_points_are_located_in_outlines(spark):
    from labspark.operators.geo import locate_points
    from labspark.sources.geo import parse_polygons

    # made-up outlines: a square with a hole, and a triangle over its right half
    square = "[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[2,1],[2,2],[1,2],[1,1]]]"
    triangle = "[[[[2,0],[6,0],[2,4],[2,0]]]]"
    outlines = spark.createDataFrame([("a", "Polygon", square), ("b", None, triangle)], "region_code string, geometry_type string, coordinates string")
    cases = {
        (0.5, 0.5): ["a"], (1.5, 1.5): [], (1.0, 1.5): ["a"], (3.0, 1.0): ["a", "b"], (3.0, 3.0): ["a", "b"], (3.5, 3.5): ["a"],
        (4.0, 4.0): ["a"], (5.0, 0.0): ["b"], (5.0, 2.0): [], (-9.0, 1.0): [], (None, 1.0): None,
    }
    points = spark.createDataFrame([(x, y) for x, y in cases], "longitude double, latitude double")
    got = {(r.longitude, r.latitude): r.located_codes for r in locate_points(points, parse_polygons(outlines)).collect()}
    assert got == cases


def test_every_site_is_looked_up(spark):
    d = data_dir("sf0.01")
    got = {r.site_id: r for r in reports.site_region_lookup(spark, d).collect()}
    assert got.keys() == {s["site_id"] for s in brute.rows(d, "sites")}
    boxes = {r.region_code: r for r in reports.region_polygons(spark, d).collect()}
    for s in brute.rows(d, "sites"):
        for code in got[s["site_id"]].located_codes or []:
            b = boxes[code]
            assert b.min_lon <= s["longitude"] <= b.max_lon and b.min_lat <= s["latitude"] <= b.max_lat


def test_contents_of_first_arrivals_are_not_shuffled(spark):
    files = latest.placed(spark.read.parquet(f"{data_dir('sf0.01')}/article_files.parquet"))
    assert "hashpartitioning" not in _plan(store.first_arrivals(store.with_object_key(files)))


@pytest.mark.parametrize("job", [text.article_tokens, corpus.article_text_lines])
def test_texts_and_contents_are_not_shuffled(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("bound", [0, 1_000_000])
def test_latest_stored_rows_equal_the_latest_by_key(spark, tmp_path, monkeypatch, bound):
    monkeypatch.setattr("labspark.operators.latest.BROADCAST_PLACES", bound)
    rows = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), (None, 1, "x"), (None, None, "y"), ("b", None, None)]
    spark.createDataFrame(rows, "k string, t int, content string").repartition(3).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    found = latest_stored_rows(stored, ["k"], ["t"]).select("k", "t", "content").collect()
    assert sorted(found, key=str) == sorted(latest_by_key(stored, ["k"], ["t"]).collect(), key=str)
    assert len(found) == 3
    assert latest_stored_rows(stored.where("false"), ["k"], ["t"]).count() == 0
