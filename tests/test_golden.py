"""Small hand-built cases for each operator, including odd rows (NULLs, NaN,
repeated keys, empty files, bad bytes)."""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from labspark.functions.colors import color_ramp
from labspark.operators import charts, geo, latest, reshape, series, store
from labspark.sources import files, geo as geo_src, tables


def test_lines_split_on_all_terminators(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.txt")
    with open(path, "wb") as f:
        f.write(b"a\r\nb\rc\n\nd\n")
    got = [r.line for r in files.read_lines(spark, scratch_dir).orderBy("line_no").collect()]
    assert got == ["a", "b", "c", "", "d"]


def _tar(entries) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tf:
        for name, data in entries:
            info = tarfile.TarInfo(name)
            if data is None:
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            else:
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_csv_missing_tokens_become_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "u.csv")
    with open(path, "w") as f:
        f.write("State,U\nAA,7.1\nBB,NA\nCC,\n")
    got = tables.read_csv(spark, path, numeric=["U"]).orderBy("State").collect()
    assert [r.U for r in got] == [7.1, None, None]
    assert dict(tables.read_csv(spark, path, numeric=["U"]).dtypes)["U"] == "double"


def test_geojson_polygon_and_multipolygon(spark, scratch_dir):
    path = os.path.join(scratch_dir, "g.json")
    with open(path, "w") as f:
        f.write(
            '{"type": "FeatureCollection", "features": ['
            '{"id": "AA", "properties": {"name": "A"}, "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},'
            '{"id": "BB", "properties": {"name": "B"}, "geometry": {"type": "MultiPolygon", "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}}]}'
        )
    got = {r.id: r for r in geo_src.parse_polygons(geo_src.read_geojson(spark, path)).collect()}
    assert got["AA"].n_polygons == 1 and got["BB"].n_polygons == 2
    assert got["AA"].polygons[0][0][1] == [1.0, 0.0]
    assert (got["BB"].min_lon, got["BB"].max_lat, got["BB"].n_points) == (2.0, 6.0, 8)


def test_listing_skips_hidden_and_empty(spark, scratch_dir):
    for name, data in [("k.txt", b"k"), ("_h", b"h"), (".h", b"h"), ("empty", b"")]:
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(data)
    got = [r.name for r in files.list_files(spark, scratch_dir).collect()]
    assert got == ["k.txt"]


def test_ingest_new_keeps_first_and_is_idempotent(spark, scratch_dir):
    rows = [(1, 1, "x/a.txt", bytearray(b"x")), (2, 1, "y/a.txt", bytearray(b"y"))]
    up = spark.createDataFrame(rows, "upload_id long, drop_id long, source_path string, content binary")
    target = os.path.join(scratch_dir, "objects")
    store.ingest_new(spark, up, target)
    store.ingest_new(spark, up, target)
    got = spark.read.parquet(target).collect()
    assert len(got) == 1 and got[0].object_key == "a.txt" and bytes(got[0].content) == b"y"


def test_put_then_remove(spark):
    cur = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], "object_key string, uploaded_at int, upload_id int")
    puts = spark.createDataFrame([("b", 2, 3), ("c", 2, 4)], "object_key string, uploaded_at int, upload_id int")
    after = store.put_objects(cur, puts)
    after = store.remove_objects(after, spark.createDataFrame([("a",), ("zz",)], "object_key string"))
    assert rows_of(after) == [("b", 2, 3), ("c", 2, 4)]


def test_last_by_key(spark):
    df = spark.createDataFrame([("AA", 1.0, 1), ("AA", 2.0, 2)], "k string, v double, pos int")
    assert rows_of(latest.last_by_key(df, "k", "v", "pos")) == [("AA", 2.0)]


def test_join_regions_keeps_unmatched(spark):
    regions = spark.createDataFrame([("AA",), ("BB",)], "region_code string")
    values = spark.createDataFrame([("AA", 1.0), ("ZZ", 2.0)], "region_code string, value double")
    assert rows_of(geo.join_regions(regions, values)) == [("AA", 1.0), ("BB", None)]


def test_running_total_strict_and_skipping(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, None, 4])], "t int, v long")
    strict = series.running_total(df, "v", "t")
    both = series.running_total(strict, "v", "t", skip_nulls=True, suffix="_skip")
    got = [(r.v_cum, r.v_skip) for r in both.orderBy("t").collect()]
    assert got == [(1, 1), (3, 3), (None, 3), (None, 7)]


def test_rolling_mean_needs_full_frame(spark):
    vals = [1, 2, None, 4, 5, 6, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "t int, v long")
    got = [r.v_mean for r in series.rolling_mean(df, "v", "t", n=3).orderBy("t").collect()]
    assert got == [None, None, None, None, None, 5.0, 6.0]


def test_walk_rebased_steps(spark):
    moves = [1, -1, 0, 1, 1]
    df = spark.createDataFrame([(0, i, m) for i, m in enumerate(moves)], "walk int, t int, m long")
    pos = series.running_total(df, "m", "t", by="walk", suffix="_pos")
    out = series.index_steps(series.rebase_to_first(pos, "m_pos", "t", "walk", name="position"), "t", "walk")
    got = [(r.step, r.position) for r in out.orderBy("t").collect()]
    assert got == [(0, 0), (1, -1), (2, -1), (3, 0), (4, 1)]


def test_levels_wrap_into_grid(spark):
    df = spark.createDataFrame([(f"{i:02d}",) for i in range(20)], "lv string")
    got = {r.lv: (r.level, r.grid_row, r.grid_col) for r in charts.index_levels(df, "lv", wrap=4).collect()}
    assert got["06"] == (6, 1, 2)


def test_sort_puts_nan_and_null_last(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, 2.0)], "id int, v double")
    got = [r.v for r in charts.sort_by(df, "v", "id").collect()]
    assert got[:2] == [2.0, 1.0] and all(v is None or math.isnan(v) for v in got[2:])


def test_calendar_end(spark):
    keys = spark.createDataFrame([("s",)], "k string")
    days = series.date_spine(keys, "k", "2016-01-01", 365).agg(F.max("day")).first()[0]
    assert days == dt.date(2016, 12, 30)


def test_scale_linear_and_constant(spark):
    df = spark.createDataFrame([(10,), (15,), (20,)], "x long")
    assert [r.s for r in charts.scale_linear(df, "x", 40, 400, "s").orderBy("x").collect()] == [40.0, 220.0, 400.0]
    const = spark.createDataFrame([(5,), (5,)], "x long")
    assert {r.s for r in charts.scale_linear(const, "x", 40, 400, "s").collect()} == {40.0}


def test_color_ramp_two_stops(spark):
    df = spark.createDataFrame([(0.0,), (0.2,), (1.0,), (None,)], "t double")
    got = [r.c for r in df.select(color_ramp("t", ["#000000", "#ffffff"]).alias("c")).collect()]
    assert got == ["#000000", "#333333", "#ffffff", None]


def test_matrix_to_long(spark):
    df = spark.createDataFrame([(0, [5, 6]), (1, [7, 8])], "row int, v array<int>")
    assert rows_of(reshape.matrix_to_long(df, "row", "v")) == [(0, 0, 5), (0, 1, 6), (1, 0, 7), (1, 1, 8)]


def test_wide_long_round_trip(spark):
    df = spark.createDataFrame([(1, 10, None), (2, 20, 3)], "id int, a long, b long")
    long = reshape.wide_to_long(df, ["id"], ["a", "b"], "name", "value")
    assert long.count() == 4
    back = reshape.long_to_wide(long, ["id"], "name", "value", ["a", "b"])
    assert rows_of(back) == rows_of(df)


def test_hexbin_assigns_nearest_centre(spark):
    w = 1.0
    h = math.sqrt(3.0)
    pts = [(0.1, 0.1), (0.5, h / 2), (2.0, 0.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = rows_of(charts.hexbin(df, "x", "y", w))
    cells = {(r[0], r[1], r[2]): r[5] for r in got}
    assert cells[("A", 0, 0)] == 1 and cells[("B", 0, 0)] == 1 and cells[("A", 2, 0)] == 1
    assert sum(cells.values()) == 3


def test_mean_interval_single_row_group(spark):
    df = spark.createDataFrame([("a", 5.0, 1), ("b", 1.0, 2), ("b", 3.0, 3)], "g string, x double, id int")
    got = {r.g: r for r in charts.mean_interval(df, "g", "x", replicates=200).collect()}
    assert got["a"].lo == got["a"].mean == got["a"].hi == 5.0
    assert got["b"].lo <= 2.0 <= got["b"].hi
