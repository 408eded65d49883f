"""Numbers, object keys and listings as feeds really write them, and whole-table totals at size.
The odd values here are made up for the test."""

from __future__ import annotations

import os

from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from labspark.functions.codes import is_bad_number, object_key, parse_number
from labspark.operators.series import forecast_errors, rolling_mean, running_total
from labspark.plans import models, series
from labspark.session import work_path
from labspark.sources.files import list_files


def test_only_decimal_numbers_are_numbers(spark):
    bad = ["12d", "0x1p3", "NAN", " NaN ", "inf", "Infinity", "1,5", "-", "."]
    good = {"1e3": 1000.0, " 7.5 ": 7.5, "-.5": -0.5, "+3.": 3.0, "NA": None, None: None}
    df = spark.createDataFrame([(v,) for v in [*bad, *good]], "v string")
    got = {r.v: (r.x, r.bad) for r in df.select("v", parse_number("v").alias("x"), is_bad_number("v").alias("bad")).collect()}
    assert got == {**{v: (None, True) for v in bad}, **{v: (x, False) for v, x in good.items()}}


def test_stray_percent_signs_do_not_stop_decoding(spark):
    paths = {"/a/50%/x%20y.json": "x y.json", "/a/100%.json": "100%.json", "/a/b+c%2Bd": "b+c+d"}
    df = spark.createDataFrame([(p,) for p in paths], "p string").select("p", object_key("p").alias("k"))
    assert {r.p: r.k for r in df.collect()} == paths


def test_listing_with_a_prefix_below_the_folder(spark, scratch_dir):
    os.mkdir(os.path.join(scratch_dir, "in"))
    for name in ("in/a1", "in/b1", "a2"):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("x")
    for uri in (scratch_dir, f"file://{scratch_dir}/"):
        assert [r.name for r in list_files(spark, uri, "in/a").collect()] == ["a1"]
        assert len(list_files(spark, uri).collect()) == 3


def test_whole_table_series_over_many_rows(spark):
    n = 300_000
    rows = spark.range(n).select(F.xxhash64("id").alias("noise"), F.col("id").alias("t"), F.lit(1).alias("v"), F.repeat(F.lit("x"), 20).alias("pad"))
    totals = running_total(rows.orderBy("noise"), "v", "t")
    assert totals.where(F.col("v_cum") != F.col("t") + 1).count() == 0 and totals.count() == n
    means = rolling_mean(rows, "t", "t", n=3)
    assert means.where((F.col("t") >= 2) & (F.col("t_mean") != F.col("t") - 1)).count() == 0


def test_backtest_equals_forecasts_made_at_each_cutoff(spark):
    days, values = [0, 1, 2, 4, 5, 9], [3.0, 5.0, 4.0, 8.0, 1.0, 7.0]
    wanted: dict[int, list[float]] = {}
    for cut in range(1, len(days)):
        level, trend = values[0], values[1] - values[0]
        for y in values[1 : cut + 1]:
            level, trend = (new := 0.5 * y + 0.5 * (level + trend)), 0.3 * (new - level) + 0.7 * trend
        for day, y in zip(days, values):
            if 1 <= day - days[cut] <= 14:
                wanted.setdefault(day - days[cut], []).append(level + (day - days[cut]) * trend - y)
    got = forecast_errors(days, values, 14, 0.5, 0.3)
    assert [(h, n) for h, n, *_ in got] == [(h, len(e)) for h, e in sorted(wanted.items())]
    assert all(abs(mean - sum(wanted[h]) / n) < 1e-9 for h, n, mean, *_ in got)
    assert forecast_errors([1], [2.0], 14, 0.5, 0.3) == []
    rows = series.region_case_forecast_backtest(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.rmse >= r.mean_abs_error - 1e-9 >= abs(r.mean_error) - 2e-9 for r in rows)


def test_saved_classifier_scores_new_articles(spark):
    models.article_relevance_classifier(spark, data_dir("sf0.01")).count()
    folder = work_path(spark, "article_relevance").removeprefix("file:")
    saved = PipelineModel.load(os.path.join(folder, os.listdir(folder)[-1], "model"))
    new = spark.createDataFrame([(["clinical", "trial"],), ([],)], "tokens array<string>")
    assert saved.transform(new).select("probability").count() == 2


def test_json_documents_and_groups(spark, scratch_dir):
    from labspark.operators.groups import apply_by_group
    from labspark.sources.tables import read_json

    with open(f"{scratch_dir}/a.json", "w") as f:
        f.write('{"kind": "a",\n "n": 1, "tags": ["x", "y"]}')
    with open(f"{scratch_dir}/b.json", "w") as f:
        f.write('[{"kind": "b", "n": 2}, {"kind": "b", "n": 5}]')
    docs = read_json(spark, scratch_dir, "kind string, n long, tags array<string>")
    assert sorted((r["kind"], r["n"], r["tags"]) for r in docs.collect()) == [("a", 1, ["x", "y"]), ("b", 2, None), ("b", 5, None)]
    ranges = apply_by_group(docs, ["kind"], lambda g: g.groupby("kind", as_index=False)["n"].agg(lambda n: n.max() - n.min()), "kind string, n long")
    assert sorted(map(tuple, ranges.collect())) == [("a", 0), ("b", 3)]
