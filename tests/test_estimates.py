"""Approximate jobs checked against exact values within their stated error."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dir
from labspark.plans import regions

EFFECTIVE = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, report_date
                                                      ORDER BY reported_at DESC, report_id DESC) AS rn
                          FROM '{path}') WHERE rn = 1 AND positives IS NOT NULL)
"""


def _groups(scale):
    path = f"{data_dir(scale)}/site_reports.parquet"
    con = duckdb.connect()
    rows = con.sql(EFFECTIVE.format(path=path) + "SELECT lower(trim(source)), positives FROM e").fetchall()
    out = {}
    for g, v in rows:
        out.setdefault(g, []).append(v)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bootstrap_interval_within_tolerance(spark, scale):
    groups = _groups(scale)
    got = {r.source: r for r in regions.mean_interval_bootstrap(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n = len(vals)
        mean = sum(vals) / n
        r = got[g]
        assert r.n == n and abs(r.mean - mean) < 1e-9
        assert r.lo <= r.mean <= r.hi
        if n == 1:
            assert r.lo == r.hi == r.mean
            continue
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
        se = sd / math.sqrt(n)
        assert abs(r.lo - (mean - 1.96 * se)) <= 0.25 * se
        assert abs(r.hi - (mean + 1.96 * se)) <= 0.25 * se


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    groups = _groups(scale)
    for r in regions.positives_quantiles(spark, data_dir(scale)).collect():
        vals = sorted(groups[r.source])
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = min(n, max(1, math.floor((q - 0.01) * n)))
            hi = min(n, max(1, math.ceil((q + 0.01) * n)))
            assert vals[lo - 1] <= v <= vals[hi - 1]
            assert v in vals
