"""Quantiles from stored daily summaries against exact ranks."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import brute
import pytest
from conftest import data_dir

from labspark.plans.regions import positives_sketches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_within_one_percent(spark, scale):
    latest = {}
    for r in brute.rows(data_dir(scale), "site_reports"):
        key, order = (r["site_id"], r["report_date"]), (r["reported_at"], r["report_id"])
        if key not in latest or order > latest[key][0]:
            latest[key] = order, r
    days = defaultdict(list)
    for _, r in latest.values():
        if r["positives"] is not None:
            days[r["source"].strip(" ").lower(), r["report_date"]].append(r["positives"])
    got = {(r["source"], r["last_day"]): r for r in positives_sketches(spark, data_dir(scale)).collect()}
    n_ranges = 0
    for source in {s for s, _ in days}:
        for i in range(338):
            last = dt.date(2020, 3, 28) + dt.timedelta(days=i)
            values = sorted(v for d in range(28) for v in days.get((source, last - dt.timedelta(days=d)), []))
            if not values:
                continue
            n_ranges += 1
            row = got[source, last]
            assert row["n"] == len(values)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                rank = lambda r: values[min(max(r, 1), len(values)) - 1]
                assert rank(math.floor((q - 0.01) * len(values))) <= row[name] <= rank(math.ceil((q + 0.01) * len(values)))
    assert n_ranges == len(got)
