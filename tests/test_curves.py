"""Phases and similar curves against exhaustive searches."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from conftest import data_dir

from labspark.operators.curves import nearest_curves, phases, warped_distances
from labspark.plans import curves


def residuals(y: np.ndarray) -> float:
    x = np.arange(len(y))
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


def test_phases_equal_an_exhaustive_search():
    draw = np.random.default_rng(1)
    for n, shortest, penalty in itertools.product((4, 9, 16), (2, 3, 4), (0.2, 2.0)):
        for _ in range(5):
            y = np.cumsum(draw.normal(size=n)) * draw.choice([0.2, 1, 3])
            options = []
            for breaks in itertools.chain.from_iterable(itertools.combinations(range(1, n), m) for m in range(n // shortest)):
                edges = [0, *breaks, n]
                if min(np.diff(edges)) >= shortest:
                    options.append(sum(residuals(y[a:b]) for a, b in itertools.pairwise(edges)) + penalty * len(breaks))
            cost, found = phases(y, shortest, penalty)
            assert math.isclose(cost, min(options), abs_tol=1e-9)
            assert [a for a, _, _ in found] == [0, *(b + 1 for _, b, _ in found[:-1])] and found[-1][1] == n - 1
    assert len(phases(np.arange(40.0), 14, 5)[1]) == 1


def test_trend_breaks_cover_the_span(spark):
    rows = curves.region_trend_breaks(spark, data_dir("sf0.01")).collect()
    values = {r["region_code"]: np.log1p(r["cases"]) for r in curves.weekly_case_curves(spark, data_dir("sf0.01")).collect()}
    assert {r["region_code"] for r in rows} == set(values)
    for r in rows:
        y, at, cost = values[r["region_code"]], 0, 5 * r["n_breaks"]
        for p in r["phases"]:
            n = (p["last_day"] - p["first_day"]).days + 1
            assert n >= 14 and (p["first_day"] - r["phases"][0]["first_day"]).days == at
            cost += residuals(y[at : at + n])
            assert math.isclose(p["slope"], np.polyfit(np.arange(n), y[at : at + n], 1)[0], abs_tol=1e-8)
            at += n
        assert at == len(y) == 358 and math.isclose(cost, r["cost"], abs_tol=2e-6)


def plain_distance(a, b, band: int) -> float:
    cost = np.full((len(a) + 1, len(b) + 1), np.inf)
    cost[0, 0] = 0
    for i in range(len(a)):
        for j in range(max(0, i - band), min(len(b), i + band + 1)):
            cost[i + 1, j + 1] = (a[i] - b[j]) ** 2 + min(cost[i, j], cost[i, j + 1], cost[i + 1, j])
    return math.sqrt(cost[-1, -1])


def test_warped_distances():
    draw = np.random.default_rng(2)
    for n, band in ((1, 2), (5, 1), (30, 4), (30, 0)):
        a, others = draw.normal(size=n).cumsum(), draw.normal(size=(40, n)).cumsum(1)
        plain = np.array([plain_distance(a, b, band) for b in others])
        assert np.allclose(warped_distances(a, others, band), plain)
        rows, distance, compared = nearest_curves(a, others, 3, band, batch=4)
        assert np.allclose(distance, plain[rows]) and set(np.argsort(plain)[:3]) <= set(rows) and compared <= 40


@pytest.mark.parametrize("block", [1024, 20])
def test_similar_regions_equal_the_full_comparison(spark, block):
    data = data_dir("sf0.001")
    cases = {r["region_code"]: np.array(r["cases"]) for r in curves.weekly_case_curves(spark, data).collect()}
    scaled = {c: (v - v.mean()) / v.std() for c, v in cases.items() if v.std()}
    codes = sorted(scaled)
    matrix = np.array([scaled[c] for c in codes])
    want = set()
    for i, c in enumerate(codes):
        distance = warped_distances(matrix[i], matrix, 14).round(4)
        order = [j for j in np.lexsort((np.arange(len(codes)), distance)) if j != i][:10]
        want |= {(c, r + 1, codes[j], distance[j]) for r, j in enumerate(order)}
    assert {tuple(r) for r in curves.similar_region_curves(spark, data, block=block).collect()} == want


def test_simulated_cases(spark):
    found = curves.simulated_cases(np.full(20, 50.0), 1000, 100_000, 1.2, 28, 4000, 1)
    chance = 1 - math.exp(-1.2 * 50 / 100_000)
    mean, sd = 99_000 * chance, math.sqrt(99_000 * chance * (1 - chance))
    assert abs(found[:, 0].mean() - mean) < 0.1 * sd and abs(found[:, 0].std() / sd - 1) < 0.1
    assert found.shape == (4000, 28) and found[:, 27].mean() > found[:, 0].mean()
    assert not curves.simulated_cases(np.zeros(20), 10, 100, 5.0, 28, 50, 1).any()
    assert curves.simulated_cases(np.full(20, 90.0), 1800, 1000, 3.0, 28, 50, 1).sum() == 0
    rows = curves.region_case_simulation(spark, data_dir("sf0.001"), courses=200).collect()
    counties = {r["region_code"] for r in rows}
    assert len(rows) == 28 * len(counties) > 0 and all(r["p05"] <= r["p50"] <= r["p95"] for r in rows)
