"""Model jobs checked against NumPy and plain-Python versions, or by their laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute
from conftest import data_dir, rows_of
from labspark.plans import models, series, text

SCALE = "sf0.01"


def _profiles(scale=SCALE) -> pd.DataFrame:
    p = pd.read_parquet(f"{data_dir(scale)}/region_profiles.parquet")
    area = p["land_area_sqkm"].where(p["land_area_sqkm"] != 0)
    p["density"] = p["population"] / area
    return p


def _standardized(p: pd.DataFrame) -> np.ndarray:
    cols = []
    for c in models.NUMERIC:
        x = p[c].astype(float)
        x = x.fillna(x.mean())
        sd = x.std(ddof=1)
        cols.append(((x - x.mean()) / sd).to_numpy() if sd > 0 else np.zeros(len(x)))
    return np.column_stack(cols)


def test_region_pca_matches_numpy(spark):
    p = _profiles()
    z = _standardized(p)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for i in range(2):
        if vecs[np.argmax(np.abs(vecs[:, i])), i] < 0:
            vecs[:, i] = -vecs[:, i]
    proj = z @ vecs[:, :2]
    want = {code: proj[i] for i, code in enumerate(p["region_code"])}
    got = models.region_pca(spark, data_dir(SCALE)).collect()
    assert len(got) == len(p)
    for r in got:
        assert abs(r.pc1 - want[r.region_code][0]) < 1e-6 and abs(r.pc2 - want[r.region_code][1]) < 1e-6
        assert np.allclose(r.explained, vals[:2] / vals.sum())


def test_region_clusters_laws(spark):
    got = models.region_clusters(spark, data_dir(SCALE)).toPandas()
    feats = {r.region_code: np.array(r.features) for r in models.region_feature_matrix(spark, data_dir(SCALE)).collect()}
    assert sorted(got["cluster"].unique()) == [0, 1, 2, 3, 4]
    x = np.stack([feats[c] for c in got["region_code"]])
    cent = {k: x[(got["cluster"] == k).to_numpy()].mean(axis=0) for k in range(5)}
    for i, k in enumerate(got["cluster"]):
        own = np.linalg.norm(x[i] - cent[k])
        assert abs(own - got["distance"].iloc[i]) < 1e-6
        assert all(own <= np.linalg.norm(x[i] - cent[j]) + 1e-6 for j in range(5))
    wss = sum(float(np.sum((x[(got["cluster"] == k).to_numpy()] - cent[k]) ** 2)) for k in range(5))
    tss = float(np.sum((x - x.mean(axis=0)) ** 2))
    assert wss < tss


def test_death_rate_regression_matches_lstsq(spark):
    rows = models.death_rates(spark, data_dir(SCALE)).dropna(subset=["median_age", "pct_over_65", "median_income"]).toPandas()
    a = np.column_stack([np.ones(len(rows)), rows["median_age"], rows["pct_over_65"], rows["median_income"] / 1000.0])
    coef, *_ = np.linalg.lstsq(a, rows["y"].to_numpy(), rcond=None)
    got = {r.term: r for r in models.region_death_rate_regression(spark, data_dir(SCALE)).collect()}
    for term, c in zip(models.REGRESSION_TERMS, coef):
        assert abs(got[term].coefficient - c) <= 1e-6 * max(1.0, abs(c))
        assert got[term].n == len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forest_importances_and_rmse(spark, scale):
    imp = models.region_death_rate_forest(spark, data_dir(scale)).collect()
    assert all(r.importance >= 0 for r in imp) and abs(sum(r.importance for r in imp) - 1) < 1e-6
    _, _, metrics = models.fit_death_rate_forest(spark, data_dir(scale))
    assert metrics.n_test > 0 and metrics.rmse <= metrics.baseline_rmse


def _keyword_rows(scale=SCALE):
    arts = brute.latest_articles(data_dir(scale))
    labels = {}
    for r in brute.rows(data_dir(scale), "article_labels"):
        k = (r["labeled_at"], r["label_id"])
        if r["paper_id"] not in labels or k > labels[r["paper_id"]][0]:
            labels[r["paper_id"]] = (k, r["relevant"])
    out = []
    for pid, (_, d) in arts.items():
        if pid in labels:
            toks = brute.tokens(brute.article_text(d))
            hits = sum(t in models.CLINICAL_WORDS for t in toks)
            out.append((pid, labels[pid][1], hits / len(toks) if toks else 0.0))
    return out


def test_relevance_confusion_brute(spark):
    rows = _keyword_rows()
    cells = {}
    for _, y, s in rows:
        p = int(s >= 0.02)
        cells[(y, p)] = cells.get((y, p), 0) + 1
    want = []
    for (y, p), n in cells.items():
        row = sum(v for (a, _), v in cells.items() if a == y)
        col = sum(v for (_, b), v in cells.items() if b == p)
        want.append((y, p, n, round(n / row, 6), round(n / col, 6)))
    assert rows_of(models.relevance_confusion(spark, data_dir(SCALE))) == sorted(want, key=repr)


def test_relevance_roc_brute(spark):
    rows = _keyword_rows()
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    want = []
    for b in range(100):
        th = b / 100
        tp = sum(s >= th for s in pos)
        fp = sum(s >= th for s in neg)
        want.append((b, round(th, 6), round(tp / len(pos), 6) if pos else None, round(fp / len(neg), 6) if neg else None,
                     round(tp / (tp + fp), 6) if tp + fp else None))
    assert rows_of(models.relevance_roc(spark, data_dir(SCALE))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_relevance_classifier_outputs(spark, scale):
    got = models.article_relevance_classifier(spark, data_dir(scale)).toPandas()
    assert got["score"].between(0, 1).all()
    assert ((got["score"] >= 0.5).astype(int) == got["prediction"]).all()
    assert (got["is_test"] == got["paper_id"].str[-1].isin(["e", "f"])).all()
    test = got[got["is_test"]]
    if (test["label"] == 1).sum() >= 10 and (test["label"] == 0).sum() >= 10:
        pos = test.loc[test["label"] == 1, "score"].to_numpy()
        neg = test.loc[test["label"] == 0, "score"].to_numpy()
        auc = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
        assert auc >= 0.8


def test_forecast_matches_recurrence(spark):
    daily = series.region_rolling_positives(spark, data_dir(SCALE)).where("daily_positives is not null").toPandas()
    got = {(r.region_code, r.horizon): r.forecast for r in series.region_case_forecast(spark, data_dir(SCALE)).collect()}
    for code, g in daily.sort_values("day").groupby("region_code"):
        y = g["daily_positives"].astype(float).to_numpy()
        if len(y) < 2:
            continue
        level, trend = y[0], y[1] - y[0]
        for t in range(1, len(y)):
            new = 0.5 * y[t] + 0.5 * (level + trend)
            trend = 0.3 * (new - level) + 0.7 * trend
            level = new
        for h in (1, 14):
            assert abs(got[(code, h)] - (level + h * trend)) < 1e-6


def test_word2vec_vocabulary_and_embeddings(spark):
    d = data_dir(SCALE)
    counts = {}
    for _, art in brute.latest_articles(d).values():
        for t in brute.tokens(brute.article_text(art)):
            counts[t] = counts.get(t, 0) + 1
    vec = {r.word: (r.n, np.array(r.vector)) for r in text.article_word2vec(spark, d).collect()}
    assert set(vec) == {w for w, n in counts.items() if n >= 5}
    assert all(n == counts[w] and v.shape == (100,) and np.isfinite(v).all() and np.any(v) for w, (n, v) in vec.items())
    emb = {r.paper_id: r for r in text.article_embeddings(spark, d).collect()}
    for pid, (_, art) in list(brute.latest_articles(d).items())[:10]:
        toks = brute.tokens(brute.article_text(art))
        known = [vec[t][1] for t in toks if t in vec]
        want = np.sum(known, axis=0) / len(toks) if toks and known else np.zeros(100)
        assert emb[pid].n_known == len(known)
        assert np.allclose(emb[pid].vector, want, atol=1e-6)


def test_similar_words_are_ranked_cosines(spark):
    got = text.similar_words(spark, data_dir(SCALE), probes=["the", "nosuchword"], k=5).collect()
    ranks = [r.rank for r in got if r.probe == "the"]
    assert sorted(ranks) == [1, 2, 3, 4, 5]
    sims = [r.similarity for r in sorted(got, key=lambda r: r.rank)]
    assert sims == sorted(sims, reverse=True) and all(-1 - 1e-9 <= s <= 1 + 1e-9 for s in sims)
    assert not any(r.probe == "nosuchword" for r in got)


def test_topics_are_distributions(spark):
    got = text.article_topics(spark, data_dir(SCALE)).collect()
    for r in got:
        assert len(r.weights) == 8 and min(r.weights) >= 0 and abs(sum(r.weights) - 1) < 1e-6
        assert r.top_topic == int(np.argmax(r.weights))


def test_cross_validation_reports_each_setting(spark):
    got = models.classifier_cross_validation(spark, data_dir(SCALE)).collect()
    assert [r.reg_param for r in got] == [0.0, 0.001, 0.01, 0.1, 1.0]
    assert all(0 <= r.mean_auc <= 1 and not math.isnan(r.mean_auc) for r in got)


def test_model_scores_equal_the_model_run_alone(spark):
    data = data_dir("sf0.01")
    rows = models.article_model_scoring(spark, data).collect()
    features = np.array([[r["clinical_share"], r["n_tokens"]] for r in rows])
    assert len(rows) > 50 and np.allclose([r["score"] for r in rows], np.ravel(models.clinical_share_model()(features)))
