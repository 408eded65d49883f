"""Held-out accuracy of the classifiers, and the field's marginals against enumeration."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from conftest import data_dir

from labspark.llm import queries
from labspark.llm.toxicity import marginals
from labspark.session import table


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(3)
    score, change, start = draw.normal(size=9), draw.uniform(0.2, 3, (2, 2)), draw.uniform(0.2, 3, 2)
    first = np.zeros(9, bool)
    first[[0, 4]] = True
    wanted = np.zeros(9)
    total = 0.0
    for states in itertools.product((0, 1), repeat=9):
        weight = np.exp(score @ np.array(states))
        for i, s in enumerate(states):
            weight *= start[s] if first[i] else change[states[i - 1], s]
        wanted += weight * np.array(states)
        total += weight
    assert np.allclose(marginals(score, first, change, start)[0], wanted / total)


def test_long_chains_are_exact_over_stretches():
    draw = np.random.default_rng(4)
    n, change, start = 3000, np.array([[2.0, 0.3], [0.5, 1.5]]), np.array([1.0, 0.2])
    score, first = draw.normal(size=n), draw.random(n) < 0.01
    first[0] = True
    ahead, back, p = np.empty((n, 2)), np.ones((n, 2)), np.exp(score)
    for i in range(n):
        ahead[i] = (start if first[i] else ahead[i - 1] @ change) * [1, p[i]]
        ahead[i] /= ahead[i].sum()
    for i in range(n - 2, -1, -1):
        if not first[i + 1]:
            back[i] = change @ (back[i + 1] * [1, p[i + 1]])
            back[i] /= back[i].sum()
    joint = ahead * back
    assert np.allclose(marginals(score, first, change, start)[0], joint[:, 1] / joint.sum(1))


@pytest.mark.parametrize(("job", "label", "least"), [("toxicity_scores", "toxic", 0.97), ("quality_scores", "quality", 0.99)])
def test_held_out_accuracy(spark, job, label, least):
    data = data_dir("sf0.1")
    scores = getattr(queries, job)(spark, data).where("held_out").join(table(spark, data, "labels"), "doc_id").where(f"{label} is not null").toPandas()
    assert len(scores) > 500 and scores["score"].between(0, 1).all()
    assert (scores["predicted"] == scores[label]).mean() >= least
    assert scores["predicted"][scores[label] == 1].mean() > 0.9


def test_toxic_spans_point_at_words(spark):
    data = data_dir("sf0.1")
    rows = queries.toxicity_scores(spark, data).where("size(spans) > 0").join(table(spark, data, "documents"), "doc_id").limit(200).collect()
    words = [r["text"][s["start"] :][: s["length"]] for r in rows for s in r["spans"]]
    assert words and all(w.split() == [w] for w in words)
