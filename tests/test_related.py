"""Related articles against the cosines of all pairs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
import pytest
from conftest import data_dir
from labspark.plans import text


def weight_vectors(texts: dict[str, list[str]]) -> dict[str, dict[str, float]]:
    counts = {i: Counter(t) for i, t in texts.items()}
    df = Counter(w for c in counts.values() for w in c)
    out = {}
    for i, c in counts.items():
        v = {w: tf * math.log((len(texts) + 1) / (df[w] + 1)) for w, tf in c.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        out[i] = {w: x / norm for w, x in v.items()} if norm else {}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_most_true_pairs_with_exact_similarity(spark, scale):
    articles = brute.latest_articles(data_dir(scale))
    vectors = weight_vectors({p: brute.tokens(brute.article_text(a)) for p, (_, a) in articles.items()})
    holders = defaultdict(list)
    for i, v in vectors.items():
        for w, x in v.items():
            holders[w].append((i, x))
    similar = {}
    for i, v in vectors.items():
        found = defaultdict(float)
        for w, x in v.items():
            for j, y in holders[w]:
                found[j] += x * y
        found.pop(i, None)
        similar[i] = found
    true = {(i, j) for i, found in similar.items() for j, s in sorted(found.items(), key=lambda p: (-round(p[1], 12), p[0]))[:10] if s > 1e-12}
    rows = text.related_articles(spark, data_dir(scale)).collect()
    got = defaultdict(list)
    for r in rows:
        assert r["related_id"] != r["paper_id"] and math.isclose(r["similarity"], similar[r["paper_id"]][r["related_id"]], abs_tol=1e-9)
        got[r["paper_id"]].append((r["rank"], -r["similarity"], r["related_id"]))
    pairs = {(r["paper_id"], r["related_id"]) for r in rows}
    assert len(pairs) == len(rows) and len(pairs & true) >= 0.95 * len(true)
    for listed in got.values():
        listed.sort()
        assert [r for r, *_ in listed] == list(range(1, len(listed) + 1))
        assert [x[1:] for x in listed] == sorted(x[1:] for x in listed)
