"""Text jobs checked against plain-Python tokenization of the same articles."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest

import brute
from conftest import data_dir, rows_of
from labspark.operators.network import collaboration_rank
from labspark.plans import text

SCALES = ["sf0.01", "odd"]


def _corpus(scale):
    arts = brute.latest_articles(data_dir(scale))
    return {pid: (row, d, brute.tokens(brute.article_text(d))) for pid, (row, d) in arts.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_article_tokens(spark, scale):
    want = [(pid, toks, len(toks)) for pid, (_, _, toks) in _corpus(scale).items()]
    assert rows_of(text.article_tokens(spark, data_dir(scale))) == sorted([(p, tuple(t), n) for p, t, n in want], key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_word_frequencies(spark, scale):
    n, docs = Counter(), Counter()
    for _, _, toks in _corpus(scale).values():
        n.update(toks)
        docs.update(set(toks))
    top = sorted(n, key=lambda t: (-n[t], t))[:100]
    want = [(i + 1, t, n[t], docs[t]) for i, t in enumerate(top)]
    assert rows_of(text.word_frequencies(spark, data_dir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_article_tfidf(spark, scale):
    corpus = _corpus(scale)
    docs = Counter()
    for _, _, toks in corpus.values():
        docs.update(set(toks))
    n = len(corpus)
    want = []
    for pid, (_, _, toks) in corpus.items():
        for term, tf in Counter(toks).items():
            want.append((pid, term, tf, docs[term], round(tf * math.log((n + 1) / (docs[term] + 1)), 6)))
    assert rows_of(text.article_tfidf(spark, data_dir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_estimate(spark, scale):
    corpus = _corpus(scale)
    months, counts = {}, Counter()
    for row, _, toks in corpus.values():
        m = row["uploaded_at"].strftime("%Y-%m")
        months.setdefault(m, set()).update(toks)
        months.setdefault("all", set()).update(toks)
        counts[m] += 1
        counts["all"] += 1
    got = {r.month: r for r in text.distinct_words_estimate(spark, data_dir(scale)).collect()}
    assert set(got) == set(months)
    for m, words in months.items():
        assert got[m].n_articles == counts[m]
        assert abs(got[m].distinct_tokens - len(words)) <= 0.05 * len(words)


@pytest.mark.parametrize("scale", SCALES)
def test_article_summary_map(spark, scale):
    want = []
    for pid, (_, d, toks) in _corpus(scale).items():
        longest = min(toks, key=lambda t: (-len(t), t)) if toks else None
        n_par = len(d.get("abstract") or []) + len(d.get("body_text") or [])
        want.append((pid, len(toks), len(set(toks)), longest, n_par, len(brute.article_text(d))))
    assert rows_of(text.article_summary_map(spark, data_dir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_author_article_counts(spark, scale):
    papers, countries = {}, {}
    for pid, (_, d, _) in _corpus(scale).items():
        for a in (d.get("metadata") or {}).get("authors") or []:
            first = (a.get("first") or "").strip().lower()
            last = (a.get("last") or "").strip().lower()
            name = f"{first} {last}".strip() if first and last else (first or last)
            if not name:
                continue
            papers.setdefault(name, set()).add(pid)
            c = ((a.get("affiliation") or {}).get("location") or {}).get("country")
            countries.setdefault(name, set())
            if c is not None:
                countries[name].add(c)
    want = [(n, len(p), len(countries[n])) for n, p in papers.items()]
    assert rows_of(text.author_article_counts(spark, data_dir(scale))) == sorted(want, key=repr)


def test_cited_works_match_python(spark):
    d = data_dir("sf0.01")
    works: dict[str, list] = {}
    for paper, (_, doc) in brute.latest_articles(d).items():
        for ref in (doc.get("bib_entries") or {}).values():
            title = (ref.get("title") or "").lower()
            kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in title)
            if kept.split():
                works.setdefault(" ".join(kept.split()), []).append((paper, ref.get("year"), ref.get("venue")))
    want = {}
    for work, refs in works.items():
        years = [int(y) for _, y, _ in refs if y is not None]
        venues = {v.strip(" ").lower() for _, _, v in refs if v is not None}
        want[work] = (len({p for p, _, _ in refs}), min(years, default=None), max(years, default=None), len(venues))
    got = {r.work: (r.n_articles, r.first_year, r.last_year, r.n_venues) for r in text.cited_works(spark, d).collect()}
    assert got and got == want


def test_search_ranks_like_python(spark, scratch_dir):
    from labspark.operators.search import search, write_search_index

    texts = {p: brute.article_text(d) for p, (_, d) in brute.latest_articles(data_dir("sf0.001")).items()}
    docs = {p: brute.tokens(t) for p, t in texts.items()}
    common = [w for w, _ in Counter(w for t in docs.values() for w in set(t)).most_common(60)]
    questions = [" ".join(common[-3:]).upper(), common[0], "zzzz"]
    rows = [(p, None, t) for p, t in texts.items()]
    write_search_index(spark.createDataFrame(rows, "paper_id string, title string, text string"), f"{scratch_dir}/index")
    got = {(r["question"], r["rank"]): (r["paper_id"], round(r["score"], 9)) for r in search(spark, f"{scratch_dir}/index", questions, 5).collect()}

    mean = sum(map(len, docs.values())) / len(docs)
    want = {}
    for q in questions:
        scores = {}
        for term in set(brute.tokens(q)):
            df = sum(term in t for t in docs.values())
            for p, t in docs.items():
                if tf := t.count(term):
                    weight = math.log(1 + (len(docs) - df + 0.5) / (df + 0.5))
                    scores[p] = scores.get(p, 0) + weight * 2.2 * tf / (tf + 0.3 + 0.9 * len(t) / mean)
        for rank, (p, score) in enumerate(sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5], 1):
            want[q, rank] = (p, round(score, 9))
    assert len(want) == 10 and got == want


@pytest.mark.parametrize("scale", SCALES)
def test_author_collaboration_rank_solves_its_equation(spark, scale):
    papers: dict[str, set] = {}
    for r in text.article_authors(spark, data_dir(scale)).collect():
        papers.setdefault(r["paper_id"], set()).add(r["author"])
    names = sorted(set().union(*papers.values()))
    at = {n: i for i, n in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for authors in papers.values():
        own = [at[a] for a in authors]
        links[np.ix_(own, own)] += 1
    np.fill_diagonal(links, 0)
    weight = links.sum(0)
    step = np.where(weight > 0, links / np.maximum(weight, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    found = {r["author"]: r for r in text.author_collaboration_rank(spark, data_dir(scale)).collect()}
    assert sorted(found) == names
    assert [found[n]["n_coauthors"] for n in names] == (links > 0).sum(0).tolist()
    assert np.allclose([found[n]["score"] for n in names], want, rtol=0.001, atol=0)


def test_authors_without_co_authors_share_the_score(spark):
    for n in (1, 2, 5):
        alone = spark.createDataFrame([(i, f"author {i}") for i in range(n)], "paper_id long, author string")
        ranks = collaboration_rank(alone, "paper_id", "author").collect()
        assert [round(r["score"], 9) for r in ranks] == [round(1 / n, 9)] * n


def made_up_articles(spark, n: int = 60):
    """Made-up token lists from three vocabularies without a common word."""
    draw = np.random.default_rng(6)
    rows = [(i, [f"{'abc'[i % 3]}{w}" for w in draw.integers(0, 30, 200)]) for i in range(n)]
    return spark.createDataFrame(rows, "paper_id long, tokens array<string>").repartition(1).cache()
