"""Corpus jobs checked against plain-Python versions over the same tables."""

from __future__ import annotations

import pytest

import brute
from conftest import data_dir, rows_of
from labspark.plans import corpus

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_archive_members(spark, scale):
    d = data_dir(scale)
    want = []
    for a in brute.rows(d, "article_archives"):
        for i, name, reg, data in brute.members(a["content"]):
            if reg:
                want.append((a["archive_id"], a["archive_path"], i, name, len(data), brute.sha(data)))
    assert rows_of(corpus.archive_members(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_archive_peek(spark, scale):
    d = data_dir(scale)
    want = []
    for a in brute.rows(d, "article_archives"):
        regs = [(i, n, data) for i, n, reg, data in brute.members(a["content"]) if reg][:6]
        for rank, (i, n, data) in enumerate(regs, 1):
            want.append((a["archive_id"], rank, i, n, len(data), brute.sha(data)))
    assert rows_of(corpus.archive_peek(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_corpus_ingest_summary(spark, scale):
    d = data_dir(scale)
    want = []
    for a in brute.rows(d, "article_archives"):
        ms = brute.members(a["content"])
        regs = [m for m in ms if m[2]]
        js = [m for m in regs if m[1].lower().endswith(".json")]
        parsed = [brute.article(m[3]) for m in js]
        ok = [p for p in parsed if p is not None]
        want.append((
            a["archive_id"], a["archive_path"], len(ms), len(regs), len(js), len(ok), len(js) - len(ok),
            sum(len(m[3]) for m in regs), len({p["paper_id"] for p in ok}),
        ))
    assert rows_of(corpus.corpus_ingest_summary(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_archive_corpus_ingest(spark, scale):
    d = data_dir(scale)
    latest = {}
    for a in brute.rows(d, "article_archives"):
        k = (a["fetched_at"], a["archive_id"])
        if a["archive_path"] not in latest or k > latest[a["archive_path"]][0]:
            latest[a["archive_path"]] = (k, a)
    want = []
    for path, (_, a) in latest.items():
        last = {}
        for i, name, reg, data in brute.members(a["content"]):
            if reg and name.lower().endswith(".json"):
                last[name] = (i, data)
        for name, (i, data) in last.items():
            art = brute.article(data)
            if art is None:
                continue
            md = art.get("metadata") or {}
            want.append((path, name, i, art["paper_id"], md.get("title"), len(md.get("authors") or []),
                         len(art.get("body_text") or []), len(data)))
    assert rows_of(corpus.archive_corpus_ingest(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_article_catalog(spark, scale):
    d = data_dir(scale)
    cands = []
    for r in brute.rows(d, "article_files"):
        art = brute.article(r["content"])
        if art:
            cands.append(((r["uploaded_at"], 1, r["upload_id"], -1), "file", r["source_path"], art, r["content"]))
    for a in brute.rows(d, "article_archives"):
        for i, name, reg, data in brute.members(a["content"]):
            if reg and name.lower().endswith(".json"):
                art = brute.article(data)
                if art:
                    cands.append(((a["fetched_at"], 0, a["archive_id"], i), "archive", f"{a['archive_path']}!{name}", art, data))
    best, routes = {}, {}
    for c in cands:
        pid = c[3]["paper_id"]
        routes.setdefault(pid, set()).add(c[1])
        if pid not in best or c[0] > best[pid][0]:
            best[pid] = c
    want = [
        (pid, c[1], c[2], (c[3].get("metadata") or {}).get("title"), len(c[3].get("body_text") or []),
         len(routes[pid]), brute.sha(c[4]))
        for pid, c in best.items()
    ]
    assert rows_of(corpus.article_catalog(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_article_json_fields(spark, scale):
    d = data_dir(scale)
    want = []
    for r in brute.rows(d, "article_files"):
        art = brute.article(r["content"])
        if art is None:
            want.append((r["upload_id"], False, None, None, None, None, None, None, None))
            continue
        md = art.get("metadata") or {}
        authors = md.get("authors") or []
        abstract = [p["text"] for p in art.get("abstract") or []]
        want.append((
            r["upload_id"], True, art["paper_id"], md.get("title"), len(authors),
            authors[0].get("last") if authors else None, "\n".join(abstract) if abstract else None,
            len(art.get("body_text") or []), len(art.get("bib_entries") or {}),
        ))
    assert rows_of(corpus.article_json_fields(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_utf8_decode_check(spark, scale):
    d = data_dir(scale)
    want = []
    for r in brute.rows(d, "article_files"):
        try:
            text = r["content"].decode("utf-8")
            want.append((r["upload_id"], True, len(text), None))
        except UnicodeDecodeError as exc:
            want.append((r["upload_id"], False, None, exc.start))
    assert rows_of(corpus.utf8_decode_check(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_article_text_lines(spark, scale):
    d = data_dir(scale)
    latest = {}
    for r in brute.rows(d, "article_files"):
        k = (r["uploaded_at"], r["upload_id"])
        if r["source_path"] not in latest or k > latest[r["source_path"]][0]:
            latest[r["source_path"]] = (k, r)
    want = []
    for path, (_, r) in latest.items():
        for i, line in enumerate(brute.split_lines(r["content"].decode("utf-8", "replace"))):
            want.append((path, i, line))
    assert rows_of(corpus.article_text_lines(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_object_key_names(spark, scale):
    d = data_dir(scale)
    want = []
    for r in brute.rows(d, "article_files"):
        p = r["source_path"]
        want.append((r["upload_id"], brute.key_of(p), p.rsplit("/", 1)[0] if "/" in p else ""))
    assert rows_of(corpus.object_key_names(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_article_revisions(spark, scale):
    d = data_dir(scale)
    per = {}
    for r in brute.rows(d, "article_files"):
        art = brute.article(r["content"])
        if art is None:
            continue
        per.setdefault(art["paper_id"], []).append((r["uploaded_at"], brute.sha(r["content"])))
    want = [
        (pid, len(v), len({h for _, h in v}), min(t for t, _ in v).replace(tzinfo=None), max(t for t, _ in v).replace(tzinfo=None))
        for pid, v in per.items()
    ]
    got = [(a, b, c, e.replace(tzinfo=None), f.replace(tzinfo=None)) for a, b, c, e, f in rows_of(corpus.article_revisions(spark, d))]
    assert sorted(got, key=repr) == sorted(want, key=repr)
