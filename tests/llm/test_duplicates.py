"""Exact, near and paragraph duplicates against reference SQL and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from conftest import assert_matches_sql, data_dir

from labspark.llm import exact_dedup, paragraphs, queries, simhash
from labspark.llm.components import connected_components, merge_labels


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, scale):
    assert_matches_sql(queries.exact_duplicate_documents(spark, data_dir(scale)), queries.EXACT_DUPLICATES_SQL, data_dir(scale))


def test_frequent_text_is_settled_by_broadcast_like_any_other(spark):
    rows = [(i, "same  text" if i % 3 == 0 else "same text" if i % 3 == 1 else f"own {i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for share in (1 / 4, 1 / 512):
        found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, share=share).collect()}
        assert found[4]["keep_id"] == 0 and found[4]["group_size"] == 400  # the longer original stays
        assert found[5]["keep_id"] == 5 and found[5]["group_size"] == 1
    assert exact_dedup.drop_exact_duplicates(docs).count() == 201


def plain_fingerprint(text: str, n: int) -> int:
    """SimHash bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    parts = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_bit_by_bit():
    for text in ("", "One", "one TWO", "Éa b c a b c a b", " ".join(map(str, range(5000)))):
        assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize(("radius", "block"), [(1, 40), (3, 16384), (3, 50), (5, 64)])
def test_near_links_find_every_pair(spark, radius, block):
    draw = np.random.default_rng(radius)
    seeds = draw.integers(0, 2**63, 150, np.uint64)
    flip = lambda: np.uint64(1) << draw.integers(0, 64, 150).astype(np.uint64)
    bits = np.unique(np.concatenate([seeds, seeds ^ flip() ^ flip(), seeds ^ flip() ^ flip() ^ flip(), np.array([0, 1, 7, 31, 2**64 - 1], np.uint64)]))
    prints = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, fingerprint long")
    links = simhash.near_links(prints, radius, block).toPandas()
    start = np.arange(len(bits))
    wanted = merge_labels(start, *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= radius))
    assert (merge_labels(start, links["a"].to_numpy(), links["b"].to_numpy()) == wanted).all()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200, 202: 200}


def test_repeated_paragraphs_find_every_similar_pair(spark):
    draw = random.Random(5)
    line = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passages = [line(60) for _ in range(12)]
    rows, lines = [], []
    for i in range(150):
        own = [line(draw.randrange(40, 90))]
        if i % 2:
            passage = list(draw.choice(passages))
            for _ in range(draw.randrange(3)):
                passage[draw.randrange(60)] = "edit"
            own.insert(draw.randrange(2), passage)
        rows.append((i, "\n".join(" ".join(w) for w in own)))
        lines += [(i, j, np.unique(paragraphs.shingle_hashes(w))) for j, w in enumerate(own) if len(w) >= 50]
    pairs = [(a, b) for a, x in enumerate(lines) for b, y in enumerate(lines) if a < b and len(np.intersect1d(x[2], y[2])) >= 0.8 * len(np.union1d(x[2], y[2]))]
    label = merge_labels(np.arange(len(lines)), *np.array(pairs).T)
    counts = np.bincount(label)
    wanted = {lines[i][:2]: lines[label[i]][:2] for i in range(len(lines)) if counts[label[i]] > 1}
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    inside = [r for r in found if r["length"] < len(texts[r["doc_id"]].split("\n")[r["paragraph"]])]
    found = [r for r in found if r not in inside]
    assert {(r["doc_id"], r["paragraph"]): (r["keep_doc_id"], r["keep_paragraph"]) for r in found} == wanted
    assert all(texts[r["doc_id"]][r["start"] :][: r["length"]] == texts[r["doc_id"]].split("\n")[r["paragraph"]] for r in found)


def test_passages_inside_other_paragraphs_are_found(spark):
    draw = random.Random(8)
    line = lambda n: [f"W{draw.randrange(5000)}" for _ in range(n)]
    passages = [line(n) for n in (51, 51, 51, 52, 55, 60, 80, 140)]
    texts, planted = {}, {}
    for i in range(80):
        text = line(draw.randrange(60, 300))
        if i % 2:
            planted[i] = i // 2 % len(passages)
            at = draw.randrange(len(text))
            text[at:at] = passages[planted[i]]
        texts[i] = "short line\n" + draw.choice([" ", "  ", "\t"]).join(text)
    found = paragraphs.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(planted)
    for r in found:
        words = texts[r["doc_id"]][r["start"] :][: r["length"]].split()
        passage = passages[planted[r["doc_id"]]]
        assert len(words) >= paragraphs.RUN and " ".join(words) in " ".join(passage)
        assert r["keep_doc_id"] == min(i for i, p in planted.items() if p == planted[r["doc_id"]])
        assert r["kept"] == (r["doc_id"] == r["keep_doc_id"]) and r["group_size"] == 5 and r["paragraph"] == 1


def test_passages_over_short_lines_are_found(spark):
    draw = random.Random(9)
    line = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    wrap = lambda words, n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    passage, long, short = line(70), line(60), line(20)
    texts = {
        0: wrap(line(30) + passage + line(30), 12),
        1: wrap(line(25) + passage + line(40), 17),
        2: " ".join(line(80) + passage),
        3: "\n".join(map(" ".join, [line(9), long, short, long[::-1], line(9)])),
        4: "\n".join(map(" ".join, [line(8), long, short, long[::-1], line(8)])),
        5: wrap(line(200), 10),
    }
    found = paragraphs.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    cut = lambda r: texts[r["doc_id"]][r["start"] :][: r["length"]]
    assert {(r["doc_id"], r["keep_doc_id"], r["kept"]) for r in found if r["doc_id"] < 3} == {(0, 0, True), (1, 0, False), (2, 0, False)}
    for r in found:
        assert texts[r["doc_id"]].count("\n", 0, r["start"]) == r["paragraph"]
        if r["doc_id"] < 3:
            assert len(cut(r).split()) >= 70 - 22 and " ".join(cut(r).split()) in " ".join(passage)
    # the short line between two repeated ones goes with them, and no span meets another
    removed = sorted((r["start"], cut(r)) for r in found if r["doc_id"] == 4 and not r["kept"])
    assert " ".join(text for _, text in removed).split() == long + short + long[::-1]
    assert all(a + len(text) <= b for (a, text), (b, _) in zip(removed, removed[1:]))


def test_only_passages_over_the_least_length_are_reported(spark):
    draw = random.Random(12)
    line = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    texts, wanted = {}, set()
    for i in range(0, 240, 3):
        n = (40, 45, 49, 50, 51, 52)[i // 3 % 6]
        passage = line(n)
        # the third text has only 45 of these words
        for j, part in enumerate((passage, passage, passage[-45:])):
            texts[i + j] = " ".join(line(draw.randrange(30, 90)) + part + line(draw.randrange(30, 90)))
            if n > 50 and j < 2:
                wanted.add((i + j, i, 2, j == 0))
    found = paragraphs.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["keep_doc_id"], r["group_size"], r["kept"]) for r in found} == wanted and len(found) == len(wanted)


def test_repeated_ids_are_told_apart(spark):
    draw = random.Random(13)
    line = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    copied, passage = line(60), line(70)
    rows = [(1, copied), (1, copied), (1, line(90)), (2, copied), (3, f"{line(80)} {passage}"), (3, f"{passage} {line(50)}"), (4, line(80)), (4, line(80))]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["keep_doc_id"], r["group_size"], r["kept"]) for r in found) == [
        (1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, False), (3, 3, 2, True)
    ]


def test_every_copy_of_a_passage_in_a_text_is_found(spark):
    draw = random.Random(10)
    line = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage, phrase = line(60), line(3) * 400
    texts = {
        0: line(90) + passage + line(90) + passage + line(90),
        1: line(80) + passage + line(70) + passage + line(60) + passage,
        2: line(900) + phrase,
        3: phrase + line(900),
    }
    found = paragraphs.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in found if r["doc_id"] < 2) == [(0, False), (0, True), (1, False), (1, False), (1, False)]
    assert all(r["keep_doc_id"] == 0 and r["group_size"] == 5 for r in found if r["doc_id"] < 2)
    # of the phrase, about one run stays in the first text and nothing in the second
    words = {(r["doc_id"], r["kept"]): r["length"] / len(" ".join(phrase)) * len(phrase) for r in found if r["doc_id"] > 1}
    assert words[2, True] < 60 and words[2, False] > 1100 and words[3, False] > 1170


def test_large_groups_are_compared_in_blocks(spark):
    draw = random.Random(6)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(120):
        words = list(base)
        words[draw.randrange(80)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = paragraphs.paragraph_signatures(docs, 50, 0.8)
    distinct = found.selectExpr("digest", "struct(doc_id, paragraph, start, length) as first", "bands")
    for block in (16, 2048):
        groups = paragraphs.similar_paragraphs(docs, distinct, 0.8, block).collect()
        assert len(groups) == 120 and len({r["component"] for r in groups}) == 1
