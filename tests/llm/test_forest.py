"""The MinHash forest against a comparison of all pairs of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from conftest import data_dir

from labspark.llm import forest
from labspark.session import table


def all_pairs(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """id -> (set size, smallest reachable id), by comparing every two sets with a common shingle."""
    sets, holders = {}, {}
    for i, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(len(words) - 2, 1))} if words else set()
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        common = {}
        for s in own:
            for j in holders[s]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if 100 * n >= 85 * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def found_in(docs) -> dict[int, tuple[int, int]]:
    rows = forest.similar_documents(docs).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_all_pairs(spark, scale):
    docs = table(spark, data_dir(scale), "documents").select("doc_id", "text")
    assert found_in(docs) == all_pairs({r["doc_id"]: r["text"] for r in docs.collect()})


def test_large_families_over_many_tasks(spark, monkeypatch):
    """Made-up texts: one family of close copies, one whose members are only partly close enough."""
    monkeypatch.setattr(forest, "TASK_ROWS", 700)
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    texts = {}
    for family, changes in enumerate((1, 5)):
        base = [word() for _ in range(150)]
        for i in range(300):
            own = list(base)
            for _ in range(changes):
                own[draw.randrange(len(own))] = word()
            texts[1000 * family + i] = " ".join(own)
    texts |= {5000 + i: " ".join(word() for _ in range(20)) for i in range(300)} | {6000: None, 6001: "", 6002: "One", 6003: "one "}
    found, expected = found_in(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), all_pairs(texts)
    assert sum(found[i] != expected[i] for i in texts) <= 3
    assert {found[i][1] for i in range(300)} == {0} and found[6003] == (1, 6002) and found[6000] == (0, 6000)


def test_partner_far_away_in_its_region():
    marks = np.random.default_rng(3).integers(1, 256, (400, 80)).astype(np.uint8)
    marks[399] = marks[0]
    cell = np.zeros(400, int)
    assert [x.tolist() for x in forest.partners(cell, marks, 0.85)] == [[0], [399]]
    assert np.flatnonzero(forest.doubtful(cell, marks, np.arange(400), 0.85)).tolist() == [0, 399]


def test_partner_in_a_crowd_of_almost_similar_texts(spark, monkeypatch):
    """Made-up texts: 200 with a similarity of 0.84 to all others and of exactly 0.85 to one."""
    monkeypatch.setattr(forest, "BLOCK", 60)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(100):
        own = [f"own{i}x{j}" if j in (10, 20, 30, 40, 41) else w for j, w in enumerate(base)]
        texts[i] = " ".join(own)
        texts[1000 + i] = " ".join(f"twin{i}x{j}" if j in (70, 80, 90, 100) else w for j, w in enumerate(own))
    expected = all_pairs({i: t for i, t in texts.items() if i % 1000 < 5})
    assert expected[1003] == (148, 3) and expected[4] == (148, 4)
    found = found_in(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert sum(found[i] != (148, i % 1000) for i in texts) == 0
