"""Fill-in-the-middle texts against plain slicing of Python strings, and back."""

from __future__ import annotations

import hashlib
import random

from conftest import data_dir
from pyspark.sql import functions as F

from labspark.llm.infill import CharacterIndex, fill_in_middle, restored_text
from labspark.session import table

ODD = [None, "", "a", "é", "日本語 😀 a", "x<M>y", "<", "<S", "a<b<S c", "<P", "ends with <", "ß" * 5000, "word 😀 " * 30_000]


def plain_version(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_positions_in_characters_and_bytes():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice("ab é日😀") for _ in range(draw.randint(0, 30)))
        index = CharacterIndex(text.encode())
        assert index.length == len(text)
        for i in range(len(text) + 1):
            start = len(text[:i].encode())
            assert index.to_bytes(i) == start
            width = len(text[i : i + 1].encode()) or 1
            assert [index.to_points(start + j) for j in range(width)] == [i] * width


def test_equal_to_slicing_strings_and_restored(spark):
    docs = table(spark, data_dir("odd"), "documents").select("doc_id", "text")
    odd = [(10_000_000 + 100 * k + i, t) for k in range(20) for i, t in enumerate(ODD[: 13 if k < 2 else 11])]
    docs = docs.union(spark.createDataFrame([*odd, odd[4]], docs.schema))
    found = fill_in_middle(docs.withColumn("output", F.lit(1)).withColumn("form", F.lit(2)))
    got = found.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(got) == docs.count() and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_version(r["doc_id"], text)
        assert r["restored"] == text
        if r["form"] != "plain":
            cut = text.encode()[r["prefix_bytes"] :][: r["middle_bytes"]]
            assert cut.decode() == text[r["prefix_chars"] :][: r["middle_chars"]]


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    assert [r["n"] for r in fill_in_middle(docs).collect()] == [9, 0]
    assert fill_in_middle(docs.limit(0)).collect() == []
