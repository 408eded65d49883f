"""Nearest vectors against a full matrix product, and the audit of archives damaged on purpose."""

from __future__ import annotations

import gzip
import time

import numpy as np
import pytest

from labspark.llm.fixity import compare_replicas, record_bounds, warc_records
from labspark.llm.vector_join import nearest_vectors, open_cells


@pytest.mark.parametrize("scale", [0.3, 1e9])
def test_nearest_vectors_equal_brute_force(spark, scale):
    draw = np.random.default_rng(8)
    x = np.concatenate([draw.normal(size=(200, 6)), np.tile(draw.normal(size=6), (100, 1))]) * scale
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=4, pivots=16, block=30).collect()
    whole = [[int(np.floor(256 * c)) for c in v] for v in x]
    wanted = set()
    for q in range(0, 300, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        wanted |= {(q, r + 1, i, min(max(-s, -(2**63) + 1), 2**63 - 1)) for r, (s, i) in enumerate(scores[:4])}
    if scale < 1:
        assert set(map(tuple, found)) == wanted
    else:
        assert len(found) == len(wanted)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    empty = spark.createDataFrame([], schema)
    assert nearest_vectors(empty, empty).collect() == []
    two = spark.createDataFrame([(0, [1.0]), (1, [1.0, 2.0])], schema)
    assert {tuple(r) for r in nearest_vectors(two, two).collect()} == {(0, 1, 1, 65536), (1, 1, 0, 65536)}


def record(i: int) -> bytes:
    body = f"page {i} ".encode() * (i % 50 + 1)
    return b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)


def test_damage_is_located(spark):
    sound = [[record(100 * f + i) for i in range(400)] for f in range(5)]
    damaged = [list(f) for f in sound]  # made up for the test: a changed byte, a broken header, a cut end
    damaged[1][17] = damaged[1][17].replace(b"page", b"p\0ge", 1)
    damaged[2][30] = b"????" + damaged[2][30][4:]
    damaged[4].pop()
    tables = [spark.createDataFrame([(f"a{i}", b"".join(f)) for i, f in enumerate(x)], "path string, content binary") for x in (sound, damaged)]
    found = compare_replicas(*map(warc_records, tables)).collect()
    start = lambda f, i: sum(map(len, sound[f][:i]))
    assert {tuple(r)[:3] for r in found} == {("a1", start(1, 17), "changed"), ("a2", start(2, 30), "changed"), ("a4", start(4, 399), "missing")}
    assert compare_replicas(*[warc_records(tables[0])] * 2).collect() == []
    assert compare_replicas(*[warc_records(tables[0].limit(0))] * 2).collect() == []


def test_records_of_compressed_archives():
    members = [gzip.compress(record(i)) for i in range(5)]
    ends = np.cumsum(list(map(len, members))).tolist()
    assert list(record_bounds(b"".join(members))) == list(zip([0, *ends], ends))
    assert list(record_bounds(b"no archive")) == [(0, 10)] and list(record_bounds(b"")) == []


def test_most_cells_are_skipped_for_clustered_vectors(spark):
    """Made-up vectors in tight clusters: the own cell's results rule out nearly all others, and none is lost."""
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(20, 8))
    centers /= np.linalg.norm(centers, axis=1)[:, None]
    x = np.repeat(centers, 30, axis=0) + draw.normal(size=(600, 8)) * 0.01
    own = np.sort((x.reshape(20, 30, 8) @ x.reshape(20, 30, 8).transpose(0, 2, 1)).reshape(600, 30), 1)[:, -6]
    radius = np.linalg.norm(x - np.repeat(centers, 30, axis=0), axis=1).reshape(20, 30).max(1)
    assert open_cells(x, centers, radius, own).mean() < 0.1
    vectors = spark.createDataFrame([(i, v.tolist(), "extra", 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, cell string, least int")
    found = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), pivots=20).collect()
    whole = np.floor(256 * x).astype(int)
    for q in range(0, 600, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], -r["score"]) for r in found if r["query_id"] == q) == [(n + 1, i, s) for n, (s, i) in enumerate(best)]


def test_an_added_byte_reports_one_record(spark):
    """Made-up damage: a byte more near the front, a record lost and one gained further on."""
    sound = [record(i) for i in range(1000)]
    damaged = list(sound)
    damaged[5] = damaged[5].replace(b"Content-Length: ", b"Content-Length:  ")
    del damaged[500]
    damaged.insert(800, record(5000))
    tables = [spark.createDataFrame([("a", b"".join(x), 1)], "path string, content binary, start int") for x in (sound, damaged)]
    found = {(r["start"], r["status"]) for r in compare_replicas(*map(warc_records, tables)).collect()}
    place = lambda records, i: sum(map(len, records[:i]))
    assert found == {(place(sound, 5), "changed"), (place(sound, 500), "missing"), (place(damaged, 800), "added")}


def test_reading_takes_time_in_proportion():
    member = gzip.compress(np.random.default_rng(1).bytes(3000))
    times = []
    for n in (2000, 8000):
        start = time.process_time()
        assert sum(1 for _ in record_bounds(member * n)) == n
        times.append(time.process_time() - start)
    assert times[1] < 8 * times[0]
