"""Near-duplicate documents by SimHash: tiles of fingerprints compared exactly.

Two fingerprints that differ in at most ``radius`` bits have bit counts that differ by at most
``radius``, and so have their parts taken together. Distinct fingerprints are therefore laid
out in cells by the bit counts of their four 16-bit quarters, and each one is also sent
to the few neighbouring cells that are within reach of its counts. Inside a cell, tiles
are compared with exclusive-or and bit counts in NumPy, and tile pairs whose counts are too far
apart are skipped. Nothing is sampled: every pair within the radius is found.

Copies cost nothing extra: equal fingerprints are one row here, and a task returns at
most one link per fingerprint (a spanning forest of what it found), never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm.common import ROW, stored, texts, with_row_keys
from labspark.llm.components import connected_components, merge_labels
from labspark.session import ship_package

SEED = 42
TILE = 512


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased; 0 without words."""
    import xxhash

    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    n = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) for every row; null texts count as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    docs = texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def reachable_cells(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for each fingerprint's own cell and the higher-numbered cells that a
    fingerprint within ``radius`` could be in. A pair is found in the higher of its two cells.

    A cell holds ``radius + 1`` consecutive bit counts in each quarter, so a step leads to
    the next cell at most, and the steps of all quarters share one radius."""
    width = radius + 1
    counts = np.stack([np.bitwise_count((bits >> np.uint64(16 * q)) & np.uint64(0xFFFF)) for q in range(4)], 1).astype(np.int64)
    home, inside = counts // width, counts % width
    code = np.array([32**3, 32**2, 32, 1])
    rows, cells = [], []
    for step in np.ndindex(3, 3, 3, 3):
        step = np.array(step) - 1
        price = np.where(step > 0, width - inside, np.where(step < 0, inside + 1, 0)).sum(1)
        to = home + step
        ok = (price <= radius) & (to >= 0).all(1) & (to * width <= 16).all(1)
        if step @ code >= 0:
            rows.append(np.flatnonzero(ok))
            cells.append(to[ok] @ code)
    return np.concatenate(rows), np.concatenate(cells)


def linked(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of ``left`` and ``right`` (None: within ``left``), by
    position in both put together: one for each that is not the first of its group."""
    bits = left if right is None else np.concatenate([left, right])
    label = np.arange(len(bits))
    counts = np.bitwise_count(bits).astype(np.int64)

    def tiles(start: int, stop: int) -> list[np.ndarray]:
        order = start + np.argsort(counts[start:stop], kind="stable")
        return [order[i : i + TILE] for i in range(0, len(order), TILE)]

    a = tiles(0, len(left))
    b = a if right is None else tiles(len(left), len(bits))
    for i, x in enumerate(a):
        for y in b[i if right is None else 0 :]:
            if counts[y[0]] - counts[x[-1]] > radius or counts[x[0]] - counts[y[-1]] > radius:
                continue
            near = np.bitwise_count(bits[x][:, None] ^ bits[y][None, :]) <= radius
            hit_x, hit_y = np.nonzero(near)
            if len(hit_x):
                label = merge_labels(label, x[hit_x], y[hit_y])
    moved = np.flatnonzero(label != np.arange(len(bits)))
    return moved, label[moved]


def near_links(prints: DataFrame, radius: int = 3, block: int = 16384) -> DataFrame:
    """Links ``a, b`` that connect every two rows of ``prints`` (``node``, distinct
    ``fingerprint``) within ``radius`` bits, directly or over others that are.

    A cell with many fingerprints is split into blocks, and each two blocks are a task."""
    ship_package(prints.sparkSession)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            rows, cells = reachable_cells(bits, radius)
            first = np.full(len(bits), 1 << 40)
            np.minimum.at(first, rows, cells)  # the lowest is the home cell
            yield frame.iloc[rows].assign(cell=cells, guest=cells != first[rows])

    kind = prints.schema["node"].dataType.simpleString()
    placed = stored(prints.select("node", "fingerprint").mapInPandas(place, f"node {kind}, fingerprint long, cell long, guest boolean"), "cells")
    # at most 5^4 cells: how many blocks of residents and of guests each has
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / block).alias("homes"), F.ceil(F.count_if("guest") / block).alias("visits")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("guest"), F.col("visits")).otherwise(F.col("homes")))
    side = lambda with_guests, i, j, right: F.struct(F.lit(with_guests).alias("guests"), i.alias("i"), j.alias("j"), right.alias("right"))
    up_to = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<bigint>"))
    among = F.transform(up_to(F.col("homes")), lambda b: side(False, F.least(b, "own"), F.greatest(b, "own"), F.col("own") > b))
    hosts = F.transform(up_to(F.col("visits")), lambda v: side(True, F.col("own"), v, F.lit(False)))
    guests = F.transform(up_to(F.col("homes")), lambda b: side(True, b, F.col("own"), F.lit(True)))
    tasks = (
        placed.join(F.broadcast(sizes), "cell")
        .withColumn("own", own)
        .select("node", "fingerprint", "cell", F.explode(F.when(F.col("guest"), guests).otherwise(F.concat(among, hosts))).alias("t"))
        .select("node", "fingerprint", "cell", "t.*")
    )

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, with_guests, i, j = key
        bits = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        within = i == j and not with_guests
        right = frame["right"].to_numpy(bool)
        order = np.arange(len(bits)) if within else np.argsort(right, kind="stable")
        cut = len(bits) if within else int((~right).sum())
        a, b = linked(bits[order[:cut]], None if within else bits[order[cut:]], radius)
        node = frame["node"].to_numpy()[order]
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return tasks.groupBy("cell", "guests", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row with an id.

    Rows link when their fingerprints differ in at most ``radius`` bits; the component is
    the smallest id reachable over links. Rows without words have fingerprint zero and link like
    any other. Rows with a null id are left out; other columns are ignored."""
    prints = stored(fingerprints(docs.where(F.col(id_col).isNotNull()), shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    groups = connected_components(near_links(distinct, radius))
    component = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id."""
    rows = with_row_keys(docs)
    groups = simhash_groups(rows, shingle, radius, ROW, text_col).withColumnRenamed("doc_id", ROW)
    first = F.min(F.struct(F.col("id"), F.col(ROW))).alias("first")
    kept = groups.join(rows.select(ROW, F.col(id_col).alias("id")), ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")
    return rows.join(kept, ROW, "left_semi").drop(ROW)
