"""Near-duplicate documents by a MinHash forest: texts that agree in the first minima of their signatures.

Each tree of the forest orders the distinct documents by its own sequence of minima. Documents that share its first
minima are a region, and every two documents of a region are compared, however many it holds: a large region
is cut into blocks, and each two blocks are compared on their own, so none has to fit into one task.

The first pass looks for one partner of each document whose signature is alike, and confirms it on the full shingle
sets, which connects large groups by chains. The second pass looks at what is not connected yet: a much finer signature
tells which documents may be similar to one of another group, and these are compared by their full shingle sets,
pair by pair, until they are connected or no pair is left. Equal shingle sets are one row throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm.common import stored, texts
from labspark.llm.components import connected_components, merge_labels
from labspark.session import ship_package

TREES, DEPTH = 10, 8
REGION_DEPTH = 3  # documents of a region share so many minima
BLOCK = 2048  # larger regions are cut
TASK_ROWS = 50_000
TASK_SETS = 5_000
BUCKET_BITS = 9
DRAWS = np.random.default_rng(5).integers(1, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of the distinct word shingles of a UTF-8 text, sorted, A-Z lower-cased.

    Fewer words than a shingle has are one shingle; a text without words has none."""
    import xxhash

    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts)), np.uint64))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least hash under each of the forest's permutations, its upper 32 bits."""
    least = np.full(len(DRAWS), 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[at : at + 2048] * DRAWS[:, None]).min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def bucket_marks(hashes: np.ndarray) -> np.ndarray:
    """A byte of the least hash in each of 2^BUCKET_BITS ranges of hashes, 0 for an empty range. Small sets
    are kept nearly whole this way, so that alike marks tell their similarity closely."""
    bucket, first = np.unique(hashes >> np.uint64(64 - BUCKET_BITS), return_index=True)
    marks = np.zeros(1 << BUCKET_BITS, np.uint8)
    marks[bucket] = hashes[first] % np.uint64(255) + np.uint64(1)
    return marks


def shingled(docs: DataFrame, shingle: int, columns: str, describe) -> DataFrame:
    """``doc_id, digest`` and ``columns`` for each row of ``docs`` (``doc_id, text``).

    ``describe`` returns the values of ``columns`` for a shingle set. Equal digests mean equal sets; texts without
    words have none, and null in every column."""
    ship_package(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, {columns}"
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(c.split() for c in columns.split(", ")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(t.as_py(), shingle) for t in part["text"]]
                rows = [(xxhash.xxh3_128_digest(s.tobytes()), *describe(s)) if len(s) else (None,) * (len(names) + 1) for s in sets]
                arrays = [pa.array(c, kinds[t]) for c, t in zip(zip(*rows), ("binary", *types))]
                yield pa.record_batch([part["doc_id"], *arrays], ["doc_id", "digest", *names])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def tree_rows(distinct: DataFrame) -> DataFrame:
    """``tree, path, marks, digest``: a row of ``distinct`` (``digest, minima``) in each tree.

    ``path`` sorts by the tree's minima one after the other; ``marks`` has a byte of every minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint32).reshape(len(batch), TREES, DEPTH)
            marks = pa.array([m.tobytes() for m in (found % 255 + 1).astype(np.uint8).reshape(len(batch), -1)], pa.binary())
            for tree in range(TREES):
                paths = pa.array([p.tobytes() for p in found[:, tree].astype(">u4")], pa.binary())
                yield pa.record_batch([pa.array(np.full(len(batch), tree, np.int32)), paths, marks, batch["digest"]], ["tree", "path", "marks", "digest"])

    return distinct.select("digest", "minima").mapInArrow(run, "tree int, path binary, marks binary, digest binary")


def alike(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows of marks can belong to sets with a similarity of ``threshold``.

    The share of equal marks, without those that are 0 in both, may stay 3.1 standard deviations below it, which
    misses 1 pair in 1,000 at the threshold. Where many ranges are empty, the marks are a large
    sample of a small set and deviate less."""
    used = ((x | y) > 0).sum(1)
    equal = ((x == y) & (x > 0)).sum(1)
    filled = used / x.shape[1]
    sampled = np.where(filled < 1, filled / -np.log1p(-np.minimum(filled, 1 - 1e-9)), 0)
    return np.flatnonzero(equal >= used * threshold - 3.1 * np.sqrt(used * threshold * (1 - threshold) * (1 - sampled)) - 1)


def alike_pairs(cell: np.ndarray, marks: np.ndarray, threshold: float, wanted: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of rows in the same cell with alike marks, nearest first. ``cell`` is sorted, and
    ``wanted(i, j)`` tells before each comparison which pairs still matter."""
    i = np.arange(len(cell))
    for step in count(1):
        i = i[: np.searchsorted(i, len(cell) - step)]
        i = i[cell[i] == cell[i + step]]
        if not len(i):
            return
        a = i[wanted(i, i + step)]
        for part in np.array_split(a, len(a) // 8192 + 1):
            part = part[alike(marks[part], marks[part + step], threshold)]
            if len(part):
                yield part, part + step


def partners(cell: np.ndarray, marks: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the next alike one in its cell, and an earlier one for a row that has no other."""
    followed, met = np.zeros(len(cell), bool), np.zeros(len(cell), bool)
    found = [(np.zeros(0, np.int64),) * 2]
    for i, j in alike_pairs(cell, marks, threshold, lambda i, j: ~followed[i] | ~met[j]):
        followed[i] = met[i] = met[j] = True
        found.append((i, j))
    return tuple(np.concatenate(x) for x in zip(*found))


def doubtful(cell: np.ndarray, marks: np.ndarray, group: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows have an alike one of another group in their cell."""
    found = np.zeros(len(cell), bool)
    for i, j in alike_pairs(cell, marks, threshold, lambda i, j: (group[i] != group[j]) & ~(found[i] & found[j])):
        found[i] = found[j] = True
    return found


def linking_pairs(cell: np.ndarray, marks: np.ndarray, group: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one cell with similar ``sets`` that connect all groups which such pairs can connect."""
    first, inverse = np.unique(group, return_index=True, return_inverse=True)[1:]
    label, found = first[inverse], [(np.zeros(0, np.int64),) * 2]
    for i, j in alike_pairs(cell, marks, percent / 100, lambda i, j: label[i] != label[j]):
        common = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(i, j)])
        every = np.array([len(sets[a]) + len(sets[b]) for a, b in zip(i, j)]) - common
        similar = 100 * common >= percent * every
        if similar.any():
            found.append((i[similar], j[similar]))
            label = merge_labels(label, *found[-1])
    return tuple(np.concatenate(x) for x in zip(*found))


CELL = ["tree", "region", "blocks"]


def in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree, path, digest`` and others) with the cells where they are compared, in the columns CELL.

    A region is one cell. One with more than BLOCK rows has a cell for each two of its blocks."""
    rows = rows.withColumn("region", F.substring("path", 1, 4 * REGION_DEPTH))
    large = rows.groupBy("tree", "region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    large = large.select("tree", "region", F.ceil(F.col("n") / BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("digest"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    blocks = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)
    return rows.join(F.broadcast(large), ["tree", "region"], "left").withColumn("blocks", F.explode(blocks)).drop("parts")


def compare_cells(rows: DataFrame, compare: Callable, schema: str, task_rows: int) -> DataFrame:
    """What ``compare(table, cell, marks)`` returns for whole cells of ``rows`` (from :func:`in_cells`, with ``marks``)."""
    order = [*CELL, "path", "digest"]
    names = rows.columns
    parts = -(-rows.count() // task_rows) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if batches:
            held = pa.Table.from_batches(batches).rename_columns(names)
            region = np.frombuffer(b"".join(held["region"].to_pylist()), ">u4").reshape(len(held), -1)
            place = np.column_stack([held["tree"].to_numpy(), held["blocks"].to_numpy(), region])
            cell = np.concatenate([[0], np.cumsum((place[1:] != place[:-1]).any(1))])
            marks = np.frombuffer(b"".join(held["marks"].to_pylist()), np.uint8).reshape(len(held), -1)
            yield from compare(held, cell, marks).combine_chunks().to_batches()

    return rows.repartition(parts, *CELL).sortWithinPartitions(*order).mapInArrow(run, schema)


def pair_table(held: pa.Table, i: np.ndarray, j: np.ndarray) -> pa.Table:
    """``tree, a, b``: the digests of the rows ``i`` and ``j``, the smaller one first."""
    digests = held["digest"].to_pylist()
    ends = [sorted((digests[a], digests[b])) for a, b in zip(i, j)]
    a, b = (pa.array([pair[side] for pair in ends], pa.binary()) for side in (0, 1))
    return pa.table([held["tree"].take(pa.array(i)), a, b], ["tree", "a", "b"])


def candidates(rows: DataFrame, threshold: float) -> DataFrame:
    """``tree, a, b``: digests of ``rows`` (``tree, path, marks, digest``) with alike marks, a partner for each that has one."""
    compare = lambda held, cell, marks: pair_table(held, *partners(cell, marks, threshold))
    return compare_cells(in_cells(rows), compare, "tree int, a binary, b binary", TASK_ROWS)


def missing_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: similar sets in different groups, enough of them to connect all groups with such a pair.

    ``rows`` has ``tree, path, digest, marks, group`` and ``sets`` has ``digest, shingles``. Only sets that may be similar
    to one of another group are brought to the cells."""
    groups = lambda held: np.unique(np.frombuffer(b"".join(held["group"].to_pylist()), "V16"), return_inverse=True)[1]
    in_doubt = lambda held, cell, marks: held.filter(pa.array(doubtful(cell, marks, groups(held), percent / 100)))
    placed = in_cells(rows)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    left = stored(compare_cells(placed, in_doubt, schema, TASK_ROWS), "doubtful")

    def link(held: pa.Table, cell: np.ndarray, marks: np.ndarray) -> pa.Table:
        shingles = [s.values.to_numpy() for s in held["shingles"]]
        return pair_table(held, *linking_pairs(cell, marks, groups(held), shingles, percent))

    full = left.join(sets.select("digest", "shingles"), "digest")
    return compare_cells(full, link, "tree int, a binary, b binary", TASK_SETS).select("a", "b").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets (``digest, shingles``) are similar to ``percent`` percent or more."""
    left = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("x") + F.size("y") - common).alias("all"))
    return both.where(100 * F.col("common") >= percent * F.col("all")).select("a", "b")


def similar_sets(docs: DataFrame, distinct: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node, component`` over the digests of ``distinct`` (``digest, minima, first``) that are similar to another
    one; ``first`` is the id in ``docs`` of a text with this digest."""
    rows = stored(tree_rows(distinct), "trees")
    near = stored(candidates(rows, percent / 100), "candidates")
    involved = stored(near.select(F.col("a").alias("digest")).union(near.select("b")).distinct(), "involved")
    wanted = distinct.join(involved, "digest", "left_semi").select(F.col("first").alias("doc_id")).distinct()
    full = lambda found: (found.view(np.int64), bucket_marks(found).tobytes())
    sets = shingled(docs.join(wanted, "doc_id", "left_semi"), shingle, "shingles array<long>, marks binary", full)
    sets = stored(sets.where("digest IS NOT NULL"), "sets")
    # three orders connect large groups by chains; one more pair each is for those that only other orders bring together
    chains = near.where("tree < 3").select("a", "b")
    others = near.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").union(near.groupBy("a").agg(F.min("b").alias("b")))
    groups = stored(connected_components(confirmed(chains.union(others).distinct(), sets, percent)), "groups")
    group = groups.select(F.col("node").alias("digest"), F.col("component").alias("group"))
    rows = rows.drop("marks").join(sets.select("digest", "marks"), "digest").join(group, "digest", "left")
    rows = stored(rows.withColumn("group", F.coalesce("group", "digest")), "involved-trees")
    return merged_groups(groups, stored(missing_links(rows, sets, percent), "links"))


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, component``) after adding ``links`` (``a, b``) between their nodes or new ones."""
    for end in ("a", "b"):
        links = links.join(groups.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("component", end)).select("a", "b")
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    grown = groups.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    return grown.union(joined.join(groups, "component", "left_anti").select("component", "joined"))


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row with an id.

    Documents link when the Jaccard similarity of their sets of distinct word shingles is ``percent`` percent or more;
    ``component_id`` is the smallest id reachable over links, and the row with that id is kept.
    Texts without words (null ones too) have an empty set and link with nothing. Rows that repeat an id are
    each judged by their own text. Rows with a null id are left out, and other columns are ignored."""
    docs = texts(docs, id_col, text_col).where(F.col("doc_id").isNotNull())
    found = shingled(docs, shingle, "n_shingles long, minima binary", lambda found: (len(found), minima(found).tobytes()))
    found = stored(found.withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0))), "sketches")
    distinct = stored(
        found.where("digest IS NOT NULL").groupBy("digest").agg(F.any_value("minima").alias("minima"), F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")),
        "distinct",
    )
    groups = similar_sets(docs, distinct, shingle, percent).withColumnRenamed("node", "digest")
    firsts = groups.join(distinct, "digest").groupBy("component").agg(F.min("first").alias("component_id"))
    labels = distinct.select("digest", "first", "n").join(groups.join(firsts, "component"), "digest", "left")
    labels = stored(labels.select("digest", "n", F.coalesce("component_id", "first").alias("component_id")), "labels")

    # at most 512 sets have so many copies; they are settled without a shuffle
    frequent = labels.where(F.col("n") * 512 > found.count()).select("digest", F.col("component_id").alias("known"))
    rows = found.drop("minima").join(F.broadcast(frequent), "digest", "left")
    settled = rows.where("known IS NOT NULL OR digest IS NULL").withColumn("component_id", F.coalesce("known", "doc_id"))
    rest = rows.where("known IS NULL AND digest IS NOT NULL").join(labels.select("digest", "component_id"), "digest")
    return settled.unionByName(rest).select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
