"""Passages that repeat across documents: paragraphs joined on MinHash bands, then compared exactly.

Signatures are cut into bands, so many that two paragraphs at the similarity threshold almost surely share
one. Paragraphs that share a band form candidate groups; only their texts are read again, and
inside a group word shingles are compared exactly. Equal paragraphs are one row until the end, and
links are kept as spanning forests, so a passage in a third of all documents is no burden.

A passage can also stand in the middle of paragraphs that are otherwise different, or go over several
short lines. Runs of words are therefore compared too, over the whole text and across its line breaks. They
start where a shingle's hash is the smallest of its neighbourhood, so copies of a passage have the
same runs wherever they stand and however their lines are wrapped. Runs are shorter than a passage: where
neighbouring runs do not show that a match is long enough, the words around them are compared too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from labspark.llm.common import stored, texts
from labspark.llm.components import connected_components, merge_labels
from labspark.session import ship_package

SHINGLE = 5
RUN = 40  # words
FEW_IDS = 1_000_000  # at most so many document ids are broadcast
SPACE = np.array([chr(i).isspace() for i in range(0x3002)])  # no white space comes after U+3000


def tuned_bands(threshold: float, rows: int = 4, recall: float = 0.999) -> int:
    """How many bands of ``rows`` minima find a pair at ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def shingle_hashes(words: list[str]) -> np.ndarray:
    """Hashes of the word shingles in order; all words are one shingle if they are fewer."""
    import xxhash

    parts = zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(" ".join, parts)), np.uint64)


def stretch_keys(hashes: np.ndarray, first: np.ndarray, words: int) -> np.ndarray:
    """One key for each stretch of ``words`` words from ``first`` on, given a text's shingle hashes in order."""
    parts = np.append(np.arange(0, words - SHINGLE, SHINGLE), words - SHINGLE)
    factors = np.random.default_rng(11).integers(1, 2**63, len(parts), np.uint64) * np.uint64(2) + np.uint64(1)
    return hashes[first[:, None] + parts] @ factors


def word_runs(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and keys of runs of RUN words, given a text's shingle hashes in order.

    Any ``min_words + 1`` words in a row hold at least one whole run, chosen by these words alone.
    A run that stands several times in the text comes back once for each place."""
    starts = len(hashes) + SHINGLE - RUN
    reach = min(max(min_words + 2 - RUN, 1), starts)
    # a run starts where a hash is the least of some stretch of `reach` starts
    least = np.zeros(starts + reach - 1, np.uint64)
    least[reach - 1 : starts] = reduce(np.minimum, (hashes[i : starts - reach + 1 + i] for i in range(reach)))
    first = np.flatnonzero(hashes[:starts] == reduce(np.maximum, (least[i : i + starts] for i in range(reach))))
    return first, stretch_keys(hashes, first, RUN)


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts and ends, and where its line breaks are, in code points."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~SPACE[np.minimum(codes, len(SPACE) - 1)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2], np.flatnonzero(codes == ord("\n"))


def band_keys(hashes: np.ndarray, multipliers: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band: a mix of ``rows`` minima under different permutations."""
    least = (hashes * multipliers[:, None]).min(1).reshape(-1, rows)
    return (least * multipliers[:rows] ^ (least >> np.uint64(29))).sum(1, np.uint64)


def similar_links(sets: list[np.ndarray], cut: int | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets with a Jaccard similarity of ``threshold`` or more, by position.

    With ``cut``, only sets before it are compared with those from it on. One link comes back
    for each set that is not the first of its group; pairs already connected are not compared."""
    sizes = np.array([len(s) for s in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    label = np.arange(len(sets))
    for i in range(len(sets) if cut is None else cut):
        after = i + 1 if cut is None else cut
        if (label[after:] == label[i]).all():
            continue
        mark = np.zeros(len(values), np.int64)
        mark[ids[starts[i] : starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(mark[ids], starts)
        near = after + np.flatnonzero((common >= threshold * (sizes + sizes[i] - common))[after:])
        label = merge_labels(label, np.full(len(near), i), near)
    moved = np.flatnonzero(label != np.arange(len(sets)))
    return moved, label[moved]


def paragraph_signatures(docs: DataFrame, min_words: int, threshold: float, rows: int = 4) -> DataFrame:
    """``doc_id, paragraph, start, length, word, words, digest, bands`` for each line of at least
    ``min_words`` words, and one row without these columns for each text of as many words: the keys of its runs, their
    first words, the lines these are in, and where runs start and end. Starts, lengths and ends count
    code points of the text, ``word`` is the line's first word; equal digests mean equal lower-cased words."""
    ship_package(docs.sparkSession)
    draws = np.random.default_rng(7).integers(1, 2**63, tuned_bands(threshold, rows) * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                words = text.lower().split()
                if len(words) < min_words:
                    continue
                hashes = shingle_hashes(words)
                begins, ends, breaks = word_bounds(text)
                lines = np.concatenate([[0], breaks + 1, [len(text) + 1]])
                first = np.searchsorted(begins, lines)
                for i in np.flatnonzero(np.diff(first) >= min_words):
                    a, b = first[i], first[i + 1]
                    keys = band_keys(hashes[a : b - SHINGLE + 1], draws, rows).view(np.int64)
                    digest = xxhash.xxh3_128_digest(" ".join(words[a:b]))
                    out.append((doc_id, i, lines[i], lines[i + 1] - 1 - lines[i], a, b - a, digest, keys, *[None] * 5))
                at, runs = word_runs(hashes, min_words)
                places = at, np.searchsorted(breaks, begins[at]), begins[at], ends[at + RUN - 1]
                out.append((doc_id, *[None] * 7, runs.view(np.int64), *(p.astype(np.int32) for p in places)))
            columns = list(zip(*out)) or [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    docs = texts(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "paragraph", "start", "length", "word", "words", "digest", "bands", "runs", "run_words", "run_paragraphs", "run_starts", "run_ends"]
    kinds = [
        to_arrow_type(docs.schema["doc_id"].dataType), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(),
        *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 4,
    ]
    return docs.mapInArrow(
        run,
        f"doc_id {kind}, paragraph int, start long, length long, word int, words int, digest binary, bands array<long>, "
        "runs array<long>, run_words array<int>, run_paragraphs array<int>, run_starts array<int>, run_ends array<int>",
    )


def similar_paragraphs(docs: DataFrame, distinct: DataFrame, threshold: float, block: int = 2048) -> DataFrame:
    """``node, component`` over the digests of ``distinct`` (``digest, first, bands``) that are
    similar to another one. ``first`` says where a digest's text stands in ``docs``. Any key can stand for the
    digests; numbers are grouped and joined fastest."""
    banded = distinct.select("digest", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("digest").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = banded.join(shared, ["band", "key"]).select(F.col("digest").alias("a"), "b")
    groups = stored(connected_components(met).withColumnRenamed("node", "digest"), "candidates")

    # groups of up to `block` share a task with others; larger ones are split, and each two parts are a task
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    lots = -(-groups.count() // (2 * block)) or 1
    own = F.pmod(F.xxhash64("digest"), F.col("parts"))
    several = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda o: F.struct(F.concat_ws("-", F.hex("component"), F.least(o, own), F.greatest(o, own)).alias("task"), (own > o).alias("right")),
    )
    alone = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(lots)).cast("string").alias("task"), F.lit(False).alias("right")))
    tasks = groups.join(sizes, "component").select(
        "digest", "component", F.explode(F.when(F.col("parts") > 1, several).otherwise(alone)).alias("t")
    ).select("digest", "component", "t.*")

    wanted = groups.join(distinct, "digest").groupBy(F.col("first.doc_id").alias("at")).agg(
        F.collect_list(F.struct(F.col("first.start").alias("start"), F.col("first.length").alias("length"), "digest")).alias("wanted")
    )
    docs = texts(docs)
    lines = docs.join(wanted, docs["doc_id"] == wanted["at"]).select("text", F.explode("wanted").alias("w"))
    lines = lines.select("w.digest", F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.length").cast("int")).alias("line"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["component", "right"], kind="stable")
        names, found = frame["digest"].to_numpy(), []
        sets = [np.unique(shingle_hashes(line.lower().split())) for line in frame["line"]]
        edges = np.flatnonzero(np.diff(pd.factorize(frame["component"])[0], prepend=-1, append=-1))
        right = frame["right"].to_numpy(bool)
        for x, y in zip(edges, edges[1:]):
            cut = int((~right[x:y]).sum())
            a, b = similar_links(sets[x:y], cut if cut < y - x else None, threshold)
            found.append(pd.DataFrame({"a": names[x + a], "b": names[x + b]}))
        return pd.concat(found)

    kind = distinct.schema["digest"].dataType.simpleString()
    links = tasks.join(lines, "digest").groupBy("task").applyInPandas(compare, f"a {kind}, b {kind}")
    return connected_components(links)


def outside_lines(runs: DataFrame, removed: DataFrame) -> DataFrame:
    """``runs`` without what lies in the lines ``removed``; runs that have no words left are left out.

    A removed line has at least as many words as a run, so it covers the run's beginning, its end or all of it."""
    line = F.struct(
        "paragraph", "start", (F.col("start") + F.col("length")).alias("end"), "word", (F.col("word") + F.col("words")).alias("next_word")
    )
    rows = runs.unionByName(removed.select("doc_id", "word", line.alias("line")), allowMissingColumns=True)
    text, so_far = Window.partitionBy("doc_id"), (Window.unboundedPreceding, Window.currentRow)
    latest = F.last("line", ignorenulls=True)
    rows = rows.withColumn("above", latest.over(text.orderBy("word", F.col("run").isNotNull()).rowsBetween(*so_far)))
    rows = rows.withColumn("below", latest.over(text.orderBy(F.desc("word"), F.col("run").isNull()).rowsBetween(*so_far)))
    begun, cut = F.col("above.next_word") > F.col("word"), F.col("below.word") < F.col("word") + RUN
    left = F.when(begun, F.col("above.next_word")).otherwise(F.col("word"))
    right = F.when(cut, F.col("below.word")).otherwise(F.col("word") + RUN)
    return rows.where(F.col("run").isNotNull() & (left < right)).select(
        "run", "doc_id", "word",
        F.when(begun, F.col("above.paragraph") + 1).otherwise(F.col("paragraph")).alias("paragraph"),
        F.when(begun, F.col("above.end") + 1).otherwise(F.col("start")).alias("start"),
        F.when(cut, F.col("below.start") - 1).otherwise(F.col("end")).alias("end"),
    )


def with_totals(rows: DataFrame, key: str, share: float = 1 / 1024, **totals: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of the same ``key``.

    Keys with more than ``share`` of all rows, at most ``1 / share`` of them, are aggregated first and
    broadcast, so their rows stay where they are. Only rows of the other keys are brought together."""
    frequent = rows.freqItems([key], share).select(F.explode(f"{key}_freqItems").alias(key))
    settled = rows.join(F.broadcast(frequent), key, "left_semi").groupBy(key).agg(*(total.alias(name) for name, total in totals.items()))
    settled = F.broadcast(stored(settled, "frequent"))
    same = Window.partitionBy(key)
    rest = rows.join(settled, key, "left_anti").select("*", *(total.over(same).alias(name) for name, total in totals.items()))
    return rows.join(settled, key).unionByName(rest)


def shared_runs(runs: DataFrame) -> DataFrame:
    """The ``runs`` that different documents have, with the first place ``keep`` and the number of places of each."""
    place = F.struct("doc_id", "word", "paragraph")
    return with_totals(runs, "run", keep=F.min(place), group_size=F.count(F.lit(1)), high=F.max("doc_id")).where(
        F.col("keep.doc_id") != F.col("high")
    ).drop("high")


def in_long_matches(docs: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Those of the ``runs`` of ``docs`` that stand inside more than ``min_words`` words in a row that another document has too."""
    words = min_words + 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, keys = [], [], []
            for i, (text, at) in enumerate(zip(batch["text"], batch["at"])):
                hashes = shingle_hashes(text.as_py().lower().split())
                first = np.array(at.as_py())[:, None] - np.arange(words - RUN + 1)
                inside = (first >= 0) & (first <= len(hashes) + SHINGLE - 1 - words)
                ids.append(np.full(inside.sum(), i))
                firsts.append(np.broadcast_to(first[:, :1], first.shape)[inside])
                keys.append(stretch_keys(hashes, first[inside], words).view(np.int64))
            if ids:
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(firsts), pa.int32()), pa.array(np.concatenate(keys))],
                    ["doc_id", "word", "stretch"],
                )

    wanted = stored(runs.groupBy("doc_id").agg(F.collect_set("word").alias("at")), "wanted")
    kind = runs.schema["doc_id"].dataType.simpleString()
    docs = texts(docs)
    if wanted.count() <= FEW_IDS:  # then only the texts that have these ids are shuffled
        docs = docs.join(F.broadcast(wanted.select("doc_id")), "doc_id", "left_semi")
    found = docs.join(wanted, "doc_id").select("doc_id", "text", "at").mapInArrow(stretches, f"doc_id {kind}, word int, stretch long")
    found = with_totals(stored(found, "stretches"), "stretch", low=F.min("doc_id"), high=F.max("doc_id")).where("low != high")
    return runs.join(found.select("doc_id", "word").distinct(), ["doc_id", "word"], "left_semi")


def repeated_runs(docs: DataFrame, found: DataFrame, removed: DataFrame, min_words: int) -> DataFrame:
    """Passages of more than ``min_words`` words that different documents share, without what lies in the lines
    ``removed``, with the columns of repeated_passages().

    ``found`` has the rows of paragraph_signatures() for ``docs``, ``removed`` some of its lines. Overlapping runs are one passage."""
    parts = {"runs": "run", "run_words": "word", "run_paragraphs": "paragraph", "run_starts": "start", "run_ends": "end"}
    runs = found.where("runs IS NOT NULL").select("doc_id", F.explode(F.arrays_zip(*parts)).alias("r")).select(
        "doc_id", *(F.col(f"r.{part}").alias(name) for part, name in parts.items())
    )
    runs = with_totals(runs, "run", low=F.min("doc_id"), high=F.max("doc_id")).where("low != high").drop("low", "high")
    met = shared_runs(stored(outside_lines(runs, removed), "runs"))

    # runs that match the first place's text at one distance, without a gap, are one match
    ahead = F.col("word") - F.col("keep.word")
    match = Window.partitionBy("doc_id", "keep.doc_id", "ahead")
    gap = F.col("word") > F.lag("word").over(match.orderBy("word")) + RUN
    met = met.repartition("doc_id").withColumn("ahead", ahead).withColumn("gap", F.coalesce(gap.cast("int"), F.lit(0)))
    met = met.withColumn("part", F.sum("gap").over(match.orderBy("word")))
    part = Window.partitionBy("doc_id", "keep.doc_id", "ahead", "part")
    first_place = (F.col("doc_id") == F.col("keep.doc_id")) & (F.col("ahead") == 0)
    long = F.max("word").over(part) - F.min("word").over(part) + RUN > min_words
    met = stored(met.withColumn("settled", first_place | long).drop("gap", "part", "ahead"), "met")
    open_runs = stored(met.where("NOT settled").select("run").distinct(), "open")
    compared = met.join(open_runs, "run", "left_semi").select(*runs.columns)
    met = met.join(open_runs, "run", "left_anti").drop("settled").unionByName(
        shared_runs(stored(in_long_matches(docs, compared, min_words), "compared"))
    )

    same = F.col("doc_id") == F.col("keep.doc_id")
    met = met.withColumn("kept", same & (ahead == 0))
    met = met.where(~same | (ahead == 0) | (ahead >= RUN))  # in a repeated phrase, the next places overlap the kept one
    text = Window.partitionBy("doc_id", "kept").orderBy("start", "end")
    before = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    met = met.withColumn("fresh", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn("passage", F.sum("fresh").over(text))
    return (
        met.groupBy("doc_id", "kept", "passage")
        .agg(
            F.min("paragraph").alias("paragraph"), F.min("start").alias("start"), F.max("end").alias("end"),
            F.min("keep").alias("keep"), F.max("group_size").alias("group_size"),
        )
        .select(
            "doc_id", "paragraph", "start", (F.col("end") - F.col("start")).alias("length"),
            F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.paragraph").alias("keep_paragraph"), "group_size", "kept",
        )
    )


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id: equal rows become one, and where ids repeat with other texts, every id
    becomes a pair of the id and a hash of the text."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return docs.distinct().withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("version")))


def repeated_passages(docs: DataFrame, min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """Every passage of more than ``min_words`` words that repeats, exactly or nearly:
    ``doc_id, paragraph, start, length, keep_doc_id, keep_paragraph, group_size, kept``.

    Whole lines of ``min_words`` words or more are similar from a Jaccard similarity of ``threshold`` of
    their five-word shingles, lower-cased; groups are connected over similar lines. The first line by
    (doc_id, paragraph) of a group is kept, the others are for removal. Words that another document has
    in the same order are a passage too, wherever lines break and each time they stand there, if they are more than
    ``min_words``. Its span is made of whole runs, so some words at either end can be missing, and leaves out
    lines that are removed whole. ``paragraph`` is the line in which a passage starts; ``start`` and ``length``
    count code points of the text.

    Documents without repeats do not appear. Null texts count as empty, rows with a null id
    are left out, and other columns are ignored. Rows with the same id and text count as one document, rows
    with the same id and other texts as several."""
    if min_words < RUN:
        raise ValueError(f"min_words must be {RUN} or more")
    kind = "string" if docs.schema["doc_id"].dataType.simpleString() == "string" else "long"
    docs = told_apart(texts(docs).where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast(kind)))
    found = stored(paragraph_signatures(docs, min_words, threshold), "paragraphs")
    at = F.struct("doc_id", "paragraph", "start", "length")
    distinct = stored(
        found.where("digest IS NOT NULL").groupBy("digest").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct"
    )
    groups = distinct.drop("bands").join(
        similar_paragraphs(docs, distinct.select(F.col("node").alias("digest"), "first", "bands"), threshold), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    groups = stored(groups, "groups")
    kept = groups.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("group_size")).where("group_size > 1")
    removal = groups.join(kept, "component").select("digest", "keep", "group_size")
    lines = found.select("doc_id", "paragraph", "start", "length", "word", "words", "digest").join(removal, "digest").select(
        "doc_id", "paragraph", "start", "length", "word", "words",
        F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.paragraph").alias("keep_paragraph"), "group_size",
        ((F.col("doc_id") == F.col("keep.doc_id")) & (F.col("paragraph") == F.col("keep.paragraph"))).alias("kept"),
    )
    lines = stored(lines, "repeated")
    passages = lines.drop("word", "words").unionByName(repeated_runs(docs, found, lines.where("NOT kept"), min_words))
    if docs.schema["doc_id"].dataType.simpleString() != kind.replace("long", "bigint"):
        passages = passages.withColumns({"doc_id": F.col("doc_id.doc_id"), "keep_doc_id": F.col("keep_doc_id.doc_id")})
    return passages
