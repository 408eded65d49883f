"""Fixity audit of web archives: hash trees over byte ranges locate damage between replicas.

Each record's bytes are hashed once. Records are then hashed together in ordered ranges of
byte offsets, ranges in larger ranges, and so on up to one root for each archive. To compare
two replicas, their roots are joined, and only below ranges that differ are the next smaller
ones looked at, so sound archives cost one comparison each. There, records are matched by content and
order, so damage is found record by record, also where it shifts everything behind it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm.common import stored
from labspark.session import ship_package

RANGE_BYTES = 1 << 16
FAN_OUT = 16
SLICE_BYTES = 1 << 13


def member_end(data: bytes, at: int) -> int:
    """Where the gzip member that starts at ``at`` ends; 0 if it is damaged or cut short.

    The data goes through in slices, so an archive is read once however many members it has."""
    member, view = zlib.decompressobj(31), memoryview(data)
    try:
        while at < len(data) and not member.eof:
            part = view[at : at + SLICE_BYTES]
            member.decompress(part)
            at += len(part)
    except zlib.error:
        return 0
    return at - len(member.unused_data) if member.eof else 0


def record_bounds(data: bytes) -> Iterator[tuple[int, int]]:
    """(start, end) of each record of a WARC file's bytes, plain or compressed by record.

    Bytes that cannot be read as a record (a broken header, a cut file) are one stretch up to the
    next thing that looks like the start of a record."""
    at = 0
    while at < len(data):
        end = 0
        if data[at : at + 2] == b"\x1f\x8b":
            end = member_end(data, at)
        elif data.startswith(b"WARC/", at) and (body := data.find(b"\r\n\r\n", at)) > 0:
            for line in data[at:body].split(b"\r\n")[1:]:
                name, _, value = line.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    end = body + 4 + int(value) + 4
        if not at < end <= len(data):
            plain = data.find(b"\r\n\r\nWARC/", at)
            end = plain + 4 if plain >= 0 else len(data)
            packed = data.find(b"\x1f\x8b\x08", at + 1, end)
            end = packed if packed >= 0 else end
        yield at, end
        at = end


def warc_records(files: DataFrame, name_col: str = "path", content_col: str = "content") -> DataFrame:
    """``archive, start, length, sha256`` for every record of the WARC files in ``files``
    (one row per file, as Spark's binary file source gives them). Null or empty files have none."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                data = content.as_py() or b""
                rows = [(name.as_py(), a, b - a, sha256(memoryview(data)[a:b]).digest()) for a, b in record_bounds(data)]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["archive", "start", "length", "sha256"])

    kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary())
    files = files.select(F.col(name_col).cast("string").alias("archive"), F.col(content_col).alias("content"))
    return files.mapInArrow(run, "archive string, start long, length long, sha256 binary")


def hash_tree(records: DataFrame, depth: int) -> list[DataFrame]:
    """Levels of the tree over ``records`` (``archive, start, length, sha256``), records first.

    Level i > 0 has one row ``archive, at, sha256`` for each range of RANGE_BYTES * FAN_OUT^(i-1)
    bytes with a record starting in it; ``at`` is the range's number. A hash covers at most
    FAN_OUT ranges, or the records that start within RANGE_BYTES, in order of offset."""
    levels = [records]
    below, at = levels[0].withColumnRenamed("start", "at"), F.floor(F.col("at") / RANGE_BYTES)
    for level in range(depth):
        name = lambda x: F.concat_ws(":", x["at"], F.hex(x["sha256"])) if level else F.hex(x["sha256"])
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "sha256"))), name), ";")
        below = stored(below.groupBy("archive", at.alias("range")).agg(F.unhex(F.sha2(joined, 256)).alias("sha256")).withColumnRenamed("range", "at"), "ranges")
        levels.append(below)
        at = F.floor(F.col("at") / FAN_OUT)
    return levels


def differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records of two replicas (``archive, start, length, sha256``) that have no equal in the other one.

    The n-th record with some content is matched with the other replica's n-th. What is left between the same two
    matched records is paired in order, as one record that changed."""
    copies = Window.partitionBy("archive", "sha256").orderBy("start")
    left, right = (r.withColumn("copy", F.row_number().over(copies)) for r in (left, right))
    key, in_order = ["archive", "sha256", "copy"], Window.partitionBy("archive").orderBy("start")

    def alone(own: DataFrame, other: DataFrame, side: str) -> DataFrame:
        marked = own.join(other.select(*key, F.lit(1).alias("met")), key, "left")
        marked = marked.withColumn("gap", F.count("met").over(in_order)).where("met IS NULL")
        place = F.row_number().over(Window.partitionBy("archive", "gap").orderBy("start"))
        return marked.select("archive", "gap", place.alias("place"), F.col("start").alias(f"start_{side}"), F.col("length").alias(f"length_{side}"))

    both = alone(left, right, "left").join(alone(right, left, "right"), ["archive", "gap", "place"], "full")
    status = F.when(F.col("start_right").isNull(), "missing").when(F.col("start_left").isNull(), "added").otherwise("changed")
    return both.select("archive", F.coalesce("start_left", "start_right").alias("start"), status.alias("status"), "length_left", "length_right")


def compare_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records on which two replicas (``archive, start, length, sha256`` each) disagree.

    Returns ``archive, start, status, length_left, length_right``: status is 'changed', or
    'missing' or 'added' for a record that only the left or only the right one has; ``start`` is the offset in the left
    replica, for added records in the right one. Equal replicas, and two empty ones, give no row. Rows without archive name are
    compared with each other, and files that share a name as one archive, by offset."""
    left, right = (stored(r.withColumn("archive", F.coalesce("archive", F.lit(""))), "records") for r in (left, right))
    farthest = left.select("start").union(right.select("start")).agg(F.max("start")).first()[0] or 0
    depth, width = 1, RANGE_BYTES
    while farthest >= width:
        depth, width = depth + 1, width * FAN_OUT
    trees = [hash_tree(r, depth) for r in (left, right)]
    suspects = None
    for level in range(depth, 0, -1):
        a, b = (t[level] for t in trees)
        if suspects is not None:
            a, b = (x.withColumn("parent", F.floor(F.col("at") / FAN_OUT)).join(suspects, ["archive", "parent"], "left_semi") for x in (a, b))
        both = a.alias("a").join(b.alias("b"), ["archive", "at"], "full").where(~F.col("a.sha256").eqNullSafe(F.col("b.sha256")))
        suspects = stored(both.select("archive", F.col("at").alias("parent")), "suspects")
    inside = lambda r: r.withColumn("parent", F.floor(F.col("start") / RANGE_BYTES)).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
    return differing_records(*(inside(r) for r in (left, right)))
