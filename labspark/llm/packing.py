"""Packing tokenized documents into training sequences, planned on lengths alone.

A best-fit decreasing packing depends on how many pieces there are of each length, not on
which documents they come from. So the plan is made from the histogram of lengths, which
has at most ``capacity`` rows at any corpus size, and says for each length which ranks go to
which sequences. Documents are then numbered within their length and take their planned
slots by a join on that number.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm.common import stored, texts
from labspark.session import ship_package

#: How the byte-level vocabulary splits text before merging; possessive forms of its published pattern.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"

_ENCODINGS: dict = {}


def encoding(ranks_file: bytes):
    """The byte-level encoding of a rank file (token in base64, rank), kept per Python process."""
    key = zlib.crc32(ranks_file)
    if key not in _ENCODINGS:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return _ENCODINGS[key]


def encode(text: str, enc) -> list[int]:
    """Token ids; the end-of-text marker written out in a text is that one token."""
    return enc.encode(text, allowed_special="all") if END_OF_TEXT in text else enc.encode_ordinary(text)


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` ids; only the first may be short."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids``.

    A document's ids are its text's tokens and then ``separator``, so a null or empty text has
    one id. ``ids`` are little-endian unsigned 32-bit numbers."""
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = array("I", encode(text.as_py(), enc))
                ids.append(separator)
                data = ids.tobytes()
                rows += [(doc_id, i, s, n, data[4 * s : 4 * (s + n)]) for i, (s, n) in enumerate(cut(len(ids), capacity))]
                if len(rows) > 5000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    docs = texts(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    return docs.mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram {length: pieces}.

    Returns rows ``(length, first_rank, end_rank, first_sequence, per_sequence, offset)``:
    pieces of that length ranked first_rank to end_rank - 1 go, ``per_sequence`` at a time,
    to consecutive sequences, side by side from ``offset``. Alike sequences are handled as one
    group with a size, and each length splits at most one group, so work and result
    are bounded by ``capacity``."""
    plan: list[tuple[int, int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {capacity: []}  # room left: groups of (first sequence, how many)
    made = 0
    for length in sorted((n for n, c in counts.items() if c > 0), reverse=True):
        rank, left = 0, counts[length]
        for space in sorted(s for s in room if s >= length):
            fit = space // length
            groups = room[space]
            while left and (groups or space == capacity):
                if groups:
                    first, size = groups.pop()
                else:
                    first, size = made, -(-left // fit)
                    made += size
                full = min(size, left // fit)
                if full:
                    plan.append((length, rank, rank + full * fit, first, fit, capacity - space))
                    room.setdefault(space - fit * length, []).append((first, full))
                    rank, left = rank + full * fit, left - full * fit
                if full < size and left:  # fewer are left than fit in one sequence
                    plan.append((length, rank, rank + left, first + full, left, capacity - space))
                    room.setdefault(space - left * length, []).append((first + full, 1))
                    rank, left, full = rank + left, 0, full + 1
                if full < size:
                    groups.append((first + full, size - full))
            if not left:
                break
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, blocks: int = 256) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and any other columns) with ``sequence_id`` and ``offset``.

    Pieces in one sequence lie side by side from offset 0, and their rows together in that order. A piece
    that fills a sequence is one already and stays where it was read. Shorter ones are numbered within
    (length, hash block) and the blocks' sizes are summed up, so a length that many documents
    share is no single task's work. An empty table gives an empty result."""
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int")
    short = pieces.where(F.col("length") < capacity).withColumn("_block", block)
    sizes = stored(short.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = plan_best_fit(counts, capacity)
    made = max((first + -(-(end - rank) // each) for _, rank, end, first, each, _ in slots), default=0)
    plan = pieces.sparkSession.createDataFrame(
        slots or [(0, 0, 0, 0, 1, 0)],
        "_length long, _first long, _end long, _sequence long, _each long, _offset long",
    )
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (
        short.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_block"])
        .withColumn("_rank", F.col("_start") + F.col("_row"))
    )
    slot = F.col("_rank") - F.col("_first")
    placed = (
        ranked.join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
        )
        .withColumn("sequence_id", F.col("_sequence") + F.floor(slot / F.col("_each")))
        .withColumn("offset", F.col("_offset") + slot % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
    full = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, (F.monotonically_increasing_id() + made).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.union(placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and pack them: ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``.

    The rows of a sequence lie together in order of offset, so their ``ids`` (little-endian unsigned 32-bit numbers),
    one after the other, are the training sequence. ``ids_crc32`` is their checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces"), capacity)
