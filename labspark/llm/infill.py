"""Fill-in-the-middle training texts: a text's middle moves behind its prefix and suffix.

Cuts are drawn in characters, but UTF-8 text is cut in bytes. For each text, only its multibyte characters
are recorded, with how many bytes each adds; a binary search in that sparse index converts
a position, and where a text is ASCII, the conversion is plain addition. Draws depend on the document's id
and a seed alone, so a run gives the same cuts on any number of machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.llm.common import texts
from labspark.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)


class CharacterIndex:
    """Positions of a UTF-8 text in characters and in bytes.

    ``points`` holds the character position of each multibyte character, and ``excess`` the bytes beyond one a
    character that lie before it (one more entry: in the whole text)."""

    def __init__(self, data: bytes):
        if data.isascii():
            self.points, self.excess = np.zeros(0, np.int64), np.zeros(1, np.int64)
        else:
            values = np.frombuffer(data, np.uint8)
            starts = np.flatnonzero(values >= 0xC0)
            lead = values[starts]
            self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
            self.points = starts - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_bytes(self, point: int) -> int:
        """The byte at which character ``point`` starts."""
        return point + int(self.excess[np.searchsorted(self.points, point)]) if len(self.points) else point

    def to_points(self, byte: int) -> int:
        """The character that byte ``byte`` belongs to; the text's end for the end."""
        if not len(self.points):
            return byte
        before = int(np.searchsorted(self.points + self.excess[:-1], byte, "right"))
        # the last multibyte character at or before the byte may reach over it
        return max(byte - int(self.excess[before]), int(self.points[before - 1]) if before else 0)


def draws(doc_id: object, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers from the SHA-256 of the seed and the id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))


def rearranged(data: bytes, drawn: tuple[int, int, int, int], infill: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, prefix_bytes, middle_bytes, output`` of one text."""
    index = CharacterIndex(data)
    n = index.length
    if not data or drawn[2] % 100 >= infill or any(m in data for m in MARKS):
        return n, "plain", None, None, None, None, data
    first, last = sorted((drawn[0] % (n + 1), drawn[1] % (n + 1)))
    a, b = index.to_bytes(first), index.to_bytes(last)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if drawn[3] % 100 < suffix_first:
        form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return n, form, first, last - first, a, b - a, output


def fill_in_middle(docs: DataFrame, seed: int = 1, infill: int = 90, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, prefix_bytes, middle_bytes, output`` for each row.

    ``infill`` percent of the texts are cut at two characters drawn evenly and written as
    ``<P>prefix<S>suffix<M>middle`` (form 'psm') or, ``suffix_first`` percent of them, as
    ``<S>suffix<P>prefix<M>middle`` ('spm'). The others stay as they are ('plain', without lengths), and so do
    empty texts and those that hold one of the three marks already. ``n`` counts the text's characters.

    Null texts count as empty. Rows with equal ids and texts get equal results; a null id draws like an
    empty one. Other columns are ignored, and an empty table gives an empty result."""
    ship_package(docs.sparkSession)
    kinds = (pa.int64(), pa.string(), *[pa.int64()] * 4, pa.binary())
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                rows = [rearranged(t.as_py(), draws(i, seed), infill, suffix_first) for i, t in zip(part["doc_id"].to_pylist(), part["text"])]
                yield pa.record_batch([part["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names)

    rows = texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{name} long" for name in names[3:7])
    return rows.mapInArrow(run, f"doc_id {kind}, n long, form string, {longs}, output binary").withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of :func:`fill_in_middle`.

    The marks cannot stand in a rearranged text itself, so splitting at them is exact."""
    parts = F.split(output, "<[PSM]>", -1)
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(ordered)
