"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it covers.

Text is first normalised by the model's compiled character map: at each position the longest
mapped prefix is replaced, and the source offset of every output byte is recorded. The merges
then run on normalised text, and the record projects each piece back to the original bytes. As no
piece crosses from a word into the space after it, words are encoded once and reused.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labspark.llm.common import texts
from labspark.session import ship_package

SPACE_MARK = "▁"
CACHED_WORDS = 400_000


def mapped_prefixes(charsmap: bytes) -> dict[bytes, bytes]:
    """The rules of a compiled character map: UTF-8 prefix -> replacement.

    The map is a double-array trie of 32-bit units behind its size, then the replacements as
    zero-ended strings; a leaf holds the position of its replacement. In a unit, bit 8
    marks a leaf below, the low byte is the label, and bits 10 up (times 256 if bit 9 is set)
    are the exclusive-or distance to the children."""
    if not charsmap:
        return {}
    (size,) = struct.unpack_from("<I", charsmap)
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    strings = charsmap[4 + size :]
    children = lambda at: at ^ ((units[at] >> 10) << ((units[at] & 512) >> 6))
    labels = np.arange(1, 256)
    rules, todo = {}, [(b"", int(children(0)))]
    while todo:
        prefix, base = todo.pop()
        near = base ^ labels
        near = near[near < len(units)]
        for at in near[(units[near] & 0x800000FF) == (near ^ base)]:
            key, below = prefix + bytes([int(at) ^ base]), int(children(at))
            if units[at] & 256:
                start = int(units[below] & 0x7FFFFFFF)
                rules[key] = strings[start : strings.index(b"\0", start)]
            todo.append((key, below))
    return rules


class SpanEncoder:
    """Encodes text as a serialized SentencePiece model does, with source offsets."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        rules = mapped_prefixes(spec.precompiled_charsmap)
        self.rules = {k.decode(): v.decode() for k, v in rules.items()}
        self.longest = max(map(len, self.rules), default=0)
        self.mapped = re.compile("[" + re.escape("".join({k[0] for k in self.rules})) + "]") if rules else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)  # for decoding
        # the merges alone: normalising is done here
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.end_id = self.merges.eos_id()
        self.by_word = not any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in proto.pieces)
        self.sizes = np.array(
            [1 if p.type == p.BYTE else len(p.piece.replace(SPACE_MARK, " ").encode()) for p in proto.pieces], "<i4"
        )
        self.words: dict[str, bytes] = {}

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """Normalised text and, for each of its byte boundaries, the source's (None: the same)."""
        out, origin, at, source = [], [np.zeros(1, np.int64)], 0, 0

        def take(piece: str, length: int, new: str | None = None) -> None:
            """Append ``piece`` as it is, or ``new`` for it; ``length`` is the source's in bytes."""
            nonlocal source
            size = len((piece if new is None else new).encode())
            steps = np.arange(1, size + 1) if new is None else np.full(size, length)
            out.append(piece if new is None else new)
            if new == "" and len(origin[-1]):  # deleted text belongs to what stands before it
                origin[-1][-1] = source + length
            origin.append(source + steps)
            source += length

        while self.mapped and (hit := self.mapped.search(text, at)):
            start = hit.start()
            key = next((text[start : start + n] for n in range(self.longest, 0, -1) if text[start : start + n] in self.rules), None)
            stop = start + len(key or " ")
            if key is None:
                take(text[at:stop], len(text[at:stop].encode()))
            else:
                take(text[at:start], len(text[at:start].encode()))
                take(key, len(key.encode()), self.rules[key])
            at = stop
        if out:
            take(text[at:], len(text[at:].encode()))
            origin = [o for o in origin if len(o)]
            text = "".join(out)
        ends = np.concatenate(origin) if out else None
        if self.squeeze and (text[:1] == " " or text[-1:] == " " or "  " in text):
            data = np.frombuffer(text.encode(), np.uint8)
            ends = np.arange(len(data) + 1) if ends is None else ends
            blank = data == 32
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            if keep.any() and blank[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            text, ends = data[keep].tobytes().decode(), np.concatenate([ends[:1], ends[1:][keep]])
        return text, ends

    def _pairs(self, texts: list[str]) -> list[bytes]:
        """For each normalised text, its pieces' (id, bytes covered) as 32-bit numbers."""
        found = self.merges.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        pairs = np.empty((counts.sum(), 2), "<i4")
        pairs[:, 0] = np.fromiter(chain.from_iterable(found), "<i4", len(pairs))
        pairs[:, 1] = self.sizes[pairs[:, 0]]
        ends = np.cumsum(counts)
        covered = np.diff(np.concatenate([[0], np.cumsum(pairs[:, 1])])[np.concatenate([[0], ends])])
        sizes = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
        for i in np.flatnonzero(covered != sizes):  # unknown characters have no piece of their own
            surfaces = self.merges.encode(texts[i], return_type="proto").pieces
            pairs[ends[i] - counts[i] : ends[i], 1] = [len(p.surface.encode()) for p in surfaces]
        data, at = pairs.tobytes(), (8 * np.concatenate([[0], ends])).tolist()
        return [data[x:y] for x, y in zip(at, at[1:])]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, its ids with the end id last, and the source byte offset at which each
        piece ends. A piece starts where the one before it ends; the end id covers nothing."""
        plain = [self.normalize(t) for t in texts]
        words = [t.split(" ") if self._splits(t) else None for t, _ in plain]
        missing = set(chain.from_iterable(w for w in words if w)).difference(self.words)
        if len(self.words) + len(missing) > CACHED_WORDS:
            self.words.clear()
            missing = set(chain.from_iterable(w for w in words if w))
        if missing:
            self.words.update(zip(missing, self._pairs([" " + w for w in missing])))
        out = []
        for source, (text, origin), split in zip(texts, plain, words):
            if split:
                data = b"".join([self.words[w] for w in split])
            else:
                data = self._pairs([" " * self.prefix + text])[0] if text else b""
            pairs = np.frombuffer(data, "<i4").reshape(-1, 2)
            ends = np.maximum(np.cumsum(pairs[:, 1]) - self.prefix, 0)
            if origin is not None:
                ends = origin[ends]
            out.append((np.append(pairs[:, 0], self.end_id), np.append(ends, len(source.encode()))))
        return out

    def _splits(self, text: str) -> bool:
        """Whether every single space starts a word, so that words can be encoded one by one."""
        edge = text[:1] in ("", " ") or text[-1] == " "
        return self.by_word and self.prefix and not (edge or "  " in text or SPACE_MARK in text)


_ENCODERS: dict[int, SpanEncoder] = {}


def encoder(model: bytes) -> SpanEncoder:
    """The encoder of a model, kept per Python process with the words it has seen."""
    key = zlib.crc32(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = SpanEncoder(model)
    return _ENCODERS[key]


def _model(df: DataFrame, model_path: str):
    ship_package(df.sparkSession)
    with open(model_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, ends``: each whole text's ids, the end id last, and the byte offset in the
    original UTF-8 text at which each piece ends. Null texts count as empty: the end id alone."""
    model = _model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(model.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                done = enc.encode(part["text"].to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(ids) for ids, _ in done])]).astype("<i4")
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x).astype("<i4")) for x in zip(*done)]
                yield pa.record_batch([part["doc_id"], *lists], ["doc_id", "ids", "ends"])

    docs = texts(docs)
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (any columns, with ``ids``) with the decoded ``text`` in place of ``ids``."""
    model = _model(encoded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model.value).library
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                text = pa.array([library.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in part["ids"]], pa.string())
                yield pa.record_batch([part[c] if c != "ids" else text for c in names], names=[c if c != "ids" else "text" for c in names])

    names = encoded.columns
    fields = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string" for f in encoded.schema]
    return encoded.mapInArrow(run, ", ".join(fields))
