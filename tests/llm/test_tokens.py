"""Packing against plain best fit, and ids against the tokenizers' own libraries."""

from __future__ import annotations

import bisect
import os
import random
import zlib

import numpy as np
import sentencepiece
from conftest import data_dir
from sentencepiece import sentencepiece_model_pb2 as schema
from tokenizers import Tokenizer

from labspark.llm.packing import pack_documents, plan_best_fit
from labspark.llm.pieces import SpanEncoder, decode_pieces, encode_pieces
from labspark.session import table

ODD = ["", " ", "  a b", "a  b ", "a\n b", "x \n\n y", "▁x y", "日本語 😀 a", "<s> </s>", "a<|endoftext|> b", "don't  'll", "tab\t x"]


def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_plan_equals_best_fit_decreasing():
    draw = random.Random(1)
    for capacity in (10, 64, 2048):
        for _ in range(30):
            counts = {draw.randint(1, capacity): draw.randint(1, 150) for _ in range(draw.randint(1, 50))}
            sequences: dict[int, list] = {}
            ranks = dict.fromkeys(counts, 0)
            for length, first, end, sequence, each, offset in plan_best_fit(counts, capacity):
                assert first == ranks[length]
                ranks[length] = end
                for r in range(end - first):
                    sequences.setdefault(sequence + r // each, []).append((offset + r % each * length, length))
            assert ranks == counts
            for items in sequences.values():
                ends = np.cumsum([n for _, n in sorted(items)])
                assert [o for o, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= capacity
            rooms: list[int] = []
            for length in sorted(counts, reverse=True):
                for _ in range(counts[length]):
                    i = bisect.bisect_left(rooms, length)
                    bisect.insort(rooms, (rooms.pop(i) if i < len(rooms) else capacity) - length)
            assert len(sequences) == len(rooms)


def test_packed_pieces_hold_the_tokenizer_s_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate([*ODD, None])], docs.schema))
    found = pack_documents(docs).toPandas()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc_id, own in found.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0], "<u4")
        own = own.sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    rows = found.sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 40)) for i in range(100)], "doc_id long, text string")
    rows = pack_documents(docs).collect()
    places = [(r["sequence_id"], r["offset"]) for r in rows]
    assert all(b[0] != a[0] or b[1] > a[1] for a, b in zip(places, places[1:]))
    assert len({s for s, _ in places}) == sum(a[0] != b[0] for a, b in zip(places, places[1:])) + 1
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)


def test_full_sequences_are_not_shuffled(spark):
    """Made-up texts of several sequences each: only what is left of them is brought together with others."""
    docs = spark.createDataFrame([(i, "word " * (3000 + i)) for i in range(9)], "doc_id long, text string")
    packed = pack_documents(docs)
    full = packed.where("length = 2048")
    assert "Exchange" not in full._jdf.queryExecution().executedPlan().toString()
    assert full.count() == full.select("sequence_id").distinct().count() == 9
    assert packed.where("length < 2048").join(full, "sequence_id").count() == 0


def test_pieces_equal_the_library_s(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], docs.schema))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoded = encode_pieces(docs, path)
    for r in encoded.collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]], add_eos=True)
        assert r["ends"] == sorted(r["ends"]) and r["ends"][-1] == len(texts[r["doc_id"]].encode())
    for r in decode_pieces(encoded.select("doc_id", "ids"), path).collect():
        assert r["text"] == library.decode(library.encode(texts[r["doc_id"]], add_eos=True))


def test_character_map_keeps_source_offsets():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto = schema.ModelProto.FromString(model())
    proto.normalizer_spec.precompiled_charsmap = schema.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    draw = random.Random(2)
    texts = ["ﬁne ①②  Ｈｅｌｌｏ　World…", "  A  ½ ", *["".join(draw.choice(" aＡﬁé́①　\n가ｶﾞß") for _ in range(20)) for _ in range(200)]]
    for squeeze in (False, True):
        proto.normalizer_spec.remove_extra_whitespaces = squeeze
        own = SpanEncoder(proto.SerializeToString())
        library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        for text, (ids, _) in zip(texts, own.encode(texts)):
            assert ids.tolist() == library.encode(text, add_eos=True)
        ends = own.encode(texts[:1])[0][1].tolist()
        assert ends[:3] == [5, 6, 9] if not squeeze else ends[:2] == [5, 6]
