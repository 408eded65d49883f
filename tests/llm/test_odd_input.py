"""Every text operator on nulls, empty and long texts, repeated rows, clashing columns and no rows."""

from __future__ import annotations

import os

import pytest

from labspark.llm import exact_dedup, packing, paragraphs, pieces, pseudonyms, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, start int, length string, ids int, label int, score string, found int, component string, text_sha256 int"
TEXTS = [None, "", "   \n\t", "one", "one", "word " * 60_000, "x" * 100_000, "a b c d e f", "mixed | 12 ***"]
LABELS = [(3, 1, 0), (4, 0, 1), (7, None, None), (None, 1, 1), (99, 0, 0)]


def documents(spark, texts):
    rows = [(i, t, 1, "x", 2, 3, "y", 4, "z", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def operators(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    return {
        "exact": exact_dedup.exact_duplicates,
        "drop exact": exact_dedup.drop_exact_duplicates,
        "simhash": simhash.simhash_groups,
        "drop near": simhash.drop_near_duplicates,
        "pseudonyms": lambda d: pseudonyms.pseudonymize(d, "key"),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity(d, labels)),
        "drop toxic": lambda d: toxicity.drop_toxic(d, labels),
        "quality": lambda d: quality.score_quality(d, quality.train_quality(d, labels)),
        "packing": packing.pack_documents,
        "pieces": lambda d: pieces.encode_pieces(d, os.path.join(folder, "piece_bpe_32k.model")),
    }


@pytest.mark.parametrize("name", ["exact", "simhash", "pseudonyms", "toxicity", "quality", "pieces"])
def test_one_row_per_document(spark, name):
    found = operators(spark)[name](documents(spark, TEXTS)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(TEXTS)))


@pytest.mark.parametrize("name", ["drop exact", "drop near", "drop toxic", "pseudonyms"])
def test_other_columns_are_kept(spark, name):
    docs = documents(spark, TEXTS)
    found = operators(spark)[name](docs)
    assert found.columns[: len(docs.columns)] == docs.columns
    assert all(r["found"] == 4 and r["component"] == "z" for r in found.collect())


@pytest.mark.parametrize("name", ["exact", "drop exact", "simhash", "drop near", "pseudonyms", "toxicity", "quality", "packing", "pieces"])
def test_empty_table(spark, name):
    assert operators(spark)[name](documents(spark, [])).collect() == []


def test_paragraphs_of_empty_and_odd_tables(spark):
    assert paragraphs.repeated_passages(documents(spark, [])).collect() == []
    found = paragraphs.repeated_passages(documents(spark, [*TEXTS, "word " * 60_000]))
    assert sorted((r["doc_id"], r["kept"]) for r in found.collect()) == [(5, True), (9, False)]
