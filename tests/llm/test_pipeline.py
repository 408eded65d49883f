"""The corpus pipeline keeps clean documents and applies every stage's decisions."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir

from labspark.llm import exact_dedup, simhash, toxicity
from labspark.session import table


def test_stages_apply_and_keep_columns(spark):
    data = data_dir("sf0.01")
    docs = table(spark, data, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0.8 * sizes[0]
    packed = corpus_pipeline.run(spark, data)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_filters_decide_for_each_row(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(1, "same"), (1, "same"), (None, "other text"), (None, "other text"), (2, "same"), (2, "its own text"), (3, long), (3, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.drop_exact_duplicates(docs).collect()
    assert {tuple(r) for r in found} == {(1, "same"), (None, "other text"), (2, "its own text"), (3, long), (3, long + " end")} and len(found) == 5
    found = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r["text"][:9] for r in found) == ["its own t", "other tex", "same", "w0 w1 w2 "]
    # made-up texts; the last two share an id
    texts = [f"number {i} {'vile' if i % 2 else 'kind'} person" for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (500, texts[1]), (500, texts[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    assert [r["text"] for r in toxicity.drop_toxic(docs, labels).where("doc_id = 500").collect()] == [texts[0]]
