"""The text-preparation jobs over the lab's tables, each a function of (spark, data_dir).

``data_dir`` holds ``documents`` (doc_id, text and more), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding) as Parquet. Tokenizer files are read from the folder in the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import exact_dedup, forest, infill, packing, paragraphs, pieces, pseudonyms, quality, simhash, toxicity, vector_join, whitening
from labspark.llm.learning import held_out
from labspark.session import table

# DuckDB form of exact_duplicate_documents().
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents),
     g AS (SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
                  count(*) OVER (PARTITION BY text_sha256) AS group_size FROM d)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g"""


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms, from ``spark.labspark.pseudonymKey``. The default is
    public, so anyone could invert pseudonyms made with it: set a key of your own."""
    return spark.conf.get("spark.labspark.pseudonymKey", "labspark")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and the number of values replaced in each."""
    return pseudonyms.pseudonymize(table(spark, data_dir, "documents"), pseudonym_key(spark))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic and its toxic spans."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_join.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate component."""
    found = simhash.simhash_groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests of both, with the
    number of source bytes that the pieces cover."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(table(spark, data_dir, "documents"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.array_max("ends").alias("n_bytes"), "ids"
    )
    decoded = pieces.decode_pieces(digests, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "n_bytes")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of more than 50 words that repeats, exactly or nearly, with the one to keep."""
    return paragraphs.repeated_passages(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's 16 strongest uncorrelated components."""
    vectors = table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the result and of the text
    restored from it."""
    found = infill.fill_in_middle(table(spark, data_dir, "documents"))
    restored = infill.restored_text(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share most word shingles."""
    return forest.similar_documents(table(spark, data_dir, "documents"))
