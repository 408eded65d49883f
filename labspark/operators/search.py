"""Full-text search: an inverted index as Parquet tables, and BM25 ranking over it.

The postings are sorted by term, so a question reads only the row groups that can hold its
terms, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.articles import tokenize
from labspark.operators.text import term_counts, top_k_per_group


def write_search_index(docs: DataFrame, index_uri: str) -> None:
    """Index ``docs`` (``paper_id``, ``title``, ``text``, one row per paper) in a new folder.

    ``papers`` holds each paper's title and token count, ``postings`` a row per term and paper.
    A common term's postings are split over files, since they are also ordered by paper."""
    spark = docs.sparkSession
    tokens = docs.select("paper_id", "title", tokenize("text").alias("tokens"))
    tokens.withColumn("n_tokens", F.size("tokens")).write.parquet(f"{index_uri}/papers")
    papers = spark.read.parquet(f"{index_uri}/papers")
    postings = term_counts(papers, "paper_id", "tokens")
    order = ["term", "paper_id"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{index_uri}/postings")


def search(spark: SparkSession, index_uri: str, questions: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` best papers per question by BM25 (k1 = 1.2, b = 0.75), ties to the smaller id.

    Papers without any of a question's terms are left out."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string")
    asked = asked.select("question", F.explode(F.array_distinct(tokenize("question"))).alias("term"))
    terms = sorted({r.term for r in asked.collect()})  # as many as the questions have words

    papers = spark.read.parquet(f"{index_uri}/papers").select("paper_id", "title", "n_tokens")
    hits = spark.read.parquet(f"{index_uri}/postings").where(F.col("term").isin(terms))
    spread = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    corpus = papers.agg(F.count(F.lit(1)).alias("n_papers"), F.avg("n_tokens").alias("mean_tokens"))
    weights = asked.join(spread, "term").crossJoin(corpus)  # a row per question term

    rarity = F.log1p((F.col("n_papers") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = F.col("n_tokens") / F.col("mean_tokens")
    scored = hits.join(F.broadcast(weights), "term").join(papers, "paper_id")
    scored = scored.groupBy("question", "paper_id", "title").agg(
        F.sum(rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * length)).alias("score")
    )
    best = top_k_per_group(scored, "question", [F.desc("score"), F.asc("paper_id")], k)
    return best.select("question", F.col("rank").cast("int").alias("rank"), "paper_id", "title", "score")
