"""Text jobs over the article corpus: tokens, embeddings, TF-IDF, topics, word
statistics and per-article maps.

The corpus is the latest parsable upload of each paper. Tokens are lower-cased runs
of Unicode letters computed by a JVM regular expression.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions.articles import article_text, parse_articles, tokenize
from labspark.functions.codes import utc_date
from labspark.operators.latest import PLACE, latest_by_key, pick_rows, placed
from labspark.operators.network import collaboration_rank
from labspark.operators.related import related_documents
from labspark.operators.search import search, write_search_index
from labspark.operators.text import (
    embed_documents,
    map_documents,
    similar_words as nearest_words,
    tfidf,
    top_k,
    topic_model,
    train_word2vec,
    word_counts,
    word_vectors,
)
from labspark.plans.corpus import article_candidates
from labspark.session import table, work_path


TEXT_FIELDS = ("title", "authors", "abstract_texts", "body_texts")


def latest_articles(spark: SparkSession, data_dir: str, fields: tuple[str, ...]) -> DataFrame:
    """Latest parsable upload per paper: paper_id, uploaded_at and only the named fields."""
    order = ["uploaded_at", "upload_id"]
    files = placed(table(spark, data_dir, "article_files").select(*order, "content"))
    # broken files share the null id and go last: a filter before the choice would parse every file twice
    last = latest_by_key(parse_articles(files, keep=[*order, PLACE]), ["paper_id"], [*order, PLACE], cols=["parse_ok"])
    return parse_articles(pick_rows(files, last.where("parse_ok")), keep=order).select("paper_id", *order, *fields)


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parsable upload per paper: paper_id, uploaded_at, fields, text, tokens."""
    latest = latest_articles(spark, data_dir, TEXT_FIELDS)
    return latest.withColumn("text", article_text()).withColumn("tokens", tokenize("text"))


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lower-case word tokens of every article."""
    a = articles(spark, data_dir)
    return a.select("paper_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """Where models of the corpus as it is now are saved: new uploads lead to another folder."""
    uploads = table(spark, data_dir, "article_files")
    state = uploads.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("upload_id", "uploaded_at", "size_bytes"))).first()
    tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{state[0]}|{state[1]}".encode()).hexdigest()[:12]
    return work_path(spark, "word2vec", tag)


def _saved_models(spark: SparkSession, folder: str) -> list[str]:
    """Complete saved models under ``folder`` (those whose metadata was committed)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "metadata/_SUCCESS")):
            out.append(st.getPath().toString())
    return sorted(out)


def written_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`article_tokens`, written first: jobs that read them several times parse the articles once."""
    path = work_path(spark, "article_tokens", fresh=True)
    article_tokens(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


PART_TOKENS = 4_000_000


def word2vec_model(spark: SparkSession, data_dir: str, tokens: DataFrame | None = None) -> Word2VecModel:
    """The corpus embedding (100 dimensions, window 5, min count 5, seed 0); trained
    once for each state of the corpus and saved under the shared folder for reuse. A save
    that did not finish is ignored and a new one is written beside it. It is trained in at least 4 parts, and in
    one for each ``PART_TOKENS`` tokens of a larger corpus. ``tokens`` saves parsing the articles again."""
    folder = _model_path(spark, data_dir)
    saved = _saved_models(spark, folder)
    if saved:
        return Word2VecModel.load(saved[-1])
    tokens = tokens or written_tokens(spark, data_dir)
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    model = train_word2vec(tokens.orderBy("paper_id"), "tokens", partitions=max(4, -(-total // PART_TOKENS)))
    model.save(f"{folder}/model-{uuid.uuid4().hex}")
    return model


def article_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 100-dimensional vector per vocabulary word, with its corpus count; the table is also
    kept under the shared folder."""
    tokens = written_tokens(spark, data_dir)
    model = word2vec_model(spark, data_dir, tokens)
    counts = word_counts(tokens, "paper_id", "tokens").select(F.col("token").alias("word"), "n")
    path = work_path(spark, "word_vectors", fresh=True)
    word_vectors(model).join(counts, "word").select("word", "n", "vector").write.parquet(path)
    return spark.read.parquet(path)


def default_probes(tokens: DataFrame, n: int = 5, min_length: int = 6) -> DataFrame:
    """Probe words taken from the articles' ``tokens``: the ``n`` most frequent words of at least
    ``min_length`` letters."""
    wc = word_counts(tokens, "paper_id", "tokens").where(F.length("token") >= min_length)
    return wc.orderBy(F.desc("n"), F.asc("token")).limit(n).select(F.col("token").alias("probe"))


def similar_words(spark: SparkSession, data_dir: str, probes: list[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` nearest vocabulary words by cosine to each probe word."""
    tokens = written_tokens(spark, data_dir) if probes is None else None
    vec = word_vectors(word2vec_model(spark, data_dir, tokens))
    p = default_probes(tokens) if probes is None else spark.createDataFrame([(w,) for w in probes], "probe string")
    return nearest_words(vec, p, k).select("probe", "rank", "word", "similarity")


def article_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article as the mean of its word vectors (unknown words count in the mean)."""
    tokens = written_tokens(spark, data_dir)
    vectors = word_vectors(word2vec_model(spark, data_dir, tokens))
    return embed_documents(tokens, "paper_id", "tokens", vectors)


def article_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency times inverse document frequency per (article, term).

    Term, document and article counts each read the tokens."""
    return tfidf(written_tokens(spark, data_dir), "paper_id", "tokens")


def related_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` other articles most similar to each article by the cosine of their word weights, for
    reading recommendations."""
    return related_documents(article_tfidf(spark, data_dir), "paper_id", k).withColumnRenamed("related", "related_id")


def article_topics(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 0, top_terms: int = 10) -> DataFrame:
    """An 8-topic LDA on word counts: per-article topic weights, written under the shared folder
    beside a table of each topic's heaviest terms."""
    weights, terms = topic_model(article_tokens(spark, data_dir), "paper_id", "tokens", k, seed, top_terms=top_terms)
    base = work_path(spark, "article_topics", fresh=True)
    terms.write.parquet(f"{base}/top_terms")
    weights.write.parquet(f"{base}/weights")
    return spark.read.parquet(f"{base}/weights")


def word_frequencies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, with the number of articles using each."""
    wc = word_counts(article_tokens(spark, data_dir), "paper_id", "tokens")
    return top_k(wc, [F.desc("n"), F.asc("token")], k).select("rank", "token", "n", "n_articles")


def distinct_words_estimate(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct words per upload month and over the whole corpus.

    Each month is one HyperLogLog sketch built map-side; the corpus figure merges the
    month sketches instead of rescanning tokens.
    """
    a = articles(spark, data_dir).select(F.date_format(utc_date("uploaded_at"), "yyyy-MM").alias("month"), "tokens")
    per = a.select("month", F.posexplode_outer("tokens").alias("i", "t")).groupBy("month").agg(
        F.count_if(F.coalesce("i", F.lit(0)) == 0).alias("n_articles"), F.hll_sketch_agg("t", lg_k).alias("sk")
    )
    total = per.agg(
        F.lit("all").alias("month"), F.sum("n_articles").cast("bigint").alias("n_articles"),
        F.hll_union_agg("sk", True).alias("sk"),
    )
    both = per.unionByName(total)
    return both.select(
        "month", "n_articles", F.coalesce(F.hll_sketch_estimate("sk").cast("double"), F.lit(0.0)).alias("distinct_tokens")
    )


SUMMARY_TYPE = T.StructType(
    [
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("n_distinct", T.IntegerType()),
        T.StructField("longest", T.StringType()),
        T.StructField("n_paragraphs", T.IntegerType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def article_size_stats(tokens, n_paragraphs: int, n_chars: int) -> dict:
    """Size statistics of one article (the per-article function of
    :func:`article_summary_map`)."""
    distinct = set(tokens)
    return {
        "n_tokens": len(tokens),
        "n_distinct": len(distinct),
        "longest": min(distinct, key=lambda t: (-len(t), t), default=None),
        "n_paragraphs": n_paragraphs,
        "n_chars": n_chars,
    }


def article_summary_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-article Python function applied to every article, keeping its key. Only the
    tokens go to Python; what Spark can count, it counts."""
    count = lambda paragraphs: F.coalesce(F.size(paragraphs), F.lit(0))
    a = articles(spark, data_dir).select(
        "paper_id",
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
        (count("abstract_texts") + count("body_texts")).alias("n_paragraphs"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
    )
    return map_documents(a, ["tokens", "n_paragraphs", "n_chars"], article_size_stats, SUMMARY_TYPE, ["paper_id"])


def author_name(author: str) -> Column:
    """First and last name of an author struct, trimmed and in lower case."""
    return F.trim(F.concat_ws(" ", F.lower(F.trim(f"{author}.first")), F.lower(F.trim(f"{author}.last"))))


def article_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``paper_id, author, country`` for each named author of each article."""
    a = latest_articles(spark, data_dir, ("authors",)).select("paper_id", F.explode_outer("authors").alias("au"))
    return a.select("paper_id", author_name("au").alias("author"), F.col("au.affiliation.location.country").alias("country")).where(F.col("author") != "")


def author_collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by their standing in the co-author network: number of co-authors and PageRank."""
    ranks = collaboration_rank(article_authors(spark, data_dir), "paper_id", "author")
    return ranks.withColumnRenamed("n_linked", "n_coauthors")


def author_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and distinct affiliation countries per normalized author name."""
    return article_authors(spark, data_dir).groupBy("author").agg(
        F.countDistinct("paper_id").alias("n_articles"), F.countDistinct("country").alias("n_countries")
    )


def cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works in the articles' reference lists and how many articles cite each.

    Titles are compared by their words and numbers, so case, punctuation and spacing do not
    split a work; references without a title are left out."""
    refs = latest_articles(spark, data_dir, ("references",)).select("paper_id", F.explode_outer("references").alias("r"))
    words = F.regexp_extract_all(F.lower("r.title"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    refs = refs.select("paper_id", F.array_join(words, " ").alias("work"), "r.year", F.lower(F.trim("r.venue")).alias("venue"))
    return refs.where(F.col("work") != "").groupBy("work").agg(
        F.countDistinct("paper_id").alias("n_articles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("venue").alias("n_venues"),
    )


QUESTIONS = ("incubation period of the virus", "Vaccine efficacy and safety", "mask transmission risk")


def article_search(spark: SparkSession, data_dir: str, questions: tuple[str, ...] = QUESTIONS, k: int = 20) -> DataFrame:
    """Index the newest text of every paper from both delivery routes and answer ``questions``
    with the ``k`` best-matching papers each. The index stays under the shared folder."""
    docs = latest_by_key(
        article_candidates(spark, data_dir), ["paper_id"], ["time", "route_pref", "id", "pos"], cols=["title", "text"]
    )
    index = work_path(spark, "article_search", fresh=True)
    write_search_index(docs, index)
    return search(spark, index, questions, k)
