"""Exact duplicates, with frequent texts split off before the shuffle.

Texts are compared by the SHA-256 of the text without white space. A few texts can make
up a large share of a crawl (error pages, boilerplate), and all their rows would meet in
one task. A Misra-Gries summary (``freqItems``) finds every digest above a share of all
rows; exact aggregates of just those digests give their winners, at most ``1 / share``
rows, which are broadcast, so rows of frequent texts are settled where they are read. The
remaining digests, each below that share, go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm.common import ROW, stored, texts, with_row_keys

WHITE_SPACE = " \t\n\x0b\x0c\r"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 1 / 512) -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the row with the most code points in its original text stays, then
    the one with the smallest id. Null texts count as empty, and empty and blank texts are
    equal to each other. Rows that repeat an id are counted one by one and share one decision; a
    null id sorts before every other. Other columns are ignored; an empty table gives an
    empty result."""
    digests = stored(
        texts(docs, id_col, text_col).select(
            "doc_id",
            F.length("text").alias("n_points"),
            F.sha2(F.translate("text", WHITE_SPACE, ""), 256).alias("text_sha256"),
        ),
        "digests",
    )
    frequent = digests.freqItems(["text_sha256"], share).select(F.explode(F.col("text_sha256_freqItems")).alias("text_sha256"))
    best = F.min(F.struct((-F.col("n_points")).alias("less"), F.col("doc_id").alias("id")))
    winners = stored(
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")),
        "winners",
    )
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rest = (
        marked.where(F.col("group_size").isNull())
        .withColumn("best", best.over(same_text))
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
    )
    settled = marked.where(F.col("group_size").isNotNull()).unionByName(rest)
    return settled.select(
        "doc_id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text."""
    rows = with_row_keys(docs)
    keys = rows.select(F.struct(F.col(id_col).alias("id"), ROW).alias("key"), F.col(text_col).alias("text"))
    copies = exact_duplicates(keys, "key", "text").where(~F.col("kept")).select(f"doc_id.{ROW}")
    return rows.join(copies, ROW, "left_anti").drop(ROW)
