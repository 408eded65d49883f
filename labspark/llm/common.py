"""Shared pieces: tables written to the session's shared folder, and documents as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and return the written table.

    The result has no lineage: a lost executor costs no recomputation, and a table that
    is read several times is computed once. Texts and token ids take a quarter less room with
    Zstandard than with Parquet's usual compression."""
    path = work_path(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns every text operator reads, as ``doc_id`` and ``text`` (null text: empty)."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


ROW = "labspark_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, written once with a key for each row in the column ROW.

    Ids can be null, or repeated with the same or another text; a decision about one row
    must not hold for others."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")
