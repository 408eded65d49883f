"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on everything the stage before it kept; its
result is written as Parquet and read again as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.common import stored
from labspark.llm.exact_dedup import drop_exact_duplicates
from labspark.llm.packing import pack_documents
from labspark.llm.pseudonyms import pseudonymize
from labspark.llm.queries import pseudonym_key
from labspark.llm.simhash import drop_near_duplicates
from labspark.llm.toxicity import drop_toxic
from labspark.session import table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced, and ``n_chars`` counted anew."""
    out = pseudonymize(docs, pseudonym_key(spark), count_col=None)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written to the shared folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
