"""Delimited and JSON files as typed tables.

CSV values are read as text first and typed afterwards, so missing-value tokens
('NA', 'N/A', ...) become NULL instead of turning a numeric column into strings, and
codes with leading zeros stay strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions.codes import MISSING_TOKENS, parse_number


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: T.StructType | None = None,
    na_values: Sequence[str] = MISSING_TOKENS,
    numeric: Sequence[str] = (),
) -> DataFrame:
    """A CSV with a header row. With ``schema``, each column is read as text, NA tokens
    are nulled, then cast to the schema's type (a value that does not cast is NULL).
    Without it, columns listed in ``numeric`` become doubles and the rest stay text."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(uri)

    def clean(c: str):
        v = F.col(f"`{c}`")
        return F.when(v.isin(list(na_values)), F.lit(None)).otherwise(v)

    if schema is not None:
        decimals = (T.DoubleType, T.FloatType)
        typed = lambda f: parse_number(clean(f.name)) if isinstance(f.dataType, decimals) else clean(f.name)
        return raw.select(*[typed(f).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return raw.select(
        *[(parse_number(clean(c)) if c in numeric else clean(c)).alias(c) for c in raw.columns]
    )


def read_json(spark: SparkSession, uri: str, schema: T.StructType | None = None, multiline: bool = True) -> DataFrame:
    """JSON documents: one per file (``multiline``) or one per line."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


def parse_documents(df: DataFrame, col: str, schema: T.StructType | str | None = None, name: str = "doc") -> DataFrame:
    """Parse a JSON text column: into a struct with ``schema``, or into a VARIANT
    (NULL for invalid JSON) without one."""
    parsed = F.from_json(col, schema) if schema is not None else F.try_parse_json(col)
    return df.withColumn(name, parsed)
