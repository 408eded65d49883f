"""Reshaping: wide to long, long to wide, and arrays to long rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "series", value: str = "value") -> DataFrame:
    """Each of ``cols`` becomes rows of (``name``, ``value``), NULLs kept."""
    return df.unpivot(list(ids), list(cols), name, value)


def long_to_wide(df: DataFrame, ids: Sequence[str], name: str, value: str, levels: Sequence[str], agg=F.first) -> DataFrame:
    """Cast a long table to one row per ``ids`` and one column per level.

    ``levels`` is required, so Spark needs no extra pass to discover them and the
    output schema is fixed.
    """
    return df.groupBy(*ids).pivot(name, list(levels)).agg(agg(value))


def matrix_to_long(df: DataFrame, id_col: str, array_col: str, pos: str = "pos", value: str = "value") -> DataFrame:
    """Row-major flatten of an array column with both indices."""
    return df.select(id_col, F.posexplode(array_col).alias(pos, value))
