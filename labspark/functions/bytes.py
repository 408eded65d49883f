"""Byte-level checks that Spark has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _first_bad(b) -> int | None:
    if b is None:
        return None
    try:
        bytes(b).decode("utf-8")
        return None
    except UnicodeDecodeError as exc:
        return exc.start


@F.pandas_udf(T.LongType())
def _first_bad_byte(content: pd.Series) -> pd.Series:
    return content.map(_first_bad).astype("Int64")


def first_bad_byte(content) -> Column:
    """0-based offset of the first byte where UTF-8 decoding fails, NULL when the bytes
    are valid. Only the bytes of rows that Spark's own check finds invalid are sent
    to Python; valid rows pass a NULL."""
    c = F.col(content) if isinstance(content, str) else content
    return _first_bad_byte(F.when(~F.is_valid_utf8(c.cast("string")), c))


def decode_text(content, errors: str = "strict") -> Column:
    """Bytes as UTF-8 text. ``strict`` fails the query on invalid bytes, ``null``
    gives NULL for them, and ``replace`` turns each invalid sequence into U+FFFD."""
    c = F.col(content) if isinstance(content, str) else content
    if errors == "strict":
        return F.decode(c, "UTF-8")
    text = c.cast("string")
    if errors == "null":
        return F.when(F.is_valid_utf8(text), text)
    if errors == "replace":
        return F.make_valid_utf8(text)
    raise ValueError(errors)
