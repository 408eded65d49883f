"""Column expressions that clean the codes, names and values written by data feeds.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and are pushed next to the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "missing" in a CSV value column (the pandas default NA list).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


# A decimal number as text. Java's parser would also take '12d', '0x1p3', 'NAN' and 'Infinity'.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_code(c) -> Column:
    """Normalize a region code as feeds write it.

    Surrounding spaces are removed, and an all-digit code of one or four characters
    regains its lost leading zero ('1003' -> '01003', '6' -> '06'). Codes stay strings.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike("^([0-9]|[0-9]{4})$"), F.concat(F.lit("0"), t)).otherwise(t)


def source_name(c) -> Column:
    """A feed name compared without case or surrounding spaces."""
    return F.lower(F.trim(_col(c)))


def parse_number(c) -> Column:
    """A CSV text value read as a double: NULL for missing tokens and for non-numbers."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_bad_number(c) -> Column:
    """True when a CSV text value is neither a missing token nor a number."""
    raw = _col(c)
    return (
        raw.isNotNull()
        & ~raw.isin(MISSING_TOKENS)
        & ~F.trim(raw).rlike(DECIMAL_NUMBER)
    )


def decode_escapes(c) -> Column:
    """Decode %XX escapes as UTF-8, leaving '+' and stray '%' signs untouched."""
    raw = _col(c)
    plain = F.replace(F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(plain), raw)


def object_key(path) -> Column:
    """The stored key of an uploaded file: the last '/'-separated segment of its
    decoded path. Case and white space are kept."""
    return F.substring_index(decode_escapes(path), "/", -1)


def folder_of(path) -> Column:
    """The raw part of a path before its last '/', or '' when there is none."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/[^/]*$", 1)


def base_name(path) -> Column:
    """The raw last '/'-separated segment of a path (no unescaping)."""
    return F.substring_index(_col(path), "/", -1)


def week_start(c) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
