"""Files as tables: whole binary files, listings and text lines.

Any URI Spark can read works (local or shared paths, ``s3a://``, ...). A file table
has the columns of Spark's ``binaryFile`` source: ``path``, ``modificationTime``,
``length`` and ``content``. Tables that already hold file bytes (such as an upload
log) can be turned into the same shape with :func:`as_file_table`, so every step
below runs the same way on both.

Spark's file listing skips empty files and names starting with '_' or '.'.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.codes import base_name
from labspark.operators.latest import latest_stored_rows


def read_blobs(spark: SparkSession, uri: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """One row per file under ``uri``: path, modificationTime, length, content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri)


def list_files(spark: SparkSession, uri: str, prefix: str | None = None, recursive: bool = True) -> DataFrame:
    """Paths, base names and sizes under ``uri``; the file bytes are never read
    (``content`` is pruned from the scan). ``prefix`` is compared with the path below ``uri``."""
    files = read_blobs(spark, uri, recursive=recursive).select("path", "length")
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    return listing(files, f"{root.rstrip('/')}/{prefix.lstrip('/')}" if prefix else None, recursive=True)


def as_file_table(df: DataFrame, path: str, content: str, modified: str, tie_break: str | None = None) -> DataFrame:
    """View a stored table of file bytes as a folder: per path, the latest write
    (``modified``, then ``tie_break``) is the file's content."""
    order = [modified] + ([tie_break] if tie_break else [])
    latest = latest_stored_rows(df.select(path, content, *order), [path], order)
    out = latest.select(
        F.col(path).alias("path"),
        F.col(modified).alias("modificationTime"),
        F.length(content).cast("bigint").alias("length"),
        F.col(content).alias("content"),
        *([F.col(tie_break)] if tie_break else []),
    )
    return out


def glob_regex(glob: str) -> str:
    """A case-sensitive Java regex for a file-name glob ('*', '?', '[...]')."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def match_name(path: Column | str, glob: str) -> Column:
    """True when the last path segment matches ``glob``."""
    return base_name(path).rlike(glob_regex(glob))


def listing(files: DataFrame, prefix: str | None = None, recursive: bool = True) -> DataFrame:
    """Files whose path starts with ``prefix``; without ``recursive`` only those with
    no '/' after the prefix. Adds the raw base ``name``."""
    out = files
    if prefix:
        out = out.where(F.col("path").startswith(prefix))
        if not recursive:
            rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
            out = out.where(~rest.contains("/"))
    return out.select("path", base_name("path").alias("name"), "length")


def lines_from_blobs(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Split each file into lines: bytes decoded as UTF-8 (invalid sequences become
    U+FFFD), lines ended by '\\n', '\\r\\n' or '\\r'. A final terminator adds no
    empty line and an empty file gives no row. Returns path, line_no (0-based), line.
    """
    text = F.make_valid_utf8(F.col(content).cast("string"))
    parts = F.split(text, r"\r\n|\r|\n", -1)
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(F.col(path).alias("path"), F.posexplode(parts).alias("line_no", "line")).select(
        "path", F.col("line_no").cast("bigint"), "line"
    )


def read_lines(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """One row per text line of every file under ``uri`` (see :func:`lines_from_blobs`)."""
    return lines_from_blobs(read_blobs(spark, uri, glob=glob))
