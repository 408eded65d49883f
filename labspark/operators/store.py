"""Object tables: named blobs kept current by put, remove and add-if-absent.

An object table has one row per ``object_key`` with its ``content``. All updates are
set operations keyed by the object key (anti-joins, unions and latest-row
aggregates), so each is one shuffle on the key and never a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.codes import object_key
from labspark.operators.latest import PLACE, latest_by_key, pick_rows, placed
from labspark.sources.snapshots import publish_version, read_snapshot


def with_object_key(df: DataFrame, path: str = "source_path", name: str = "object_key") -> DataFrame:
    """Add the stored key of each uploaded path (decoded last segment)."""
    return df.withColumn(name, object_key(path))


def missing_keys(incoming: DataFrame, existing: DataFrame, key: str | Sequence[str] = "object_key") -> DataFrame:
    """Rows of ``incoming`` whose key ``existing`` does not hold (a left anti-join)."""
    key = [key] if isinstance(key, str) else list(key)
    return incoming.join(existing.select(*key).distinct(), key, "left_anti")


def first_arrivals(uploads: DataFrame, batch: str = "drop_id", prefer: Sequence[str] = ("source_path", "upload_id")) -> DataFrame:
    """Per object key, the upload that an add-if-absent run per ``batch`` (in
    ascending order) would store: the earliest batch holding the key, and in it the
    greatest ``prefer`` tuple. Equal to running the batches one after another.

    Uploads from :func:`placed` are chosen by key and place alone, so their contents are not shuffled."""
    stored = PLACE in uploads.columns
    ranked = (uploads.select("object_key", batch, *prefer, PLACE) if stored else uploads).withColumn("_first", -F.col(batch))
    cols = [c for c in ranked.columns if c not in ("object_key", batch, "_first", *prefer)]
    out = latest_by_key(ranked, ["object_key"], ["_first", *prefer], cols=[batch, *cols])
    return pick_rows(uploads, out) if stored else out.drop("_first")


def ingest_new(spark: SparkSession, uploads: DataFrame, table_uri: str, batch: str = "drop_id") -> DataFrame:
    """Add-if-absent: store every key of ``uploads`` that the table does not hold yet.

    Creates the table when absent. Within ``uploads`` a key repeated across batches
    is stored from its earliest batch (greatest path, then upload id, inside it);
    keys already stored are skipped even if their content differs. Running the same
    uploads again adds nothing. Returns the rows appended.
    """
    keyed = uploads if "object_key" in uploads.columns else with_object_key(uploads)
    existing = _read_or_none(spark, table_uri)
    if existing is not None:
        keyed = missing_keys(keyed, existing)  # before the contents are shuffled
    picks = first_arrivals(keyed, batch)
    new = picks.select(
        "object_key",
        "content",
        F.length("content").cast("bigint").alias("size_bytes"),
        "source_path",
        F.col(batch).alias(f"first_{batch}"),
    )
    new.write.mode("append").parquet(table_uri)
    return new


def _read_or_none(spark: SparkSession, uri: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.parquet(uri)


def latest_puts(uploads: DataFrame, order: Sequence[str] = ("uploaded_at", "upload_id"), cols: Sequence[str] = ("content", "source_path")) -> DataFrame:
    """Replace semantics: per key, the last put in ``order`` wins."""
    keyed = uploads if "object_key" in uploads.columns else with_object_key(uploads)
    return latest_by_key(keyed, ["object_key"], list(order), cols=list(cols))


def put_objects(current: DataFrame, puts: DataFrame, order: Sequence[str] = ("uploaded_at", "upload_id")) -> DataFrame:
    """The object table after applying ``puts`` over ``current`` (same columns): a put
    replaces any older object of its key. Applying puts in any number of batches
    gives the same table."""
    both = current.unionByName(puts.select(*current.columns))
    cols = [c for c in current.columns if c not in ("object_key", *order)]
    return latest_by_key(both, ["object_key"], list(order), cols=cols)


def remove_objects(current: DataFrame, keys: DataFrame, key: str = "object_key") -> DataFrame:
    """The object table without the keys named in ``keys`` (exact match); absent keys
    are ignored and removing twice changes nothing."""
    return current.join(keys.select(F.col(key).alias("object_key")).distinct(), "object_key", "left_anti")


def apply_events(puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Replay puts and deletes in time order; per key the last event decides.

    ``puts``: object_key, time, id, content. ``deletes``: object_key, time, id. At equal
    times a put precedes a delete, then the smaller id goes first. A key whose last
    event is a delete is absent; a delete of an absent key does nothing. ``puts`` is read from
    a stored table; only keys and times are shuffled, not contents.
    """
    puts = placed(puts)
    p = puts.select("object_key", "time", F.lit(0).alias("phase"), "id", PLACE)
    d = deletes.select("object_key", "time", F.lit(1).alias("phase"), "id", F.lit(None).alias(PLACE))
    last = latest_by_key(p.unionByName(d), ["object_key"], ["time", "phase", "id", PLACE], cols=[])
    return pick_rows(puts, last.where(F.col(PLACE).isNotNull())).select(
        "object_key", "content", F.length("content").cast("bigint").alias("size_bytes"), F.col("id").alias("last_upload_id")
    )


def publish_objects(df: DataFrame, table_uri: str) -> DataFrame:
    """Publish an object table as a new complete version and return it."""
    publish_version(df, table_uri)
    return read_snapshot(df.sparkSession, table_uri)


def folder_uploads(files: DataFrame, run_id) -> DataFrame:
    """Files of a folder (``read_blobs`` shape) as uploads of one run: source_path,
    content, an upload id from the path, and the run as the batch."""
    return files.select(
        F.col("path").alias("source_path"),
        "content",
        F.xxhash64("path").alias("upload_id"),
        F.lit(run_id).cast("bigint").alias("drop_id"),
    )


def ingest_folder(spark: SparkSession, source_uri: str, table_uri: str, run_id: int = 0) -> DataFrame:
    """Add-if-absent from a folder of files: keys are base names, a key already stored
    is skipped, and within the folder the greatest path wins. Returns the rows added."""
    from labspark.sources.files import read_blobs

    return ingest_new(spark, folder_uploads(read_blobs(spark, source_uri), run_id), table_uri)
