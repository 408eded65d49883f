"""Article corpus jobs: uploaded files and bulk archives to tables, object tables kept
current, and ingest monitoring.

Uploaded files (``article_files``) are treated as a folder of files: the latest upload
of a path is that file's content. Bulk archives (``article_archives``) are unpacked on
executors into one row per member. Published results are new versions of tables
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.articles import article_text, is_article, parse_articles, parse_json, utf8_text
from labspark.functions.bytes import first_bad_byte
from labspark.functions.codes import folder_of, object_key
from labspark.operators.latest import latest_by_key, latest_stored_rows, placed
from labspark.operators.store import apply_events, ingest_new, latest_puts, missing_keys, publish_objects, remove_objects, with_object_key
from labspark.session import ship_package, table, work_path
from labspark.sources.archives import peek_archives, regular_members, unpack_archives
from labspark.sources.files import as_file_table, lines_from_blobs, listing, match_name
from labspark.sources.snapshots import publish_version, read_snapshot


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "article_files")


def upload_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploads seen as a folder: per path, its latest upload (time, then id)."""
    return as_file_table(uploads(spark, data_dir), "source_path", "content", "uploaded_at", "upload_id")


def object_key_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored object key and raw folder of each uploaded path."""
    return uploads(spark, data_dir).select(
        "upload_id", object_key("source_path").alias("object_key"), folder_of("source_path").alias("folder")
    )


def utf8_decode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: is the content well-formed UTF-8, its length in code points, and
    the offset of the first bad byte."""
    ship_package(spark)
    f = uploads(spark, data_dir).select("upload_id", "content")
    text = utf8_text("content")
    return f.select(
        "upload_id",
        text.isNotNull().alias("valid"),
        F.char_length(text).cast("bigint").alias("n_chars"),
        first_bad_byte("content").alias("first_bad_byte"),
    )


def article_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main fields of every uploaded article; all NULL when it does not parse."""
    parsed = parse_articles(uploads(spark, data_dir).select("upload_id", "content"), keep=["upload_id"])
    abstract = F.when(F.size("abstract_texts") > 0, F.concat_ws("\n", "abstract_texts"))
    return parsed.select(
        "upload_id",
        "parse_ok",
        "paper_id",
        "title",
        "n_authors",
        "first_author_last",
        abstract.alias("abstract"),
        "n_body_paragraphs",
        "n_bib_entries",
    )


def article_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file (latest upload per path) as text lines."""
    return lines_from_blobs(upload_folder(spark, data_dir))


def upload_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploads seen as a folder, with byte length and SHA-256 computed before the
    latest-per-path step, so only digests (not file bytes) are shuffled."""
    f = uploads(spark, data_dir).select(
        F.col("source_path").alias("path"),
        "uploaded_at",
        "upload_id",
        F.length("content").cast("bigint").alias("length"),
        F.sha2("content", 256).alias("sha256"),
    )
    return latest_by_key(f, ["path"], ["uploaded_at", "upload_id"], cols=["length", "sha256"])


def blob_listing(spark: SparkSession, data_dir: str, glob: str = "*.json") -> DataFrame:
    """Whole files whose name matches ``glob`` (case-sensitive): path, length, SHA-256."""
    files = upload_digests(spark, data_dir).where(match_name("path", glob))
    return files.select("path", "length", "sha256", "upload_id")


BLOB_LISTING_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY uploaded_at DESC, upload_id DESC) AS rn
                          FROM article_files) WHERE rn = 1)
SELECT source_path AS path, CAST(octet_length(content) AS BIGINT) AS length, sha256(content) AS sha256, upload_id
FROM f WHERE regexp_matches(source_path, '/?[^/]*\\.json$')
"""


def object_listing(spark: SparkSession, data_dir: str, prefix: str = "/shared/incoming/", recursive: bool = True) -> DataFrame:
    """Files under a path prefix with raw base names and sizes."""
    return listing(upload_digests(spark, data_dir), prefix, recursive)


OBJECT_LISTING_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY uploaded_at DESC, upload_id DESC) AS rn
                          FROM article_files) WHERE rn = 1)
SELECT source_path AS path, regexp_extract(source_path, '[^/]*$') AS name, CAST(octet_length(content) AS BIGINT) AS length
FROM f WHERE starts_with(source_path, '/shared/incoming/')
"""


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "article_archives")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-file members of every archive with position, size and SHA-256."""
    members = regular_members(unpack_archives(archives(spark, data_dir), ["archive_id", "archive_path"]))
    return members.select(
        "archive_id",
        "archive_path",
        "member_index",
        "name",
        F.length("content").cast("bigint").alias("size"),
        F.sha2("content", 256).alias("sha256"),
    )


def archive_peek(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` regular files of each archive."""
    members = peek_archives(archives(spark, data_dir), ["archive_id"], n=n)
    return members.select(
        "archive_id", "rank", "member_index", "name", F.length("content").cast("bigint").alias("size"),
        F.sha2("content", 256).alias("sha256"),
    )


def _is_json_name(name) -> F.Column:
    return F.lower(F.col(name)).endswith(".json")


def corpus_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: entries by kind and parse outcome, for delivery monitoring."""
    arch = archives(spark, data_dir)
    members = unpack_archives(arch, ["archive_id"]).where(F.col("kind") != "error")
    members = members.select(
        "archive_id",
        "is_file",
        (F.col("is_file") & _is_json_name("name")).alias("is_json"),
        F.length("content").alias("nbytes"),
        parse_json("content").alias("v"),
    ).withColumn("ok", F.col("is_json") & is_article("v"))
    agg = members.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("is_file"), 1)).alias("n_regular"),
        F.count(F.when(F.col("is_json"), 1)).alias("n_json"),
        F.count(F.when(F.col("ok"), 1)).alias("n_parsed"),
        F.coalesce(F.sum(F.when(F.col("is_file"), F.col("nbytes"))), F.lit(0)).cast("bigint").alias("bytes_regular"),
        F.countDistinct(F.when(F.col("ok"), F.try_variant_get("v", "$.paper_id", "string"))).alias("n_distinct_papers"),
    )
    out = arch.select("archive_id", "archive_path").join(agg, "archive_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "archive_id",
        "archive_path",
        *[F.coalesce(c, z).alias(c) for c in ("n_entries", "n_regular", "n_json", "n_parsed")],
        (F.coalesce("n_json", z) - F.coalesce("n_parsed", z)).alias("n_failed"),
        F.coalesce("bytes_regular", z).alias("bytes_regular"),
        F.coalesce("n_distinct_papers", z).alias("n_distinct_papers"),
    )


def failure_reason(content: str = "content") -> F.Column:
    """Why bytes are not an article: 'empty', 'invalid_utf8', 'invalid_json' or
    'not_article'."""
    return (
        F.when(F.length(content) == 0, "empty")
        .when(utf8_text(content).isNull(), "invalid_utf8")
        .when(parse_json(content).isNull(), "invalid_json")
        .otherwise("not_article")
    )


ARCHIVE_ARTICLE_FIELDS = ["parse_ok", "paper_id", "title", "n_authors", "n_body_paragraphs", "size_bytes", "reason"]


def archive_articles(archive_rows: DataFrame) -> DataFrame:
    """Parse the regular '*.json' members of archives (one row per archive and member
    name, the last entry of a repeated name), with ``parse_ok``, the main fields,
    ``size_bytes`` and a failure reason. An archive that cannot be read to its end also
    gives a failed row without a member name.

    Members are parsed where they are unpacked and only the parsed fields go through
    the last-entry-per-name aggregate, so member bytes are never shuffled."""
    members = unpack_archives(archive_rows, ["archive_path"])
    members = members.where((F.col("is_file") & _is_json_name("name")) | (F.col("kind") == "error")).select(
        "archive_path", F.col("name").alias("member_name"), "member_index", "content", "error"
    )
    parsed = parse_articles(members, keep=["archive_path", "member_name", "member_index", "content", "error"])
    parsed = parsed.select(
        "archive_path", "member_name", "member_index", "parse_ok", "paper_id", "title", "n_authors",
        "n_body_paragraphs", F.length("content").cast("bigint").alias("size_bytes"),
        F.when(~F.col("parse_ok"), F.coalesce("error", failure_reason("content"))).alias("reason"),
    )
    return latest_by_key(parsed, ["archive_path", "member_name"], ["member_index"], cols=ARCHIVE_ARTICLE_FIELDS)


ARTICLE_COLUMNS = ["archive_path", "member_name", "member_index", "paper_id", "title", "n_authors", "n_body_paragraphs", "size_bytes"]


def latest_archives(arch: DataFrame) -> DataFrame:
    """One archive per path: the latest fetch (time, then id). The winners are chosen
    on ids alone and the archive rows kept by a semi-join, so archive bytes never
    pass through the aggregate (and are not shuffled when the id list is small
    enough to broadcast)."""
    winners = latest_by_key(arch.select("archive_path", "fetched_at", "archive_id"), ["archive_path"], ["fetched_at", "archive_id"], cols=[])
    return arch.join(winners.select("archive_id"), "archive_id", "left_semi")


def stored_articles(members: DataFrame) -> DataFrame:
    """The article table among written archive members."""
    return members.where("parse_ok").select(*ARTICLE_COLUMNS)


def quarantined_members(members: DataFrame) -> DataFrame:
    """The quarantine among written archive members: what failed, and why."""
    return members.where(~F.col("parse_ok")).select("archive_path", "member_name", "reason")


def ingest_archives(arch: DataFrame, table_uri: str) -> DataFrame:
    """Unpack, decode and parse the latest fetch of every archive path and publish the
    outcome of every member as a new version. Each archive is unpacked once;
    :func:`stored_articles` and :func:`quarantined_members` read the two parts.
    Rerunning over the same archives publishes the same rows."""
    publish_version(archive_articles(latest_archives(arch)), table_uri)
    return read_snapshot(arch.sparkSession, table_uri)


def archive_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article table from every archive; unreadable archives and '.json' members are quarantined."""
    return stored_articles(ingest_archives(archives(spark, data_dir), work_path(spark, "archive_corpus", fresh=True)))


def article_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed articles from both routes, with delivery time and tie-break order."""
    f = parse_articles(
        uploads(spark, data_dir).select("upload_id", "uploaded_at", "source_path", "content"),
        keep=["upload_id", "uploaded_at", "source_path", "content"],
    ).where("parse_ok")
    files = f.select(
        "paper_id",
        F.col("uploaded_at").alias("time"),
        F.lit(1).alias("route_pref"),
        F.col("upload_id").alias("id"),
        F.lit(-1).alias("pos"),
        F.lit("file").alias("route"),
        F.col("source_path").alias("origin"),
        "title",
        "n_body_paragraphs",
        F.sha2("content", 256).alias("sha256"),
        article_text().alias("text"),
        "authors",
    )
    arch = archives(spark, data_dir)
    members = regular_members(unpack_archives(arch, ["archive_id", "archive_path", "fetched_at"]))
    members = parse_articles(
        members.where(_is_json_name("name")),
        keep=["archive_id", "archive_path", "fetched_at", "member_index", "name", "content"],
    ).where("parse_ok")
    from_arch = members.select(
        "paper_id",
        F.col("fetched_at").alias("time"),
        F.lit(0).alias("route_pref"),
        F.col("archive_id").alias("id"),
        F.col("member_index").alias("pos"),
        F.lit("archive").alias("route"),
        F.concat(F.col("archive_path"), F.lit("!"), F.col("name")).alias("origin"),
        "title",
        "n_body_paragraphs",
        F.sha2("content", 256).alias("sha256"),
        article_text().alias("text"),
        "authors",
    )
    return files.unionByName(from_arch)


def article_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per paper from both delivery routes: the latest candidate wins (a loose
    file on ties), with the number of routes holding the paper. Bytes are hashed
    before the shuffle, so only the digest travels."""
    cand = article_candidates(spark, data_dir)
    win = cand.groupBy("paper_id").agg(
        F.max(F.struct("time", "route_pref", "id", "pos", "route", "origin", "title", "n_body_paragraphs", "sha256")).alias("w"),
        F.countDistinct("route").cast("int").alias("n_routes"),
    )
    out = win.select("paper_id", "w.route", "w.origin", "w.title", "w.n_body_paragraphs", "n_routes", "w.sha256")
    uri = work_path(spark, "article_catalog", fresh=True)
    publish_version(out, uri)
    return read_snapshot(spark, uri)


def catalog_articles(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """``paper_id`` and ``fields`` of the document that :func:`article_catalog` chooses for each paper."""
    return latest_by_key(article_candidates(spark, data_dir), ["paper_id"], ["time", "route_pref", "id", "pos"], cols=list(fields)).select("paper_id", *fields)


def new_object_keys(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01T00:00:00Z") -> DataFrame:
    """Keys of uploads at or after ``cutoff`` that no earlier upload holds."""
    t = F.lit(dt.datetime.fromisoformat(cutoff.replace("Z", "+00:00"))).cast("timestamp")
    f = with_object_key(uploads(spark, data_dir).select("upload_id", "uploaded_at", "source_path"))
    existing = f.where(F.col("uploaded_at") < t)
    incoming = latest_by_key(f.where(F.col("uploaded_at") >= t), ["object_key"], ["source_path", "upload_id"], cols=[])
    return missing_keys(incoming, existing).select("object_key", "source_path", "upload_id")


NEW_KEYS_SQL = """
WITH f AS (SELECT *, regexp_extract(url_decode(replace(source_path, '+', '%2B')), '[^/]*$') AS object_key FROM article_files),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY source_path DESC, upload_id DESC) AS rn
                     FROM f WHERE uploaded_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00') WHERE rn = 1)
SELECT object_key, source_path, upload_id FROM i
WHERE object_key NOT IN (SELECT object_key FROM f WHERE uploaded_at < TIMESTAMPTZ '2021-01-01 00:00:00+00')
"""


def file_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object table built by an add-if-absent run over the upload drops; another run
    over the same drops would add nothing."""
    target = work_path(spark, "file_corpus", fresh=True)
    files = placed(uploads(spark, data_dir).select("upload_id", "drop_id", "source_path", "content"))
    ingest_new(spark, files, target)
    return spark.read.parquet(target)


FILE_INGEST_SQL = """
WITH f AS (SELECT *, regexp_extract(url_decode(replace(source_path, '+', '%2B')), '[^/]*$') AS object_key FROM article_files)
SELECT object_key, content, CAST(octet_length(content) AS BIGINT) AS size_bytes, source_path, drop_id AS first_drop_id
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY drop_id, source_path DESC, upload_id DESC) AS rn FROM f)
WHERE rn = 1
"""


def object_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads applied as replacing puts, published as a new table version."""
    puts = latest_stored_rows(with_object_key(uploads(spark, data_dir)), ["object_key"], ["uploaded_at", "upload_id"])
    table_df = puts.select(
        "object_key", "content", F.length("content").cast("bigint").alias("size_bytes"), "upload_id", "source_path"
    )
    return publish_objects(table_df, work_path(spark, "object_put", fresh=True))


OBJECT_PUT_SQL = """
WITH f AS (SELECT *, regexp_extract(url_decode(replace(source_path, '+', '%2B')), '[^/]*$') AS object_key FROM article_files)
SELECT object_key, content, CAST(octet_length(content) AS BIGINT) AS size_bytes, upload_id, source_path
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) AS rn FROM f)
WHERE rn = 1
"""


def object_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object table (latest put per key) without the keys that removal requests
    name exactly; published as a new version."""
    sized = uploads(spark, data_dir).select(
        "source_path", "uploaded_at", "upload_id", F.length("content").cast("bigint").alias("size_bytes")
    )
    current = latest_puts(sized, cols=["size_bytes"]).select("object_key", "upload_id", "size_bytes")
    kept = remove_objects(current, table(spark, data_dir, "object_removals"))
    return publish_objects(kept, work_path(spark, "object_remove", fresh=True))


OBJECT_REMOVE_SQL = """
WITH f AS (SELECT *, regexp_extract(url_decode(replace(source_path, '+', '%2B')), '[^/]*$') AS object_key FROM article_files),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) AS rn FROM f) WHERE rn = 1)
SELECT object_key, upload_id, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM p WHERE object_key NOT IN (SELECT object_key FROM object_removals)
"""


def object_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads (puts) and removal requests (deletes) replayed in time order, published
    as a new version of the object table."""
    f = with_object_key(uploads(spark, data_dir))
    puts = f.select("object_key", F.col("uploaded_at").alias("time"), F.col("upload_id").alias("id"), "content")
    dels = table(spark, data_dir, "object_removals").select(
        "object_key", F.col("requested_at").alias("time"), F.col("removal_id").alias("id")
    )
    return publish_objects(apply_events(puts, dels), work_path(spark, "object_sync", fresh=True))


OBJECT_SYNC_SQL = """
WITH f AS (SELECT *, regexp_extract(url_decode(replace(source_path, '+', '%2B')), '[^/]*$') AS object_key FROM article_files),
e AS (SELECT object_key, uploaded_at AS t, 0 AS phase, upload_id AS id, content, true AS is_put FROM f
      UNION ALL SELECT object_key, requested_at, 1, removal_id, NULL, false FROM object_removals),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY t DESC, phase DESC, id DESC) AS rn FROM e) WHERE rn = 1)
SELECT object_key, content, CAST(octet_length(content) AS BIGINT) AS size_bytes, id AS last_upload_id FROM l WHERE is_put
"""


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper among parsable uploads: how many uploads carry it, how many distinct
    contents (by SHA-256) and the first and last upload time, to watch feed churn."""
    f = uploads(spark, data_dir).select("upload_id", "uploaded_at", "content")
    parsed = parse_articles(f.withColumn("sha256", F.sha2("content", 256)), keep=["uploaded_at", "sha256"])
    ok = parsed.where("parse_ok")
    return ok.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.countDistinct("sha256").alias("n_contents"),
        F.min("uploaded_at").alias("first_upload"),
        F.max("uploaded_at").alias("last_upload"),
    )
