"""Article JSON as column expressions: validity, main fields, text and word tokens.

Articles are JSON objects with ``paper_id``, ``metadata {title, authors}``,
``abstract [{text}]``, ``body_text [{text}]`` and ``bib_entries {id: ...}``. Bytes are
checked as UTF-8 and parsed into a VARIANT once; every field is then a typed path
lookup, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (categories L*).
TOKEN_PATTERN = r"\p{L}+"

AUTHOR_TYPE = "array<struct<first:string,last:string,affiliation:struct<location:struct<country:string>>>>"
PARAGRAPHS_TYPE = "array<struct<text:string>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(content) -> Column:
    """The bytes as a string when they are well-formed UTF-8, else NULL."""
    t = _col(content).cast("string")
    return F.when(F.is_valid_utf8(t), t)


def parse_json(content) -> Column:
    """VARIANT of the bytes, NULL when they are not UTF-8 or not valid JSON."""
    return F.try_parse_json(utf8_text(content))


def is_article(v) -> Column:
    """True for a JSON object whose ``paper_id`` is a non-empty string."""
    v = _col(v)
    pid_type = F.schema_of_variant(F.variant_get(v, "$.paper_id", "variant"))
    pid = F.try_variant_get(v, "$.paper_id", "string")
    return F.coalesce((pid_type == "STRING") & (F.length(pid) > 0), F.lit(False))


def article_fields(v) -> dict[str, Column]:
    """Main fields of a parsed article, by name."""
    v = _col(v)
    authors = F.try_variant_get(v, "$.metadata.authors", "array<variant>")
    abstract = F.try_variant_get(v, "$.abstract", PARAGRAPHS_TYPE)
    body = F.try_variant_get(v, "$.body_text", PARAGRAPHS_TYPE)
    bib = F.try_variant_get(v, "$.bib_entries", "map<string,variant>")
    return {
        "paper_id": F.try_variant_get(v, "$.paper_id", "string"),
        "title": F.try_variant_get(v, "$.metadata.title", "string"),
        "n_authors": F.coalesce(F.array_size(authors), F.lit(0)).cast("int"),
        "first_author_last": F.try_variant_get(v, "$.metadata.authors[0].last", "string"),
        "authors": F.try_variant_get(v, "$.metadata.authors", AUTHOR_TYPE),
        "abstract_texts": F.transform(abstract, lambda p: p["text"]),
        "body_texts": F.transform(body, lambda p: p["text"]),
        "n_body_paragraphs": F.coalesce(F.array_size(body), F.lit(0)).cast("int"),
        "references": F.transform(
            F.map_values(bib),
            lambda r: F.struct(
                F.try_variant_get(r, "$.title", "string").alias("title"),
                F.try_variant_get(r, "$.year", "int").alias("year"),
                F.try_variant_get(r, "$.venue", "string").alias("venue"),
            ),
        ),
        "n_bib_entries": F.coalesce(F.size(F.map_keys(bib)), F.lit(0)).cast("int"),
    }


def parse_articles(df: DataFrame, content: str = "content", keep: list[str] | None = None) -> DataFrame:
    """Add ``parse_ok`` and the article fields (NULL when not parsable) to ``keep``."""
    keep = keep if keep is not None else [c for c in df.columns if c != content]
    parsed = df.select(*keep, parse_json(content).alias("_v"))
    ok = is_article("_v")
    fields = [F.when(ok, c).alias(name) for name, c in article_fields("_v").items()]
    return parsed.select(*keep, ok.alias("parse_ok"), *fields)


def article_text(title="title", abstract="abstract_texts", body="body_texts") -> Column:
    """Title, abstract paragraphs and body paragraphs joined by newlines; missing
    parts are skipped."""
    return F.concat_ws("\n", _col(title), _col(abstract), _col(body))


def tokenize(text) -> Column:
    """Lower-cased word tokens in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
