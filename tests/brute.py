"""Plain-Python versions of the corpus jobs, used as independent checks.

They read the Parquet tables with pyarrow and compute each result row by row with
``tarfile``, ``json`` and ``hashlib``.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import tarfile
import unicodedata
import urllib.parse

import pyarrow.parquet as pq


def rows(data: str, name: str) -> list[dict]:
    return pq.read_table(f"{data}/{name}.parquet").to_pylist()


def members(content: bytes):
    out = []
    with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tf:
        for i, m in enumerate(tf.getmembers()):
            data = tf.extractfile(m).read() if m.isreg() else None
            out.append((i, m.name, m.isreg(), data))
    return out


def article(b: bytes):
    try:
        d = json.loads(b.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(d, dict) or not isinstance(d.get("paper_id"), str) or not d["paper_id"]:
        return None
    return d


def sha(b: bytes) -> str:
    return hashlib.sha256(b).hexdigest()


def key_of(path: str) -> str:
    return urllib.parse.unquote(path.replace("+", "%2B")).split("/")[-1]


def is_letter(ch: str) -> bool:
    return unicodedata.category(ch).startswith("L")


def tokens(text: str) -> list[str]:
    out, cur = [], []
    for ch in text.lower():
        if is_letter(ch):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def article_text(d: dict) -> str:
    parts = []
    title = (d.get("metadata") or {}).get("title")
    if title is not None:
        parts.append(title)
    for sec in ("abstract", "body_text"):
        for p in d.get(sec) or []:
            if p.get("text") is not None:
                parts.append(p["text"])
    return "\n".join(parts)


def latest_articles(data: str) -> dict[str, tuple[dict, dict]]:
    """paper_id -> (upload row, parsed article), latest parsable upload per paper."""
    best = {}
    for r in rows(data, "article_files"):
        d = article(r["content"])
        if d is None:
            continue
        k = (r["uploaded_at"], r["upload_id"])
        pid = d["paper_id"]
        if pid not in best or k > best[pid][0]:
            best[pid] = (k, r, d)
    return {p: (v[1], v[2]) for p, v in best.items()}


def split_lines(text: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts
