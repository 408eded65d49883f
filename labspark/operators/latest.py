"""Keep the latest row per key: the reduce-to-a-lookup step where the last row wins.

One hash-partitioned aggregation on the key: the winning row is the maximum of a
struct that leads with the ordering columns, so exact repeats collapse in the
map-side partial aggregate before anything is shuffled, and no key group is ever
collected into a list.

Rows with large texts or file contents take another way: the winners are chosen on their keys and places in
the stored table alone, and then picked from it, so contents stay where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.session import work_path

PLACE = "_place"
BROADCAST_PLACES = 1_000_000  # about 200 MB with long file names


def latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` tuple.

    ``order_by`` must make rows of a key unique (or identical when tied), e.g.
    ``(reported_at, report_id)``. ``cols`` lists the other columns to keep (default:
    all). NULL ordering values sort lowest.
    """
    key = list(key)
    order_by = list(order_by)
    rest = [c for c in (cols if cols is not None else df.columns) if c not in key and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in rest])
    out = df.groupBy(*key).agg(F.max(packed).alias("_w"))
    return out.select(
        *key,
        *[F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order_by)],
        *[F.col(f"_w.{c}").alias(c) for c in rest],
    )


def placed(stored: DataFrame) -> DataFrame:
    """Rows of a table read from Parquet, with each one's file and row number there."""
    return stored.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE))


def pick_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` (from :func:`placed`) whose places are in ``chosen``.

    Up to ``BROADCAST_PLACES`` places go to every task, and the rows are not shuffled; more are joined by a shuffle."""
    path = work_path(rows.sparkSession, "chosen_rows", fresh=True)
    chosen.select(PLACE).write.parquet(path)
    chosen = rows.sparkSession.read.schema(rows.select(PLACE).schema).parquet(path)
    if chosen.count() <= BROADCAST_PLACES:
        chosen = F.broadcast(chosen)
    return rows.join(chosen, PLACE, "left_semi").drop(PLACE)


def latest_stored_rows(stored: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """As :func:`latest_by_key` with all columns, for a table read from Parquet whose rows are large.

    Of rows that tie in ``order_by``, the one stored last wins."""
    rows = placed(stored)
    return pick_rows(rows, latest_by_key(rows, key, [*order_by, PLACE], cols=[]))


def last_by_key(df: DataFrame, key: str | Sequence[str], value: str, order_by: str | Sequence[str]) -> DataFrame:
    """Two columns to a lookup: per key, the value of the row that comes last in
    ``order_by`` (which must be unique within a key)."""
    key = [key] if isinstance(key, str) else list(key)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    return latest_by_key(df, key, order_by, cols=[value]).select(*key, value)


EFFECTIVE_REPORT_KEY = ("site_id", "report_date")
EFFECTIVE_REPORT_ORDER = ("reported_at", "report_id")


def effective_reports(site_reports: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """The report that counts for each site and day.

    Per ``(site_id, report_date)``, the row with the latest ``reported_at``, ties to
    the larger ``report_id``: exact resends collapse and restatements replace the
    earlier row. ``cols`` lists the measure columns to carry (prune early).
    """
    keep = [*EFFECTIVE_REPORT_KEY, *EFFECTIVE_REPORT_ORDER, *[c for c in cols if c not in EFFECTIVE_REPORT_KEY + EFFECTIVE_REPORT_ORDER]]
    return latest_by_key(site_reports.select(*keep), EFFECTIVE_REPORT_KEY, EFFECTIVE_REPORT_ORDER, cols=keep)
