"""Time-series steps: calendars, running and rolling values, rebasing and step numbers.

All windows are partitioned by the series key, so each series is one ordered run
inside one task while different series spread over the cluster. Series here are
daily, so a partition holds at most one row per day of a series however large the
fact table underneath grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.session import ship_package, work_path


def _list(x) -> list[str]:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def _window(by, order_by):
    w = Window.partitionBy(*_list(by)) if _list(by) else Window.partitionBy()
    return w.orderBy(*_list(order_by))


def date_spine(keys: DataFrame, by: str | Sequence[str], start: str | dt.date, periods: int, name: str = "day") -> DataFrame:
    """Every day of ``periods`` days from ``start`` for every distinct key of ``keys``.

    ``sequence`` is inclusive, so the last day is ``start + periods - 1``.
    """
    by = _list(by)
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = start + dt.timedelta(days=periods - 1)
    return keys.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name)
    )


def fill_calendar(facts: DataFrame, by: str | Sequence[str], day: str, start, periods: int) -> DataFrame:
    """Every key of ``facts`` on every day of the span, with that day's measures (NULL
    on days without facts); facts outside the span are dropped.

    ``facts`` must hold at most one row per key and day (an aggregate). Each key's
    facts become one day-to-measures map (bounded by the calendar), and the span is
    generated from it, so the facts are read once and the output stays partitioned
    by the key for the windows that follow.
    """
    by = _list(by)
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = start + dt.timedelta(days=periods - 1)
    measures = [c for c in facts.columns if c not in by and c != day]
    per_key = facts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(day), F.struct(*measures)))).alias("_m")
    )
    days = per_key.select(*by, "_m", F.explode(F.sequence(F.lit(start), F.lit(end))).alias(day))
    hit = F.element_at(F.col("_m"), F.col(day))
    return days.select(*by, day, *[hit[m].alias(m) for m in measures])


def global_prefix(df: DataFrame, cols: Sequence[str], order_by, buckets: int = 64) -> DataFrame:
    """Whole-table running statistics in ``order_by`` order without a single-partition
    window.

    Rows are range-partitioned into ``buckets`` contiguous ranges and written to the shared
    folder once, because planning the ranges again could cut them elsewhere; each bucket computes
    its local running values, the bucket totals (one row per bucket) become exclusive
    prefix offsets, and a broadcast join adds them back. Adds ``_idx`` (0-based row
    position) and, per column, ``_gs_<c>`` (running sum, NULLs as 0), ``_gc_<c>``
    (running count of values) and ``_gn_<c>`` (running count of NULLs).
    """
    order_by = _list(order_by)
    ranged = df.repartitionByRange(buckets, *order_by).withColumn("_b", F.spark_partition_id())
    path = work_path(df.sparkSession, "ranges", fresh=True)
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    local_w = Window.partitionBy("_b").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_i", F.count(F.lit(1)).over(local_w))
    totals_aggs = [F.count(F.lit(1)).alias("_t_rows")]
    for c in cols:
        local = (
            local.withColumn(f"_ls_{c}", F.sum(F.coalesce(F.col(c), F.lit(0))).over(local_w))
            .withColumn(f"_lc_{c}", F.count(c).over(local_w))
            .withColumn(f"_ln_{c}", F.sum(F.col(c).isNull().cast("long")).over(local_w))
        )
        totals_aggs += [
            F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_t_s_{c}"),
            F.count(c).alias(f"_t_c_{c}"),
            F.sum(F.col(c).isNull().cast("long")).alias(f"_t_n_{c}"),
        ]
    totals = ranged.groupBy("_b").agg(*totals_aggs)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_t_rows").over(before), F.lit(0)).alias("_o_rows"),
        *[
            F.coalesce(F.sum(f"_t_{k}_{c}").over(before), F.lit(0)).alias(f"_o{k}_{c}")
            for c in cols
            for k in ("s", "c", "n")
        ],
    )
    out = local.join(F.broadcast(offsets), "_b").withColumn("_idx", F.col("_i") + F.col("_o_rows") - 1)
    for c in cols:
        for k in ("s", "c", "n"):
            out = out.withColumn(f"_g{k}_{c}", F.col(f"_l{k}_{c}") + F.col(f"_o{k}_{c}"))
    local_cols = [f"_l{k}_{c}" for c in cols for k in ("s", "c", "n")]
    offset_cols = [f"_o{k}_{c}" for c in cols for k in ("s", "c", "n")]
    return out.drop("_b", "_i", "_o_rows", *local_cols, *offset_cols)


def running_total(
    df: DataFrame, cols: str | Sequence[str], order_by, by=(), skip_nulls: bool = False, suffix: str = "_cum", buckets: int = 64
) -> DataFrame:
    """Running sum of each column in ``order_by`` order within ``by``.

    Like NumPy's ``cumsum``, the strict form stays NULL from the first NULL onward;
    with ``skip_nulls`` NULLs are passed over (NULL only before the first value).
    Without ``by`` the whole table is one series; it is computed over range buckets
    (:func:`global_prefix`) instead of one partition.
    """
    if not _list(by):
        cols = _list(cols)
        out = global_prefix(df, cols, order_by, buckets)
        for c in cols:
            value = F.when(F.col(f"_gc_{c}") > 0, F.col(f"_gs_{c}")) if skip_nulls else F.when(F.col(f"_gn_{c}") == 0, F.col(f"_gs_{c}"))
            out = out.withColumn(f"{c}{suffix}", value)
        return out.drop("_idx", *[f"_g{k}_{c}" for c in cols for k in ("s", "c", "n")])
    w = _window(by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for c in _list(cols):
        total = F.sum(c).over(w)
        if not skip_nulls:
            seen_null = F.max(F.col(c).isNull().cast("int")).over(w)
            total = F.when(seen_null == 0, total)
        out = out.withColumn(f"{c}{suffix}", total)
    return out


def rolling_mean(
    df: DataFrame, cols: str | Sequence[str], order_by, by=(), n: int = 7, min_periods: int | None = None, suffix: str = "_mean"
) -> DataFrame:
    """Trailing mean over the row and the ``n - 1`` rows before it.

    The mean is NULL until ``min_periods`` (default ``n``) non-NULL values are in
    the frame, as in pandas' ``rolling(n).mean()``. Rows are positions, so fill
    missing days first (``fill_calendar``) when rows should be days.
    """
    need = n if min_periods is None else min_periods
    if not _list(by):
        return _rolling_mean_whole(df, _list(cols), order_by, n, need, suffix)
    w = _window(by, order_by).rowsBetween(1 - n, Window.currentRow)
    out = df
    for c in _list(cols):
        out = out.withColumn(f"{c}{suffix}", F.when(F.count(c).over(w) >= need, F.avg(c).over(w)))
    return out


def _rolling_mean_whole(df: DataFrame, cols: list[str], order_by, n: int, need: int, suffix: str, buckets: int = 64) -> DataFrame:
    """Trailing mean over a whole table as a difference of global prefix sums: the sum
    and count of the last ``n`` rows are S(i) - S(i - n) and C(i) - C(i - n), with the
    earlier prefix joined on the row position (a unique key, so no skew)."""
    pre = global_prefix(df, cols, order_by, buckets)
    lagged = pre.select(
        (F.col("_idx") + n).alias("_idx"), *[F.col(f"_g{k}_{c}").alias(f"_p{k}_{c}") for c in cols for k in ("s", "c")]
    )
    out = pre.join(lagged, "_idx", "left")
    for c in cols:
        s = F.col(f"_gs_{c}") - F.coalesce(F.col(f"_ps_{c}"), F.lit(0))
        k = F.col(f"_gc_{c}") - F.coalesce(F.col(f"_pc_{c}"), F.lit(0))
        out = out.withColumn(f"{c}{suffix}", F.when(k >= need, s / k))
    extra = ["_idx"] + [f"_g{k}_{c}" for c in cols for k in ("s", "c", "n")] + [f"_p{k}_{c}" for c in cols for k in ("s", "c")]
    return out.drop(*extra)


def forecast_errors(days: Sequence[int], values: Sequence[float], horizon: int, alpha: float, beta: float) -> list[tuple[int, int, float, float, float]]:
    """Errors of Holt forecasts of one series from each of its days on.

    ``days`` are ascending day numbers. From the second value on, each is a cutoff, and the forecast
    ``h`` days ahead is compared with that day's value, if it has one. Returns
    (h, comparisons, mean error, mean absolute error, root mean squared error)."""
    if len(days) < 2:
        return []
    seen = dict(zip(days, values))
    errors: dict[int, list[float]] = {}
    level, trend = values[0], values[1] - values[0]
    for day, y in zip(days[1:], values[1:]):
        before = level
        level = alpha * y + (1 - alpha) * (level + trend)
        trend = beta * (level - before) + (1 - beta) * trend
        for h in range(1, horizon + 1):
            if day + h in seen:
                errors.setdefault(h, []).append(level + h * trend - seen[day + h])
    mean = lambda x: sum(x) / len(x)
    return [(h, len(e), mean(e), mean([abs(x) for x in e]), mean([x * x for x in e]) ** 0.5) for h, e in sorted(errors.items())]


def backtest_forecast(
    df: DataFrame, by: str, time: str, value: str, horizon: int = 14, alpha: float = 0.5, beta: float = 0.3
) -> DataFrame:
    """How far :func:`holt_forecast` was off at every past cutoff: per series and horizon ``n``,
    ``mean_error``, ``mean_abs_error`` and ``rmse``. A group is one series of daily values."""
    ship_package(df.sparkSession)

    def errors(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        found = forecast_errors(frame["day"].tolist(), frame["value"].tolist(), horizon, alpha, beta)
        out = pd.DataFrame(found, columns=["horizon", "n", "mean_error", "mean_abs_error", "rmse"])
        out.insert(0, by, frame[by].iloc[0])
        return out

    kind = df.schema[by].dataType.simpleString()
    points = df.where(F.col(value).isNotNull()).select(by, F.unix_date(time).alias("day"), F.col(value).cast("double").alias("value"))
    return points.groupBy(by).applyInPandas(errors, f"{by} {kind}, horizon int, n long, mean_error double, mean_abs_error double, rmse double")


def trailing_sum(df: DataFrame, cols, order_by, by=(), n: int = 7, suffix: str = "_sum") -> DataFrame:
    """Sum over the row and the ``n - 1`` rows before it, NULLs counted as 0."""
    w = _window(by, order_by).rowsBetween(1 - n, Window.currentRow)
    out = df
    for c in _list(cols):
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint"))
    return out


def rebase_to_first(df: DataFrame, col: str, order_by, by, name: str | None = None) -> DataFrame:
    """Subtract each series' first value, so every series starts at zero."""
    w = _window(by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name or f"{col}_rebased", F.col(col) - F.first(col).over(w))


def index_steps(df: DataFrame, order_by, by, name: str = "step") -> DataFrame:
    """Zero-based position of each row inside its series."""
    return df.withColumn(name, (F.row_number().over(_window(by, order_by)) - 1).cast("int"))


def holt_forecast(
    df: DataFrame, by: str, time: str, value: str, horizon: int = 14, alpha: float = 0.5, beta: float = 0.3
) -> DataFrame:
    """Extend each series ``horizon`` steps with Holt's linear smoothing.

    ``time`` is a date column with one row per step. Level starts at y0 and trend at
    y1 - y0; for t = 1..T, level = alpha*y + (1-alpha)*(level + trend) and
    trend = beta*(level - previous level) + (1-beta)*trend. Forecast h is
    level + h*trend, dated h days after the last point. Series with fewer than two
    non-NULL values are left out. The recurrence is a fold (``aggregate``) over each
    series' ordered values, so it runs in the JVM; each list is one series.
    """
    series = (
        df.where(F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).cast("double").alias("y")))).alias("pts"))
        .where(F.size("pts") >= 2)
    )
    y = F.transform("pts", lambda p: p["y"])
    init = F.struct(F.element_at(y, 1).alias("level"), (F.element_at(y, 2) - F.element_at(y, 1)).alias("trend"))

    def step(state, yt):
        level = F.lit(alpha) * yt + F.lit(1 - alpha) * (state["level"] + state["trend"])
        trend = F.lit(beta) * (level - state["level"]) + F.lit(1 - beta) * state["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    fitted = series.select(
        by, F.element_at("pts", -1)["t"].alias("_last"), F.aggregate(F.slice(y, 2, F.size(y) - 1), init, step).alias("_s")
    )
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return fitted.select(by, "_last", "_s", h).select(
        by,
        F.col("horizon").cast("int"),
        F.date_add("_last", F.col("horizon")).alias(time),
        (F.col("_s.level") + F.col("horizon") * F.col("_s.trend")).alias("forecast"),
    )
