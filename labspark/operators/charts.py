"""The tables behind charts and maps: ranges, scales, colours, levels, category means,
bootstrap intervals, facets, hexagonal bins, sorting and heads.

Global statistics (a column's range, a level list) are computed once as a small
aggregate and joined back; a one-row aggregate is broadcast, which is safe because
its size does not grow with the data. No operator here uses an unpartitioned window
over fact rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions.colors import YL_OR_RD_4, color_ramp
from labspark.session import ship_package


def _list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def value_range(df: DataFrame, cols: str | Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Minimum, maximum and non-NULL count of each column (per ``by`` group)."""
    aggs = []
    for c in _list(cols):
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.count(c).alias(f"{c}_n")]
    return df.groupBy(*by).agg(*aggs)


def with_range(df: DataFrame, col: str) -> DataFrame:
    """Attach the global min and max of ``col`` (as ``_lo``/``_hi``) from a one-row
    aggregate joined by broadcast."""
    rng = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return df.crossJoin(F.broadcast(rng))


def unit_position(col: str) -> Column:
    """(x - lo) / (hi - lo) over the attached range; 0 when the range is a point."""
    return F.when(F.col(col).isNull(), F.lit(None).cast("double")).when(
        F.col("_hi") == F.col("_lo"), F.lit(0.0)
    ).otherwise((F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))


def scale_linear(df: DataFrame, col: str, lo: float = 0.0, hi: float = 1.0, name: str | None = None) -> DataFrame:
    """Min-max rescale of ``col`` onto [lo, hi]; a constant column maps to ``lo``."""
    out = with_range(df, col)
    t = unit_position(col)
    return out.withColumn(name or f"{col}_scaled", F.lit(float(lo)) + t * F.lit(float(hi - lo))).drop("_lo", "_hi")


def color_scale(df: DataFrame, col: str, stops: Sequence[str] = YL_OR_RD_4, name: str = "color", t_name: str | None = None) -> DataFrame:
    """Colour each row by where ``col`` lies in its range on a piecewise-linear ramp."""
    out = with_range(df, col).withColumn("_t", unit_position(col))
    out = out.withColumn(name, color_ramp("_t", stops))
    if t_name:
        out = out.withColumnRenamed("_t", t_name)
    return out.drop("_lo", "_hi", "_t")


def index_levels(df: DataFrame, col: str, wrap: int | None = None, name: str = "level") -> DataFrame:
    """Number the distinct non-NULL values of ``col`` (sorted by code point) from 0 and,
    with ``wrap``, place each level in a grid of ``wrap`` columns.

    Ranking runs over the distinct levels only, then joins back to the rows.
    """
    levels = df.select(col).where(F.col(col).isNotNull()).distinct()
    levels = levels.withColumn(name, (F.row_number().over(Window.orderBy(F.col(col))) - 1).cast("int"))
    if wrap:
        levels = levels.withColumn("grid_row", (F.col(name) / wrap).cast("int")).withColumn(
            "grid_col", (F.col(name) % wrap).cast("int")
        )
    return df.join(levels, col, "left")


def scatter_table(df: DataFrame, x: str, y: str, hue: str, size: str, sizes: tuple[float, float] = (40.0, 400.0), keep: Sequence[str] = ()) -> DataFrame:
    """The table behind a scatter plot: rows missing any of x, y, hue or size are
    omitted, hue levels are numbered (``hue_index``) and size is rescaled onto
    ``sizes``."""
    pts = df.dropna(subset=[x, y, hue, size]).select(
        *keep, F.col(x).alias("x"), F.col(y).alias("y"), F.col(hue).alias("hue"), F.col(size).alias("_size")
    )
    pts = index_levels(pts, "hue", name="hue_index")
    return scale_linear(pts, "_size", sizes[0], sizes[1], name="size").drop("_size")


def category_means(df: DataFrame, by: str, measures: Sequence[str], order_by: str | None = None) -> DataFrame:
    """Mean of each measure per category, with ``position`` 1 for the largest
    ``order_by`` mean (NULL category last on ties)."""
    out = df.groupBy(by).agg(*[F.avg(m).alias(f"mean_{m}") for m in measures], F.count(F.lit(1)).alias("n"))
    key = f"mean_{order_by or measures[0]}"
    w = Window.orderBy(F.desc_nulls_last(key), F.asc_nulls_last(by))
    return out.withColumn("position", F.row_number().over(w).cast("int"))


def sort_by(df: DataFrame, col: str, tie_break: str | Sequence[str], descending: bool = True) -> DataFrame:
    """Sort with missing values (NULL or NaN) last and an explicit tie-break."""
    c = F.when(~F.isnan(col), F.col(col)) if dict(df.dtypes)[col] in ("double", "float") else F.col(col)
    first = c.desc_nulls_last() if descending else c.asc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc() for t in _list(tie_break)])


def head(df: DataFrame, n: int = 25, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with an order, Spark runs it as a top-k."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based unique rank over a whole (small) table, e.g. a fixed list of regions."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def facet_series(df: DataFrame, by: str | Sequence[str], x: str, y: str, name: str = "points") -> DataFrame:
    """One ordered trajectory of (x, y) per group; use on per-day or per-step tables
    whose groups are bounded."""
    pts = df.groupBy(*_list(by)).agg(F.array_sort(F.collect_list(F.struct(x, y))).alias(name))
    return pts.withColumn(f"n_{name}", F.size(name).cast("int"))


def _cell_seed(group, x: float, seed: int) -> list[int]:
    """A stable seed for one (group, value) cell, the same in every process."""
    h = hashlib.blake2b(repr((group, float(x))).encode(), digest_size=8).digest()
    return [seed, int.from_bytes(h, "little")]


def _bootstrap_partials(batches, by: str, replicates: int, seed: int, flush_groups: int = 4096):
    """Per task: Poisson(k) weights for every cell and replicate, summed per group.

    Emits (group, replicate, sum of w*x, sum of w) partials; groups are flushed when
    more than ``flush_groups`` are held, so memory stays bounded however many cells
    or groups a task receives.
    """
    acc: dict = {}
    reps = np.arange(replicates, dtype=np.int32)

    def flush():
        frames = [
            pd.DataFrame({by: [g] * replicates, "_r": reps, "_sx": sx, "_sw": sw}) for g, (sx, sw) in acc.items()
        ]
        acc.clear()
        return pd.concat(frames, ignore_index=True) if frames else None

    for pdf in batches:
        for g, x, k in zip(pdf[by], pdf["_x"], pdf["_k"]):
            w = np.random.default_rng(_cell_seed(g, x, seed)).poisson(float(k), replicates).astype(np.float64)
            if g not in acc:
                if len(acc) >= flush_groups:
                    out = flush()
                    if out is not None:
                        yield out
                acc[g] = (np.zeros(replicates), np.zeros(replicates))
            sx, sw = acc[g]
            sx += w * x
            sw += w
    out = flush()
    if out is not None:
        yield out


def mean_interval(
    df: DataFrame,
    by: str,
    value: str,
    level: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Mean of ``value`` per group with a percentile bootstrap interval.

    Poisson bootstrap over the value histogram: rows are first counted per (group,
    value) cell, which the map-side partial aggregate does before any shuffle. Each
    row would get an independent Poisson(1) weight per replicate; their sum over a
    cell of k rows is exactly Poisson(k), so one draw per cell and replicate
    replaces k draws. The draws run in NumPy on the executors (``mapInPandas`` over
    the cells), seeded per cell so recomputed tasks repeat them, and each task sums
    them per group before the shuffle. Work is cells x replicates, not rows x
    replicates, and a hot group is just more cells spread over tasks. A group of
    one row gets a zero-width interval.
    """
    ship_package(df.sparkSession)
    x = F.col(value).cast("double")
    cells = df.select(F.col(by), x.alias("_x")).where(F.col("_x").isNotNull()).groupBy(by, "_x").agg(
        F.count(F.lit(1)).alias("_k")
    )
    stats = cells.groupBy(by).agg(
        F.sum("_k").cast("bigint").alias("n"), (F.sum(F.col("_k") * F.col("_x")) / F.sum("_k")).alias("mean")
    )
    out_schema = T.StructType(
        [
            df.schema[by],
            T.StructField("_r", T.IntegerType()),
            T.StructField("_sx", T.DoubleType()),
            T.StructField("_sw", T.DoubleType()),
        ]
    )

    def run(batches):
        return _bootstrap_partials(batches, by, replicates, seed)

    partials = cells.mapInPandas(run, out_schema)
    sums = partials.groupBy(by, "_r").agg(F.sum("_sx").alias("_sx"), F.sum("_sw").alias("_sw"))
    reps = sums.where(F.col("_sw") > 0).select(by, (F.col("_sx") / F.col("_sw")).alias("_m"))
    a = (1.0 - level) / 2.0
    ci = reps.groupBy(by).agg(
        F.percentile("_m", F.lit(a)).alias("_lo"), F.percentile("_m", F.lit(1.0 - a)).alias("_hi")
    )
    out = stats.join(ci, by, "left")
    return out.select(
        by,
        "n",
        "mean",
        F.when(F.col("n") == 1, F.col("mean")).otherwise(F.least("_lo", "mean")).alias("lo"),
        F.when(F.col("n") == 1, F.col("mean")).otherwise(F.greatest("_hi", "mean")).alias("hi"),
    )


def hexbin(df: DataFrame, x: str, y: str, width: float) -> DataFrame:
    """Point counts per hexagonal cell.

    Cell centres form two offset rectangular lattices, A at (i*w, j*h) and B at
    ((i+0.5)*w, (j+0.5)*h) with h = w*sqrt(3). The nearest centre of each lattice is
    found by rounding (halves to the smaller index); the nearer of the two wins, with
    ties to A. Each point is one expression; the counting is a plain aggregate.
    """
    w = float(width)
    h = w * math.sqrt(3.0)
    px, py = F.col(x), F.col(y)

    def rnd(v):  # nearest integer, halves down
        return F.ceil(v - F.lit(0.5))

    ia, ja = rnd(px / w), rnd(py / h)
    ib, jb = rnd(px / w - 0.5), rnd(py / h - 0.5)
    pts = df.where(px.isNotNull() & py.isNotNull()).select(
        px.alias("_x"), py.alias("_y"), ia.alias("ia"), ja.alias("ja"), ib.alias("ib"), jb.alias("jb")
    )
    da = (F.col("_x") - F.col("ia") * w) ** 2 + (F.col("_y") - F.col("ja") * h) ** 2
    db = (F.col("_x") - (F.col("ib") + 0.5) * w) ** 2 + (F.col("_y") - (F.col("jb") + 0.5) * h) ** 2
    use_a = da <= db
    cells = pts.select(
        F.when(use_a, F.lit("A")).otherwise(F.lit("B")).alias("lattice"),
        F.when(use_a, F.col("ia")).otherwise(F.col("ib")).cast("bigint").alias("i"),
        F.when(use_a, F.col("ja")).otherwise(F.col("jb")).cast("bigint").alias("j"),
    )
    counts = cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("n_sites"))
    off = F.when(F.col("lattice") == "B", F.lit(0.5)).otherwise(F.lit(0.0))
    return counts.select(
        "lattice", "i", "j", ((F.col("i") + off) * w).alias("cx"), ((F.col("j") + off) * h).alias("cy"), "n_sites"
    )
