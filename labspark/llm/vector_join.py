"""Exact nearest vectors by inner product: a k-nearest-neighbour join over Voronoi cells.

Every vector belongs to the cell of its closest pivot, and queries are grouped by the cell whose pivot they score
highest with. That cell is searched first, and the k-th score found there bounds from below what any other result must
reach. A cell's summary (its pivot, its radius and its size) bounds from above what its vectors can score. A query is
then sent only to the other cells that can still matter. Cells are searched with matrix products, and the
partial results are merged. The bounds only ever skip cells that cannot contribute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm.common import stored
from labspark.session import ship_package


def quantized(vectors: pd.Series, scale: float, width: int) -> np.ndarray:
    """floor(scale * x) of each component as a float, short vectors padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = np.floor(scale * np.asarray(v, np.float64))
    return out


def best_scores(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best rows of ``data``, ties to the smaller id.

    Rows that repeat an id count once, and a query's own id is left out. Sums are exact: where
    floating point could round, whole numbers of any size are used, cut to 64 bits at the end."""
    ids, first = np.unique(ids, return_index=True)  # in order of id
    data = data[first]
    query_ids, first = np.unique(query_ids, return_index=True)
    queries = queries[first]
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    found: list[tuple] = []
    for at in range(0, len(queries), 256):
        part = queries[at : at + 256]
        if largest < 2**53:
            scores = part @ data.T
        else:
            whole = np.vectorize(int, otypes=[object])
            exact = whole(part) @ whole(data).T
            scores = np.clip(exact, -(2**63) + 1, 2**63 - 1)
        for query, row in zip(query_ids[at : at + 256], scores):
            other = ids != query
            row, names = row[other], ids[other]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > least)
                chosen = np.concatenate([above, np.flatnonzero(row == least)[: k - len(above)]])
                row, names = row[chosen], names[chosen]
            found += [(query, n, int(s)) for n, s in zip(names, row)]
    return tuple(np.array(c, np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def open_cells(queries: np.ndarray, centers: np.ndarray, radius: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each query and cell, whether a vector within ``radius`` of the cell's center can score ``least`` or more."""
    scores = queries @ centers.T
    most = scores + np.linalg.norm(queries, axis=1)[:, None] * radius
    slack = 1e-9 * (np.abs(scores) + np.abs(most) + 1)  # for rounding
    return most + slack >= least[:, None]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256,
    pivots: int = 64,
    block: int = 16384,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries``, the ``k`` rows of
    ``vectors`` with the highest inner product of components rounded down to 1/``scale``.

    Ties go to the smaller id; a row with the query's own id is no result; fewer than ``k`` other
    rows are all returned. Rows with a null id, a null vector, or a null or non-finite component take no
    part. Vectors of unlike length are compared as if padded with zeros."""
    spark = vectors.sparkSession
    ship_package(spark)

    def valid(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & v.isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), v.alias("v"))

    data, asked = valid(vectors), valid(queries)
    width = data.select(F.size("v").alias("n")).union(asked.select(F.size("v"))).agg(F.max("n")).first()[0] or 1
    chosen = data.groupBy("v").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id")).limit(pivots).toPandas()
    if chosen.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centers = quantized(chosen["v"], scale, width)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares = (centers**2).sum(1)
        for frame in frames:
            x = quantized(frame["v"], scale, width)
            cell = (squares - 2 * x @ centers.T).argmin(1) if len(x) else np.zeros(0, int)
            away = np.sqrt(((x - centers[cell]) ** 2).sum(1))
            yield pd.DataFrame({"id": frame["id"], "cell": cell, "away": away, "x": [r.tobytes() for r in x]})

    placed = stored(data.mapInPandas(assign, "id long, cell int, away double, x binary"), "cells")
    summary = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).toPandas()  # a row per pivot
    radius = np.full(len(centers), -np.inf)
    radius[summary["cell"]] = summary["radius"]
    blocks = np.zeros(len(centers), int)
    blocks[summary["cell"]] = -(-summary["n"] // block)
    query_blocks = -(-asked.count() // block) or 1

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every block of its own cell or, once it knows its ``least`` score, of the other open ones."""
        for frame in frames:
            for at in range(0, len(frame), 256):
                some = frame.iloc[at : at + 256]
                ids, x = some["id"].to_numpy(), quantized(some["v"], scale, width)
                own = np.where(blocks > 0, x @ centers.T, -np.inf).argmax(1)
                wanted = np.arange(len(centers)) == own[:, None]
                if "least" in some:
                    wanted = ~wanted & open_cells(x, centers, radius, some["least"].fillna(-np.inf).to_numpy(float))
                row, cell = np.nonzero(wanted & (blocks > 0))
                times = blocks[cell]
                row, cell = np.repeat(row, times), np.repeat(cell, times)
                part = np.concatenate([np.arange(t) for t in times]) if len(times) else times
                data = [r.tobytes() for r in x]
                yield pd.DataFrame({"id": ids[row], "cell": cell, "part": part, "lot": ids[row] // 50 % query_blocks, "x": [data[r] for r in row]})

    sizes = F.element_at(F.lit(blocks.tolist()), F.col("cell") + 1)
    searched = placed.select(
        "id", "cell", F.pmod(F.xxhash64("id"), sizes).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(int(query_blocks) - 1))).alias("lot"), "x"
    )

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        matrix = lambda f: np.frombuffer(b"".join(f["x"]), np.float64).reshape(len(f), width)
        found = best_scores(matrix(wanted), wanted["id"].to_numpy(), matrix(rows), rows["id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    def results(queries: DataFrame) -> DataFrame:
        sent, key = queries.mapInPandas(send, "id long, cell int, part int, lot int, x binary"), ("cell", "part", "lot")
        return searched.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")

    first = stored(results(asked), "own-cells")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    least = first.withColumn("place", place).where(F.col("place") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    found = first.union(results(asked.join(least, "id", "left").select("id", "v", "least")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
