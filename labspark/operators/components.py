"""Connected components over links in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.session import work_path


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, "components", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``), the
    component being its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every
    node hands its neighbours over to the smallest one it knows, so the number of rounds
    is logarithmic in practice, also on long chains. Minima are aggregated before the
    shuffle, and each round is written to the shared folder, which cuts its lineage."""
    a, b = F.col("a"), F.col("b")
    links = _written(
        edges.where(a != b).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
        large = large.where(a != b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        links = _written(small.union(least.select("a", "least")).distinct(), "edges")
    roots = links.select(b.alias("node")).distinct()
    return links.select(a.alias("node"), b.alias("component")).union(roots.select("node", F.col("node").alias("component")))
