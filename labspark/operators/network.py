"""Ranking members of a network given by group lists, such as authors of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.session import work_path


def collaboration_rank(members: DataFrame, group: str, member: str, damping: float = 0.85, tolerance: float = 0.001, steps: int = 5) -> DataFrame:
    """PageRank of each ``member`` over links weighted by the number of shared groups.

    ``members`` has one row for each group and member. Returns ``member, n_linked, score``, with
    scores that sum to 1, each within ``tolerance`` (relative) of the solution. Scores flow through the
    groups, so a step costs one row for each membership instead of one for each pair. Every
    ``steps`` steps the scores are written to the shared folder, which cuts their lineage. Joins are merges: broadcasts
    would pass through the driver again in every step."""
    spark = members.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, "network", name, fresh=True)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    rows = written(members.select(F.col(group).alias("g"), F.col(member).alias("m")).distinct(), "members")
    sizes = rows.groupBy("g").agg((F.count(F.lit(1)) - 1).alias("others"))
    nodes = written(rows.join(sizes.hint("merge"), "g").groupBy("m").agg(F.sum("others").alias("weight"), F.count(F.lit(1)).alias("n")), "nodes")
    total, single = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("weight") == 0)).first()
    # members without links all have the same score, which is also what every other one starts from
    base = (1 - damping) / (total - damping * single) if total else 0.0
    linked = nodes.where("weight > 0")
    rows = rows.join(linked.select("m").hint("merge"), "m", "left_semi")
    # a score per unit of link weight; its error shrinks by the damping factor in every step
    rate = linked.select("m", "weight", "n", (F.lit(1.0 / max(total, 1)) / F.col("weight")).alias("rate"), F.lit(0.0).alias("change"))
    error = None if total > single else 0.0
    while error is None or error > tolerance:
        for _ in range(steps):
            sums = rows.join(rate.hint("merge"), "m").groupBy("g").agg(F.sum("rate").alias("sum"))
            flow = rows.join(sums.hint("merge"), "g").groupBy("m").agg(F.sum("sum").alias("flow"))
            new = (base + damping * (F.col("flow") - F.col("n") * F.col("rate"))) / F.col("weight")
            rate = rate.join(flow.hint("merge"), "m").select("m", "weight", "n", new.alias("rate"), F.abs(new - F.col("rate")).alias("change"))
        rate = written(rate, "rates")
        change, least = rate.agg(F.max("change"), F.min("rate")).first()
        error = change * damping / (1 - damping) / least
    other = rows.select("g", F.col("m").alias("other"))
    partners = rows.join(other.hint("merge"), "g").where("m != other").select("m", "other").distinct().groupBy("m").agg(F.count(F.lit(1)).alias("n_linked"))
    score = F.coalesce(F.col("rate") * F.col("weight"), F.lit(base))
    return (
        nodes.select("m").join(rate.hint("merge"), "m", "left").join(partners.hint("merge"), "m", "left")
        .select(F.col("m").alias(member), F.coalesce("n_linked", F.lit(0)).alias("n_linked"), score.alias("score"))
    )
