"""Top-k lists per graph and merging scores into vertex values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_nodes(
    scores: DataFrame,
    by: str,
    k: int = 10,
    group: str | None = "graph_id",
    round_to: int | None = 9,
    node: str = "node",
) -> DataFrame:
    """The k highest-scoring nodes of each group, with ``position`` 1..k.

    Scores are compared rounded to ``round_to`` places (so float noise does not
    decide ties), highest first, then by node id ascending.  Spark plans the
    ``row_number() <= k`` filter as a per-partition group limit before the
    shuffle, so each task only ships its own top k per group.
    """
    key = F.round(F.col(by), round_to) if round_to is not None else F.col(by)
    order = [key.desc(), F.col(node).asc()]
    if group is None:
        # One overall list: each task keeps its own top k before the merge.
        best = scores.orderBy(*order).limit(k)
        ranked = best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return ranked.select("position", node, by)
    w = Window.partitionBy(group).orderBy(*order)
    ranked = scores.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("position") <= k).select(group, "position", node, by)


def join_vertices(
    verts: DataFrame,
    scores: DataFrame,
    combine: Callable[[Column, Column], Column] = lambda old, new: new,
    default: float = 0.0,
    keys: tuple = ("graph_id", "node"),
    score: str = "rank",
) -> DataFrame:
    """Vertex values after merging ``scores``: matched vertices take combine(old, new).

    Every vertex starts at ``default``; unmatched vertices keep it, and scores
    for nodes that are not vertices are ignored.
    """
    matched = scores.select(*keys, F.col(score).alias("_new"), F.lit(True).alias("_hit"))
    joined = verts.select(*keys).distinct().join(matched, list(keys), "left")
    old = F.lit(default).cast("double")
    value = F.when(F.col("_hit"), combine(old, F.col("_new"))).otherwise(old)
    return joined.select(*keys, value.alias("value"))
