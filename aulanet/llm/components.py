"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.session import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round ties the larger neighbours of every node, and then the smaller ones, to the smallest
    of them.  Nodes with very many links are reduced to one minimum for each task before any
    shuffle.  It ends when a round changes nothing.  A round takes one task for each million
    links, so one with fewer needs no shuffle at all.
    """
    counts = {"links": F.count(F.lit(1)), "mark": F.bit_xor(F.xxhash64("a", "b"))}
    stars, state = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links-once", **counts)
    while True:
        tasks = max(1, math.ceil(state["links"] / LINKS_PER_TASK))
        both = stars.coalesce(tasks).selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))")
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        large, _ = materialize(both.join(least, F.col("a") == F.col("node")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "large-stars")
        large = large.coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        tied = large.join(least, F.col("a") == F.col("node")).selectExpr("inline(array(struct(a, least as b), struct(b as a, least as b)))").filter("a > b")
        stars, seen = materialize(tied.distinct(), "small-stars", **counts)
        if seen == state:
            break
        state = seen
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
