"""Growth of course networks: who joins, which ties form, and how the parts grow together, month by month.

Every participant and tie counts from its first month.  In a course of up to ``MOST_TIES`` ties, one task joins
parts tie by tie, in the order of months.  In larger courses the size of the largest connected part is found
for all months at once by joins, by halving the time span again and again.  The second half of a span starts from
the parts that the first half's ties left, each as one node, and keeps only ties between different parts.
So every tie is looked at once for each halving, not once for each month that follows it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.operators.graph_search import MOST_TIES
from aulanet.operators.paths import connected_components
from aulanet.session import materialize


def _joined(ties: DataFrame, sizes: DataFrame) -> DataFrame:
    """(graph_id, node, part, size): the part that each node of ``sizes`` (graph_id, node, size) is in once ``ties`` hold."""
    parts = connected_components(ties.select("graph_id", "node_a", "node_b").distinct()).select("graph_id", "node", "component")
    return sizes.join(parts, ["graph_id", "node"], "left").select("graph_id", "node", F.coalesce("component", "node").alias("part"), "size")


def _joined_tie_by_tie(key: tuple, ties: pa.Table) -> pa.Table:
    """(graph_id, month, largest_part) for each month with new ties of one course (graph_id, node_a, node_b, month)."""
    ends = pa.chunked_array([*ties["node_a"].chunks, *ties["node_b"].chunks]).combine_chunks().dictionary_encode()
    days = ties["month"].cast(pa.int32()).to_numpy()
    order = np.argsort(days, kind="stable")
    a, b = (half[order] for half in np.split(ends.indices.to_numpy(), 2))
    joined, sizes, most, largest = list(range(len(ends.dictionary))), [1] * len(ends.dictionary), 1, {}

    def part(node: int) -> int:
        while joined[node] != node:
            joined[node] = node = joined[joined[node]]
        return node

    for one, other, day in zip(memoryview(a), memoryview(b), memoryview(days[order]), strict=True):
        small, big = sorted((part(one), part(other)), key=sizes.__getitem__)
        if small != big:
            joined[small] = big
            sizes[big] += sizes[small]
            most = max(most, sizes[big])
        largest[day] = most
    months = pa.array(largest.keys(), pa.int32()).cast(pa.date32())
    return pa.table([pa.repeat(key[0], len(months)), months, pa.array(largest.values(), pa.int64())], ["graph_id", "month", "largest_part"])


def _largest_parts(ties: DataFrame, most_ties: int) -> DataFrame:
    """(graph_id, month, largest_part) for each course and month with new ties, from (graph_id, node_a, node_b, month)."""
    large = ties.groupBy("graph_id").agg(F.count(F.lit(1)).alias("ties")).filter(F.col("ties") > most_ties)
    large, seen = materialize(large.select("graph_id"), "large-graphs", graphs=F.count(F.lit(1)))
    small = ties.join(large, "graph_id", "left_anti") if seen["graphs"] else ties
    found = small.groupBy("graph_id").applyInArrow(_joined_tie_by_tie, "graph_id string, month date, largest_part bigint")
    return found.unionByName(_halved_spans(ties.join(large, "graph_id", "left_semi"))) if seen["graphs"] else found


def _halved_spans(ties: DataFrame) -> DataFrame:
    """``_largest_parts`` by joins, all courses and months at once."""
    start, end = ties.agg(F.min("month"), F.max("month")).first()
    number = lambda month: F.year(month) * 12 + F.month(month)
    offset = start.year * 12 + start.month if start else 0
    span = 1 << ((end.year * 12 + end.month - offset).bit_length() if start else 0)
    # A graph is a course in a span of months; ``before`` is the largest part that its span starts with.
    part_of = lambda half: F.concat_ws("/", F.floor(F.col("at") / half).cast("string"), "course").alias("graph_id")
    ends = F.explode(F.array("node_a", "node_b")).alias("node")
    ties = ties.select(F.col("graph_id").alias("course"), "node_a", "node_b", (number("month") - offset).alias("at"))
    ties = ties.select("course", "at", part_of(span), "node_a", "node_b")
    sizes = ties.select("graph_id", ends).distinct().withColumn("size", F.lit(1).cast("bigint"))
    before = ties.select("graph_id").distinct().withColumn("before", F.lit(1).cast("bigint"))
    while span > 1:
        half = span // 2
        early = F.floor(F.col("at") / half) % 2 == 0
        joined, _ = materialize(_joined(ties.filter(early), sizes), "joined-parts")
        grown = joined.groupBy("graph_id", "part").agg(F.sum("size").alias("size"))
        name = lambda end: joined.select("graph_id", F.col("node").alias(end), F.col("part").alias(f"{end}_part"))
        late = ties.filter(~early).join(name("node_a"), ["graph_id", "node_a"]).join(name("node_b"), ["graph_id", "node_b"])
        late = late.select("course", "at", "graph_id", F.col("node_a_part").alias("node_a"), F.col("node_b_part").alias("node_b"))
        both = ties.filter(early).select("course", "at", "graph_id", "node_a", "node_b", F.lit(False).alias("late")).unionByName(late.withColumn("late", F.lit(True)))
        both, _ = materialize(both.withColumnRenamed("graph_id", "whole").select("*", part_of(half)), "halved-ties")
        start_sizes = sizes.select("graph_id", "node", "size", F.lit(False).alias("late")).unionByName(grown.select("graph_id", F.col("part").alias("node"), "size", F.lit(True).alias("late")))
        start_sizes = start_sizes.withColumnRenamed("graph_id", "whole")
        halves = both.select("whole", "late", "graph_id").distinct()
        most = start_sizes.groupBy("whole", "late").agg(F.max("size").alias("most"))
        before = halves.join(before.withColumnRenamed("graph_id", "whole"), "whole").join(most, ["whole", "late"], "left")
        before, _ = materialize(before.select("graph_id", F.greatest("before", F.coalesce("most", F.lit(1))).alias("before")), "largest-before")
        used = both.select("whole", "late", "graph_id", ends).distinct()
        sizes, _ = materialize(used.join(start_sizes, ["whole", "late", "node"]).select("graph_id", "node", "size"), "part-sizes")
        ties, span = both.select("course", "at", "graph_id", "node_a", "node_b"), half
    grown = _joined(ties, sizes).groupBy("graph_id", "part").agg(F.sum("size").alias("size")).groupBy("graph_id").agg(F.max("size").alias("most"))
    months = ties.select("graph_id", "course", "at").distinct().join(before, "graph_id").join(grown, "graph_id")
    month = F.add_months(F.lit(start).cast("date"), F.col("at"))
    return months.select(F.col("course").alias("graph_id"), month.alias("month"), F.greatest("before", "most").alias("largest_part"))


def network_growth(interactions: DataFrame, most_ties: int = MOST_TIES) -> DataFrame:
    """(graph_id, month, participants, new_participants, ties, new_ties, largest_part) from (graph_id, src, dst, day).

    A course has a row for every month from its first to its last interaction.  Its network at a month's end is the
    simple graph of all interactions up to then.  Someone who only writes to themselves takes part without a tie.
    """
    rows = interactions.select("graph_id", F.least("src", "dst").alias("node_a"), F.greatest("src", "dst").alias("node_b"), F.trunc("day", "month").alias("month"))
    pairs, _ = materialize(rows.groupBy("graph_id", "node_a", "node_b").agg(F.min("month").alias("month"), F.max("month").alias("last")), "dated-ties")
    ends = pairs.select("graph_id", F.explode(F.array("node_a", "node_b")).alias("node"), "month")
    members, _ = materialize(ends.groupBy("graph_id", "node").agg(F.min("month").alias("month")), "members")
    ties = pairs.filter("node_a <> node_b").select("graph_id", "node_a", "node_b", "month")
    months = pairs.groupBy("graph_id").agg(F.min("month").alias("first"), F.max("last").alias("last"))
    months = months.select("graph_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    joined = members.groupBy("graph_id", "month").agg(F.count(F.lit(1)).alias("new_participants"))
    tied = ties.groupBy("graph_id", "month").agg(F.count(F.lit(1)).alias("new_ties"))
    out = months
    for new in (joined, tied, _largest_parts(ties, most_ties)):
        out = out.join(new, ["graph_id", "month"], "left")
    so_far = Window.partitionBy("graph_id").orderBy("month")
    new = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("new_participants", "new_ties")}
    return out.select(
        "graph_id",
        "month",
        F.sum(new["new_participants"]).over(so_far).alias("participants"),
        new["new_participants"].alias("new_participants"),
        F.sum(new["new_ties"]).over(so_far).alias("ties"),
        new["new_ties"].alias("new_ties"),
        F.coalesce(F.last("largest_part", ignorenulls=True).over(so_far), F.lit(1)).cast("bigint").alias("largest_part"),
    )
