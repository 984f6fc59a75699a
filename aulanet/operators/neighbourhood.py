"""What lies within two steps of a participant: likely new contacts, and the reach of a group.

Suggested peers share contacts.  A contact known to few says more than one known to everybody, so each
counts as 1/ln of its number of neighbours (L. Adamic and E. Adar, "Friends and neighbors on the Web",
2003).  A hub's neighbours are split into parts that meet in tasks of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.operators.graph import traversal_arcs, vertices
from aulanet.session import materialize

#: About as many neighbours of one node meet all others in one task.
PART_NEIGHBOURS = 1000


def suggested_peers(simple: DataFrame, k: int = 5, part: int = PART_NEIGHBOURS) -> DataFrame:
    """(graph_id, node, position, candidate, common, score): each node's ``k`` best candidates in its course.

    A candidate shares a neighbour with the node but no edge.  ``common`` counts shared neighbours.  Ties in the
    score, rounded to nine places, go to the smaller candidate.
    """
    arcs, _ = materialize(traversal_arcs(simple), "contacts")
    degrees = arcs.groupBy("graph_id", F.col("src").alias("shared")).agg(F.count(F.lit(1)).alias("degree")).filter("degree > 1")
    around = arcs.select("graph_id", F.col("src").alias("shared"), F.col("dst").alias("node")).join(degrees, ["graph_id", "shared"])
    around = around.withColumn("parts", F.ceil(F.col("degree") / part).cast("int"))
    left = around.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    right = around.select("graph_id", "shared", F.col("node").alias("candidate"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    met = left.join(right, ["graph_id", "shared", "part"]).filter("node < candidate")
    scores = met.groupBy("graph_id", "node", "candidate").agg(F.count(F.lit(1)).alias("common"), F.sum(1 / F.log("degree")).alias("score"))
    tied = arcs.select("graph_id", F.col("src").alias("node"), F.col("dst").alias("candidate"))
    scores, _ = materialize(scores.join(tied, ["graph_id", "node", "candidate"], "left_anti"), "shared-contacts")
    both = scores.unionByName(scores.select("graph_id", F.col("candidate").alias("node"), F.col("node").alias("candidate"), "common", "score"))
    order = Window.partitionBy("graph_id", "node").orderBy(F.round("score", 9).desc(), "candidate")
    return both.withColumn("position", F.row_number().over(order).cast("bigint")).filter(F.col("position") <= k).select("graph_id", "node", "position", "candidate", "common", "score")


def group_reach(simple: DataFrame, group: DataFrame, hops: int = 2) -> DataFrame:
    """(graph_id, participants, members, reached, share): how much of each course lies within ``hops`` of a group.

    ``group`` has rows (graph_id, node); those that aren't nodes of the graph don't count.  The whole group
    searches at once, with one row for each node reached.
    """
    nodes, arcs = vertices(simple), traversal_arcs(simple)
    reached, _ = materialize(nodes.join(group.select("graph_id", "node").distinct(), ["graph_id", "node"], "left_semi").withColumn("hops", F.lit(0)), "group-reach")
    for hop in range(1, hops + 1):
        latest = reached.filter(F.col("hops") == hop - 1).select("graph_id", F.col("node").alias("src"))
        found = arcs.join(latest, ["graph_id", "src"], "left_semi").select("graph_id", F.col("dst").alias("node"), F.lit(hop).alias("hops"))
        reached, _ = materialize(reached.unionByName(found).groupBy("graph_id", "node").agg(F.min("hops").alias("hops")), "group-reach")
    counts = nodes.join(reached, ["graph_id", "node"], "left").groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("participants"), F.count_if(F.col("hops") == 0).alias("members"), F.count("hops").alias("reached")
    )
    return counts.withColumn("share", F.col("reached") / F.col("participants"))
