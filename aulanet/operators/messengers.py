"""The few participants who together are in touch with most of a course.

Each round takes, in every course at once, the participant with the most contacts that nobody
chosen before reaches, and then drops the contacts that are reached now.  No order of choice does
much better: this one reaches at least 63% of what the best choice of as many participants does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.operators.graph import node_counts, traversal_arcs, vertices
from aulanet.session import materialize, round_dir


def messengers(simple: DataFrame, k: int = 5) -> DataFrame:
    """(graph_id, position, node, newly_reached, reached, share) of up to ``k`` participants per course.

    Everybody reaches themselves and their neighbours.  Ties go to the smallest node id.  A course gets
    fewer rows if fewer reach everybody.
    """
    nodes = vertices(simple)
    own = nodes.select("graph_id", F.col("node").alias("src"), F.col("node").alias("dst"))
    chosen = []
    with round_dir(simple.sparkSession, "messengers") as folder:
        open_contacts, _ = materialize(traversal_arcs(simple).select("graph_id", "src", "dst").unionByName(own), "contacts", folder)
        for position in range(1, k + 1):
            gains = open_contacts.groupBy("graph_id", "src").agg(F.count(F.lit(1)).alias("n"))
            best = gains.groupBy("graph_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "src")).alias("best"))
            best = best.select("graph_id", F.lit(position).cast("bigint").alias("position"), F.col("best.src").alias("node"), (-F.col("best.less")).alias("newly_reached"))
            best, seen = materialize(best, "messengers", rows=F.count(F.lit(1)))
            chosen.append(best)
            if not seen["rows"] or position == k:
                break
            reached = open_contacts.join(best.select("graph_id", F.col("node").alias("src")), ["graph_id", "src"], "left_semi")
            open_contacts, _ = materialize(open_contacts.join(reached.select("graph_id", "dst"), ["graph_id", "dst"], "left_anti"), "contacts", folder)
    if not chosen:
        raise ValueError("k must be at least 1")
    so_far = F.sum("newly_reached").over(Window.partitionBy("graph_id").orderBy("position"))
    rows = reduce(DataFrame.unionByName, chosen).withColumn("reached", so_far).join(node_counts(nodes), "graph_id")
    return rows.select("graph_id", "position", "node", "newly_reached", "reached", (F.col("reached") / F.col("node_count")).alias("share"))
