"""Cheaper estimates for very large courses.

* ``approx_participants`` counts distinct participants per course from one
  theta sketch each, exact for small courses, with map-side partial aggregation.
* ``sampled_betweenness`` runs the breadth-first search and Brandes' backward
  pass from a random sample of k source nodes per course and scales the
  dependencies by n / k (U. Brandes and C. Pich, "Centrality Estimation in
  Large Networks", 2007).
* ``sampled_closeness`` estimates each node's total distance from its
  distances to the sampled nodes (D. Eppstein and J. Wang, "Fast Approximation
  of Centrality", 2001), scaled to the size of the node's component.

Sources are picked by a seeded hash of (graph_id, node), so the sample is
chosen inside the executors and is the same on every run with the same seed.
Courses with at most ``sources`` nodes use every node and are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.operators.betweenness import dependencies
from aulanet.operators.graph import vertices
from aulanet.operators.paths import connected_components, traverse

SOURCES = 256


def approx_participants(pairs: DataFrame, log_size: int = 12) -> DataFrame:
    """(graph_id, participants_est) from (graph_id, participant) rows.

    One sketch per course keeps up to 2**``log_size`` hashed participants.  It is exact up to
    there and a few per cent off beyond.  A course without participants has 0.
    """
    sketch = F.theta_sketch_agg("participant", log_size)
    rows = pairs.filter(F.col("graph_id").isNotNull())
    return rows.groupBy("graph_id").agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("participants_est"))


def sample_sources(verts: DataFrame, sources: int, seed: int = 42) -> DataFrame:
    """(graph_id, node, n, k): up to ``sources`` nodes of each course with the lowest seeded hashes,
    with the course's size n and sample size k.  Courses of at most that size are whole."""
    sizes = verts.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    lowest = Window.partitionBy("graph_id").orderBy(F.xxhash64("graph_id", "node", F.lit(seed)), "node")
    picked = verts.withColumn("place", F.row_number().over(lowest)).filter(F.col("place") <= sources)
    return picked.join(sizes, "graph_id").select("graph_id", "node", "n", F.least("n", F.lit(sources)).alias("k"))


def sampled_betweenness(simple: DataFrame, sources: int = SOURCES, seed: int = 42) -> DataFrame:
    """(graph_id, node, betweenness, sampled_sources): scaled betweenness estimate per node."""
    verts = vertices(simple)
    sampled = sample_sources(verts, sources, seed)
    trav = traverse(simple, sampled.select("graph_id", "node"))
    scale = sampled.select("graph_id", "n", "k").distinct()
    dep = dependencies(trav).groupBy("graph_id", "node").agg(F.sum("delta").alias("dep"))
    return (
        verts.join(scale, "graph_id", "left")
        .join(dep, ["graph_id", "node"], "left")
        .select(
            "graph_id",
            "node",
            (F.coalesce(F.col("dep"), F.lit(0.0)) * F.col("n") / F.col("k")).alias("betweenness"),
            F.col("k").cast("bigint").alias("sampled_sources"),
        )
    )


def sampled_closeness(simple: DataFrame, sources: int = SOURCES, seed: int = 42) -> DataFrame:
    """(graph_id, node, closeness, sampled_reached): closeness from distances to sampled nodes.

    A node's total distance is estimated as the mean distance to the sampled
    nodes it reaches times the number of other nodes in its component; NULL
    when the node reaches no sampled node other than itself.
    """
    verts = vertices(simple)
    sampled = sample_sources(verts, sources, seed)
    trav = traverse(simple, sampled.select("graph_id", "node"))
    trav.release()
    pairs = trav.pairs()
    per_node = (
        pairs.filter(F.col("source") != F.col("target"))
        .groupBy("graph_id", F.col("target").alias("node"))
        .agg(F.sum("hops").alias("sample_hops"), F.count(F.lit(1)).alias("sampled_reached"))
    )
    comps = connected_components(simple).select("graph_id", "node", "component_size")
    est_total = F.col("sample_hops") / F.col("sampled_reached") * (F.col("component_size") - 1)
    return comps.join(per_node, ["graph_id", "node"], "left").select(
        "graph_id",
        "node",
        F.when(F.col("sampled_reached") > 0, F.lit(1.0) / est_total).alias("closeness"),
        F.coalesce(F.col("sampled_reached"), F.lit(0)).cast("bigint").alias("sampled_reached"),
    )
