"""Shortest paths on undirected unweighted graphs, and the metrics built on them.

``traverse`` runs one breadth-first search from every source node of every
graph at once.  Level k holds the pairs (source, target) at distance k with
``sigma``, the number of shortest paths.  Each level is one join of the
frontier with the arcs and one aggregation, which sums ``sigma`` and leaves out
the pairs of the last two levels: on an undirected graph a neighbour of a node at
distance k is at distance k-1, k or k+1, so older levels need no check.
Every level is written to the shared folder, so the plan never grows and a lost executor only
repeats one level.  The driver holds just the level list.

Eccentricity, closeness, components and user metrics are then plain
aggregations keyed by (graph_id, source).  As pairs grow with the square of a course, they are
not kept: ``graph_search.Searches`` counts them in the tasks that find them.  Graphs whose ties
are too many for one task are searched by ``searches``, which takes the sources in batches and
keeps only one batch's pairs at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulanet.operators.graph import traversal_arcs, vertices
from aulanet.operators.graph_search import MOST_TIES, Searches
from aulanet.session import materialize, pin, round_dir

PAIR_KEY = ["graph_id", "source", "target"]
#: Pairs that one batch of searches may reach: about 100 GB of levels.
MOST_PAIRS = 4_000_000_000


@dataclass
class Traversal:
    """Result of a multi-source breadth-first search.

    ``levels[k]`` is a written frame (graph_id, source, target, sigma) of
    the pairs at exactly k hops; ``arcs`` the loop-free arcs that were walked.
    ``folder`` is where the levels lie, if they are to be deleted together.
    """

    levels: list
    arcs: DataFrame
    folder: str | None = None

    def release(self) -> None:
        """Drop the cached arcs once no backward pass needs them."""
        self.arcs.unpersist()

    def pairs(self) -> DataFrame:
        """All reachable pairs with their hop count, including (v, v, 0)."""
        out = None
        for k, level in enumerate(self.levels):
            part = level.select(*PAIR_KEY, F.lit(k).cast("bigint").alias("hops"))
            out = part if out is None else out.unionByName(part)
        return out


def traverse(simple: DataFrame, sources: DataFrame | None = None, within: str | None = None) -> Traversal:
    """Breadth-first search over a simple graph (graph_id, node_a, node_b, ...).

    ``sources`` is an optional (graph_id, node) frame restricting the start
    nodes; pairs naming no node of the graph start nothing.  Self-loops never
    shorten a path, so they are dropped from the walk.  The arcs are cached but
    not pre-partitioned: both join inputs then come from shuffles, which lets
    adaptive execution split a hub node whose frontier rows would otherwise
    all land in one task (a tutor writing to most of a large course).
    Levels are written ``within`` a folder of the caller's, or each to its own.
    """
    arcs = pin(traversal_arcs(simple))
    verts = vertices(simple)
    if sources is not None:
        verts = verts.join(sources.select("graph_id", "node").distinct(), ["graph_id", "node"], "left_semi")
    start = verts.select(
        "graph_id",
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(1.0).alias("sigma"),
    )
    current, _ = materialize(start, "bfs-level", within)
    levels = [current]
    while True:
        step = current.alias("f").join(
            arcs.alias("a"),
            (F.col("f.graph_id") == F.col("a.graph_id")) & (F.col("f.target") == F.col("a.src")),
        )
        found = step.select(
            F.col("f.graph_id").alias("graph_id"),
            F.col("f.source").alias("source"),
            F.col("a.dst").alias("target"),
            F.col("f.sigma").alias("sigma"),
        )
        for known in levels[-2:]:
            found = found.unionByName(known.select(*PAIR_KEY, F.lit(None).cast("double").alias("sigma")))
        reached = found.groupBy(*PAIR_KEY).agg(
            F.sum("sigma").alias("sigma"), F.bool_or(F.col("sigma").isNull()).alias("known")
        )
        current, seen = materialize(
            reached.filter(~F.col("known")).drop("known"), "bfs-level", within, rows=F.count(F.lit(1))
        )
        if seen["rows"] == 0:
            break
        levels.append(current)
    return Traversal(levels=levels, arcs=arcs, folder=within)


def searches(simple: DataFrame | None, most_pairs: int = MOST_PAIRS) -> Iterator[Traversal]:
    """Searches that together start from every node, each from a batch of them; none for None.

    A batch is a hash of the node, and there are enough of them for each to reach about
    ``most_pairs`` pairs or fewer.  A search's levels are deleted when the next one is asked for,
    so the disk never holds more than one batch: write what is needed of a search before that.
    """
    if simple is None:
        return
    nodes = vertices(simple)
    sizes = nodes.groupBy("graph_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).first()["pairs"] or 0
    batches = max(1, math.ceil(pairs / most_pairs))
    for batch in range(batches):
        own = nodes.filter(F.pmod(F.xxhash64("graph_id", "node"), F.lit(batches)) == batch) if batches > 1 else None
        with round_dir(simple.sparkSession, "search") as folder:
            search = traverse(simple, own, folder)
            yield search
            search.release()


def summarise_pairs(
    simple: DataFrame, summary: Callable[[DataFrame], DataFrame], most_pairs: int = MOST_PAIRS, most_ties: int = MOST_TIES
) -> DataFrame:
    """``summary`` of all connected pairs (graph_id, source, target, hops), without keeping the pairs.

    It is applied to the graphs of up to ``most_ties`` ties together, and to a batch of sources at a time
    of larger ones.  So a summary by source is complete, and others have to be combined once more.
    """
    found = Searches(simple, most_ties)
    parts = [materialize(summary(s.pairs()), "pair-summary")[0] for s in searches(found.larger, most_pairs)]
    return reduce(DataFrame.unionByName, parts, summary(found.pairs()))


def summarise_paths(simple: DataFrame, most_pairs: int = MOST_PAIRS, most_ties: int = MOST_TIES) -> DataFrame:
    """``path_summary`` of all connected pairs, written once.  Only counts by distance leave the searches."""
    found = Searches(simple, most_ties)
    parts = [materialize(path_summary(s.pairs()), "path-summary")[0] for s in searches(found.larger, most_pairs)]
    return reduce(DataFrame.unionByName, parts, materialize(profile_summary(found.profiles()), "path-summary")[0])


def all_pairs_hops(simple: DataFrame, most_ties: int = MOST_TIES) -> DataFrame:
    """(graph_id, source, target, hops) for every connected ordered pair, self pairs at 0.

    The pairs of graphs of up to ``most_ties`` ties are found when they are read, and not kept.
    """
    found = Searches(simple, most_ties)
    if found.larger is None:
        return found.pairs()
    trav = traverse(found.larger)
    trav.release()
    return found.pairs().unionByName(trav.pairs())


def hops_from_sources(simple: DataFrame, sources: DataFrame) -> DataFrame:
    """Shortest hops from the (graph_id, node) pairs in ``sources`` to every node they reach."""
    trav = traverse(simple, sources)
    trav.release()
    return trav.pairs()


def distance_metric(pairs: DataFrame, **aggregates: Column) -> DataFrame:
    """Apply user aggregates to each node's distances to the other nodes it reaches.

    The self pair's ``hops`` is NULL, so ``count('hops')`` counts the other
    nodes reached and a node reaching nobody still gets a row.  Each keyword
    names an output column: ``distance_metric(p, total=F.sum('hops'))``.
    """
    other = pairs.select(
        "graph_id",
        F.col("source").alias("node"),
        F.when(F.col("source") != F.col("target"), F.col("hops")).alias("hops"),
    )
    return other.groupBy("graph_id", "node").agg(*[c.alias(k) for k, c in aggregates.items()])


def closeness_metric(pairs: DataFrame) -> DataFrame:
    """(graph_id, node, reached, total_hops, custom_closeness): the shipped distance metric."""
    total = F.coalesce(F.sum("hops"), F.lit(0)).cast("bigint")
    return distance_metric(
        pairs,
        reached=F.count("hops"),
        total_hops=total,
        custom_closeness=F.try_divide(F.lit(1.0), F.sum("hops").cast("double")),
    )


def path_summary(pairs: DataFrame) -> DataFrame:
    """Per node: eccentricity, component label and size, reached count and total hops.

    The component of a node is the smallest node id it reaches (itself
    included), which names its connected part on an undirected graph.
    """
    return pairs.groupBy("graph_id", F.col("source").alias("node")).agg(
        F.max("hops").alias("eccentricity"),
        F.min("target").alias("component"),
        F.count(F.lit(1)).alias("component_size"),
        (F.count(F.lit(1)) - 1).alias("reached"),
        F.sum("hops").alias("total_hops"),
    )


def profile_summary(profiles: DataFrame) -> DataFrame:
    """The columns of ``path_summary`` from the profiles of ``Searches``."""
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)
    size = total(F.col("at_hops"))
    return profiles.filter("component is not null").select(
        "graph_id",
        "node",
        (F.size("at_hops") - 1).cast("bigint").alias("eccentricity"),
        "component",
        size.alias("component_size"),
        (size - 1).alias("reached"),
        total(F.transform("at_hops", lambda count, hops: count * hops)).alias("total_hops"),
    )


def eccentricity_and_centres(summary: DataFrame) -> DataFrame:
    """Add ``is_center``: eccentricity equal to the smallest of the node's component."""
    low = summary.groupBy("graph_id", "component").agg(F.min("eccentricity").alias("min_ecc"))
    return summary.join(low, ["graph_id", "component"]).withColumn(
        "is_center", F.col("eccentricity") == F.col("min_ecc")
    ).drop("min_ecc")


def closeness_columns(summary: DataFrame) -> DataFrame:
    """Add ``closeness`` (1 / total hops) and ``normalized_closeness`` (reached / total hops)."""
    total = F.col("total_hops").cast("double")
    return summary.withColumn(
        "closeness", F.when(F.col("reached") > 0, F.try_divide(F.lit(1.0), total))
    ).withColumn(
        "normalized_closeness",
        F.when(F.col("reached") > 0, F.try_divide(F.col("reached").cast("double"), total)),
    )


def hop_distribution(pairs: DataFrame) -> DataFrame:
    """(graph_id, hops, pairs): ordered pairs of distinct nodes at each distance."""
    return pairs.filter(F.col("hops") >= 1).groupBy("graph_id", "hops").agg(
        F.count(F.lit(1)).alias("pairs")
    )


def all_hop_distribution(simple: DataFrame, most_pairs: int = MOST_PAIRS, most_ties: int = MOST_TIES) -> DataFrame:
    """``hop_distribution`` of all connected pairs.  Only counts by distance leave the searches."""
    found = Searches(simple, most_ties)
    counts = found.profiles().select("graph_id", F.posexplode("at_hops").alias("hops", "pairs")).filter("hops >= 1")
    parts = [materialize(hop_distribution(s.pairs()), "hop-distribution")[0] for s in searches(found.larger, most_pairs)]
    parts = reduce(DataFrame.unionByName, parts, counts.withColumn("hops", F.col("hops").cast("bigint")))
    return parts.groupBy("graph_id", "hops").agg(F.sum("pairs").alias("pairs"))


def connected_components(simple: DataFrame) -> DataFrame:
    """(graph_id, node, component, component_size) by minimum-label propagation.

    Each round every node takes the smallest label among itself and its
    neighbours; the loop stops when no label changes.  Rounds are bounded by
    the largest component's diameter, and each round is one join and one
    aggregation over the arcs, far cheaper than all pairs.
    """
    n_parts = int(simple.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arcs = pin(traversal_arcs(simple).repartition(n_parts, "graph_id", "src"))
    labels, _ = materialize(vertices(simple).withColumn("component", F.col("node")), "cc-labels")
    while True:
        offers = (
            labels.alias("l")
            .join(arcs.alias("a"), (F.col("l.graph_id") == F.col("a.graph_id")) & (F.col("l.node") == F.col("a.src")))
            .groupBy(F.col("a.graph_id").alias("graph_id"), F.col("a.dst").alias("node"))
            .agg(F.min("l.component").alias("offer"))
        )
        updated = labels.join(offers, ["graph_id", "node"], "left").select(
            "graph_id",
            "node",
            F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component"),
            F.coalesce(F.col("offer") < F.col("component"), F.lit(False)).alias("changed"),
        )
        updated, seen = materialize(updated, "cc-labels", changed=F.sum(F.col("changed").cast("long")))
        labels = updated.drop("changed")
        if not seen["changed"]:
            break
    arcs.unpersist()
    sizes = labels.groupBy("graph_id", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["graph_id", "component"]).select(
        "graph_id", "node", "component", "component_size"
    )
