"""Cut participants: nodes whose leaving splits their connected part of the course.

A breadth-first search from the smallest node of each part gives every other node a parent one level up.
Two ends of an edge outside this tree stay connected without any single node between them, so all tree
edges on the way between them belong to one block.  Levels are walked from the deepest up: an open pair
of nodes ties their tree edges together and is handed on to their parents, until both are the same.
Blocks are then the connected parts of these ties, and subtree sizes tell how many nodes hang behind a
node in each block.  The number of rounds follows the depth of the search, not the size of the course.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.operators.graph import traversal_arcs
from aulanet.operators.paths import connected_components, traverse
from aulanet.session import materialize


def _search_tree(simple: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(graph_id, node, level, parent) of all nodes below the roots, the edges outside the tree, and the depth."""
    found = traverse(simple, roots)
    found.release()
    levels = found.pairs().select("graph_id", F.col("target").alias("node"), F.col("hops").alias("level"))
    levels, seen = materialize(levels, "search-levels", depth=F.max("level"))
    end = lambda name: levels.select("graph_id", F.col("node").alias(name), F.col("level").alias(f"{name}_level"))
    arcs = traversal_arcs(simple).join(end("src"), ["graph_id", "src"]).join(end("dst"), ["graph_id", "dst"])
    arcs, _ = materialize(arcs, "levelled-arcs")
    tree = arcs.filter("dst_level = src_level - 1").groupBy("graph_id", F.col("src").alias("node"), F.col("src_level").alias("level")).agg(F.min("dst").alias("parent"))
    tree, _ = materialize(tree, "search-tree")
    # Each edge once, the deeper end first.
    once = arcs.filter("src_level > dst_level or (src_level = dst_level and src < dst)")
    parents = tree.select("graph_id", F.col("node").alias("src"), "parent")
    rest = once.join(parents, ["graph_id", "src"]).filter("dst <> parent")
    rest, _ = materialize(rest.select("graph_id", "src", "dst", "src_level", "dst_level", "parent"), "other-edges")
    return tree, rest, int(seen["depth"] or 0)


def _ties(tree: DataFrame, rest: DataFrame, depth: int) -> DataFrame:
    """(graph_id, node_a, node_b): tree edges, named by their lower ends, that lie in one block."""
    climbing = rest.filter("src_level > dst_level")
    ties = [climbing.select("graph_id", F.col("src").alias("node_a"), F.col("parent").alias("node_b"))]
    # An edge between levels k+1 and k goes on as the pair (parent, other end) of level k.
    entering = rest.filter("src_level = dst_level").select("graph_id", "src", "dst", F.col("src_level").alias("level")).unionByName(
        climbing.select("graph_id", F.col("parent").alias("src"), "dst", F.col("dst_level").alias("level"))
    )
    handed = None
    for level in range(depth, 0, -1):
        pairs = entering.filter(F.col("level") == level).select("graph_id", "src", "dst")
        pairs = pairs if handed is None else pairs.unionByName(handed)
        pairs = pairs.select("graph_id", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        up = lambda end: tree.filter(F.col("level") == level).select("graph_id", F.col("node").alias(end), F.col("parent").alias(f"{end}_parent"))
        pairs, seen = materialize(pairs.join(up("src"), ["graph_id", "src"]).join(up("dst"), ["graph_id", "dst"]), "open-pairs", n=F.count(F.lit(1)))
        handed = None
        if seen["n"]:
            ties.append(pairs.select("graph_id", F.col("src").alias("node_a"), F.col("dst").alias("node_b")))
            apart = pairs.filter("src_parent <> dst_parent")
            ties.append(apart.select("graph_id", F.col("src").alias("node_a"), F.col("src_parent").alias("node_b")))
            handed = apart.select("graph_id", F.col("src_parent").alias("src"), F.col("dst_parent").alias("dst"))
    return reduce(DataFrame.unionByName, ties)


def _subtree_sizes(tree: DataFrame, depth: int) -> DataFrame:
    """(graph_id, node, parent, size): how many nodes hang on each tree edge, from the deepest level up."""
    levels, below = [], None
    for level in range(depth, 0, -1):
        nodes = tree.filter(F.col("level") == level).select("graph_id", "node", "parent")
        if below is None:
            nodes = nodes.withColumn("size", F.lit(1).cast("bigint"))
        else:
            hanging = below.groupBy("graph_id", F.col("parent").alias("node")).agg(F.sum("size").alias("hanging"))
            nodes = nodes.join(hanging, ["graph_id", "node"], "left").select("graph_id", "node", "parent", (F.coalesce("hanging", F.lit(0)) + 1).alias("size"))
        below, _ = materialize(nodes, "subtree-sizes")
        levels.append(below)
    return reduce(DataFrame.unionByName, levels)


def cut_participants(simple: DataFrame) -> DataFrame:
    """(graph_id, node, parts, cut_off) for each node of a simple graph whose removal splits its connected part.

    ``parts`` is the number of parts left, ``cut_off`` the number of nodes outside the largest.  Loops don't matter.
    """
    whole, _ = materialize(connected_components(simple), "connected-parts")
    roots = whole.filter("node = component").select("graph_id", "node")
    tree, rest, depth = _search_tree(simple, roots)
    if not depth:
        return whole.select("graph_id", "node", F.lit(0).cast("bigint").alias("parts"), F.lit(0).cast("bigint").alias("cut_off")).limit(0)
    blocks = connected_components(_ties(tree, rest, depth)).select("graph_id", "node", F.col("component").alias("block"))
    named = _subtree_sizes(tree, depth).join(blocks, ["graph_id", "node"], "left").withColumn("block", F.coalesce("block", "node"))
    named, _ = materialize(named, "tree-edges")
    own = named.select("graph_id", "node", F.col("block").alias("own"))
    behind = named.groupBy("graph_id", F.col("parent").alias("node"), "block").agg(F.sum("size").alias("size"))
    behind = behind.join(own, ["graph_id", "node"], "left").filter("own is null or block <> own")
    # What hangs in the block of a node's own tree edge stays connected to the rest above it.
    split = behind.groupBy("graph_id", "node").agg(
        F.count(F.lit(1)).alias("behind"), F.sum("size").alias("total"), F.max("size").alias("largest"), F.max("own").alias("own")
    )
    split = split.join(whole, ["graph_id", "node"])
    above = F.when(F.col("own").isNotNull(), F.col("component_size") - 1 - F.col("total")).otherwise(0)
    parts = F.col("behind") + F.when(F.col("own").isNotNull(), 1).otherwise(0)
    cut_off = F.col("component_size") - 1 - F.greatest("largest", above)
    return split.select("graph_id", "node", parts.cast("bigint").alias("parts"), cut_off.cast("bigint").alias("cut_off")).filter("parts > 1")
