"""Graph construction, node sets and degrees.

Graphs are edge DataFrames keyed by ``graph_id``; equal node ids in two
graphs are different nodes, so every join and grouping carries ``graph_id``.
Undirected edges are stored once with ``node_a <= node_b`` (code-point order,
which is Spark's byte order on UTF-8 strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.functions.text import long_id
from aulanet.sources.tables import COURSE_KEY, RECIPIENT_KEY, SENDER_KEY


def simple_graph(addressed: DataFrame) -> DataFrame:
    """One undirected edge per course and node pair; repeats and reversals collapse, loops stay.

    Returns (graph_id, node_a, node_b, edge_id) with the smallest edge_id of the pair.
    """
    return addressed.groupBy(
        "graph_id",
        F.least("src", "dst").alias("node_a"),
        F.greatest("src", "dst").alias("node_b"),
    ).agg(F.min("edge_id").alias("edge_id"))


def multigraph(addressed: DataFrame) -> DataFrame:
    """Every addressed interaction as its own undirected edge: (graph_id, edge_id, node_a, node_b)."""
    return addressed.select(
        "graph_id",
        "edge_id",
        F.least("src", "dst").alias("node_a"),
        F.greatest("src", "dst").alias("node_b"),
    )


def directed_graph(
    records: DataFrame,
    course_key: str = COURSE_KEY,
    sender_key: str = SENDER_KEY,
    recipient_key: str = RECIPIENT_KEY,
) -> DataFrame:
    """Directed multigraph on integer ids, each edge carrying its record's attributes.

    One pass over the records: addressed interactions whose sender and
    recipient both parse as 64-bit ids.  No join back to the records is needed
    because the attributes travel in the same row.
    """
    attrs = F.col("atributos")
    course = attrs.getItem(course_key)
    src = attrs.getItem(sender_key)
    dst = attrs.getItem(recipient_key)
    rows = records.filter(
        course.isNotNull() & (course != "") & src.isNotNull() & (src != "") & dst.isNotNull() & (dst != "")
    )
    out = rows.select(
        course.alias("graph_id"),
        F.col("idinteraccion").alias("edge_id"),
        long_id(src).alias("src_id"),
        long_id(dst).alias("dst_id"),
        attrs.alias("attributes"),
    )
    return out.filter(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())


def vertices(edges: DataFrame, a: str = "node_a", b: str = "node_b") -> DataFrame:
    """Distinct (graph_id, node) over both endpoint columns."""
    ends = F.explode(F.array_distinct(F.array(F.col(a), F.col(b)))).alias("node")
    return edges.select("graph_id", ends).distinct()


def node_counts(verts: DataFrame) -> DataFrame:
    """(graph_id, node_count) from a vertex frame."""
    return verts.groupBy("graph_id").agg(F.count(F.lit(1)).alias("node_count"))


def undirected_degrees(edges: DataFrame) -> DataFrame:
    """(graph_id, node, degree): edges touching each node, a loop counted once.

    On a multigraph every parallel edge counts.
    """
    ends = F.explode(F.array_distinct(F.array("node_a", "node_b"))).alias("node")
    return edges.select("graph_id", ends).groupBy("graph_id", "node").agg(
        F.count(F.lit(1)).alias("degree")
    )


def simple_degrees(simple: DataFrame) -> DataFrame:
    """Degrees of a simple graph, with equal in_degree and out_degree columns."""
    d = undirected_degrees(simple)
    return d.select(
        "graph_id",
        "node",
        "degree",
        F.col("degree").alias("in_degree"),
        F.col("degree").alias("out_degree"),
    )


def directed_degrees(directed: DataFrame) -> DataFrame:
    """(graph_id, node, in_degree, out_degree); parallel edges count, a loop once each way."""
    ends = F.explode(
        F.array(
            F.struct(F.col("src_id").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            F.struct(F.col("dst_id").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        )
    ).alias("e")
    return (
        directed.select("graph_id", ends)
        .groupBy("graph_id", F.col("e.node").alias("node"))
        .agg(F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree"))
    )


def undirected_arcs(edges: DataFrame, keep_loops: bool = True) -> DataFrame:
    """(graph_id, src, dst, multiplicity): each edge both ways, a loop once.

    Parallel edges add up in ``multiplicity``.  Without loops the arcs are
    what traversals walk; with them they are what PageRank spreads rank over.
    """
    e = edges if keep_loops else edges.filter(F.col("node_a") != F.col("node_b"))
    pairs = F.explode(
        F.when(
            F.col("node_a") == F.col("node_b"),
            F.array(F.struct(F.col("node_a").alias("s"), F.col("node_b").alias("d"))),
        ).otherwise(
            F.array(
                F.struct(F.col("node_a").alias("s"), F.col("node_b").alias("d")),
                F.struct(F.col("node_b").alias("s"), F.col("node_a").alias("d")),
            )
        )
    ).alias("p")
    return (
        e.select("graph_id", pairs)
        .groupBy("graph_id", F.col("p.s").alias("src"), F.col("p.d").alias("dst"))
        .agg(F.count(F.lit(1)).alias("multiplicity"))
    )


def traversal_arcs(simple: DataFrame) -> DataFrame:
    """Loop-free arcs (graph_id, src, dst) of a simple graph, both directions."""
    e = simple.filter(F.col("node_a") != F.col("node_b"))
    pairs = F.explode(
        F.array(
            F.struct(F.col("node_a").alias("s"), F.col("node_b").alias("d")),
            F.struct(F.col("node_b").alias("s"), F.col("node_a").alias("d")),
        )
    ).alias("p")
    return e.select("graph_id", pairs).select(
        "graph_id", F.col("p.s").alias("src"), F.col("p.d").alias("dst")
    )
