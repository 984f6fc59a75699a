"""Course networks as GraphML files, one for each course, for graph viewers.

Every node and edge is one line, made by column expressions.  XML ids follow from the node ids, so edges
need no lookup.  A course's file is written by one task, which streams its sorted lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Node columns, in the order in which they stand in the file, with their GraphML types.
NODE_DATA = {"label": "string", "degree": "long", "betweenness": "double", "pagerank": "double", "eccentricity": "long", "is_center": "boolean", "closeness": "double"}
EDGE_DATA = {"interactions": "long"}

_FORBIDDEN = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;", "\t": "&#9;"}


def xml_text(c: Column) -> Column:
    """The text of an XML element, on one line; characters that XML forbids become U+FFFD."""
    c = F.regexp_replace(c, _FORBIDDEN, "�")
    for plain, escaped in _ESCAPES.items():
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return c


def _xml_id(column: str) -> Column:
    return F.concat(F.lit("n"), F.hex(F.encode(column, "UTF-8")))


def _data(columns: dict) -> Column:
    """A data element for each column that isn't NULL."""
    parts = [F.concat(F.lit(f'<data key="{c}">'), xml_text(F.col(c).cast("string")), F.lit("</data>")) for c in columns]
    return F.concat_ws("", *parts)


def graphml_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(graph_id, line_no, line) of one GraphML document for each course that has nodes.

    ``nodes`` has graph_id, node and the columns of ``NODE_DATA`` but the label; ``edges`` has graph_id, node_a,
    node_b and interactions.
    """
    keys = [f'<key id="{c}" for="{kind}" attr.name="{c}" attr.type="{t}"/>' for kind, columns in (("node", NODE_DATA), ("edge", EDGE_DATA)) for c, t in columns.items()]
    head = ['<?xml version="1.0" encoding="UTF-8"?>', '<graphml xmlns="http://graphml.graphdrawing.org/xmlns">', *keys, '<graph edgedefault="undirected">']
    frame = F.array(*[F.struct(F.lit(0).alias("part"), F.lit(f"{k:02}").alias("at"), F.lit(x).alias("line")) for k, x in enumerate(head)],
                    *[F.struct(F.lit(3).alias("part"), F.lit(str(k)).alias("at"), F.lit(x).alias("line")) for k, x in enumerate(("</graph>", "</graphml>"))])
    node = F.concat(F.lit('<node id="'), _xml_id("node"), F.lit('">'), _data(NODE_DATA), F.lit("</node>"))
    edge = F.concat(F.lit('<edge source="'), _xml_id("node_a"), F.lit('" target="'), _xml_id("node_b"), F.lit('">'), _data(EDGE_DATA), F.lit("</edge>"))
    lines = (
        nodes.select("graph_id").distinct().select("graph_id", F.inline(frame))
        .unionByName(nodes.withColumn("label", F.col("node")).select("graph_id", F.lit(1).alias("part"), F.col("node").alias("at"), node.alias("line")))
        .unionByName(edges.select("graph_id", F.lit(2).alias("part"), F.concat("node_a", F.lit("\0"), "node_b").alias("at"), edge.alias("line")))
    )
    place = F.row_number().over(Window.partitionBy("graph_id").orderBy("part", "at", "line")).cast("bigint")
    return lines.select("graph_id", place.alias("line_no"), "line")


def write_graph_files(lines: DataFrame, folder: str) -> None:
    """Write each course's lines in order to one text file, in a folder named ``graph_id=<course>``."""
    rows = lines.repartition("graph_id").sortWithinPartitions("graph_id", "line_no")
    rows.select("graph_id", "line").write.mode("errorifexists").partitionBy("graph_id").text(folder)
