"""From interaction records to raw edge lists.

``extract_edges`` is where every graph job starts: one row per interaction
that has a course and a sender, with the recipient as text ('' for none).
Node ids are kept as exact text; ``numeric_node_ids`` parses them for the
directed, integer-id graph and ``quarantine_invalid_ids`` lists the records
that parsing would lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulanet.functions.text import is_long_id, long_id
from aulanet.sources.tables import COURSE_KEY, RECIPIENT_KEY, SENDER_KEY

EDGE_COLUMNS = ["graph_id", "edge_id", "src", "dst"]


def extract_edges(
    records: DataFrame,
    course_key: str = COURSE_KEY,
    sender_key: str = SENDER_KEY,
    recipient_key: str = RECIPIENT_KEY,
    also: tuple[Column, ...] = (),
) -> DataFrame:
    """(graph_id, edge_id, src, dst) for records with a non-empty course and sender.

    An absent recipient key reads as '' (no recipient).  Values are exact text.
    ``also`` names further columns of the records to carry along.
    """
    attrs = F.col("atributos")
    edges = records.select(
        attrs.getItem(course_key).alias("graph_id"),
        F.col("idinteraccion").alias("edge_id"),
        attrs.getItem(sender_key).alias("src"),
        F.coalesce(attrs.getItem(recipient_key), F.lit("")).alias("dst"),
        *also,
    )
    return edges.filter(
        F.col("graph_id").isNotNull()
        & (F.col("graph_id") != "")
        & F.col("src").isNotNull()
        & (F.col("src") != "")
    )


def flat_edges(keyed: DataFrame) -> DataFrame:
    """Edges from a flat keyed table: NULL course or sender drops the row, NULL recipient is ''."""
    return keyed.select(
        F.col("idcurso").alias("graph_id"),
        F.col("idinteraccion").alias("edge_id"),
        F.col("idorigen").alias("src"),
        F.coalesce(F.col("iddestino"), F.lit("")).alias("dst"),
    ).filter(F.col("graph_id").isNotNull() & F.col("src").isNotNull())


def filter_addressed(edges: DataFrame) -> DataFrame:
    """Interactions with a recipient (dst not ''); these form graph edges."""
    return edges.filter(F.col("dst") != "")


def filter_unaddressed(edges: DataFrame, course: str | None = "1") -> DataFrame:
    """Interactions without a recipient, of one course (or of all when course is None)."""
    cond = F.col("dst") == ""
    if course is not None:
        cond = cond & (F.col("graph_id") == F.lit(course))
    return edges.filter(cond)


def numeric_node_ids(edges: DataFrame, blank_id: int = 0) -> DataFrame:
    """(graph_id, edge_id, src_id, dst_id) with ids parsed as 64-bit integers.

    A blank recipient becomes ``blank_id``.  Rows with an unreadable id are left
    out here and listed by ``quarantine_invalid_ids``.
    """
    src_id = long_id("src")
    dst_id = F.when(F.col("dst") == "", F.lit(blank_id).cast("bigint")).otherwise(long_id("dst"))
    return edges.select(
        "graph_id", "edge_id", src_id.alias("src_id"), dst_id.alias("dst_id")
    ).filter(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())


def quarantine_invalid_ids(
    records: DataFrame,
    course_key: str = COURSE_KEY,
    sender_key: str = SENDER_KEY,
    recipient_key: str = RECIPIENT_KEY,
) -> DataFrame:
    """Records that cannot become integer-id directed edges, with the first failing rule."""
    attrs = F.col("atributos")
    course = attrs.getItem(course_key)
    sender = attrs.getItem(sender_key)
    recipient = attrs.getItem(recipient_key)
    reason = (
        F.when(course.isNull() | (course == ""), F.lit("no_course"))
        .when(sender.isNull() | (sender == ""), F.lit("no_sender"))
        .when(~is_long_id(sender), F.lit("bad_sender_id"))
        .when(recipient.isNotNull() & (recipient != "") & ~is_long_id(recipient), F.lit("bad_recipient_id"))
    )
    return records.select(
        "idinteraccion", course.alias("course"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
