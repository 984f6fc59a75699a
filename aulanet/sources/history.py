"""The history of interactions: every version of each one, and from which write to which it was valid.

Writes are compared with the one before them in spans of sequence numbers, so that an interaction
written very often is worked on by several tasks.  Only one row for each span goes to the whole
interaction.  It is worked out from the same shuffled writes that become versions, so the texts are
read and moved once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.sources.keyed import KEY, clean_columns
from aulanet.sources.tables import INTERACTION_COLUMNS

#: Sequence numbers in a span, and so the most writes of one interaction that a task sorts with their texts.
SPAN = 1 << 16
_STATE = [c for c in INTERACTION_COLUMNS if c != KEY]


def _in_span() -> Window:
    return Window.partitionBy(KEY, "span").orderBy("ingest_seq")


def _changes(writes: DataFrame, span: int) -> DataFrame:
    """Each interaction's first write in a span, and every write that differs from the one before it in the span.

    ``mark`` is a hash of the ten columns, ``place`` numbers the rows of a span, and ``next`` is the next row's ``ingest_seq``.
    """
    # A hash leaves NULLs out, so each column is preceded by whether it is one.
    mark = F.xxhash64(*[part for c in _STATE for part in (F.col(c).isNull(), F.col(c))])
    writes = writes.withColumn("span", F.floor(F.col("ingest_seq") / span)).filter("span IS NOT NULL")
    # Marks made after the shuffle need the same columns as the versions do, so Spark shuffles the writes once for both.
    writes = writes.repartition(KEY, "span").withColumn("mark", mark)
    changes = writes.withColumn("before", F.lag("mark").over(_in_span())).filter("before IS NULL OR before != mark").drop("before")
    return changes.withColumn("place", F.row_number().over(_in_span())).withColumn("next", F.lead("ingest_seq").over(_in_span()))


def _spans(changes: DataFrame) -> DataFrame:
    """One row for each interaction and span in which versions start.

    ``repeats`` is 1 if the first row of the span only repeats the span before, else 0.  ``earlier`` counts the versions
    that started before the span, and ``next_span`` is the ``ingest_seq`` of the first one after it.
    """
    by_id = Window.partitionBy(KEY).orderBy("span")
    firsts = {"first_mark": F.first("mark"), "first": F.first("ingest_seq"), "second": F.nth_value("ingest_seq", 2)}
    last_rows = changes.withColumns({name: value.over(_in_span()) for name, value in firsts.items()}).filter("next IS NULL")
    spans = last_rows.select(KEY, "span", "place", "mark", *firsts)
    repeats = F.coalesce((F.lag("mark").over(by_id) == F.col("first_mark")).cast("int"), F.lit(0))
    spans = spans.withColumn("repeats", repeats).withColumn("starts", F.col("place") - F.col("repeats")).filter("starts > 0")
    start = F.when(F.col("repeats") == 1, F.col("second")).otherwise(F.col("first"))
    earlier = F.sum("starts").over(by_id) - F.col("starts")
    return spans.select(KEY, "span", "repeats", earlier.alias("earlier"), F.lead(start).over(by_id).alias("next_span"))


def version_history(writes: DataFrame, span: int = SPAN) -> DataFrame:
    """(idinteraccion, version, ten columns, valid_from, valid_to) from raw writes in any order.

    A write starts a new version if it changes a cleaned column.  ``valid_from`` is its ``ingest_seq`` and
    ``valid_to`` that of the next version's, or NULL while it is current.  Repeated writes change nothing.
    """
    # Cleaned text is never empty, so '' can stand for a NULL id in groups and joins.
    rows = clean_columns(writes).withColumn(KEY, F.coalesce(KEY, F.lit("")))
    changes = _changes(rows, span)
    return changes.join(_spans(changes), [KEY, "span"]).filter("place > repeats").select(
        F.nullif(F.col(KEY), F.lit("")).alias(KEY),
        (F.col("earlier") + F.col("place") - F.col("repeats")).alias("version"),
        *_STATE,
        F.col("ingest_seq").alias("valid_from"),
        F.coalesce("next", "next_span").alias("valid_to"),
    )


def table_at(history: DataFrame, seq: int) -> DataFrame:
    """The keyed table as it was once the write ``seq`` had been applied."""
    valid = (F.col("valid_from") <= seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq))
    return history.filter(valid).select(*INTERACTION_COLUMNS)
