"""Mixing of sources to target weights by weighted fair queueing.

Each source gets a target share of the total, at most some times its own size.  Its
documents queue in a shuffled order, once per pass over the source.  A document's virtual
finish time is the number of words that its source has sent by then, divided by the
source's target.  Taking documents of all sources in the order of finish times keeps every
source at its share throughout, and the total is used up at time 1, where the mix is cut.

Running sums are taken in two steps, over parts of each source and inside each part, so a
source of any size spreads over many tasks.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Adds ``target`` to rows (source, source_size), one for each source.

    Sources in code-point order, null last, take the weights in turn.  Together they get
    ``total`` times the sum of all sizes, in proportion to their weights.  No target exceeds
    ``most`` times the source's size; what a source can't use goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    # Sources fill up in the order of size to weight.  The level is the words per weight that
    # those not yet full get once the earlier ones are full; the first level that fits is right.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, everyone = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spare = total * F.sum("source_size").over(everyone) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = spare / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= most * F.col("source_size"), F.struct(F.row_number().over(fill).alias("at"), level.alias("level"))))
    target = F.least(most * F.col("source_size"), F.coalesce(F.min("level").over(everyone)["level"] * F.col("weight"), most * F.col("source_size")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: int = 2, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0, parts: int = PARTS
) -> DataFrame:
    """One row (key, size, source_size, target, taken, finish) for each document, in the mix's order.

    ``size`` is the document's number of words, 0 for null.  ``taken`` counts the words that the
    mix takes from it over at most ``most`` passes; the document at a source's cut gives only its
    first words in that pass.  ``finish`` is the virtual time when its first pass is over; sources
    without a target have none.  The order inside a source is a hash of key and ``seed``, ties by
    key and size, so reruns agree.  Null sources form one source, and repeated rows are documents
    of their own.  An empty table gives an empty table.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("order"))
    sized, _ = materialize(sized.withColumn("part", F.pmod(F.shiftright("order", 20), F.lit(parts))), "document-sizes")
    summed = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = summed.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = summed.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    targets = source_targets(sizes, weights, total, most).withColumnRenamed("source", "of")
    begun = begun.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(F.col("source").alias("of"), F.col("part").alias("at"), "before", "source_size", "target")
    placed = sized.join(begun, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    inside = Window.partitionBy("source", "part").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.col("before") + F.sum("size").over(inside))
    whole = F.round("target").cast("long")
    taken = sum(F.greatest(F.lit(0), F.least(F.col("size"), whole - (F.col("end") - F.col("size") + k * F.col("source_size")))) for k in range(most))
    mixed = placed.select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"), (F.col("end") / F.nullif("target", F.lit(0.0))).alias("finish"))
    return mixed.orderBy("finish", key)
