"""Attribute-map interaction records: scanning, course lookup and storage.

An interaction record is ``(idinteraccion, atributos map<string,string>)``.
A predicate on a map entry cannot reach the Parquet reader, so the scan lifts
the course into a top-level ``course_id`` column; a table stored with that
column (``write_interactions``) lets course filters prune files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.sources.tables import COURSE_KEY


def scan_interactions(records: DataFrame, course_key: str = COURSE_KEY) -> DataFrame:
    """All records as (interaction_id, attributes, course_id); nothing trimmed or dropped."""
    return records.select(
        F.col("idinteraccion").alias("interaction_id"),
        F.col("atributos").alias("attributes"),
        F.col("atributos").getItem(course_key).alias("course_id"),
    )


def scan_course(records: DataFrame, course: str = "1", course_key: str = COURSE_KEY) -> DataFrame:
    """Records of one course, matched on the exact course text ('01' is not '1')."""
    if "course_id" in records.columns:
        rows = records.filter(F.col("course_id") == F.lit(course))
        return rows.select("interaction_id", "attributes")
    rows = records.filter(F.col("atributos").getItem(course_key) == F.lit(course))
    return rows.select(
        F.col("idinteraccion").alias("interaction_id"), F.col("atributos").alias("attributes")
    )


def write_interactions(interactions: DataFrame, path: str, files_per_course_range: int = 0) -> None:
    """Store scanned interactions sorted by course so course filters skip row groups.

    Range-partitioning by (course_id, interaction_id) keeps each course in few
    files, and the Parquet min/max statistics then let ``scan_course`` read
    only those.  The id column lets one very large course split across files.
    """
    parts = files_per_course_range or interactions.sparkSession.sparkContext.defaultParallelism
    (
        interactions.repartitionByRange(parts, "course_id", "interaction_id")
        .sortWithinPartitions("course_id")
        .write.mode("errorifexists")
        .parquet(path)
    )
