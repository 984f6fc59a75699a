"""Structured Streaming versions of the ingest jobs.

Each stream runs with ``trigger(availableNow=True)`` over a landing folder and
a checkpoint location, so a stopped job restarted on the same folders picks up
exactly the files it had not committed.  Every micro-batch is applied with
``foreachBatch`` as an upsert that keeps, per id, the write with the highest
order key.  That makes a replayed micro-batch (after a failure between the
sink write and the checkpoint commit) change nothing, and the keyed tables are
``KeyedTable`` versions that readers see only once committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.operators.edges import filter_addressed, flat_edges
from aulanet.operators.graph import simple_degrees, simple_graph
from aulanet.plans.ingest_jobs import EXPORT_TABLE_SCHEMA, TIE_COLUMNS, keyed_before, latest_by_position
from aulanet.session import pin, run_dir
from aulanet.sources import csv_exports
from aulanet.sources.keyed import KEY, KeyedTable, clean_columns
from aulanet.sources.tables import INTERACTION_COLUMNS, KEYED_SCHEMA, read_table
from pyspark.sql import types as T

#: Bytes of landed files that one micro-batch takes, or one file if that is larger.
BATCH_BYTES = 1 << 30

#: What the degree keeper remembers of each interaction.
TIE_SCHEMA = T.StructType([field for field in KEYED_SCHEMA if field.name in TIE_COLUMNS])
DEGREE_SCHEMA = T.StructType(
    [
        T.StructField("graph_id", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("degree", T.LongType()),
    ]
)


def run_available(stream: DataFrame, apply, checkpoint: str) -> None:
    """Run ``apply(batch, epoch)`` over everything available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_updates(table: KeyedTable):
    """foreachBatch function: merge a micro-batch of correction rows into ``table``.

    The latest write of an id wins, so a batch that is delivered again changes nothing,
    and several streams can feed one table."""

    def apply(batch: DataFrame, epoch: int) -> None:
        table.append(clean_columns(batch))

    return apply


def merge_update_stream(spark: SparkSession, landing: str, schema, table: KeyedTable, checkpoint: str) -> None:
    """Stream correction files from ``landing`` into ``table``, about ``BATCH_BYTES`` per micro-batch."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)
    run_available(stream, upsert_updates(table), checkpoint)


def stream_merge_interaction_updates_job(spark, folder):
    """Land the correction batches as files and stream them into the keyed table."""
    root = run_dir(spark, "stream-merge")
    updates = read_table(spark, folder, "interaction_updates")
    landing = os.path.join(root, "landing")
    updates.write.partitionBy("batch_no").parquet(landing)
    table = KeyedTable(spark, os.path.join(root, "table"))
    table.write(keyed_before(spark, folder))
    merge_update_stream(spark, landing, updates.schema, table, os.path.join(root, "checkpoint"))
    return table.read()


def ingest_export_stream(spark: SparkSession, landing: str, root: str) -> KeyedTable:
    """Stream export files from ``landing``: quarantine bad lines, upsert valid rows, restartably.

    A batch delivered again adds only the bad lines that its first delivery didn't store."""
    quarantine = os.path.join(root, "quarantine")
    table = KeyedTable(spark, os.path.join(root, "table"), schema=EXPORT_TABLE_SCHEMA, latest=latest_by_position)
    table.create_if_absent()

    def apply(batch: DataFrame, epoch: int) -> None:
        tagged = csv_exports.classify_lines(csv_exports.lines_of_files(batch))
        tagged.cache()
        bad = csv_exports.quarantined_lines(tagged).withColumn("epoch", F.lit(epoch))
        bad.limit(0).write.mode("append").parquet(quarantine)
        stored = spark.read.schema(bad.schema).parquet(quarantine).filter(F.col("epoch") == epoch)
        bad.join(stored, ["file_name", "line_no"], "left_anti").select(*bad.columns).write.mode("append").parquet(quarantine)
        fresh = tagged.filter(F.col("kind") == "valid").select(*INTERACTION_COLUMNS, "file_name", "line_no")
        table.append(fresh)
        tagged.unpersist()

    stream = (
        spark.readStream.schema(csv_exports.FILE_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .text(landing, wholetext=True)
    )
    run_available(stream, apply, os.path.join(root, "checkpoint"))
    return table


def stream_ingest_csv_exports_job(spark, folder):
    root = run_dir(spark, "stream-exports")
    landing = os.path.join(root, "landing")
    csv_exports.write_export_files(read_table(spark, folder, "export_lines"), landing)
    table = ingest_export_stream(spark, landing, root)
    return table.read().select(*INTERACTION_COLUMNS)


def degree_stream(spark: SparkSession, landing: str, schema, root: str) -> KeyedTable:
    """Keep per-course simple-graph degrees current while raw log files stream in.

    Each micro-batch, of about ``BATCH_BYTES``, merges its writes into the current ties, which leave out
    the interactions' texts, finds the courses it touches (old and new course of every id written) and
    recomputes degrees for those courses only.  The degree table is written
    before the interaction table, whose version records the batch, so a batch
    replayed after a stop is recomputed from the same inputs.
    """
    state = KeyedTable(spark, os.path.join(root, "interactions"), schema=TIE_SCHEMA)
    degrees = KeyedTable(spark, os.path.join(root, "degrees"), schema=DEGREE_SCHEMA)
    state.create_if_absent()
    degrees.create_if_absent()

    def apply(batch: DataFrame, epoch: int) -> None:
        fresh_ties = clean_columns(batch).select(TIE_SCHEMA.names)
        # The table has one row for each id, so that row's course is the old one of an id that is written again.
        old = state.read().withColumn("old_course", F.col("idcurso")).withColumn("fresh", F.lit(False))
        new = fresh_ties.withColumn("old_course", F.lit(None).cast("string")).withColumn("fresh", F.lit(True))
        latest = F.max(F.struct("ingest_seq", "idcurso", "idorigen", "iddestino")).alias("w")
        after = old.unionByName(new).groupBy(KEY).agg(latest, F.max("old_course").alias("old_course"), F.max("fresh").alias("fresh"))
        after = pin(after.select(KEY, "w.*", "old_course", "fresh"))
        courses = F.explode(F.array("old_course", "idcurso")).alias("graph_id")
        touched = after.filter("fresh").select(courses).filter("graph_id is not null").distinct()
        rows = filter_addressed(flat_edges(after)).join(touched, "graph_id", "left_semi")
        fresh = simple_degrees(simple_graph(rows)).select("graph_id", "node", "degree")
        kept = degrees.read().join(touched, "graph_id", "left_anti")
        degrees.write(kept.unionByName(fresh))
        state.write(after)
        after.unpersist()

    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)
    run_available(stream, apply, os.path.join(root, "checkpoint"))
    return degrees


def stream_course_degrees_job(spark, folder, files: int = 8):
    """Land the raw log as ``files`` files in write order and stream it through the degree keeper."""
    root = run_dir(spark, "stream-degrees")
    log = read_table(spark, folder, "interaction_log")
    landing = os.path.join(root, "landing")
    log.repartitionByRange(files, "ingest_seq").write.parquet(landing)
    return degree_stream(spark, landing, log.schema, root).read()
