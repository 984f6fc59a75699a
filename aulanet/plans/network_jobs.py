"""Jobs on how courses hold together and change: communities, cut participants, growth, reach and dropout.

Each takes (spark, folder) for a dataset folder and returns a table; those on the merged log load it
with all corrections first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.functions.text import clean_text, is_iso_date
from aulanet.operators.chains import chain_lengths
from aulanet.operators.communities import communities
from aulanet.operators.cuts import cut_participants
from aulanet.operators.edges import extract_edges
from aulanet.operators.graph import multigraph
from aulanet.operators.growth import network_growth
from aulanet.operators.messengers import messengers
from aulanet.operators.neighbourhood import group_reach, suggested_peers
from aulanet.operators.news import news_reach
from aulanet.plans.dropout import predict_dropout
from aulanet.plans.graph_jobs import addressed, simple
from aulanet.plans.ingest_jobs import ingest_csv_exports_job, keyed_after, keyed_before, ties_after
from aulanet.plans.report_jobs import course_metrics_job
from aulanet.session import materialize, run_dir
from aulanet.sources.graph_files import graphml_lines, write_graph_files
from aulanet.sources.keyed import clean_columns, latest_per_id
from aulanet.sources.named_tables import LastingTable, migrate_store, save_records
from aulanet.sources.tables import ATTRIBUTE_KEYS, read_table

STAFF_ROLES = ["tutor", "profesor", "docente"]


def course_communities_job(spark, folder):
    """Communities of each course's multigraph, where repeated interactions weigh more."""
    return communities(multigraph(addressed(spark, folder)))


def course_cut_participants_job(spark, folder):
    return cut_participants(simple(spark, folder))


def reply_chain_depth_job(spark, folder):
    """How long the reply chains of each course get, over all interactions of the merged log."""
    rows = keyed_after(spark, folder).filter("idinteraccion is not null")
    return chain_lengths(rows.select(F.col("idinteraccion").alias("id"), F.col("idprecedente").alias("previous"), F.col("idcurso").alias("course")))


def dated_messages(keyed: DataFrame) -> DataFrame:
    """(graph_id, src, dst, day) of rows with a course, a sender, a recipient and a readable date."""
    rows = keyed.filter(is_iso_date("fecha")).dropna(subset=["idcurso", "idorigen", "iddestino"])
    day = F.try_to_date("fecha", "yyyy-MM-dd").alias("day")
    return rows.select(F.col("idcurso").alias("graph_id"), F.col("idorigen").alias("src"), F.col("iddestino").alias("dst"), day)


def course_network_growth_job(spark, folder):
    """Each course's network at the end of every month of the merged log."""
    return network_growth(dated_messages(ties_after(spark, folder, "fecha")))


def time_ordered_reach_job(spark, folder):
    """How many others each participant's news reached, passed on in the order of the merged log's dates."""
    return news_reach(materialize(dated_messages(keyed_after(spark, folder)), "dated-messages")[0])


def choose_messengers_job(spark, folder, k: int = 5):
    return messengers(simple(spark, folder), k)


def export_course_graph_files_job(spark, folder, target: str | None = None):
    """Write each course's network with its metrics to a GraphML file under ``target``; returns the files' lines."""
    pair = [F.least("src", "dst").alias("node_a"), F.greatest("src", "dst").alias("node_b")]
    edges = addressed(spark, folder).groupBy("graph_id", *pair).agg(F.count(F.lit(1)).alias("interactions"))
    lines, _ = materialize(graphml_lines(course_metrics_job(spark, folder), edges), "graph-lines")
    write_graph_files(lines, target or run_dir(spark, "graph-files"))
    return lines


def suggest_peers_job(spark, folder, k: int = 5):
    return suggested_peers(simple(spark, folder), k)


def staff(records: DataFrame) -> DataFrame:
    """(graph_id, node) of everybody whom some record of a course gives a staff role there."""
    role = lambda key: F.lower(F.trim(F.col("atributos").getItem(key))).isin(STAFF_ROLES)
    rows = extract_edges(records, also=(role("tipo_origen").alias("sends"), role("tipo_destino").alias("receives")))
    ends = F.filter(F.array(F.when(F.col("sends"), F.col("src")), F.when(F.col("receives"), F.col("dst"))), lambda x: x.isNotNull() & (x != ""))
    return rows.select("graph_id", F.explode(ends).alias("node")).distinct()


def tutor_reach_job(spark, folder):
    """The share of each course's participants within two hops of its staff."""
    reach = group_reach(simple(spark, folder), staff(read_table(spark, folder, "interaction_records")))
    return reach.withColumnRenamed("members", "staff")


def predict_participant_dropout_job(spark, folder):
    return predict_dropout(keyed_after(spark, folder))


def flat_records(records: DataFrame) -> DataFrame:
    """Attribute records as flat rows: each column from its key, cleaned; absent keys give NULL, ids stay as stored."""
    columns = [clean_text(F.col("atributos").getItem(key)).alias(column) for column, key in ATTRIBUTE_KEYS.items()]
    return records.select("idinteraccion", *columns)


def load_all_feeds_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load records, write log, export files and corrections, one after the other, into one named table.

    Every load opens the table by name, as separate runs do.  Without a name, a new table is made.
    """
    table = table or f"interactions_{uuid.uuid4().hex[:12]}"
    feeds = [
        lambda: flat_records(read_table(spark, folder, "interaction_records")),
        lambda: keyed_before(spark, folder),
        lambda: ingest_csv_exports_job(spark, folder),
        lambda: latest_per_id(clean_columns(read_table(spark, folder, "interaction_updates"))),
    ]
    for feed in feeds:
        LastingTable(spark, table).upsert(feed())
    return LastingTable(spark, table).read()


def migrate_interaction_store_job(
    spark: SparkSession, folder: str, source_format: str = "json", target_format: str = "orc", table: str | None = None
) -> DataFrame:
    """Store the records in one format, then move them to a named table in another."""
    source = os.path.join(run_dir(spark, "interaction-store"), source_format)
    save_records(read_table(spark, folder, "interaction_records").write, source_format).save(source)
    return migrate_store(spark, source, table or f"interaction_store_{uuid.uuid4().hex[:12]}", source_format, target_format)
