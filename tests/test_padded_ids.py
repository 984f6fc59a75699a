"""Ids with spaces around them, or spelled 'null', in a small log made up here."""

import pytest

from aulanet.plans import ingest_jobs as I
from aulanet.plans import report_jobs as R
from aulanet.sources.tables import INTERACTION_COLUMNS
from aulanet.streaming.jobs import degree_stream

LOG_SCHEMA = ", ".join(f"{c} string" for c in INTERACTION_COLUMNS) + ", ingest_seq long"


def write(key, seq, course, sender, recipient):
    """One raw write; columns that don't matter here are 'x'."""
    known = {"idinteraccion": key, "idcurso": course, "idorigen": sender, "iddestino": recipient}
    return (*[known.get(c, "x") for c in INTERACTION_COLUMNS], seq)


LOG = [write("5", 1, "math", "a", "b"), write("6", 2, "math", "a", "c"), write("7", 3, "art", "d", "e"), write(" 7", 4, "art", "d", "e"), write("null", 5, "chess", "f", "g")]
MOVE = [write(" 5 ", 9, "music", "a", "b")]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(LOG, LOG_SCHEMA).write.parquet(str(tmp_path / "interaction_log.parquet"))
    updates = spark.createDataFrame([(*row, 1) for row in MOVE], LOG_SCHEMA + ", batch_no long")
    updates.write.parquet(str(tmp_path / "interaction_updates.parquet"))
    return str(tmp_path)


def test_refresh_finds_both_courses_of_a_moved_interaction(spark, folder):
    fresh = R.refresh_metrics_for_changed_courses_job(spark, folder).collect()
    assert {(r.graph_id, r.node) for r in fresh} == {("math", "a"), ("math", "c"), ("music", "a"), ("music", "b")}


def test_degree_stream_takes_a_moved_edge_from_its_old_course(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for rows in (LOG, MOVE):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        degrees = degree_stream(spark, landing, spark.createDataFrame(LOG, LOG_SCHEMA).schema, str(tmp_path / "state")).read().collect()
    found = {(r.graph_id, r.node): r.degree for r in degrees}
    assert found == {(g, v): 1 for g, v in [("math", "a"), ("math", "c"), ("music", "a"), ("music", "b"), ("art", "d"), ("art", "e"), ("chess", "f"), ("chess", "g")]}


def test_spelling_counts_only_in_the_report_of_duplicates(spark, folder):
    assert I.duplicate_interaction_report_job(spark, folder).collect() == []
    loaded = {r.idinteraccion: r.ingest_seq for r in I.load_log_to_keyed_table_job(spark, folder).collect()}
    assert loaded == {"5": 1, "6": 2, "7": 4, None: 5}
