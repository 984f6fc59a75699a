"""Restart and replay laws of the merge jobs and the streams."""

import os

import pytest
from pyspark.sql import functions as F

from aulanet.plans import ingest_jobs as I
from aulanet.sources.keyed import KeyedTable, load_log, merge_updates
from aulanet.sources.tables import read_table
from aulanet.streaming import jobs as S
from sqlcheck import duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def merged(folder):
    return rows_of_duck(duck(folder), I.MERGED_KEYED_SQL)[1]


def test_merge_is_idempotent_and_batchwise(spark, folder, merged):
    log = read_table(spark, folder, "interaction_log")
    updates = read_table(spark, folder, "interaction_updates")
    once = merge_updates(load_log(log), updates)
    twice = merge_updates(once, updates)
    assert rows_of_spark(twice) == merged
    stepwise = load_log(log)
    for b in sorted(r.batch_no for r in updates.select("batch_no").distinct().collect()):
        stepwise = merge_updates(stepwise, updates.filter(F.col("batch_no") == b))
    assert rows_of_spark(stepwise) == merged


def test_batch_merge_resumes_after_stop(spark, folder, merged, tmp_path):
    updates = read_table(spark, folder, "interaction_updates")
    root = str(tmp_path / "keyed")
    table = KeyedTable(spark, root)
    table.write(I.keyed_before(spark, folder))
    # Stop after the first three batches, then run the job again on the same table.
    I.apply_batches(table, updates.filter(F.col("batch_no") <= 3))
    assert table.applied_batches() == {1, 2, 3}
    result = I.merge_updates_with_restart_job(spark, folder, root=root)
    assert rows_of_spark(result) == merged
    batches = [b for _, b, _ in table.versions() if b >= 0]
    assert len(batches) == len(set(batches))


def test_update_stream_restarts_without_loss(spark, folder, merged, tmp_path):
    updates = read_table(spark, folder, "interaction_updates")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    table = KeyedTable(spark, str(tmp_path / "table"))
    table.write(I.keyed_before(spark, folder))
    updates.filter("batch_no <= 5").write.partitionBy("batch_no").parquet(landing)
    S.merge_update_stream(spark, landing, updates.schema, table, ckpt)
    updates.filter("batch_no > 5").write.mode("append").partitionBy("batch_no").parquet(landing)
    S.merge_update_stream(spark, landing, updates.schema, table, ckpt)
    assert rows_of_spark(table.read()) == merged
    # A replayed micro-batch changes nothing.
    S.upsert_updates(table)(updates, 10_000)
    S.upsert_updates(table)(updates, 10_000)
    assert rows_of_spark(table.read()) == merged


def test_degree_stream_matches_batch(spark, folder, tmp_path):
    from aulanet.operators.edges import filter_addressed, flat_edges
    from aulanet.operators.graph import simple_degrees, simple_graph

    log = read_table(spark, folder, "interaction_log")
    landing = str(tmp_path / "landing")
    log.repartitionByRange(4, "ingest_seq").write.parquet(landing)
    got = S.degree_stream(spark, landing, log.schema, str(tmp_path / "state")).read()
    want = simple_degrees(simple_graph(filter_addressed(flat_edges(load_log(log))))).select("graph_id", "node", "degree")
    assert rows_of_spark(got) == rows_of_spark(want)
