"""Stored interactions keep a top-level course column that course filters push into Parquet."""

import os

from aulanet.sources.keyed import KeyedTable
from aulanet.sources.records import scan_course, scan_interactions, write_interactions
from aulanet.sources.tables import read_table
from sqlcheck import rows_of_spark


def test_stored_course_scan_prunes_and_matches(spark, data_dir, tmp_path):
    recs = read_table(spark, os.path.join(data_dir, "odd"), "interaction_records")
    path = str(tmp_path / "interactions")
    write_interactions(scan_interactions(recs), path)
    stored = scan_course(spark.read.parquet(path), "1")
    assert rows_of_spark(stored) == rows_of_spark(scan_course(recs, "1"))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(course_id,1)" in plan


def test_keyed_table_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    assert table.versions() == []
    table.create_if_absent()
    table.create_if_absent()
    assert [b for _, b, _ in table.versions()] == [-1]
    rows = spark.createDataFrame(
        [("1",) + (None,) * 10 + (5,)], table.schema
    )
    table.write(rows, batch=3)
    assert table.applied_batches() == {3}
    assert [r.ingest_seq for r in table.read().collect()] == [5]


def test_an_upsert_writes_only_its_own_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    row = lambda key, seq: (key, f"sender {seq}", *(None,) * 9, seq)
    table.write(spark.createDataFrame([row("1", 1), row("2", 5)], table.schema))
    table.append(spark.createDataFrame([row("1", 2), row("2", 4), row("1", 3)], table.schema), batch=7)
    assert sorted((r.idinteraccion, r.idorigen) for r in table.read().collect()) == [("1", "sender 3"), ("2", "sender 5")]
    assert table.applied_batches() == {7}
    assert spark.read.parquet(table.versions()[-1][2]).count() == 2
