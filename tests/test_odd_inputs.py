"""Inputs at the edges: texts that end in line breaks, empty graphs, stopped writes and second streams."""

from pyspark.sql import functions as F

from aulanet.functions.text import long_id
from aulanet.operators.approx import approx_participants, sample_sources
from aulanet.operators.pagerank import directed_pagerank, undirected_pagerank
from aulanet.sources.csv_exports import lines_of_files
from aulanet.sources.keyed import KeyedTable, load_log, merge_updates
from aulanet.sources.tables import INTERACTION_COLUMNS
from aulanet.streaming.jobs import merge_update_stream


def writes(spark, *rows):
    """Raw log rows from (id, sender, ingest_seq); all other columns are null."""
    schema = ", ".join(f"{c} string" for c in INTERACTION_COLUMNS) + ", ingest_seq long"
    return spark.createDataFrame([(i, s, *[None] * 9, n) for i, s, n in rows], schema)


def test_an_id_that_ends_in_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), (" 4",)], "v string")
    assert [r[0] for r in rows.select(long_id("v")).collect()] == [12, None, -3, None]


def test_only_the_last_line_break_of_a_file_ends_a_line(spark):
    files = spark.createDataFrame([("f", "head\nrow\n\n")], "file_name string, value string")
    assert [r.line for r in lines_of_files(files).orderBy("line_no").collect()] == ["head", "row", ""]


def test_pagerank_of_no_edges_is_empty(spark):
    none = spark.createDataFrame([], "graph_id string, node_a string, node_b string")
    assert undirected_pagerank(none).ranks.count() == 0
    assert directed_pagerank(spark.createDataFrame([], "graph_id string, src_id long, dst_id long")).count() == 0


def test_padded_ids_are_one_interaction(spark):
    merged = merge_updates(load_log(writes(spark, (" 5", "1", 1), ("5", "2", 2))), writes(spark, ("5 ", "3", 3)))
    assert [(r.idinteraccion, r.idorigen) for r in merged.collect()] == [("5", "3")]


def test_a_stopped_write_does_not_block_the_next(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    (tmp_path / "t" / "v00000001-b-1").mkdir(parents=True)
    (tmp_path / "t" / "v00000001-b-1" / "part-half").write_text("cut off")
    table.write(load_log(writes(spark, ("1", "1", 1))))
    assert table.read().count() == 1


def test_two_streams_feed_one_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    for k in (1, 2):
        rows = writes(spark, (str(k), "9", k))
        rows.write.parquet(str(tmp_path / f"landing{k}"))
        merge_update_stream(spark, str(tmp_path / f"landing{k}"), rows.schema, table, str(tmp_path / f"checkpoint{k}"))
    assert sorted(r.idinteraccion for r in table.read().collect()) == ["1", "2"]


def test_participant_estimates(spark):
    ids = spark.range(100_000).select(F.lit("big").alias("graph_id"), F.col("id").cast("string").alias("participant"))
    few = spark.createDataFrame([("few", "a"), ("few", "b"), ("few", "a"), ("none", None)], "graph_id string, participant string")
    found = {r.graph_id: r.participants_est for r in approx_participants(ids.union(few)).collect()}
    assert (found["few"], found["none"]) == (2, 0)
    assert abs(found["big"] - 100_000) < 5_000


def test_every_course_has_sources(spark):
    nodes = spark.range(1000).select(F.when(F.col("id") < 5, "few").otherwise("big").alias("graph_id"), F.col("id").alias("node"))
    found = {r.graph_id: (r.n, r.k, r["count"]) for r in sample_sources(nodes, 50).groupBy("graph_id", "n", "k").count().collect()}
    assert found == {"few": (5, 5, 5), "big": (995, 50, 50)}
