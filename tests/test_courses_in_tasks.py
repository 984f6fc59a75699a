"""Jobs that take each course in one task: their number of Spark jobs doesn't grow with a course's length or size."""

import random
import uuid
from datetime import date

import pytest
from aulanet.operators.growth import network_growth
from aulanet.streaming.jobs import degree_stream
from brute import modularity
from sqlcheck import rows_of_spark


def jobs_of(spark, run):
    """What ``run`` returns and how many Spark jobs it took."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        return run(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setJobGroup("others", "")


@pytest.fixture(scope="module")
def edges():
    """A chain of 60 participants and two random courses."""
    rnd = random.Random(5)
    chain = [("chain", f"p{k:02}", f"p{k + 1:02}") for k in range(60)]
    return chain + [(g, *sorted(rnd.choices("abcdefghijklmnopqrst"[:n], k=2))) for g, n in (("wide", 20), ("dense", 9)) for _ in range(45)]


def test_growth_takes_few_jobs_and_agrees_with_joins(spark, edges):
    dated = [(g, a, b, date(2017, 1 + k % 9, 3)) for k, (g, a, b) in enumerate(edges)]
    frame = spark.createDataFrame(dated, "graph_id string, src string, dst string, day date")
    found, jobs = jobs_of(spark, lambda: rows_of_spark(network_growth(frame)))
    assert jobs < 25
    assert found == rows_of_spark(network_growth(frame, most_ties=40))


def test_degree_stream_takes_small_files_together_and_keeps_no_texts(spark, tmp_path):
    schema = "idinteraccion string, idorigen string, tipoorigen string, iddestino string, tipodestino string, tipointeraccion string, valorinteraccion string, idprecedente string, idcurso string, fecha string, plataforma string, ingest_seq long"
    for k in range(3):
        # Made up for this test: the first message moves from one course to another.
        row = ("1" if k != 1 else "2", "a", None, "b", None, None, "a long text", None, f"c{k}", None, None, k)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    degrees = degree_stream(spark, str(tmp_path / "landing"), spark.createDataFrame([], schema).schema, str(tmp_path / "state"))
    assert rows_of_spark(degrees.read()) == [("c1", "a", 1), ("c1", "b", 1), ("c2", "a", 1), ("c2", "b", 1)]
    assert len(degrees.versions()) == 2
    stored = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(str(tmp_path / "state" / "interactions"))
    assert "valorinteraccion" not in stored.columns
