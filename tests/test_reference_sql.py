"""Jobs against their DuckDB reference SQL on the sample tables."""

import os

import pytest

from aulanet.plans import graph_jobs as G
from aulanet.plans import ingest_jobs as I
from aulanet.plans import report_jobs as R
from sqlcheck import duck, rows_of_duck, rows_of_spark

CASES = [
    (G.scan_course_job, G.SCAN_COURSE_SQL),
    (G.extract_edges_job, G.EXTRACT_EDGES_SQL),
    (G.filter_addressed_job, G.ADDRESSED_EDGES_SQL),
    (G.filter_unaddressed_job, G.UNADDRESSED_COURSE_EDGES_SQL),
    (G.numeric_node_ids_job, G.NUMERIC_NODE_IDS_SQL),
    (G.simple_graph_edges_job, G.SIMPLE_GRAPH_EDGES_SQL),
    (G.multigraph_edges_job, G.MULTIGRAPH_EDGES_SQL),
    (G.course_vertices_job, G.COURSE_VERTICES_SQL),
    (G.course_node_counts_job, G.COURSE_NODE_COUNTS_SQL),
    (G.simple_degrees_job, G.SIMPLE_DEGREES_SQL),
    (G.multigraph_degrees_job, G.MULTIGRAPH_DEGREES_SQL),
    (G.directed_degrees_job, G.DIRECTED_DEGREES_SQL),
    (G.top10_degree_per_course_job, G.TOP10_DEGREE_PER_COURSE_SQL),
    (G.triangle_counts_job, G.TRIANGLE_COUNTS_SQL),
    (I.load_log_to_keyed_table_job, I.KEYED_LOG_SQL),
    (I.merge_interaction_updates_job, I.MERGED_KEYED_SQL),
    (I.cast_to_strings_job, I.UPDATES_AS_TEXT_SQL),
    (I.pack_interaction_attributes_job, I.PACKED_ATTRIBUTES_SQL),
    (I.duplicate_interaction_report_job, I.DUPLICATE_WRITES_SQL),
    (I.course_move_report_job, I.MOVED_INTERACTIONS_SQL),
    (I.quarantine_invalid_interactions_job, I.INVALID_RECORDS_SQL),
    (I.quarantine_invalid_log_rows_job, I.INVALID_LOG_ROWS_SQL),
    (R.weekly_course_activity_job, R.WEEKLY_COURSE_ACTIVITY_SQL),
    (R.course_density_report_job, R.COURSE_DENSITY_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, sample, job, sql):
    folder = os.path.join(data_dir, sample)
    df = job(spark, folder)
    cols, expected = rows_of_duck(duck(folder), sql)
    assert df.columns == cols
    assert rows_of_spark(df) == expected
