"""The path and rank jobs against plain-Python BFS, Brandes and a linear solve on sample tables."""

import os

import pytest

from aulanet.plans import graph_jobs as G
from aulanet.plans import report_jobs as R
from brute import course_edges, metrics, simple_graphs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    expected = {}
    for g, edges in simple_graphs(course_edges(folder)).items():
        for node, vals in metrics(edges).items():
            expected[(g, node)] = vals
    return folder, expected


def test_course_metrics(spark, case):
    folder, expected = case
    got = {(r.graph_id, r.node): r.asDict() for r in R.course_metrics_job(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for col in ("node_count", "degree", "eccentricity", "is_center"):
            assert row[col] == want[col], (key, col)
        for col in ("betweenness", "closeness", "normalized_closeness"):
            assert row[col] == (None if want[col] is None else pytest.approx(want[col], rel=1e-9, abs=1e-9)), (key, col)
        assert row["pagerank"] == pytest.approx(want["pagerank"], abs=1e-4), key


def test_components(spark, case):
    folder, expected = case
    got = {(r.graph_id, r.node): (r.component, r.component_size) for r in G.course_components_job(spark, folder).collect()}
    assert got == {k: (v["component"], v["component_size"]) for k, v in expected.items()}


def test_rank_sums_and_rounds(spark, case):
    folder, expected = case
    stats = G.pagerank_rounds_per_course_job(spark, folder).collect()
    sizes = {}
    for (g, _), v in expected.items():
        sizes[g] = v["node_count"]
    assert {r.graph_id: r.nodes for r in stats} == sizes
    assert all(r.last_change <= 1e-5 and r.rounds >= 1 for r in stats)


def test_rounds_and_ranks_follow_the_stopping_rule(spark, case):
    from brute import pagerank_rounds

    folder, _ = case
    graphs = simple_graphs(course_edges(folder))
    from aulanet.operators.pagerank import undirected_pagerank

    result = undirected_pagerank(G.simple(spark, folder))
    stats = {r.graph_id: r for r in result.stats.collect()}
    ranks = {(r.graph_id, r.node): r.pagerank for r in result.ranks.collect()}
    for g, edges in graphs.items():
        rounds, change, want = pagerank_rounds(edges)
        assert stats[g].rounds == rounds and stats[g].last_change == pytest.approx(change, rel=1e-6)
        for node, value in want.items():
            assert ranks[(g, node)] == pytest.approx(value, rel=1e-9, abs=1e-12)
