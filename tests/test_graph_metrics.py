"""Metrics on small graphs whose answers were worked out by hand.

Four graphs share node names to check that graphs stay independent:
a path, a diamond with two shortest paths for one pair, a graph with repeated,
reversed and self edges, and a graph of three components.
"""

import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from aulanet.operators.graph import simple_degrees, simple_graph, undirected_degrees, multigraph
from aulanet.operators.pagerank import directed_pagerank, undirected_pagerank
from aulanet.operators.paths import all_pairs_hops, connected_components, closeness_metric

EDGES = {
    "path": [("a", "b"), ("b", "c"), ("c", "d")],
    "diamond": [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")],
    "multi": [("1", "2"), ("1", "2"), ("2", "1"), ("2", "3"), ("3", "1"), ("3", "3"), ("3", "4"), ("1", "3")],
    "split": [("a", "b"), ("b", "c"), ("x", "y"), ("z", "z")],
}

# graph, node: degree, betweenness, pagerank, eccentricity, is_center, closeness, normalized, triangles
EXPECTED = {
    ("path", "a"): (1, 0, 0.175439, 3, False, "1/6", "1/2", 0),
    ("path", "b"): (2, 4, 0.324561, 2, True, "1/4", "3/4", 0),
    ("path", "c"): (2, 4, 0.324561, 2, True, "1/4", "3/4", 0),
    ("path", "d"): (1, 0, 0.175439, 3, False, "1/6", "1/2", 0),
    ("diamond", "a"): (2, 1, 0.197780, 3, False, "1/7", "4/7", 0),
    ("diamond", "b"): (2, 2, 0.197388, 2, True, "1/6", "2/3", 0),
    ("diamond", "c"): (2, 2, 0.197388, 2, True, "1/6", "2/3", 0),
    ("diamond", "d"): (3, 7, 0.294112, 2, True, "1/5", "4/5", 0),
    ("diamond", "e"): (1, 0, 0.113332, 3, False, "1/8", "1/2", 0),
    ("multi", "1"): (2, 0, 0.222779, 2, False, "1/4", "3/4", 1),
    ("multi", "2"): (2, 0, 0.222779, 2, False, "1/4", "3/4", 1),
    ("multi", "3"): (4, 4, 0.426344, 1, True, "1/3", "1", 1),
    ("multi", "4"): (1, 0, 0.128098, 2, False, "1/5", "3/5", 0),
    ("split", "a"): (1, 0, 0.128378, 2, False, "1/3", "2/3", 0),
    ("split", "b"): (2, 2, 0.243243, 1, True, "1/2", "1", 0),
    ("split", "c"): (1, 0, 0.128378, 2, False, "1/3", "2/3", 0),
    ("split", "x"): (1, 0, 0.166667, 1, True, "1", "1", 0),
    ("split", "y"): (1, 0, 0.166667, 1, True, "1", "1", 0),
    ("split", "z"): (1, 0, 0.166667, 0, True, None, None, 0),
}


def _frac(text):
    return None if text is None else float(Fraction(text))


@pytest.fixture(scope="module")
def edges(spark):
    rows = []
    for g, pairs in EDGES.items():
        for i, (s, d) in enumerate(pairs):
            rows.append((g, f"{g}-{i:02d}", s, d))
    return spark.createDataFrame(rows, "graph_id string, edge_id string, src string, dst string")


@pytest.fixture(scope="module")
def simple(edges):
    return simple_graph(edges)


def test_simple_graph_collapses_repeats_and_keeps_loops(simple):
    multi = {(r.node_a, r.node_b): r.edge_id for r in simple.filter("graph_id = 'multi'").collect()}
    assert multi == {("1", "2"): "multi-00", ("2", "3"): "multi-03", ("1", "3"): "multi-04",
                     ("3", "3"): "multi-05", ("3", "4"): "multi-06"}


def test_custom_metric_equals_closeness(simple):
    rows = {(r.graph_id, r.node): r for r in closeness_metric(all_pairs_hops(simple)).collect()}
    for key, v in EXPECTED.items():
        assert rows[key].custom_closeness == (None if v[5] is None else pytest.approx(_frac(v[5])))
    assert rows[("split", "z")].reached == 0 and rows[("split", "z")].total_hops == 0


def test_components(simple):
    got = {(r.graph_id, r.node): (r.component, r.component_size) for r in connected_components(simple).collect()}
    assert got[("split", "c")] == ("a", 3)
    assert got[("split", "y")] == ("x", 2)
    assert got[("split", "z")] == ("z", 1)
    assert got[("diamond", "e")] == ("a", 5)


def test_multigraph_degree_and_pagerank(edges):
    multi = multigraph(edges.filter("graph_id = 'multi'"))
    deg = {r.node: r.degree for r in undirected_degrees(multi).collect()}
    assert deg == {"1": 5, "2": 4, "3": 5, "4": 1}
    ranks = {r.node: r.pagerank for r in undirected_pagerank(multi).ranks.collect()}
    expected = {"1": 0.314302, "2": 0.254935, "3": 0.336122, "4": 0.094641}
    assert ranks == {k: pytest.approx(v, abs=1e-4) for k, v in expected.items()}


def test_directed_ranks(spark, edges):
    rows = [(g, e, int(s), int(d)) for g, e, s, d in edges.filter("graph_id = 'multi'").collect()]
    directed = spark.createDataFrame(rows, "graph_id string, edge_id string, src_id bigint, dst_id bigint")
    got = {r.node: r for r in directed_pagerank(directed, reset_prob=0.85, rescale=True).collect()}
    raw = {1: 0.972074, 2: 0.947207, 3: 1.020678, 4: 0.901034}
    scaled = {1: 1.012316, 2: 0.986419, 3: 1.062931, 4: 0.938334}
    for n in raw:
        assert got[n].raw_rank == pytest.approx(raw[n], abs=1e-5)
        assert got[n].rank == pytest.approx(scaled[n], abs=1e-5)


def test_star_ranks(spark):
    # Senders 1, 1, 2 and 3 without recipient, all pointed at node 0.
    rows = [("c", "e1", 1, 0), ("c", "e2", 1, 0), ("c", "e3", 2, 0), ("c", "e4", 3, 0)]
    star = spark.createDataFrame(rows, "graph_id string, edge_id string, src_id bigint, dst_id bigint")
    got = {r.node: r for r in directed_pagerank(star, reset_prob=0.85, rescale=True).collect()}
    assert got[0].raw_rank == pytest.approx(1.2325, abs=1e-6)
    assert got[0].rank == pytest.approx(1.303371, abs=1e-6)
    assert got[2].rank == pytest.approx(0.898876, abs=1e-6)


def test_fixed_rounds_zero_and_sum(simple):
    zero = undirected_pagerank(simple, rounds=0).ranks
    assert {round(r.pagerank, 12) for r in zero.filter("graph_id = 'path'").collect()} == {0.25}
    some = undirected_pagerank(simple, rounds=5).ranks.groupBy("graph_id").agg(F.sum("pagerank").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in some.collect())


def test_simple_degree_law(simple):
    deg = simple_degrees(simple).groupBy("graph_id").agg(F.sum("degree").alias("d")).collect()
    loops = {g: sum(1 for s, d in set(tuple(sorted(p)) for p in ps) if s == d) for g, ps in EDGES.items()}
    edges_n = {g: len(set(tuple(sorted(p)) for p in ps)) for g, ps in EDGES.items()}
    assert {r.graph_id: r.d for r in deg} == {g: 2 * edges_n[g] - loops[g] for g in EDGES}


def test_pagerank_refuses_a_damping_that_never_stops(simple):
    with pytest.raises(ValueError):
        undirected_pagerank(simple, damping=1.0)
