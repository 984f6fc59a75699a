"""Searches inside tasks against the level-by-level joins, on random graphs with loops and several parts."""

import random
import tracemalloc

import numpy as np
import pytest

from aulanet.operators.graph_search import FEW_NEIGHBOURS, MOST_LEVELS, Searches, _dependencies, _levels, _searched
from aulanet.operators.pagerank import undirected_pagerank
from aulanet.operators.paths import all_hop_distribution, all_pairs_hops, closeness_metric, summarise_pairs


@pytest.fixture(scope="module")
def graphs(spark):
    pick = random.Random(5)
    pairs = {(g, *sorted((f"ñ{pick.randrange(n)}", f"ñ{pick.randrange(n)}"))) for g, n, ties in (("a", 30, 14), ("b", 12, 9), ("c", 8, 25)) for _ in range(ties)}
    return spark.createDataFrame([*sorted(pairs), ("d", "x", "x")], "graph_id string, node_a string, node_b string").cache()


def _rows(df):
    keys = [c for c, t in df.dtypes if t != "double"]
    return {tuple(r[c] for c in keys): [r[c] for c in df.columns if c not in keys] for r in df.collect()}


@pytest.mark.parametrize("job", [all_hop_distribution, all_pairs_hops, lambda simple, **limits: summarise_pairs(simple, closeness_metric, **limits)])
def test_graphs_of_all_sizes_give_the_same(graphs, job):
    got, joined = _rows(job(graphs)), _rows(job(graphs, most_ties=14))
    assert got.keys() == joined.keys()
    for key, row in joined.items():
        assert got[key] == [v if v is None else pytest.approx(v) for v in row], key


def test_a_graph_is_shared_by_tasks(graphs):
    whole, shared = Searches(graphs), Searches(graphs, task_steps=50)
    assert {r.task for r in shared._tasks._df.select("task").distinct().collect()} > {0, 1, 2}
    assert sorted(whole.pairs().collect()) == sorted(shared.pairs().collect())
    totals = [_rows(s.profiles(between=True).groupBy("graph_id", "node").sum("dependency")) for s in (whole, shared)]
    assert totals[0].keys() == totals[1].keys()
    assert all(totals[1][k] == pytest.approx(v) for k, v in totals[0].items())
    starts = shared.profiles().filter("component is not null")
    assert starts.count() == starts.select("graph_id", "node").distinct().count() == len(totals[0])


@pytest.mark.parametrize("rounds", [None, 3])
def test_ranks_do_not_depend_on_graph_sizes(graphs, rounds):
    results = [undirected_pagerank(graphs, rounds=rounds, most_arcs=most) for most in (1000, 20)]
    ranks, stats = [_rows(r.ranks) for r in results], [_rows(r.stats) for r in results]
    for got in (ranks, stats):
        assert got[0].keys() == got[1].keys()
        assert all(row == [v if v is None else pytest.approx(v) for v in got[1][key]] for key, row in got[0].items())


def test_chains_longer_than_joint_searches_go(spark):
    last = MOST_LEVELS + 9
    chain = spark.createDataFrame([("c", f"{k:03d}", f"{k + 1:03d}") for k in range(last)], "graph_id string, node_a string, node_b string")
    hops = {(r.source, r.target): r.hops for r in all_pairs_hops(chain).collect()}
    assert hops == {(f"{a:03d}", f"{b:03d}"): abs(a - b) for a in range(last + 1) for b in range(last + 1)}
    farthest = {r.node: len(r.at_hops) - 1 for r in Searches(chain).profiles().collect()}
    assert farthest == {f"{k:03d}": max(k, last - k) for k in range(last + 1)}


def test_a_course_of_thousands_is_shared_by_several_tasks(spark):
    # 12,000 participants in touch with the same six, so their searches take about 1.7 billion steps.
    nodes = spark.range(12_000).selectExpr("'c' AS graph_id", "explode(sequence(1, 6)) AS hub", "id")
    star = nodes.selectExpr("graph_id", "concat('h', hub) AS node_a", "concat('p', id) AS node_b")
    assert Searches(star)._tasks._df.select("task").distinct().count() >= 5


def _ring(nodes, ties, seed):
    """Where each node's neighbours begin, how many it has, and all of them, in a ring with random ties across."""
    pick = np.random.default_rng(seed)
    a, b = np.append(np.arange(nodes), pick.integers(0, nodes, ties)), np.append(np.roll(np.arange(nodes), 1), pick.integers(0, nodes, ties))
    a, b = a[a != b], b[a != b]
    from_, to = np.divmod(np.unique(np.append(a * nodes + b, b * nodes + a)), nodes)
    degrees = np.bincount(from_)
    return np.cumsum(degrees) - degrees, degrees, to


def test_shortest_paths_of_a_larger_graph_are_counted_alike():
    graph = _ring(700, 1500, 3)
    assert len(graph[-1]) > FEW_NEIGHBOURS
    levels = list(_levels(np.arange(700), *graph))
    found = np.zeros(700)
    hops = np.concatenate([part for _, part in _searched(np.arange(700), *graph, found)])
    assert found == pytest.approx(_dependencies(levels, 700 * 700).reshape(700, 700).sum(axis=0))
    assert all((hops.ravel()[pairs] == k).all() for k, (pairs, _, _) in enumerate(levels))


def test_distances_take_little_memory():
    graph = _ring(40_000, 200_000, 4)
    tracemalloc.start()
    batches = sum(1 for _ in _searched(np.arange(64), *graph))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batches == 1 and peak < 25e6  # a pair's two numbers alone would take 41 MB
