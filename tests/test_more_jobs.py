"""Report variants, directed ranks, summaries and estimates against plain-Python answers."""

import os
import re
from collections import defaultdict

import duckdb
import pytest

from aulanet.plans import graph_jobs as G
from aulanet.plans import ingest_jobs as I
from aulanet.plans import report_jobs as R
from brute import course_edges, directed_fixed_point, metrics, simple_graphs
from sqlcheck import duck, rows_of_duck

LONG = re.compile(r"-?[0-9]+")


def long_or_none(text):
    if text is None or not LONG.fullmatch(text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def directed_by_course(folder):
    sql = f"""SELECT atributos['id_curso_origen'], atributos['nodo_origen'], atributos['nodo_destino']
              FROM read_parquet('{folder}/interaction_records.parquet')
              WHERE coalesce(atributos['id_curso_origen'], '') <> '' AND coalesce(atributos['nodo_origen'], '') <> ''
                AND coalesce(atributos['nodo_destino'], '') <> ''"""
    arcs = defaultdict(list)
    for g, s, d in duckdb.sql(sql).fetchall():
        a, b = long_or_none(s), long_or_none(d)
        if a is not None and b is not None:
            arcs[g].append((a, b))
    return arcs


def test_directed_pagerank_fixed_point(spark, folder):
    got = {(r.graph_id, r.node): r.rank for r in G.directed_pagerank_job(spark, folder).collect()}
    parity = {(r.graph_id, r.node): r for r in G.directed_pagerank_parity_job(spark, folder).collect()}
    want, want_parity = {}, {}
    for g, arcs in directed_by_course(folder).items():
        for v, r in directed_fixed_point(arcs, 0.15).items():
            want[(g, v)] = r
        raw = directed_fixed_point(arcs, 0.85)
        total = sum(raw.values())
        for v, r in raw.items():
            want_parity[(g, v)] = (r, r * len(raw) / total)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-8), k
    for k, (raw, scaled) in want_parity.items():
        assert parity[k].raw_rank == pytest.approx(raw, rel=1e-7)
        assert parity[k].rank == pytest.approx(scaled, rel=1e-7)
    joined = {(r.graph_id, r.node): r.value for r in G.join_rank_to_vertices_job(spark, folder).collect()}
    assert joined == {k: pytest.approx(v.rank) for k, v in parity.items()}


def test_keep_blank_report(spark, folder):
    sql = f"""SELECT atributos['id_curso_origen'], atributos['nodo_origen'], coalesce(atributos['nodo_destino'], '')
              FROM read_parquet('{folder}/interaction_records.parquet')
              WHERE coalesce(atributos['id_curso_origen'], '') <> '' AND coalesce(atributos['nodo_origen'], '') <> ''"""
    want = {}
    for g, edges in simple_graphs(duckdb.sql(sql).fetchall()).items():
        for node, vals in metrics(edges).items():
            want[(g, node)] = vals
    got = {(r.graph_id, r.node): r for r in R.course_metrics_keep_blank_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].degree == v["degree"] and got[k].eccentricity == v["eccentricity"]
        assert got[k].betweenness == pytest.approx(v["betweenness"])
        assert got[k].pagerank == pytest.approx(v["pagerank"], abs=1e-4)


def merged_edges(folder):
    cols, rows = rows_of_duck(duck(folder), I.MERGED_KEYED_SQL)
    ix = {c: i for i, c in enumerate(cols)}
    out = []
    for r in rows:
        g, s, d = r[ix["idcurso"]], r[ix["idorigen"]], r[ix["iddestino"]]
        if g is not None and s is not None and d is not None:
            out.append((g, s, d))
    return out


def test_report_from_log_and_refresh_law(spark, folder):
    want = {}
    for g, edges in simple_graphs(merged_edges(folder)).items():
        for node, vals in metrics(edges).items():
            want[(g, node)] = vals
    got = {(r.graph_id, r.node): r for r in R.course_metrics_from_log_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].betweenness == pytest.approx(v["betweenness"]) and got[k].degree == v["degree"]
    fresh = R.refresh_metrics_for_changed_courses_job(spark, folder)
    touched = {r.graph_id for r in fresh.select("graph_id").distinct().collect()}
    assert all(got[(r.graph_id, r.node)].degree == r.degree for r in fresh.collect())
    assert {k for k in got if k[0] in touched} == {(r.graph_id, r.node) for r in fresh.collect()}


def test_summary_and_hop_distribution(spark, folder):
    graphs = simple_graphs(course_edges(folder))
    summary = {r.graph_id: r for r in R.course_graph_summary_job(spark, folder).collect()}
    assert set(summary) == set(graphs)
    for g, edges in graphs.items():
        m = metrics(edges)
        s = summary[g]
        assert (s.nodes, s.edges, s.loops) == (len(m), len(edges), sum(1 for a, b in edges if a == b))
        assert s.components == len({v["component"] for v in m.values()})
        assert s.diameter == max(v["eccentricity"] for v in m.values())
        assert s.centers == sum(1 for v in m.values() if v["is_center"])
    hops = G.course_hop_distribution_job(spark, folder).collect()
    per_course = defaultdict(int)
    for r in hops:
        per_course[r.graph_id] += r.pairs
    for g, edges in graphs.items():
        m = metrics(edges)
        assert per_course[g] == sum(v["component_size"] - 1 for v in m.values())


def test_global_pagerank(spark, folder):
    edges = {(min(s, d), max(s, d)) for _, s, d in course_edges(folder)}
    want = metrics(edges)
    got = {r.node: r for r in G.global_pagerank_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].degree == v["degree"]
        assert got[k].pagerank == pytest.approx(v["pagerank"], abs=1e-4)


def test_participant_estimates(spark, folder):
    sql = f"""
        WITH c AS (SELECT CASE WHEN trim(idcurso, ' ') IN ('', 'null') THEN NULL ELSE trim(idcurso, ' ') END AS g,
                          unnest([idorigen, iddestino]) AS p FROM read_parquet('{folder}/interaction_log.parquet')),
             t AS (SELECT g, CASE WHEN trim(p, ' ') IN ('', 'null') THEN NULL ELSE trim(p, ' ') END AS p FROM c)
        SELECT g, count(DISTINCT p) FROM t WHERE g IS NOT NULL GROUP BY g"""
    exact = dict(duckdb.sql(sql).fetchall())
    got = {r.graph_id: r.participants_est for r in R.approx_course_participant_counts_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        if n < 100:
            assert got[g] == n
        assert abs(got[g] - n) <= 0.15 * n


def test_sampled_estimates_are_exact_on_small_courses(spark, folder):
    want = {}
    for g, edges in simple_graphs(course_edges(folder)).items():
        for node, vals in metrics(edges).items():
            want[(g, node)] = vals
    small = {g for (g, _), v in want.items() if v["node_count"] <= 64}
    btw = {(r.graph_id, r.node): r.betweenness for r in G.approx_betweenness_sampled_job(spark, folder).collect()}
    clo = {(r.graph_id, r.node): r.closeness for r in G.approx_closeness_sampled_job(spark, folder).collect()}
    for k, v in want.items():
        if k[0] in small:
            assert btw[k] == pytest.approx(v["betweenness"])
            assert clo[k] == (None if v["closeness"] is None else pytest.approx(v["closeness"]))


def test_hops_from_sources_are_rows_of_all_pairs(spark, folder):
    from aulanet.operators.graph import simple_graph
    from aulanet.operators.paths import all_pairs_hops, hops_from_sources
    from aulanet.plans.graph_jobs import addressed

    graph = simple_graph(addressed(spark, folder)).select("graph_id", "node_a", "node_b")
    chosen = graph.select("graph_id", graph.node_a.alias("node")).distinct().orderBy("graph_id", "node").limit(7)
    ghost = spark.createDataFrame([("1", "no-such-node"), ("no-such-course", "1000")], "graph_id string, node string")
    sources = chosen.unionByName(ghost)
    got = sorted(tuple(r) for r in hops_from_sources(graph, sources).collect())
    keys = {(r.graph_id, r.node) for r in chosen.collect()}
    want = sorted(tuple(r) for r in all_pairs_hops(graph).collect() if (r.graph_id, r.source) in keys)
    assert got == want


def test_single_course_multigraph_report(spark, folder):
    rows = [(s, d) for g, s, d in course_edges(folder) if g == "1"]
    simple_edges = {(min(s, d), max(s, d)) for s, d in rows}
    want = metrics(simple_edges)
    degree = defaultdict(int)
    for s, d in rows:
        degree[s] += 1
        if s != d:
            degree[d] += 1
    got = {r.node: r for r in G.single_course_multigraph_report_job(spark, folder).collect()}
    assert set(got) == set(want)
    for node, v in want.items():
        r = got[node]
        assert r.in_degree == r.out_degree == degree[node]
        assert r.node_count == v["node_count"] and r.eccentricity == v["eccentricity"]
        assert r.betweenness == pytest.approx(v["betweenness"])
        assert r.custom_closeness == r.closeness
