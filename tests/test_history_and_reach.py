"""Histories, research copies, graph files, messengers and news against plain-Python answers."""

import hashlib
import hmac
import os
import random
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from datetime import date

import pytest

from aulanet.operators.messengers import messengers
from aulanet.operators.news import news_reach
from aulanet.plans import ingest_jobs as I
from aulanet.plans import network_jobs as N
from aulanet.sources.graph_files import graphml_lines, write_graph_files
from aulanet.sources.history import table_at, version_history
from aulanet.sources.tables import INTERACTION_COLUMNS
from brute import course_edges, neighbours
from sqlcheck import duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def cleaned_writes(folder):
    """seq -> cleaned columns of every write, read with DuckDB."""
    columns = ", ".join([*INTERACTION_COLUMNS, "ingest_seq"])
    rows = duck(folder).sql(f"SELECT {columns} FROM interaction_log UNION ALL SELECT {columns} FROM interaction_updates").fetchall()
    clean = lambda v: None if v is None or v.strip(" ") in ("", "null") else v.strip(" ")
    return {r[-1]: tuple(map(clean, r[:-1])) for r in rows}


def state_at(writes, seq):
    return {writes[s][0]: writes[s] for s in sorted(writes) if s <= seq}


@pytest.mark.parametrize("span", [1 << 20, 3])
def test_history(spark, folder, span):
    writes = cleaned_writes(folder)
    want, last = [], {}
    for seq in sorted(writes):
        row = writes[seq]
        versions = last.setdefault(row[0], [])
        if not versions or versions[-1][0] != row:
            versions.append((row, seq))
    for key, versions in last.items():
        ends = [seq for _, seq in versions[1:]] + [None]
        want += [(key, n, *row[1:], seq, end) for n, ((row, seq), end) in enumerate(zip(versions, ends), 1)]
    if span == 1 << 20:
        history = I.interaction_history_job(spark, folder)
    else:
        tables = [spark.read.parquet(f"{folder}/{t}.parquet").select(*INTERACTION_COLUMNS, "ingest_seq") for t in ("interaction_updates", "interaction_log")]
        history = version_history(tables[0].unionByName(tables[1]).unionByName(tables[0]), span).cache()
    assert rows_of_spark(history) == sorted(want, key=repr)
    for seq in (min(writes) - 1, sorted(writes)[len(writes) // 2], max(writes)):
        assert rows_of_spark(table_at(history, seq)) == sorted(state_at(writes, seq).values(), key=repr)


def test_research_copy(spark, folder):
    writes = cleaned_writes(folder)
    merged = state_at(writes, max(writes))
    key = b"a key made up for this test"
    copy = I.publish_research_copy_job(spark, folder, key)
    name = lambda v: None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:32]
    want = [(r[0], name(r[1]), r[2], name(r[3]), *r[4:6], *r[7:]) for r in merged.values()]
    assert INTERACTION_COLUMNS[6] == "valorinteraccion" and rows_of_spark(copy) == sorted(want, key=repr)
    other = {r.sender for r in I.publish_research_copy_job(spark, folder).collect()} - {None}
    assert other and not other & {r[1] for r in want}


def chosen_one_by_one(edges, k):
    adj = {v: {v, *near} for v, near in neighbours(edges).items()}
    reached, out = set(), []
    while len(out) < k and len(reached) < len(adj):
        v = min(adj, key=lambda v: (-len(adj[v] - reached), v))
        new = len(adj[v] - reached)
        reached |= adj[v]
        out.append((len(out) + 1, v, new, len(reached), round(len(reached) / len(adj), 6)))
    return out


def test_messengers(spark, folder):
    courses = defaultdict(list)
    for course, a, b in course_edges(folder):
        courses[course].append((a, b))
    want = lambda k: sorted(((g, *row) for g, edges in courses.items() for row in chosen_one_by_one(edges, k)), key=repr)
    assert rows_of_spark(N.choose_messengers_job(spark, folder)) == want(5)


def test_messengers_end_when_all_are_reached(spark):
    edges = [("g", "a", "b"), ("g", "b", "c"), ("g", "d", "d"), ("h", "x", "x")]
    got = messengers(spark.createDataFrame(edges, "graph_id string, node_a string, node_b string"))
    assert rows_of_spark(got) == [("g", 1, "b", 3, 3, 0.75), ("g", 2, "d", 1, 4, 1.0), ("h", 1, "x", 1, 1, 1.0)]


def news_day_by_day(messages):
    has, days = {}, defaultdict(list)
    for course, a, b, day in messages:
        has[course, a], has[course, b] = {a}, {b}
        days[day].append((course, a, b))
    for day in sorted(days):
        morning = {who: set(news) for who, news in has.items()}
        for course, a, b in days[day]:
            has[course, b] |= morning[course, a]
    reached = Counter((course, source) for (course, _), news in has.items() for source in news)
    return sorted(((*who, reached[who] - 1, len(news) - 1) for who, news in has.items()), key=repr)


def test_news_of_the_log(spark, folder):
    messages = N.dated_messages(I.keyed_after(spark, folder)).collect()
    assert rows_of_spark(N.time_ordered_reach_job(spark, folder)) == news_day_by_day(messages)


@pytest.mark.parametrize("most_pairs", [1 << 30, 40])
def test_news_of_random_messages(spark, most_pairs):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 2)}", *(f"n{rnd.randint(0, 7)}" for _ in "ab"), date(2020, 1, rnd.randint(1, 9))) for _ in range(60)]
    got = news_reach(spark.createDataFrame(rows, "graph_id string, src string, dst string, day date"), most_pairs)
    assert rows_of_spark(got) == news_day_by_day(rows)


@pytest.mark.parametrize("most_messages", [0, 20])
def test_news_of_courses_of_all_sizes(spark, most_messages):
    rnd = random.Random(4)
    rows = [(f"g{min(rnd.randint(0, 4), 2)}", *(f"n{rnd.randint(0, 7)}" for _ in "ab"), date(2020, 1, rnd.randint(1, 9))) for _ in range(60)]
    got = news_reach(spark.createDataFrame(rows, "graph_id string, src string, dst string, day date"), most_messages=most_messages)
    assert rows_of_spark(got) == news_day_by_day(rows)


def parsed(text):
    """Nodes by label and edges by their labels, with the data of each."""
    inside = "{http://graphml.graphdrawing.org/xmlns}"
    root = ET.fromstring(text)
    names = {k.get("id"): k.get("attr.name") for k in root.iter(f"{inside}key")}
    data = lambda e: {names[d.get("key")]: d.text or "" for d in e.iter(f"{inside}data")}
    nodes = {n.get("id"): data(n) for n in root.iter(f"{inside}node")}
    edges = [(nodes[e.get("source")]["label"], nodes[e.get("target")]["label"], data(e)) for e in root.iter(f"{inside}edge")]
    assert len({n["label"] for n in nodes.values()}) == len(nodes)
    return {n["label"]: n for n in nodes.values()}, edges


def test_graph_files(spark, folder, tmp_path):
    lines, metrics, want = defaultdict(dict), defaultdict(dict), defaultdict(Counter)
    for r in N.export_course_graph_files_job(spark, folder, str(tmp_path / "files")).collect():
        lines[r.graph_id][r.line_no] = r.line
    for r in N.course_metrics_job(spark, folder).collect():
        metrics[r.graph_id][r.node] = r
    for course, a, b in course_edges(folder):
        want[course][min(a, b), max(a, b)] += 1
    assert set(lines) == set(metrics) == set(want)
    for course, own in lines.items():
        assert sorted(own) == list(range(1, len(own) + 1))
        nodes, edges = parsed("\n".join(own[k] for k in sorted(own)))
        assert {(min(a, b), max(a, b)): int(d["interactions"]) for a, b, d in edges} == want[course] and len(edges) == len(want[course])
        assert set(nodes) == set(metrics[course])
        for label, data in nodes.items():
            r = metrics[course][label]
            assert (int(data["degree"]), int(data["eccentricity"]), data["is_center"]) == (r.degree, r.eccentricity, str(r.is_center).lower())
            assert float(data["pagerank"]) == pytest.approx(r.pagerank) and float(data["betweenness"]) == pytest.approx(r.betweenness)
            assert ("closeness" in data) == (r.closeness is not None) and float(data.get("closeness", 0)) == pytest.approx(r.closeness or 0)


def test_odd_labels_read_back_from_the_files(spark, tmp_path):
    labels = ["a", " a ", "<b>&amp;\"'", "two\nlines\r\n\tend", "é\U0001f600 ", "]]>", "bad\x01￿"]
    nodes = spark.createDataFrame([("c/1", v, 1, 0.5, 1e-9, 1, True, None) for v in labels], "graph_id string, node string, degree long, betweenness double, pagerank double, eccentricity long, is_center boolean, closeness double")
    edges = spark.createDataFrame([("c/1", a, b, 2) for a, b in zip(labels, labels)], "graph_id string, node_a string, node_b string, interactions long")
    write_graph_files(graphml_lines(nodes, edges), str(tmp_path / "files"))
    (file,) = (tmp_path / "files").rglob("*.txt")
    found, links = parsed(file.read_text(encoding="utf-8"))
    assert set(found) == {*labels[:-1], "bad��"} and len(links) == len(labels)
    assert all("closeness" not in data and float(data["pagerank"]) == 1e-9 for data in found.values())
