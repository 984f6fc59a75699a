"""Communities, cuts, chains, growth, reach and lasting tables against plain-Python answers."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from aulanet.operators import chains, neighbourhood
from aulanet.operators.chains import chain_lengths
from aulanet.operators.cuts import cut_participants
from aulanet.operators.neighbourhood import suggested_peers
from aulanet.plans import network_jobs as N
from aulanet.plans.dropout import predict_dropout
from aulanet.plans.ingest_jobs import MERGED_KEYED_SQL
from aulanet.sources.named_tables import LastingTable, migrate_store, save_records
from aulanet.sources.tables import INTERACTION_COLUMNS
from brute import course_edges, cut_nodes, modularity, moved_one_by_one, neighbours, parts_of
from sqlcheck import duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def courses(folder):
    out = defaultdict(list)
    for course, a, b in course_edges(folder):
        out[course].append((a, b))
    return out


def made_up_graphs(count=60):
    """Small random graphs, from single loops to a few parts with circles and tails."""
    rnd = random.Random(8)
    for k in range(count):
        nodes = [f"n{i}" for i in range(rnd.randint(1, 14))]
        yield f"g{k}", [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(rnd.randint(1, 18))]


def test_communities(spark, folder, courses):
    rows = N.course_communities_job(spark, folder).collect()
    assert len(rows) == sum(len(neighbours(e)) for e in courses.values())
    found = defaultdict(dict)
    for r in rows:
        found[r.graph_id][r.node] = r
    for course, edges in courses.items():
        named = {v: r.community for v, r in found[course].items()}
        members = defaultdict(set)
        for v, c in named.items():
            members[c].add(v)
        adj = neighbours(edges)
        for name, part in members.items():
            assert name == min(part) and len(parts_of({v: {w: 1 for w in adj[v] if w in part} for v in part})) == 1
        value = modularity(edges, named)
        assert value >= modularity(edges, moved_one_by_one(edges)) - 0.02
        assert all(r.community_size == len(members[r.community]) and r.modularity == pytest.approx(value, abs=1e-9) for r in found[course].values())


def test_cut_participants(spark, folder, courses):
    got = {(r.graph_id, r.node): (r.parts, r.cut_off) for r in N.course_cut_participants_job(spark, folder).collect()}
    assert got == {(g, v): cut for g, edges in courses.items() for v, cut in cut_nodes(edges).items()}


def test_cuts_of_small_graphs(spark):
    graphs = dict(made_up_graphs())
    rows = sorted({(g, min(e), max(e)) for g, edges in graphs.items() for e in edges})
    got = cut_participants(spark.createDataFrame(rows, "graph_id string, node_a string, node_b string")).collect()
    want = {(g, v, *cut) for g, edges in graphs.items() for v, cut in cut_nodes(edges).items()}
    assert len(want) > 50 and {tuple(r) for r in got} == want and len(got) == len(want)


def lengths_one_by_one(rows):
    """(course, length) -> chains, following each last interaction back to its start."""
    before = {i: p for i, p, _ in rows}
    course, followed, out = {i: c for i, _, c in rows}, {p for _, p, _ in rows}, Counter()
    for last in before:
        at, length = last, 1
        while before.get(at) in before and length <= len(rows):
            at, length = before[at], length + 1
        if last not in followed and length <= len(rows) and course[at] is not None:
            out[course[at], length] += 1
    return out


def test_reply_chains(spark, folder):
    sql = f"SELECT idinteraccion, idprecedente, idcurso FROM ({MERGED_KEYED_SQL})"
    got = {(r.graph_id, r.length): r.chains for r in N.reply_chain_depth_job(spark, folder).collect()}
    assert got == lengths_one_by_one(duck(folder).sql(sql).fetchall())


def test_long_chains_and_circles(spark, monkeypatch):
    rounds = []
    written = chains.materialize
    monkeypatch.setattr(chains, "materialize", lambda *a, **k: rounds.append(1) or written(*a, **k))
    rows = [(f"a{k}", f"a{k - 1}", "1" if k == 0 else "2") for k in range(30_000)]
    rows += [("x", "y", "1"), ("y", "x", "1"), ("z", "y", "1"), ("self", "self", "1"), ("lone", None, "1"), ("no course", None, None)]
    got = chain_lengths(spark.createDataFrame(rows, "id string, previous string, course string"))
    assert rows_of_spark(got) == [("1", 1, 1), ("1", 30_000, 1)]
    assert len(rounds) <= 18


def growth_one_by_one(rows):
    out, courses = [], defaultdict(list)
    for course, a, b, day in rows:
        courses[course].append((date.fromisoformat(day).replace(day=1), a, b))
    for course, dated in courses.items():
        month, before = min(dated)[0], (0, 0)
        while month <= max(d for d, _, _ in dated):
            edges = {(min(a, b), max(a, b)) for d, a, b in dated if d <= month}
            adj = neighbours(edges)
            now = len(adj), sum(a != b for a, b in edges)
            out.append((course, month, now[0], now[0] - before[0], now[1], now[1] - before[1], max(map(len, parts_of(adj)))))
            month, before = (month + timedelta(31)).replace(day=1), now
    return sorted(out, key=repr)


def test_network_growth(spark, folder):
    sql = f"""SELECT idcurso, idorigen, iddestino, fecha FROM ({MERGED_KEYED_SQL})
        WHERE idcurso IS NOT NULL AND idorigen IS NOT NULL AND iddestino IS NOT NULL
          AND regexp_full_match(fecha, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL"""
    want = growth_one_by_one(duck(folder).sql(sql).fetchall())
    assert sorted((tuple(r) for r in N.course_network_growth_job(spark, folder).collect()), key=repr) == want


def peers_one_by_one(edges, k=5):
    adj, out = neighbours(edges), []
    for v in adj:
        found = []
        for w in adj:
            shared = set(adj[v]) & set(adj[w])
            if w != v and w not in adj[v] and shared:
                score = sum(1 / math.log(len(adj[s])) for s in shared)
                found.append((-round(score, 9), w, len(shared)))
        out += [(v, at, w, common) for at, (_, w, common) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("part", [neighbourhood.PART_NEIGHBOURS, 3])
def test_suggested_peers(spark, folder, courses, part):
    got = suggested_peers(N.simple(spark, folder), part=part).collect()
    want = {(course, *row) for course, edges in courses.items() for row in peers_one_by_one(edges)}
    assert {(r.graph_id, r.node, r.position, r.candidate, r.common) for r in got} == want


def test_tutor_reach(spark, folder, courses):
    sql = """SELECT atributos['id_curso_origen'], atributos['nodo_origen'], atributos['nodo_destino'],
        lower(trim(atributos['tipo_origen'])), lower(trim(atributos['tipo_destino'])) FROM interaction_records"""
    staff = defaultdict(set)
    for course, a, b, role_a, role_b in duck(folder).sql(sql).fetchall():
        if course and a:
            staff[course] |= {v for v, role in ((a, role_a), (b, role_b)) if role in N.STAFF_ROLES}
    want = []
    for course, edges in courses.items():
        adj = neighbours(edges)
        own = staff[course] & set(adj)
        near = own | {w for v in own for w in adj[v]}
        near |= {w for v in near for w in adj[v]}
        want.append((course, len(adj), len(own), len(near), round(len(near) / len(adj), 6)))
    assert rows_of_spark(N.tutor_reach_job(spark, folder)) == sorted(want, key=repr)


def test_dropout_forecast_sees_nothing_later(spark):
    rnd, rows = random.Random(4), []
    for k in range(400):
        first, keen = date(2017, 1, 1) + timedelta(rnd.randint(0, 300)), rnd.random()
        days = [0] + [d for d in range(1, 56) if rnd.random() < keen / 4]
        rows += [("c", f"p{k}", str(first + timedelta(d))) for d in days]
    schema = "idcurso string, idorigen string, fecha string, iddestino string, tipointeraccion string"
    table = lambda rows: spark.createDataFrame([(*r, "x", "post") for r in [*rows, ("c", "last", "2018-03-01")]], schema)
    got = predict_dropout(table(rows)).collect()
    assert len(got) > 100 and min(r.first_day for r in got) >= date(2017, 7, 1) and "last" not in {r.node for r in got}
    gone, stayed = ([r for r in got if r.dropped_out is x] for x in (True, False))
    share = lambda value: sum((value(a) > value(b)) + (value(a) == value(b)) / 2 for a in gone for b in stayed) / len(gone) / len(stayed)
    assert share(lambda r: r.risk) >= share(lambda r: -r.interactions) - 0.03
    # Without anything that came after someone's first four weeks, the risks are the same.
    began = {r.node: r.first_day for r in got}
    early = [r for r in rows if r[1] not in began or date.fromisoformat(r[2]) < began[r[1]] + timedelta(28)]
    again = {r.node: r for r in predict_dropout(table(early)).collect()}
    assert len(early) < len(rows) and all(again[r.node].risk == pytest.approx(r.risk, abs=1e-9) and again[r.node].dropped_out for r in got)


def test_all_feeds_go_into_one_lasting_table(spark, folder):
    first = rows_of_spark(N.load_all_feeds_job(spark, folder, "all_feeds_" + os.path.basename(folder).replace(".", "_")))
    assert rows_of_spark(N.load_all_feeds_job(spark, folder, "all_feeds_" + os.path.basename(folder).replace(".", "_"))) == first
    assert len({r[0] for r in first}) == len(first)
    corrected = duck(folder).sql("SELECT DISTINCT trim(idinteraccion, ' ') FROM interaction_updates").fetchall()
    merged = {r[0]: r[:11] for r in duck(folder).sql(MERGED_KEYED_SQL).fetchall()}
    found = {r[0]: r for r in first}
    assert all(found[i] == merged[i] for (i,) in corrected if i in found)


def test_lasting_table_outlives_its_catalog_entry(spark):
    row = lambda key, text: (key, *[text] * (len(INTERACTION_COLUMNS) - 1))
    rows = lambda *r: spark.createDataFrame(list(r), ", ".join(f"{c} string" for c in INTERACTION_COLUMNS))
    LastingTable(spark, "outliving").upsert(rows(row("1", "a"), row("2", "b"), row(None, "c")))
    spark.sql("DROP TABLE outliving")  # the files stay, as when a session ends
    table = LastingTable(spark, "outliving")
    table.upsert(rows(row("2", None), row("3", "d")))
    assert rows_of_spark(table.read()) == sorted([row("1", "a"), row("2", None), row("3", "d")], key=repr)


@pytest.mark.parametrize("source, target", [("json", "orc"), ("parquet", "json"), ("orc", "parquet")])
def test_migration_keeps_every_value(spark, tmp_path, source, target):
    maps = [None, {}, {"k": None}, {"k": ""}, {"k": " a\n\"b\",\té\\ \U0001f600 ", "": "null"}, {"K": "x", "k": "y"}]
    records = spark.createDataFrame([(f" {k}", m) for k, m in enumerate(maps)], "idinteraccion string, atributos map<string,string>")
    save_records(records.write, source).save(str(tmp_path / "store"))
    for _ in range(2):
        moved = migrate_store(spark, str(tmp_path / "store"), f"moved_{source}_{target}", source, target)
        assert {r.idinteraccion: r.atributos for r in moved.collect()} == {f" {k}": m for k, m in enumerate(maps)}
        assert moved.count() == len(maps)
