"""Plain-Python graph algorithms used as independent checks of the Spark jobs."""

from collections import defaultdict, deque

import duckdb
import numpy as np


def course_edges(folder):
    """(graph_id, src, dst) of addressed records with course and sender, read with DuckDB."""
    sql = f"""
        SELECT atributos['id_curso_origen'], atributos['nodo_origen'], coalesce(atributos['nodo_destino'], '')
        FROM read_parquet('{folder}/interaction_records.parquet')
        WHERE coalesce(atributos['id_curso_origen'], '') <> '' AND coalesce(atributos['nodo_origen'], '') <> ''"""
    return [r for r in duckdb.sql(sql).fetchall() if r[2] != ""]


def simple_graphs(rows):
    graphs = defaultdict(set)
    for g, s, d in rows:
        graphs[g].add((min(s, d), max(s, d)))
    return graphs


def metrics(edges, damping=0.85):
    """Every report metric of one simple graph given as a set of (a, b) pairs."""
    nodes = sorted({x for e in edges for x in e})
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    degree = defaultdict(int)
    for a, b in edges:
        degree[a] += 1
        if a != b:
            degree[b] += 1
    dist, btw = {}, defaultdict(float)
    for s in nodes:
        d, sigma, order, preds = {s: 0}, defaultdict(float), [], defaultdict(list)
        sigma[s] = 1.0
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in d:
                    d[w] = d[v] + 1
                    q.append(w)
                if d[w] == d[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                btw[w] += delta[w]
        dist[s] = d
    comp = {v: min(dist[v]) for v in nodes}
    ecc = {v: max(dist[v].values()) for v in nodes}
    low = defaultdict(lambda: 10**9)
    for v in nodes:
        low[comp[v]] = min(low[comp[v]], ecc[v])
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / degree[a]
        if a != b:
            m[idx[a], idx[b]] += 1.0 / degree[b]
    ranks = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    out = {}
    for v in nodes:
        total = sum(dist[v].values())
        reached = len(dist[v]) - 1
        out[v] = dict(
            node_count=n,
            degree=degree[v],
            betweenness=btw[v],
            pagerank=float(ranks[idx[v]]),
            eccentricity=ecc[v],
            is_center=ecc[v] == low[comp[v]],
            closeness=(1.0 / total) if reached else None,
            normalized_closeness=(reached / total) if reached else None,
            component=comp[v],
            component_size=reached + 1,
        )
    return out


def directed_fixed_point(arcs, reset):
    """Ranks of r(v) = reset + (1 - reset) * sum r(u)/outdeg(u) over a list of (u, v) arcs."""
    nodes = sorted({x for a in arcs for x in a})
    idx = {v: i for i, v in enumerate(nodes)}
    out = defaultdict(int)
    for u, _ in arcs:
        out[u] += 1
    m = np.zeros((len(nodes), len(nodes)))
    for u, v in arcs:
        m[idx[v], idx[u]] += 1.0 / out[u]
    r = np.linalg.solve(np.eye(len(nodes)) - (1 - reset) * m, np.full(len(nodes), reset))
    return {v: float(r[idx[v]]) for v in nodes}



def pagerank_rounds(edges, damping=0.85, tol=1e-5):
    """(rounds, last_change, ranks) of power iteration from 1/n until a round's total change is at most tol."""
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    degree, arcs = defaultdict(int), []
    for a, b in edges:
        arcs.append((a, b))
        degree[a] += 1
        if a != b:
            arcs.append((b, a))
            degree[b] += 1
    r = {v: 1.0 / n for v in nodes}
    k = 0
    while True:
        k += 1
        nr = {v: (1 - damping) / n for v in nodes}
        for u, v in arcs:
            nr[v] += damping * r[u] / degree[u]
        change = sum(abs(nr[v] - r[v]) for v in nodes)
        r = nr
        if change <= tol:
            return k, change, r


def neighbours(edges):
    """node -> neighbour -> number of edges, loops left out; every node has an entry."""
    adj = {x: defaultdict(int) for e in edges for x in e}
    for a, b in edges:
        if a != b:
            adj[a][b] += 1
            adj[b][a] += 1
    return adj


def parts_of(adj, without=None):
    """The connected parts as sets of nodes, once ``without`` has left."""
    left, parts = set(adj) - {without}, []
    while left:
        part, queue = set(), [left.pop()]
        while queue:
            v = queue.pop()
            part.add(v)
            queue += [w for w in adj[v] if w in left]
            left -= set(adj[v])
        parts.append(part)
    return parts


def cut_nodes(edges):
    """node -> (parts, nodes outside the largest part), by removing each node in turn."""
    adj, out = neighbours(edges), {}
    for whole in parts_of(adj):
        for v in whole:
            parts = sorted(len(p) for p in parts_of({w: adj[w] for w in whole}, v))
            if len(parts) > 1:
                out[v] = (len(parts), sum(parts[:-1]))
    return out


def modularity(edges, community):
    adj = neighbours(edges)
    ends = {v: sum(adj[v].values()) for v in adj}
    total = sum(ends.values())
    if not total:
        return 0.0
    sums = defaultdict(int)
    for v, n in ends.items():
        sums[community[v]] += n
    inside = sum(n for v in adj for w, n in adj[v].items() if community[v] == community[w])
    return inside / total - sum(n * n for n in sums.values()) / total**2


def moved_one_by_one(edges):
    """Communities from moving each node in turn, in order, to where modularity rises most, until none moves."""
    adj = neighbours(edges)
    ends = {v: sum(adj[v].values()) for v in adj}
    total, community, members = sum(ends.values()), {v: v for v in adj}, {v: {v} for v in adj}
    moved = bool(total)
    while moved:
        moved = False
        for v in sorted(adj):
            links = defaultdict(int)
            for w, n in adj[v].items():
                links[community[w]] += n
            gain = lambda c: links[c] - ends[v] * sum(ends[x] for x in members[c] if x != v) / total
            best = max((c for c in list(links) if c != community[v]), key=lambda c: (round(gain(c), 9), [-ord(x) for x in min(members[c])]), default=None)
            if best is not None and gain(best) > gain(community[v]) + 1e-9:
                members[community[v]].discard(v)
                members[best].add(v)
                community[v], moved = best, True
    return community
