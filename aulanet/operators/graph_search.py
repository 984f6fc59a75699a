"""Breadth-first searches from every node of many graphs, each task starting from some nodes of one graph.

A task gets the neighbour lists of its graph and a share of the nodes to start from, so a graph with many
nodes is searched by many tasks.  Pairs of nodes are counted where they are found: what leaves a task is
one row for each node, unless the pairs themselves are asked for.  A task's memory grows with the ties of
its graph, never with its pairs.  Graphs of more than ``MOST_TIES`` ties are left to ``paths.traverse``,
which joins them level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.session import materialize

#: Ties of the largest graph whose neighbour lists one task may hold: about 500 MB.
MOST_TIES = 8_000_000
#: Steps from node to neighbour that one task takes, all its searches together: some seconds.
TASK_STEPS = 300_000_000
#: Pairs of one batch of searches in memory at once, and steps if they are taken one by one.
BATCH_PAIRS = 4_000_000
BATCH_STEPS = 1_000_000
#: Neighbours listed by the largest graph in which paths from many nodes are counted together.
FEW_NEIGHBOURS = 2_000
#: Rows that leave a task at once.
BATCH_ROWS = 100_000
#: Distances up to which every level looks at all ties, for 64 searches at once.  Searches that go further are
#: repeated one by one, following only the ties of what they found last.
MOST_LEVELS = 32

PROFILE_SCHEMA = "graph_id string, node string, component string, at_hops array<bigint>, dependency double"
PAIRS_SCHEMA = "graph_id string, source string, target string, hops bigint"


def neighbour_lists(simple: DataFrame) -> DataFrame:
    """(graph_id, node, others) for every node of a simple graph; a loop adds no neighbour."""
    a, b = F.col("node_a"), F.col("node_b")
    way = lambda node, other: F.struct(node.alias("node"), F.when(a != b, other).alias("other"))
    return simple.select("graph_id", F.inline(F.array(way(a, b), way(b, a)))).groupBy("graph_id", "node").agg(F.collect_list("other").alias("others"))


def _graph(rows: pa.Table) -> tuple:
    """A graph's nodes in code-point order, those to start from, and its neighbour lists as numbers:
    where each node's list begins, its length, and all lists in one array.  A node without neighbours lists itself."""
    rows = rows.take(pc.sort_indices(rows["node"])).combine_chunks()
    nodes, others = rows["node"].combine_chunks(), rows["others"].combine_chunks()
    degrees = pc.list_value_length(others).to_numpy(zero_copy_only=False).astype(np.int64)
    neighbours = pc.index_in(others.flatten(), value_set=nodes).to_numpy(zero_copy_only=False).astype(np.int64)
    alone = np.flatnonzero(degrees == 0)
    neighbours = np.insert(neighbours, (np.cumsum(degrees) - degrees)[alone], alone)
    degrees[alone] = 1
    starts = np.flatnonzero(rows["starts"].to_numpy())
    return nodes, starts, np.cumsum(degrees) - degrees, degrees, neighbours


def _near_hops(starts: np.ndarray, begins: np.ndarray, neighbours: np.ndarray) -> np.ndarray | None:
    """The distance of each node from each of up to 64 starts, -1 if there is no way, or None if one is over ``MOST_LEVELS``.

    The searches go together: a node's number has one bit for each search that reached it.
    """
    found = np.zeros((len(begins), 64), np.uint8)
    found[starts, np.arange(len(starts))] = 1
    new = reached = np.packbits(found, axis=1).view(np.uint64).ravel()
    hops, level = np.full(found.shape, -1, np.int8), 0
    while new.any():
        if level > MOST_LEVELS:
            return None
        hops += np.unpackbits(new.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * np.int8(level + 1)
        new = np.bitwise_or.reduceat(new[neighbours], begins) & ~reached
        reached, level = reached | new, level + 1
    return np.ascontiguousarray(hops[:, : len(starts)].T)


def _levels(starts: np.ndarray, begins: np.ndarray, degrees: np.ndarray, neighbours: np.ndarray) -> Iterator[tuple]:
    """(found, from_, to) for each distance from 0.  A pair is the number start * nodes + node;
    ``found`` are the pairs at this distance, ``from_`` and ``to`` the steps that led to them."""
    n = len(degrees)
    place = np.full(len(starts) * n, -1, np.int64)
    found = np.arange(len(starts)) * n + starts
    place[found] = 0
    from_ = to = np.empty(0, np.int64)
    while len(found):
        yield found, from_, to
        at = found % n
        many = degrees[at]
        ends = np.cumsum(many)
        to = neighbours[np.arange(ends[-1]) + np.repeat(begins[at] - ends + many, many)] + np.repeat(found - at, many)
        new = np.flatnonzero(place[to] < 0)
        to, from_ = to[new], np.repeat(found, many)[new]
        place[to] = np.arange(len(to))
        found = to[place[to] == np.arange(len(to))]


def _dependencies(levels: list, size: int) -> np.ndarray:
    """For each pair (start, node), how much of the shortest paths from the start lead on through the node."""
    paths, onward = np.zeros(size), np.zeros(size)
    paths[levels[0][0]] = 1
    for _, from_, to in levels[1:]:
        np.add.at(paths, to, paths[from_])
    share = np.zeros(size)
    for found, from_, to in reversed(levels[1:]):
        share[found] = 1 / paths[found] + onward[found]
        np.add.at(onward, from_, share[to])
    onward[levels[0][0]] = 0
    return paths * onward


def _dependency(start: int, hops: np.ndarray, nodes: np.ndarray, degrees: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """How much of the shortest paths from one node lead on through each node, given all distances from it.

    Most ties join nodes that are equally far, so few of them are on a shortest path.  ``nodes`` has the owner of each neighbour.
    """
    n = len(hops)
    onward = np.flatnonzero(np.take(hops, neighbours, mode="clip") == np.repeat(hops + np.int8(1), degrees))
    from_, to = nodes[onward], neighbours[onward]
    level = hops[from_]
    order, ends = np.argsort(level, kind="stable"), np.cumsum(np.bincount(level)).tolist()
    from_, to = from_[order], to[order]
    steps = [(from_[a:b], to[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
    paths = np.zeros(n)
    paths[start] = 1
    for a, b in steps:
        paths += np.bincount(b, paths[a], minlength=n)
    own = np.divide(1, paths, out=np.zeros(n), where=paths > 0)
    share = own.copy()
    for a, b in steps[:0:-1]:
        share += np.bincount(a, share[b], minlength=n)
    return paths * (share - own)


def _batches(starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (starts[k : k + max(1, size)] for k in range(0, len(starts), max(1, size)))


def _searched(starts: np.ndarray, begins: np.ndarray, degrees: np.ndarray, neighbours: np.ndarray, dependency: np.ndarray | None = None) -> Iterator[tuple]:
    """(batch, hops) for batches of the starts: the distance of each node from each start, -1 if there is no way.

    Adds to ``dependency``, if it is given, how much of the shortest paths lead on through each node.
    """
    n = len(begins)
    nodes = np.repeat(np.arange(n), degrees)
    for batch in _batches(starts, min(64, BATCH_PAIRS // n)):
        joint = dependency is None or len(neighbours) > FEW_NEIGHBOURS
        hops = _near_hops(batch, begins, neighbours) if joint else None
        if hops is not None:
            if dependency is not None:
                for start, row in zip(batch.tolist(), hops, strict=True):
                    dependency += _dependency(start, row, nodes, degrees, neighbours)
            yield batch, hops
            continue
        for part in _batches(batch, BATCH_STEPS // max(n, len(neighbours))):
            levels = list(_levels(part, begins, degrees, neighbours))
            hops = np.full(len(part) * n, -1)
            for level, (found, _, _) in enumerate(levels):
                hops[found] = level
            if dependency is not None:
                dependency += _dependencies(levels, len(hops)).reshape(-1, n).sum(axis=0)
            yield part, hops.reshape(-1, n)


def _profiles(between: bool):
    """A function from a task's rows to a row of ``PROFILE_SCHEMA`` for each node."""

    def profile(key: tuple, rows: pa.Table) -> pa.Table:
        nodes, starts, *graph = _graph(rows)
        n = len(nodes)
        first, counts, dependency = np.full(n, -1), [None] * n, np.zeros(n)
        for batch, hops in _searched(starts, *graph, dependency if between else None):
            first[batch] = (hops >= 0).argmax(axis=1)
            for start, row in zip(batch.tolist(), hops, strict=True):
                counts[start] = np.bincount(row + 1)[1:]
        component = nodes.take(pa.array(first, mask=first < 0))
        columns = [pa.repeat(key[0], n), nodes, component, pa.array(counts, pa.list_(pa.int64())), pa.array(dependency)]
        return pa.table(columns, ["graph_id", "node", "component", "at_hops", "dependency"])

    return profile


def _pairs(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that a task's searches find, in rows of ``PAIRS_SCHEMA``."""
    nodes, starts, *graph = _graph(pa.Table.from_batches(batches))
    for batch, found in _searched(starts, *graph):
        place, node = np.nonzero(found >= 0)
        hops = found[place, node].astype(np.int64)
        for k in range(0, len(hops), BATCH_ROWS):
            part = slice(k, k + BATCH_ROWS)
            source, target = nodes.take(pa.array(batch[place[part]])), nodes.take(pa.array(node[part]))
            columns = [pa.repeat(key[0], len(source)), source, target, pa.array(hops[part])]
            yield pa.RecordBatch.from_arrays(columns, ["graph_id", "source", "target", "hops"])


class Searches:
    """The searches from every node of a simple graph (graph_id, node_a, node_b).

    ``larger`` holds the edges of the graphs with more than ``most_ties`` ties, which are not searched here,
    or is None if there are none.
    """

    def __init__(self, simple: DataFrame, most_ties: int = MOST_TIES, task_steps: int = TASK_STEPS):
        lists, _ = materialize(neighbour_lists(simple), "neighbour-lists")
        steps = F.count(F.lit(1)) * F.sum(F.size("others").cast("double"))
        sizes = lists.groupBy("graph_id").agg((F.sum(F.size("others")) > 2 * most_ties).alias("large"), F.ceil(steps / task_steps).alias("tasks"))
        sizes, _ = materialize(sizes.withColumn("tasks", F.greatest("tasks", F.lit(1))), "graph-sizes")
        total = sizes.agg(F.bool_or("large").alias("large"), F.sum(F.when(~F.col("large"), F.col("tasks") - 1)).alias("more")).first()
        self.larger = simple.join(sizes.filter("large"), "graph_id", "left_semi") if total.large else None
        task = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1)).alias("task")
        shares = lists.join(sizes.filter("not large"), "graph_id").select("graph_id", "node", "others", "tasks", task)
        starts = F.pmod(F.xxhash64("node"), F.col("tasks")) == F.col("task")
        # Few bytes make much work here, so the number of partitions follows the work.
        partitions = int(simple.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 2 * int(total.more or 0)
        shares = shares.select("graph_id", "task", "node", "others", starts.alias("starts"))
        self._tasks = shares.repartition(partitions, "graph_id", "task").groupBy("graph_id", "task")

    def profiles(self, between: bool = False) -> DataFrame:
        """(graph_id, node, component, at_hops, dependency), with one row that has a component for each node.

        ``at_hops`` counts the nodes at each distance from 0, ``component`` is the smallest node reached.
        With ``between``, the sum of a node's dependencies over all its rows is its betweenness.
        """
        return self._tasks.applyInArrow(_profiles(between), PROFILE_SCHEMA)

    def pairs(self) -> DataFrame:
        """(graph_id, source, target, hops) for every connected ordered pair, self pairs at 0; found anew at each use."""
        return self._tasks.applyInArrow(_pairs, PAIRS_SCHEMA)
