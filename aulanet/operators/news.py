"""How far news travels when it is passed on in the order in which interactions happened.

In a course of up to ``MOST_MESSAGES`` messages, a task follows the news of many participants at once: it goes
through the days and gives each recipient what the sender knew before that day.  A bit stands for whether
somebody's news has arrived.

Larger courses are joined in rounds.  For each participant's news, every other participant has a first day on which it arrives.  A round
passes on the news that arrived earlier than known before: one join with the contacts, which hold
the days of each pair in one row, and one aggregation.  There are as many rounds as the longest
chain of people that brings news first, however many days the log covers.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.operators.graph import node_counts, vertices
from aulanet.operators.paths import MOST_PAIRS
from aulanet.session import materialize, pin, round_dir

_BEFORE_ALL = -(1 << 30)  # a day before any calendar date
_PAIR = ["graph_id", "source", "node"]
#: Messages, one for each day and pair, of the largest course that one task may hold: about 500 MB.
MOST_MESSAGES = 8_000_000
#: 64 participants' news passed on with one message is one step; a task takes so many, in less than a minute.
TASK_STEPS = 4_000_000_000
#: Words of 64 bits that are in memory at once.
_WORDS = 2_000_000


def _told(key: tuple, rows: pa.Table) -> pa.Table:
    """(graph_id, node, reached, heard) for the news of a task's share of one course's participants."""
    rows = rows.sort_by([("day", "ascending"), ("dst", "ascending")])
    nodes = pc.unique(pa.chunked_array([*rows["src"].chunks, *rows["dst"].chunks]))
    nodes = nodes.take(pc.sort_indices(nodes))
    src, dst = (pc.index_in(rows[c], value_set=nodes).to_numpy() for c in ("src", "dst"))
    day, n = rows["day"].to_numpy(), len(nodes)
    days = np.append(np.flatnonzero(np.diff(day, prepend=day[0] - 1)), len(day))
    recipients = np.flatnonzero((np.diff(day, prepend=day[0] - 1) != 0) | (np.diff(dst, prepend=-1) != 0))
    of_day = np.searchsorted(recipients, days)
    reached, heard = np.zeros(n, np.int64), np.zeros(n, np.int64)
    sources = np.arange(key[1].as_py(), n, rows["tasks"][0].as_py())
    width = max(1, min(-(-len(sources) // 64), _WORDS // max(n, int(np.diff(days).max()))))
    for first in range(0, len(sources), 64 * width):
        own = sources[first : first + 64 * width]
        bit = np.arange(len(own))
        known = np.zeros((n, width), np.uint64)
        known[own, bit // 64] = np.uint64(1) << (bit % 64).astype(np.uint64)
        for k in range(len(days) - 1):
            groups = recipients[of_day[k] : of_day[k + 1]]
            known[dst[groups]] |= np.bitwise_or.reduceat(known[src[days[k] : days[k + 1]]], groups - days[k], axis=0)
        heard += np.bitwise_count(known).sum(axis=1, dtype=np.int64)
        heard[own] -= 1
        bits = np.unpackbits(known.astype("<u8", copy=False).view(np.uint8), axis=1, bitorder="little")
        reached[own] = bits.sum(axis=0, dtype=np.int64)[: len(own)] - 1
    return pa.table([pa.repeat(key[0], n), nodes, pa.array(reached), pa.array(heard)], ["graph_id", "node", "reached", "heard"])


def _reach_in_tasks(messages: DataFrame, sizes: DataFrame) -> DataFrame:
    """``_told`` of every course in ``sizes`` (graph_id, tasks), from its messages, one for each day and pair."""
    n_parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1)).alias("task")
    shares = messages.join(sizes, "graph_id").select("graph_id", task, "src", "dst", "day", "tasks")
    shares = shares.repartition(n_parts, "graph_id", "task").groupBy("graph_id", "task")
    return shares.applyInArrow(_told, "graph_id string, node string, reached bigint, heard bigint")


def _arrivals(contacts: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """(graph_id, source, node, day): when the news of each source first arrives at each node that it reaches."""
    start = sources.select("graph_id", F.col("node").alias("source"), "node", F.lit(_BEFORE_ALL).alias("day"), F.lit(True).alias("fresh"))
    known, seen = materialize(start, "arrivals", folder, fresh=F.count(F.lit(1)))
    while seen["fresh"]:
        told = known.filter("fresh").withColumnRenamed("node", "src").join(contacts, ["graph_id", "src"])
        told = told.select("graph_id", "source", F.col("dst").alias("node"), F.array_min(F.filter("days", lambda d: d > F.col("day"))).alias("offer"))
        rows = known.select(*_PAIR, "day", F.lit(None).cast("int").alias("offer")).unionByName(
            told.filter("offer is not null").withColumn("day", F.lit(None).cast("int"))
        )
        best = rows.groupBy(*_PAIR).agg(F.min("day").alias("day"), F.min("offer").alias("offer"))
        earlier = F.col("offer").isNotNull() & (F.col("day").isNull() | (F.col("offer") < F.col("day")))
        best = best.select(*_PAIR, F.least("day", "offer").alias("day"), earlier.alias("fresh"))
        known, seen = materialize(best, "arrivals", folder, fresh=F.count_if("fresh"))
    return known


def news_reach(messages: DataFrame, most_pairs: int = MOST_PAIRS, most_messages: int = MOST_MESSAGES) -> DataFrame:
    """(graph_id, node, reached, heard) from messages (graph_id, src, dst, day), with ``day`` a date.

    ``reached`` counts the others who get a participant's news, ``heard`` the others whose news the participant
    gets.  What arrives on one day is passed on from the next.  Messages to oneself pass nothing on.
    In courses of more than ``most_messages`` messages, news starts from batches of participants that reach
    about ``most_pairs`` pairs, of which only one is kept.
    """
    nodes, _ = materialize(vertices(messages, "src", "dst"), "news-nodes")
    passed = messages.filter("src != dst").select("graph_id", "src", "dst", F.unix_date("day").alias("day")).distinct()
    passed, _ = materialize(passed.filter("day is not null"), "passed-messages")
    steps = F.ceil(F.col("messages") * F.col("node_count").cast("double") / 64 / TASK_STEPS).alias("tasks")
    sizes = passed.groupBy("graph_id").agg(F.count(F.lit(1)).alias("messages")).join(node_counts(nodes), "graph_id")
    large = F.col("messages") > most_messages
    sizes, seen = materialize(sizes.select("graph_id", large.alias("large"), steps), "news-sizes", large=F.count_if("large"))
    counts = [nodes.select("graph_id", "node", F.lit(0).cast("bigint").alias("reached"), F.lit(0).cast("bigint").alias("heard"))]
    counts.append(materialize(_reach_in_tasks(passed, sizes.filter("not large").drop("large")), "news-counts")[0])
    if seen["large"]:
        counts += _reach_by_joins(*[df.join(sizes.filter("large"), "graph_id", "left_semi") for df in (messages, nodes)], most_pairs)
    return reduce(DataFrame.unionByName, counts).groupBy("graph_id", "node").agg(F.sum("reached").alias("reached"), F.sum("heard").alias("heard"))


def _reach_by_joins(messages: DataFrame, nodes: DataFrame, most_pairs: int) -> list[DataFrame]:
    """Parts of (graph_id, node, reached, heard) that add up, one or more for each batch of participants."""
    days = F.array_sort(F.collect_set(F.unix_date("day"))).alias("days")  # at most one number for each calendar day
    contacts = pin(messages.filter("src != dst").groupBy("graph_id", "src", "dst").agg(days))
    pairs = node_counts(nodes).agg(F.sum(F.col("node_count").cast("double") ** 2).alias("n")).first()["n"] or 0
    batches = max(1, math.ceil(pairs / most_pairs))
    counts = []
    for batch in range(batches):
        own = nodes.filter(F.pmod(F.xxhash64("graph_id", "node"), F.lit(batches)) == batch)
        with round_dir(messages.sparkSession, "news") as folder:
            others = _arrivals(contacts, own, folder).filter("source != node")
            ends = F.explode(F.array(F.struct(F.col("source").alias("node"), F.lit(1).alias("to")), F.struct(F.col("node"), F.lit(0).alias("to"))))
            ends = others.select("graph_id", ends.alias("e")).groupBy("graph_id", "e.node")
            counts.append(materialize(ends.agg(F.sum("e.to").alias("reached"), F.sum(1 - F.col("e.to")).alias("heard")), "news-counts")[0])
    contacts.unpersist()
    return counts
