"""PageRank on many graphs at once, each graph stopping on its own.

A graph of up to ``MOST_ARCS`` arcs is ranked in one task, as all its rounds then take less time than
one shuffle.  In larger graphs every round is one join of the ranks with the weighted arcs, one aggregation
of the inflow per target and one join back to the ranks; these graphs advance
in the same jobs.  A graph whose change falls within the tolerance is frozen
and leaves the loop, so its ranks never depend on how long other graphs take.
The arcs are cached hash-partitioned on (graph_id, src); the ranks are written
to the shared folder each round, which keeps the plan flat and lets a lost
executor redo one round.

The update is r'(v) = base + damping * sum over arcs u->v of r(u) * weight(u->v),
where the undirected forms use base = (1 - damping) / n and weight =
multiplicity / degree(u), and the directed form base = reset_prob, damping =
1 - reset_prob and weight = multiplicity / outdeg(u).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.operators.graph import undirected_arcs, vertices
from aulanet.session import materialize, materialize_split, pin


#: Arcs of the largest graph that one task may rank: about 500 MB.
MOST_ARCS = 8_000_000


@dataclass
class RankResult:
    """Ranks (graph_id, node, rank) and per-graph stats (graph_id, rounds, last_change)."""

    ranks: DataFrame
    stats: DataFrame


def power_iteration(
    nodes: DataFrame,
    arcs: DataFrame,
    damping: float,
    tol: float | None = 1e-5,
    rounds: int | None = None,
    norm: str = "sum",
    most_arcs: int = MOST_ARCS,
) -> RankResult:
    """Iterate the linear rank update per graph, those of more than ``most_arcs`` arcs by joins.

    nodes: (graph_id, node, base, init) -- constant term and starting rank.
    arcs:  (graph_id, src, dst, weight).
    With ``rounds`` set, exactly that many rounds run for every graph.  Otherwise a
    graph stops after the first round whose change (``norm`` 'sum' for the total
    absolute change, 'max' for the largest) is at most ``tol``.  Changes shrink
    by ``damping`` a round, so with a damping below 1 and a positive ``tol`` every
    graph stops; other values raise.
    """
    if rounds is None and not (0 <= damping < 1 and tol > 0):
        raise ValueError("stopping by tolerance needs a damping from 0 to below 1 and a positive tolerance")
    if most_arcs < 1:
        return _joined_iteration(nodes, arcs, damping, tol, rounds, norm)
    arcs, _ = materialize(arcs.select("graph_id", "src", "dst", "weight"), "rank-arcs")
    nodes, _ = materialize(nodes, "rank-nodes")
    large = arcs.groupBy("graph_id").agg(F.count(F.lit(1)).alias("arcs")).filter(F.col("arcs") > most_arcs)
    large, seen = materialize(large.select("graph_id"), "large-graphs", graphs=F.count(F.lit(1)))
    if not seen["graphs"]:
        return _ranked_in_tasks(nodes, arcs, damping, tol, rounds, norm)
    small = _ranked_in_tasks(*[df.join(large, "graph_id", "left_anti") for df in (nodes, arcs)], damping, tol, rounds, norm)
    joined = _joined_iteration(*[df.join(large, "graph_id", "left_semi") for df in (nodes, arcs)], damping, tol, rounds, norm)
    return RankResult(small.ranks.unionByName(joined.ranks), small.stats.unionByName(joined.stats))


def _ranked_in_tasks(nodes: DataFrame, arcs: DataFrame, damping: float, tol: float | None, rounds: int | None, norm: str) -> RankResult:
    """Every graph's ranks, each found by one task and written once."""
    n_parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_graph = [df.repartition(n_parts, "graph_id").groupBy("graph_id") for df in (nodes, arcs)]
    schema = f"graph_id string, node {dict(nodes.dtypes)['node']}, rank double, rounds bigint, last_change double"
    found = by_graph[0].cogroup(by_graph[1]).applyInArrow(_graph_ranks(damping, tol, rounds, norm), schema)
    found, _ = materialize(found, "ranks")
    stats = found.groupBy("graph_id").agg(F.max("rounds").alias("rounds"), F.max("last_change").alias("last_change"))
    return RankResult(found.select("graph_id", "node", "rank"), stats)


def _graph_ranks(damping: float, tol: float | None, rounds: int | None, norm: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ranks(nodes: pa.Table, arcs: pa.Table) -> pa.Table:
        names = nodes["node"].combine_chunks()
        src, dst = (pc.index_in(arcs[c], value_set=names).to_numpy().astype(np.int64) for c in ("src", "dst"))
        weight, base, rank = arcs["weight"].to_numpy(), nodes["base"].to_numpy(), nodes["init"].to_numpy()
        done, change = 0, None
        while done != rounds and (rounds is not None or change is None or change > tol):
            new = base + damping * np.bincount(dst, rank[src] * weight, minlength=len(names))
            moved = np.abs(new - rank)
            change = float(moved.sum() if norm == "sum" else (moved / np.maximum(1.0, new)).max())
            rank, done = new, done + 1
        last = pa.repeat(pa.scalar(change, pa.float64()), len(names))
        columns = [nodes["graph_id"], names, pa.array(rank), pa.repeat(pa.scalar(done, pa.int64()), len(names)), last]
        return pa.table(columns, ["graph_id", "node", "rank", "rounds", "last_change"])

    return ranks


def _joined_iteration(
    nodes: DataFrame, arcs: DataFrame, damping: float, tol: float | None, rounds: int | None, norm: str, block: int = 4
) -> RankResult:
    """``power_iteration`` with all graphs in the same joins, ``block`` rounds per Spark job.

    Every node also has an identity arc to itself, so one aggregation per round
    yields both the new rank (from the real arcs) and the node's previous rank
    and the ranks of earlier rounds of the block (from the identity arc): a
    round is one join with the cached arcs and one shuffle.  Each job first
    retires the graphs that met the rule during the previous block -- a graph
    that met it in round j keeps exactly its round-j ranks -- then advances the
    others by one block, and writes both to the shared folder.
    """
    spark = nodes.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    identity = nodes.select(
        "graph_id", F.col("node").alias("src"), F.col("node").alias("dst"),
        F.lit(0.0).alias("weight"), F.lit(True).alias("ident"),
    )
    real = arcs.select("graph_id", "src", "dst", "weight", F.lit(False).alias("ident"))
    walk = pin(real.unionByName(identity).repartition(n_parts, "graph_id", "src"))
    combine = F.sum if norm == "sum" else F.max
    scale = (lambda rank: F.lit(1.0)) if norm == "sum" else (lambda rank: F.greatest(F.lit(1.0), rank))

    def advance(active: DataFrame, steps: int) -> DataFrame:
        cur = active.select("graph_id", "node", "base", "rank")
        kept = []
        for j in range(1, steps + 1):
            joined = cur.alias("s").join(
                walk.alias("a"),
                (F.col("s.graph_id") == F.col("a.graph_id")) & (F.col("s.node") == F.col("a.src")),
            )
            own = F.col("a.ident")
            agg = joined.groupBy(F.col("a.graph_id").alias("graph_id"), F.col("a.dst").alias("node")).agg(
                F.sum(F.when(~own, F.col("s.rank") * F.col("a.weight"))).alias("inflow"),
                F.max(F.when(own, F.col("s.base"))).alias("base"),
                F.max(F.when(own, F.col("s.rank"))).alias("prev"),
                *[F.max(F.when(own, F.col(f"s.{c}"))).alias(c) for c in kept],
            )
            new_rank = F.col("base") + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
            cur = agg.select(
                "graph_id", "node", "base", new_rank.alias("rank"), *kept,
                new_rank.alias(f"r{j}"), (F.abs(new_rank - F.col("prev")) / scale(new_rank)).alias(f"d{j}"),
            )
            kept += [f"r{j}", f"d{j}"]
        return cur

    def padded(df: DataFrame, rounds_col, change_col, done: bool) -> DataFrame:
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("double").alias(c)
                for j in range(1, block + 1) for c in (f"r{j}", f"d{j}")]
        return df.select(
            "graph_id", "node", "base", "rank", *cols,
            rounds_col.cast("bigint").alias("rounds"), change_col.cast("double").alias("last_change"),
            F.lit(done).alias("done"),
        )

    state = nodes.select("graph_id", "node", "base", F.col("init").alias("rank"))
    if rounds is not None:
        done_rounds = 0
        last = None
        state, _ = materialize(state, "rank-round")
        while done_rounds < rounds:
            steps = min(block, rounds - done_rounds)
            state, _ = materialize(advance(state, steps), "rank-round")
            done_rounds += steps
            last = f"d{steps}"
        walk.unpersist()
        change = combine(last) if last else F.lit(None).cast("double")
        stats = state.groupBy("graph_id").agg(
            F.lit(rounds).cast("bigint").alias("rounds"), change.alias("last_change")
        )
        return RankResult(state.select("graph_id", "node", "rank"), stats)

    done_rounds = 0
    prev_steps = 0
    finished = []
    while True:
        if prev_steps == 0:
            active = state
            retired = None
        else:
            change = state.groupBy("graph_id").agg(
                *[combine(f"d{j}").alias(f"c{j}") for j in range(1, prev_steps + 1)]
            )
            stop = F.lit(None).cast("int")
            for j in reversed(range(1, prev_steps + 1)):
                stop = F.when(F.col(f"c{j}") <= F.lit(tol), F.lit(j)).otherwise(stop)
            flagged = state.join(change, "graph_id").withColumn("stop", stop)
            pick_rank = F.lit(None).cast("double")
            pick_change = F.lit(None).cast("double")
            for j in range(1, prev_steps + 1):
                pick_rank = F.when(F.col("stop") == j, F.col(f"r{j}")).otherwise(pick_rank)
                pick_change = F.when(F.col("stop") == j, F.col(f"c{j}")).otherwise(pick_change)
            retired = flagged.filter(F.col("stop").isNotNull()).select(
                "graph_id", "node", "base", pick_rank.alias("rank"),
                (F.lit(done_rounds - prev_steps) + F.col("stop")).cast("bigint").alias("rounds"),
                pick_change.alias("last_change"),
            )
            active = flagged.filter(F.col("stop").isNull()).select(
                "graph_id", "node", "base", F.col(f"r{prev_steps}").alias("rank")
            )
        out = padded(advance(active, block), F.lit(None), F.lit(None), False)
        if retired is not None:
            out = out.unionByName(padded(retired, F.col("rounds"), F.col("last_change"), True))
        finished_now, state, seen = materialize_split(
            out, "rank-round", "done", active=F.count(F.when(~F.col("done"), 1))
        )
        if retired is not None:
            finished.append(finished_now)
        if seen["active"] == 0:
            break
        done_rounds += block
        prev_steps = block
    walk.unpersist()
    done = finished[0] if finished else finished_now  # a table without graphs ends in the first round
    for f in finished[1:]:
        done = done.unionByName(f)
    stats = done.groupBy("graph_id").agg(F.max("rounds").alias("rounds"), F.max("last_change").alias("last_change"))
    return RankResult(done.select("graph_id", "node", "rank"), stats)


def undirected_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float | None = 1e-5,
    rounds: int | None = None,
    most_arcs: int = MOST_ARCS,
) -> RankResult:
    """Random-surfer probabilities on undirected (graph_id, node_a, node_b) edges.

    A simple graph passes one row per pair; a multigraph one row per
    interaction, so parallel edges weight the walk.  Each non-loop edge gives
    arcs both ways, a loop one arc to itself; ranks start at 1/n and sum to 1.
    The default stopping rule is a total absolute change of at most 1e-5.
    """
    arcs = undirected_arcs(edges)
    degree = arcs.groupBy("graph_id", "src").agg(F.sum("multiplicity").alias("deg"))
    weighted = arcs.join(degree, ["graph_id", "src"]).select(
        "graph_id", "src", "dst", (F.col("multiplicity") / F.col("deg")).alias("weight")
    )
    verts = vertices(edges)
    sizes = verts.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    nodes = verts.join(sizes, "graph_id").select(
        "graph_id",
        "node",
        (F.lit(1.0 - damping) / F.col("n")).alias("base"),
        (F.lit(1.0) / F.col("n")).alias("init"),
    )
    res = power_iteration(nodes, weighted, damping, tol=tol, rounds=rounds, norm="sum", most_arcs=most_arcs)
    return RankResult(res.ranks.withColumnRenamed("rank", "pagerank"), res.stats)


def directed_pagerank(
    directed: DataFrame,
    reset_prob: float = 0.15,
    tol: float = 1e-9,
    rescale: bool = False,
) -> DataFrame:
    """Ranks on a directed multigraph (graph_id, src_id, dst_id).

    Fixed point of r(v) = p + (1 - p) * sum over edges u->v of r(u) / outdeg(u);
    parallel edges and loops count and a sink passes nothing on.  Iteration
    starts at p and stops a graph once no rank moves by more than ``tol``, for ranks over 1
    by more than that share of the rank.
    Returns (graph_id, node, raw_rank, rank): with ``rescale`` the rank is
    raw_rank scaled so a graph's ranks sum to its node count, else equal to it.
    """
    arcs = directed.groupBy("graph_id", F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("multiplicity")
    )
    outdeg = arcs.groupBy("graph_id", "src").agg(F.sum("multiplicity").alias("deg"))
    weighted = arcs.join(outdeg, ["graph_id", "src"]).select(
        "graph_id", "src", "dst", (F.col("multiplicity") / F.col("deg")).alias("weight")
    )
    ends = F.explode(F.array(F.col("src_id"), F.col("dst_id"))).alias("node")
    verts = directed.select("graph_id", ends).distinct()
    nodes = verts.select("graph_id", "node", F.lit(reset_prob).alias("base"), F.lit(reset_prob).alias("init"))
    res = power_iteration(nodes, weighted, 1.0 - reset_prob, tol=tol, norm="max")
    ranks = res.ranks.withColumnRenamed("rank", "raw_rank")
    if not rescale:
        return ranks.withColumn("rank", F.col("raw_rank"))
    totals = ranks.groupBy("graph_id").agg(F.sum("raw_rank").alias("total"), F.count(F.lit(1)).alias("n"))
    return ranks.join(totals, "graph_id").select(
        "graph_id", "node", "raw_rank", (F.col("raw_rank") * F.col("n") / F.col("total")).alias("rank")
    )
