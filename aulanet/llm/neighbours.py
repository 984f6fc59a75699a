"""Approximate nearest neighbours by inner product, by counting collisions of projections.

Vectors get one more component, so that the largest inner product is the smallest distance.
A block of vectors is projected on random lines, and the projections on each line are
sorted.  A query opens a window around its own projection on every line.  Virtual rehashing
widens all windows step by step, reading only what is new.  Vectors that lie in at least a
set share of the windows are candidates.  When a set share of the block are candidates, the
widening ends, and all of them are scored exactly on the original vectors.

Blocks of vectors meet groups of queries in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
GROUP_ROWS = 2048
LINES = 64
LEAST_VERIFIED = 1000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


class SortedLines:
    """A block's projections on random lines, sorted on each line."""

    def __init__(self, vectors: np.ndarray, longest: float, lines: int = LINES, seed: int = 0):
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        rest = np.sqrt(np.maximum(0.0, 1.0 - (vectors**2).sum(1) / longest**2))
        places = np.column_stack((vectors / longest, rest)) @ self.lines
        self.order = np.argsort(places.T, axis=1)
        self.places = np.take_along_axis(places.T, self.order, axis=1)

    def candidates(self, query: np.ndarray, wanted: int, share: float, first: float = 0.4, widen: float = 1.25) -> np.ndarray:
        """The vectors inside ``share`` of the windows or more, once they are ``wanted`` or all."""
        count = self.places.shape[1]
        if wanted >= count:
            return np.arange(count)
        at = np.append(query / np.linalg.norm(query), 0.0) @ self.lines
        widest = np.abs(self.places[:, [0, -1]]).max() + np.abs(at).max()
        widths = first * widen ** np.arange(max(1, np.ceil(np.log(widest / first) / np.log(widen)) + 2))
        # Every line is searched once for the ends of all its windows.
        places = np.concatenate((-widths, widths)) + at[:, None]
        ends = np.array([line.searchsorted(x) for line, x in zip(self.places, places)])
        below, above = ends[:, : len(widths)].T.tolist(), ends[:, len(widths) :].T.tolist()
        hits, low, high = np.zeros(count, np.int64), below[0], below[0]
        for left, right in zip(below, above):
            new = [part for line, a, b, c, d in zip(self.order, left, low, high, right) for part in (line[a:b], line[c:d])]
            hits += np.bincount(np.concatenate(new), minlength=count)
            found = np.flatnonzero(hits >= share * len(at))
            if len(found) >= wanted:
                break
            low, high = left, right
        return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding", verified: float = 0.4, share: float = 0.5) -> DataFrame:
    """Rows (query_id, rank, key, score): the ``k`` vectors with the largest inner product to each query.

    Scores are exact, in double precision; equal vectors score the same and ties go to the smaller key.  A query's own key takes no
    part in its answer.  Vectors that are null, all zero, or hold a null or non-finite component are
    left out, as are those of another length than the most common one.  ``verified`` is the share of
    each block that a query scores exactly, at least 1,000; a smaller one is faster and finds less.
    """
    sound = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows, asked = (df.filter(sound).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")) for df in (vectors, queries))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, count, longest = (most["size"], most["n"], most["longest"] ** 0.5) if most else (0, 0, 1.0)
    blocks, asked = -(-count // BLOCK_ROWS) or 1, asked.filter(F.size("v") == size)
    groups = -(-asked.count() // GROUP_ROWS) or 1
    dealt = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    left = dealt(rows.filter(F.size("v") == size), "block", blocks, "group", groups).groupBy("block", "group")
    right = dealt(asked, "group", groups, "block", blocks).groupBy("block", "group")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and asked.num_rows:
            ids, own = rows.column("id").to_numpy(), _matrix(rows.column("v"))
            index = SortedLines(own, longest)
            for query, vector in zip(asked.column("id").to_numpy(), _matrix(asked.column("v"))):
                near = index.candidates(vector, max(4 * k, LEAST_VERIFIED, int(verified * len(ids))), share)
                near = near[ids[near] != query]
                if len(near) > k:  # equal rows of a matrix product can differ in the last bits, so it only rules out the clearly worse
                    rough = (own @ vector)[near]
                    near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * longest * np.linalg.norm(vector)]
                scores = (own[near] * vector).sum(1)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(best), query), ids[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
