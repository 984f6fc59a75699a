"""Near-duplicate vectors by cosine: inverted lists, product-quantised codes, and an exact comparison.

A coarse quantiser puts each vector in the list of its nearest centre.  What is left after taking away
the centre is cut into subspaces, and each part is known by one byte, its nearest entry in a codebook.
A vector also visits the lists behind whose border a near-duplicate may lie, but only as its code.
There, tables of inner products with all codebook entries give its approximate inner product with every
member.  Each code knows how well it stands for its vector, so the least score of a near-duplicate is
known too, and no member that has one is passed over.  Only vectors that may be near some member of
a list then go there whole, and are compared exactly.

Equal vectors are represented by one of them.  Large lists are split, and their parts meet pairwise.
Tasks return the number of links and one link to a common member for each vector, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.llm.components import connected_components
from aulanet.session import materialize

SAMPLE_ROWS = 1 << 15
MOST_LISTS = SAMPLE_ROWS // 8
PART_ROWS = 2048
CODE_WIDTH = 8


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors in double precision, each divided by its length."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)
    rows /= np.abs(rows).max(1, initial=1e-300)[:, None]
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each row's nearest centre."""
    return np.argmax(rows @ centres.T - (centres**2).sum(1) / 2, axis=1)


def _centres(rows: np.ndarray, count: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """At most ``count`` centres of the rows, by k-means."""
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:count]]
    for _ in range(rounds):
        near = _nearest(rows, centres)
        order = np.argsort(near, kind="stable")
        used, first = np.unique(near[order], return_index=True)
        centres = centres.copy()
        centres[used] = np.add.reduceat(rows[order], first) / np.diff(np.append(first, len(rows)))[:, None]
    return centres


class Quantiser:
    """Coarse centres and a codebook for each subspace, learnt from a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, lists)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // CODE_WIDTH))
        self.books = [_centres(rest[:, part], 256) for part in self.parts]

    def codes(self, rows: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One byte for each subspace, and the vectors that the codes stand for."""
        rest = rows - self.centres[home]
        codes = np.column_stack([_nearest(rest[:, part], book) for part, book in zip(self.parts, self.books)]).astype(np.uint8)
        return codes, self.centres[home] + np.hstack([book[code] for book, code in zip(self.books, codes.T)])

    def visits(self, rows: np.ndarray, home: np.ndarray, cosine: float, deviations: float = 3.5) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of the lists before a row's own where its near-duplicates may lie.

        A near-duplicate differs in some direction by the sine of the angle.  Of that, a share of
        1/sqrt(dimensions) or so points to the border between two lists, here as many times that as ``deviations``."""
        reach = math.sqrt(1 - cosine**2) * min(1.0, deviations / math.sqrt(rows.shape[1]))
        squares = (self.centres**2).sum(1)
        score = rows @ self.centres.T - squares / 2
        apart = np.sqrt(np.maximum(0, squares[home][:, None] + squares - 2 * self.centres[home] @ self.centres.T))
        near = score[np.arange(len(rows)), home][:, None] - score <= reach * apart
        return np.nonzero(near & (np.arange(len(self.centres)) < home[:, None]))

    def near_members(self, members: np.ndarray, home: np.ndarray, codes: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Which coded vectors reach their ``floor`` with some member, by table lookups."""
        tables = [members[:, part] @ book.T for part, book in zip(self.parts, self.books)]
        coarse, near = members @ self.centres.T, np.zeros(len(codes), bool)
        step = max(1, (1 << 22) // max(1, len(members)))
        for at in range(0, len(codes), step):
            score = coarse[:, home[at : at + step]]
            for table, code in zip(tables, codes[at : at + step].T):
                score += table[:, code]
            near[at : at + step] = (score >= floor[at : at + step]).any(0)
        return near


def _least_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest that links (a, b) lead to."""
    least = np.arange(count)
    while True:
        low, before = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def _parts(rows: DataFrame, size: int = PART_ROWS) -> DataFrame:
    """In how many parts to split each list; there are few lists by construction."""
    return F.broadcast(rows.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias("parts")))


def _part(parts) -> F.Column:
    return F.pmod(F.xxhash64("node"), parts).cast("int")


def _visitors_near(members: DataFrame, visitors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """The (list, node) of ``visitors`` (list, node, home, code, floor) that may be near some of ``members`` (list, node, n, v)."""
    own, other = _parts(members), _parts(visitors, 64 * PART_ROWS).withColumnRenamed("parts", "turns")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = members.join(own, "list").join(other, "list").select("list", _part(F.col("parts")).alias("part"), every("turns").alias("turn"), "v")
    right = visitors.join(own, "list").join(other, "list").select("list", every("parts").alias("part"), _part(F.col("turns")).alias("turn"), "node", "home", "code", "floor")

    def look_up(members: pa.Table, visitors: pa.Table) -> pa.Table:
        if members.num_rows and visitors.num_rows:
            codes = np.frombuffer(b"".join(visitors.column("code").to_pylist()), np.uint8).reshape(visitors.num_rows, -1)
            home, floor = (visitors.column(c).to_numpy() for c in ("home", "floor"))
            visitors = visitors.filter(pa.array(quantiser.near_members(_units(members.column("v")).astype(np.float32), home, codes, floor)))
        return visitors.select(["list", "node"]).slice(0, visitors.num_rows if members.num_rows else 0)

    cell = ["list", "part", "turn"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(look_up, "list int, node long").distinct()


def _compared(rows: DataFrame, cosine: float) -> DataFrame:
    """Rows (node, links, least) from rows (list, node, n, v, member): the number of vectors linked in the list, those
    that ``n`` equal ones stand for included, and the smallest node that these links lead to.  Two visitors aren't compared."""
    split = rows.join(_parts(rows), "list").withColumn("part", _part(F.col("parts"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = split.select("list", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "n", "v", "member")

    def compare(table: pa.Table) -> pa.Table:
        node, n, member, part = (table.column(c).to_numpy() for c in ("node", "n", "member", "part"))
        low, units = table.column("low")[0].as_py(), _units(table.column("v"))
        order = np.lexsort((node, part != low))
        node, n, member, part, units = (x[order] for x in (node, n, member, part, units))
        split = int((part == low).sum())
        across = table.column("high")[0].as_py() > low
        found = []
        for at in range(0, split, 512):
            rows = slice(at, min(at + 512, split))
            first = split if across else at
            near = units[rows] @ units[first:].T >= cosine
            near &= member[rows, None] | member[None, first:]
            a, b = np.nonzero(near)
            a, b = a + at, b + first
            found.append((a[a < b], b[a < b]))
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
        links = np.bincount(a, n[b], len(node)) + np.bincount(b, n[a], len(node))
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "least": node[_least_reachable(len(node), a, b)[some]]})

    return split.groupBy("list", "low", "high").applyInArrow(compare, "node long, links long, least long")


def _learnt(vectors: DataFrame, rows: int) -> Quantiser:
    """Centres and codebooks from a sample of the vectors, chosen by a hash of their values."""
    chance = F.pmod(F.xxhash64(F.lit(2), "v"), F.lit(1 << 30)) / (1 << 30)
    sample = _units(vectors.filter(chance <= SAMPLE_ROWS / rows).select("v").limit(2 * SAMPLE_ROWS).toArrow().column("v"))
    return Quantiser(sample.astype(np.float32), min(MOST_LISTS, math.isqrt(rows) + 1))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Rows (key, n_links, component_id, kept), one for each row: the number of other vectors with at least this
    cosine, the smallest key that links lead to, and whether that is the row's own.

    Vectors that are null, all zero, or hold a null or non-finite component link with nothing.  Those of another
    length than the most common one link only with equal ones.  Equal and repeated rows link with each other.  A row with a null
    key takes part, but names no component unless all others in it are null too.  An empty table gives an empty table.

    Centres and codebooks are learnt from a sample of some 32,768 vectors; all vectors are indexed.  Links found
    are exact.  One can be missed only where a near-duplicate lies unusually far behind the border of a list.
    """
    v = F.col("v")
    sound = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    rows = rows.select("id", F.when(sound, v).alias("v"))
    hashed = rows.select("id", "v", *(F.when(v.isNotNull(), F.xxhash64(F.lit(k), "v")).alias(f"hash{k}") for k in (0, 1)))
    different = hashed.filter("v is not null").groupBy("hash0", "hash1").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("v").alias("v"))
    different, _ = materialize(different.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    usual = different.groupBy(F.size("v").alias("size")).agg(F.sum("n").alias("n"), F.count("*").alias("rows")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    indexed = different.filter(F.size("v") == usual["size"]).select("node", "n", "v")
    quantiser, sine = _learnt(indexed, usual["rows"]), math.sqrt(1 - cosine**2)

    def assign(batches):
        for batch in batches:
            units = _units(batch.column(2)).astype(np.float32)
            home = _nearest(units, quantiser.centres)
            codes, stand_in = quantiser.codes(units, home)
            along = (units * stand_in).sum(1)
            aside = np.sqrt(np.maximum(0, (stand_in**2).sum(1) - along**2))
            row, visited = quantiser.visits(units, home, cosine)
            ends = np.searchsorted(row, np.arange(len(units) + 1)).astype(np.int32)
            floor = (cosine * along - sine * aside - 1e-4).astype(np.float64)  # the least product with a near-duplicate
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(visited.astype(np.int32))), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(floor)], schema.names)

    schema = T.StructType([*indexed.schema.fields, T.StructField("home", T.IntegerType()), T.StructField("visits", T.ArrayType(T.IntegerType())), T.StructField("code", T.BinaryType()), T.StructField("floor", T.DoubleType())])
    assigned = indexed.mapInArrow(assign, schema)
    members = assigned.select(F.col("home").alias("list"), "node", "n", "v")
    visitors = assigned.select(F.explode("visits").alias("list"), "node", "home", "code", "floor")
    near, _ = materialize(_visitors_near(members, visitors, quantiser), "near-lists")
    arrivals = near.join(indexed, "node").select("list", "node", "n", "v", F.lit(False).alias("member"))
    links, seen = materialize(_compared(members.withColumn("member", F.lit(True)).union(arrivals), cosine), "vector-links", n=F.count(F.lit(1)))
    named = different.select("hash0", "hash1", "id", "n", "node")
    if seen["n"]:
        joined = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
        named = named.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left")
    else:
        named = named.withColumns({"links": F.lit(0), "component": F.lit(None).cast("long")})
    named = named.withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("hash0", "hash1", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = hashed.drop("v").join(named, ["hash0", "hash1"], "left")
    name = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), name.alias("component_id"), name.eqNullSafe(F.col("id")).alias("kept"))
