"""Classes of near-duplicate documents, by ProbMinHash, banding and verification.

A document is the set of its runs of five words.  ProbMinHash lets every run arrive at random
times, the more often the more it weighs, and at a random register each time.  A register keeps
its first arrival.  Runs whose next arrival comes after the last register was filled are done,
which ends most of them early.  All runs weigh the same, however often they occur, so two
documents agree in a register with the probability of their Jaccard similarity.

Documents that agree in all registers of some band are candidates.  Exact copies are
represented by one document from the start.  Inside a band's bucket the documents are
first compared with one leader, so that large groups of copies become one class at the cost
of one comparison for each document.  Then documents still of different classes are compared
with several leaders, which in a bucket of no more documents than that are all pairs.  A few
bits of each register, and the sizes of the sets, tell most pairs that can't have the stated
similarity.  The others' sets are compared whole: links need the stated Jaccard similarity.

Documents of larger buckets that still hold several classes are joined on their rarest runs.
If the runs of all sets are put in one order, two sets of the stated similarity have their
first common run near the start of both, so no such pair is left out.  With rare runs first, few
others meet.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.llm.blocks import block_count, in_blocks, with_totals
from aulanet.llm.components import connected_components
from aulanet.llm.url_rules import possible_members
from aulanet.llm.words import RangeHash, Words, counted, mix, slices
from aulanet.session import materialize

BANDS, ROWS = 16, 4
LEADERS = 16
MARK_BITS = 4


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each distinct run of ``length`` words, by row and hash.
    A shorter text is one run, an empty one none.  Hashes have 40 bits."""
    ranges, n = RangeHash(words.hashes()), len(words.start)
    last = words.splits[1:][words.row]
    first = np.arange(n)
    end = np.minimum(first + length, last)
    whole = (end - first == length) | (first == words.splits[words.row])
    both = ranges.of(first[whole], end[whole]) >> np.uint64(24) | words.row[whole].astype(np.uint64) << np.uint64(40)
    both, times = counted(both)
    return (both >> np.uint64(40)).astype(np.int64), both & np.uint64((1 << 40) - 1), times


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(rows: int, row: np.ndarray, item: np.ndarray, weight: np.ndarray, registers: int) -> np.ndarray:
    """The item that arrives first at each register, for each row; zeros for a row without items."""
    first, winner = np.full(rows * registers, np.inf), np.zeros(rows * registers, np.uint64)
    time, arrival = np.zeros(len(item)), 0
    while len(item):
        arrival += 1
        chance = mix(item * np.uint64(0x9E3779B97F4A7C15) + np.uint64(arrival))
        time = time - np.log(_uniform(chance)) / weight
        slot = row * registers + (mix(chance) % np.uint64(registers)).astype(np.int64)
        early = time < first[slot]
        np.minimum.at(first, slot[early], time[early])
        won = early & (time == first[slot])
        winner[slot[won]] = item[won]
        going = time < first.reshape(rows, registers).max(1)[row]
        row, item, weight, time = row[going], item[going], weight[going], time[going]
    return winner.reshape(rows, registers)


def register_marks(found: np.ndarray) -> np.ndarray:
    """``MARK_BITS`` bits of every register, for each row: first one bit of all registers, in 64-bit values, then the next."""
    bits = mix(found)[:, None, :] >> np.arange(MARK_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    padded = np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, -found.shape[1] % 64)))
    return np.packbits(padded, axis=2).reshape(len(found), -1).view(np.int64)


def most_unlike(registers: int, similarity: float) -> int:
    """The largest number of registers in which the marks of a pair of this similarity may differ: four deviations over the mean."""
    chance = (1 - similarity) * (1 - 0.5**MARK_BITS)
    return math.ceil(registers * chance + 4 * math.sqrt(registers * chance * (1 - chance)))


def _unlike(left: str, right: str, registers: int) -> Column:
    """In how many registers the marks of two documents differ."""
    words = -(-registers // 64)
    differ = [[F.col(left)[k * words + w].bitwiseXOR(F.col(right)[k * words + w]) for k in range(MARK_BITS)] for w in range(words)]
    return reduce(Column.__add__, [F.bit_count(reduce(Column.bitwiseOR, word)) for word in differ])


def _sketches(docs: DataFrame, length: int, bands: int, rows: int) -> DataFrame:
    """Rows (id, copy, bands, marks, runs): equal texts have equal ``copy``; ``bands`` is empty for texts
    without words; ``runs`` counts the distinct runs of words."""

    def sketch(batches):
        for batch in batches:
            for lo, hi, words in slices(batch.column(1), slice_bytes=1 << 21):
                row, item, _ = shingles(words, length)
                found = signatures(hi - lo, row, item, np.ones(len(item)), bands * rows)
                band = mix(found.reshape(-1, rows) + np.arange(rows, dtype=np.uint64) * np.uint64(1 << 40)).sum(1, dtype=np.uint64)
                some = np.diff(words.splits) > 0
                text = RangeHash(words.hashes()).of(words.splits[:-1], words.splits[1:])
                copy = [f"{a:016x}{b:016x}" for a, b in zip(text.tolist(), (mix(found).sum(1, dtype=np.uint64) + np.diff(words.splits).astype(np.uint64)).tolist())]
                ends = np.concatenate(([0], np.cumsum(some * bands))).astype(np.int32)
                flat = register_marks(found)
                marks = pa.ListArray.from_arrays(np.arange(hi - lo + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(copy), pa.ListArray.from_arrays(ends, pa.array(band.view(np.int64)[np.repeat(some, bands)])), marks, pa.array(np.bincount(row, minlength=hi - lo))], ["id", "copy", "bands", "marks", "runs"])

    schema = T.StructType([T.StructField("id", docs.schema[0].dataType), T.StructField("copy", T.StringType()), T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("marks", T.ArrayType(T.LongType())), T.StructField("runs", T.LongType())])
    return docs.mapInArrow(sketch, schema)


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """Rows (id, items): the ascending hashes of each document's distinct runs, of 32 bits to keep the sets small."""

    def items(batches):
        for batch in batches:
            for lo, hi, words in slices(batch.column(1)):
                row, item, _ = shingles(words, length)
                ends = np.searchsorted(row, np.arange(hi - lo + 1))
                packed = (item >> np.uint64(8)).astype("<u4")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array([np.unique(packed[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["id", "items"])

    return docs.mapInArrow(items, T.StructType([T.StructField("id", docs.schema[0].dataType), T.StructField("items", T.BinaryType())]))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets have at least the stated Jaccard similarity."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("left")), "a").join(sets.select(F.col("id").alias("b"), F.col("items").alias("right")), "b")

    def compare(batches):
        for batch in batches:
            near = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), "<u4") for s in (left, right))
                most = min(len(x), len(y))
                common = len(np.intersect1d(x, y, assume_unique=True)) if most >= similarity * max(len(x), len(y)) else 0
                near.append(common >= similarity * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(compare, pairs.select("a", "b").schema)


def _open_buckets(members: DataFrame, more_than: int) -> DataFrame:
    """The rows of buckets that hold several classes and more documents than stated."""
    several = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("least"), F.max("class").alias("most"))
    return members.join(several.filter((F.col("least") < F.col("most")) & (F.col("n") > more_than)).select("bucket"), "bucket")


def _candidates(members: DataFrame, turn: int, leaders: int, registers: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of documents of different classes that may have this similarity: each document with
    the leaders of its buckets, which are others in every turn."""
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("id", "bucket", F.lit(turn)), "id")
    first = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leaders)
    first = first.select("bucket", F.col("id").alias("b"), F.col("class").alias("other"), F.col("marks").alias("others"), F.col("runs").alias("size"))
    like = (F.least("runs", "size") >= similarity * F.greatest("runs", "size")) & (_unlike("marks", "others", registers) <= most_unlike(registers, similarity))
    pairs = members.join(first, "bucket").filter((F.col("class") != F.col("other")) & like)
    return pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def _least(share: float, size: np.ndarray) -> np.ndarray:
    """The smallest whole number that is at least this share of ``size``."""
    return np.ceil(share * size - 1e-9).astype(np.int64)


def _rare_runs(sets: DataFrame, similarity: float) -> DataFrame:
    """Rows (id, class, size, item, place) from rows (id, class, items): the runs at the start of each set, rarest
    first, without those that no other set has.  Two sets of this similarity have their first common run there."""
    blocked = in_blocks(sets, block_count(sets, "items"), "id")

    def count(table: pa.Table) -> pa.Table:
        item, n = counted(np.frombuffer(b"".join(table.column("items").to_pylist()), "<u4"))
        return pa.table({"_block": np.full(len(item), table.column("_block")[0].as_py(), np.int32), "key": item.astype(np.int64), "n": n.astype(np.int64)})

    def rarest(table: pa.Table, shared: pa.Table) -> pa.Table:
        keys, totals = np.append(shared.column("key").to_numpy(), -1), np.append(shared.column("total").to_numpy(), 1)
        order, items = np.argsort(keys), table.column("items").to_pylist()
        keys, totals = keys[order], totals[order]
        size, item = np.array([len(x) // 4 for x in items], np.int64), np.frombuffer(b"".join(items), "<u4").astype(np.int64)
        row, at = np.repeat(np.arange(len(size)), size), np.searchsorted(keys, item, "right") - 1
        total = np.where(keys[at] == item, totals[at], 1)
        order = np.lexsort((total, row))  # equally rare runs stay in the order of their hashes
        place = np.arange(len(item)) - (np.cumsum(size) - size)[row]
        first = (total[order] > 1) & (place <= (size - _least(similarity, size))[row])
        own = table.select(["id", "class"]).take(pa.array(row[first]))
        return own.append_column("size", pa.array(size[row[first]])).append_column("item", pa.array(item[order[first]])).append_column("place", pa.array(place[first]))

    shared = with_totals(blocked.groupBy("_block").applyInArrow(count, "_block int, key long, n long")).filter("total > 1").select("_block", "key", "total")
    schema = T.StructType([*sets.select("id", "class").schema.fields, *(T.StructField(c, T.LongType()) for c in ("size", "item", "place"))])
    return blocked.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(rarest, schema)


def _sharing(runs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes that share a rare run, early enough in both sets to have this similarity.

    One class can hold most documents with a run.  Its documents meet only those of other classes."""
    common = 2 * similarity / (1 + similarity)  # the least share of the smaller set that both have
    main = runs.groupBy("item", "class").agg(F.count("*").alias("n")).groupBy("item").agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes"))
    runs = runs.join(main.filter("classes > 1").select("item", "main"), "item").withColumn("in_main", F.col("class") == F.col("main"))
    meets = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = runs.filter(F.col("place") <= F.col("size") - F.ceil(common * F.col("size") - 1e-9)).select("item", F.explode(meets).alias("in_main"), "id", "class", "size", "place")
    large = runs.select("item", "in_main", F.col("id").alias("b"), F.col("class").alias("other"), F.col("size").alias("most"), F.col("place").alias("at"))
    rest = F.least(F.col("size") - F.col("place"), F.col("most") - F.col("at"))
    near = (F.col("size") <= F.col("most")) & (F.col("size") >= similarity * F.col("most") - 1e-9) & (rest >= common / 2 * (F.col("size") + F.col("most")) - 1e-9)
    pairs = small.join(large, ["item", "in_main"]).filter((F.col("class") != F.col("other")) & near)
    return pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 5, similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS, leaders: int = LEADERS) -> DataFrame:
    """Rows (key, class_id): documents linked by near-duplicates, directly or over others, share a class.

    A class is named by its smallest key.  Texts with equal words are copies, null and empty texts
    too.  Every document has a row; one without a near-duplicate is a class of its own.  Rows with a
    null key are left out, as nothing could name them.  Keys are taken to be unique.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).filter("id is not null")
    sketches, _ = materialize(_sketches(docs, length, bands, rows), "sketches")
    single, _ = materialize(sketches.groupBy("copy").agg(F.min(F.struct("id", "bands", "marks", "runs")).alias("first")).select("copy", "first.*"), "distinct-texts")
    buckets = single.select("id", F.posexplode("bands").alias("band", "hash")).select("id", F.xxhash64("band", "hash").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members, _ = materialize(buckets.join(shared, "bucket").join(single.select("id", "marks", "runs"), "id").withColumn("class", F.col("id")), "buckets")
    several = members.select("id").distinct()
    sets, _ = materialize(_sets(possible_members(docs, "id", several).join(several, "id"), length), "word-runs")
    links, classes = None, None
    for turn, several in enumerate((1, leaders, None)):
        if several:
            pairs = _candidates(members, turn, several, bands * rows, similarity)
        else:
            runs, _ = materialize(_rare_runs(members.select("id", "class").distinct().join(sets, "id"), similarity), "rare-runs")
            pairs = _sharing(runs, similarity)
        found, seen = materialize(_linked(pairs, sets, similarity), "links", n=F.count(F.lit(1)))
        if seen["n"]:
            links = found if links is None else links.union(found)
            classes, _ = materialize(connected_components(links), "classes")
        if not several:
            break
        if seen["n"]:
            named = members.drop("class").join(classes, F.col("id") == F.col("node"), "left")
            members = named.select("id", "bucket", "marks", "runs", F.coalesce("component", "id").alias("class"))
        members, left = materialize(_open_buckets(members, several + 1), "open-buckets", n=F.count(F.lit(1)))
        if not left["n"]:
            break
    if classes is not None:
        single = single.join(classes, F.col("id") == F.col("node"), "left").select("copy", F.coalesce("component", "id").alias("class_id"))
    else:
        single = single.select("copy", F.col("id").alias("class_id"))
    single, _ = materialize(single, "text-classes")
    return sketches.select("id", "copy").join(single, "copy").select(F.col("id").alias(key), "class_id")
