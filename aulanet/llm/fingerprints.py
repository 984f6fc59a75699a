"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases, the phrases into longer phrases, and so on.  Where to
cut is settled by deterministic coin tossing: each symbol gets a small label from the
lowest bit in which it differs from its left neighbour, three times over, and a phrase
starts wherever a label is smaller than both neighbours.  A cut so depends on a few
symbols around it and not on its offset.  Equal substrings have the same phrases inside,
apart from some at their edges.  A phrase is named by a hash of its parts.

The fingerprint keeps the lowest ``SIZE`` of random ranks that the names of the second and
higher levels give.  The share of equal ranks among the lowest of two fingerprints estimates
how many phrases two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.llm.blocks import block_count
from aulanet.llm.words import RangeHash, mix
from aulanet.session import materialize

SIZE = 64
FIRST_LEVEL = 2
_SLICE = 1 << 19


def _labels(symbols: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Each symbol's label: where it first differs from its left neighbour, and its bit there.
    The first symbol of a text, marked in ``edge``, has its own opposite for a neighbour."""
    one, left = symbols.dtype.type(1), np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[edge] = ~symbols[edge]
    differ = symbols ^ left
    lowest = differ & (~differ + one)
    return (np.bitwise_count(lowest - one) << 1 | ((symbols & lowest) != 0)).astype(np.uint8)


def _phrases(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level's symbols, and the text of each; ``text`` ascends."""
    edge = np.empty(len(text), bool)
    edge[0] = True
    edge[1:] = text[1:] != text[:-1]
    new = edge.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    if not new.all():  # a run of equal symbols is one symbol
        first = np.flatnonzero(new)
        runs = np.diff(np.append(first, len(symbols))).astype(np.uint64)
        symbols, text, edge = np.where(runs > 1, mix(symbols[first] + runs), symbols[first]), text[first], edge[first]
    labels = _labels(_labels(_labels(symbols, edge), edge), edge)
    start = edge
    start[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~edge[2:]
    first = np.flatnonzero(start)
    return RangeHash(symbols).of(first, np.append(first[1:], len(symbols))), text[first]


def _ranked(names: np.ndarray, level: int) -> np.ndarray:
    """A 32-bit random rank for each name of a level."""
    return (mix(names + np.uint64(level)) >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Each text's lowest ranks, ascending; none for an empty text."""
    out: list[np.ndarray] = []
    lo = 0
    while lo < len(texts):
        hi, size = lo + 1, len(texts[lo])
        while hi < len(texts) and size + len(texts[hi]) <= _SLICE:
            size += len(texts[hi])
            hi += 1
        sizes = np.array([len(t) for t in texts[lo:hi]])
        symbols, text = mix(np.frombuffer(b"".join(texts[lo:hi]), np.uint8).astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(hi - lo), sizes)
        ranks, of, level = [], [], 0
        while len(symbols):
            symbols, text = _phrases(symbols, text)
            level += 1
            alone = np.bincount(text, minlength=hi - lo)[text] == 1
            held = alone | (level >= FIRST_LEVEL)
            ranks.append(_ranked(symbols[held], level))
            of.append(text[held])
            symbols, text = symbols[~alone], text[~alone]
        rank, of = np.concatenate([np.zeros(0, np.uint32), *ranks]).astype(np.uint64), np.concatenate([np.zeros(0, np.int64), *of])
        both = np.unique(of.astype(np.uint64) << np.uint64(32) | rank)
        splits = np.searchsorted(both, np.arange(hi - lo + 1, dtype=np.uint64) << np.uint64(32))
        out += [both[a : min(b, a + SIZE)].astype(np.uint32) for a, b in zip(splits[:-1], splits[1:])]
        lo = hi
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of names that both have among the lowest of both together; 1 for two empty texts."""
    either = np.union1d(a, b)[:SIZE]
    return float(np.isin(np.intersect1d(a, b), either).sum() / len(either)) if len(either) else 1.0


def with_next(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following text."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


_RESULT = [("n_chars", T.LongType()), ("edited_sha256", T.StringType()), ("fingerprint", T.BinaryType()), ("edited_fingerprint", T.BinaryType()), ("near_edited", T.DoubleType()), ("near_next", T.DoubleType())]


def _compared(keys: pa.Array, texts: list[str], marks: list[np.ndarray]) -> list:
    """Columns of results for all texts but the last, each against its successor in the list."""
    edited = [with_next(a, b).encode("utf-8", "surrogatepass") for a, b in zip(texts, texts[1:])]
    changed = fingerprints(edited)
    near = [[likeness(a, b) for a, b in zip(marks, other)] for other in (changed, marks[1:])]
    columns = [[len(t) for t in texts[:-1]], [hashlib.sha256(t).hexdigest() for t in edited], [m.astype(">u4").tobytes() for m in marks[:-1]], [m.astype(">u4").tobytes() for m in changed], *near]
    return [keys, *(pa.array(c, pa.int64() if k == 0 else None) for k, c in enumerate(columns))]


def fingerprint_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's fingerprint, and how far it tells an edited text and a neighbour from the text.

    Rows (key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).  The
    neighbour is the document with the next higher key, for the last one the first.  The edited text
    is the document with its last quarter replaced by the neighbour's start.  Fingerprints are
    strings of hexadecimal digits, equal for equal texts and empty for empty ones.  Null texts are
    empty; null keys come first; rows with equal keys follow each other by text.
    """
    kind = docs.schema[key].dataType
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = docs.repartitionByRange(block_count(docs), "key").sortWithinPartitions("key", "text")
    result = [T.StructField(n, t) for n, t in _RESULT]
    schema = T.StructType([T.StructField("key", kind), *result, T.StructField("part", T.IntegerType()), T.StructField("edge", T.StringType()), T.StructField("text", T.StringType())])

    def row(keys: pa.Array, text: str, edge: str, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([keys, *(pa.nulls(1, f) for f in (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64())), pa.array([part], pa.int32()), pa.array([edge]), pa.array([text])], schema.names)

    def walk(batches):
        """Compares neighbours inside a partition; its first and last text go out for the pairs across partitions."""
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                some = batch.slice(lo, 512)
                keys, texts = some.column(0), some.column(1).to_pylist()
                marks = fingerprints([t.encode("utf-8", "surrogatepass") for t in texts])
                if last is None:
                    yield row(keys.slice(0, 1), texts[0], "first", part)
                else:
                    keys, texts, marks = pa.concat_arrays([last[0], keys]), [last[1], *texts], [last[2], *marks]
                last = keys.slice(len(keys) - 1), texts[-1], marks[-1]
                n = len(texts) - 1
                if n:
                    yield pa.RecordBatch.from_arrays([*_compared(keys.slice(0, n), texts, marks), pa.array(np.full(n, part, np.int32)), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())], schema.names)
        if last is not None:
            yield row(last[0], last[1], "last", part)

    walked, _ = materialize(ordered.mapInArrow(walk, schema), "fingerprints")
    parts = sorted(r.part for r in walked.filter("edge = 'first'").select("part").collect())  # one number for each partition
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    first = walked.filter("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    pairs = walked.filter("edge = 'last'").join(following, "part").join(first, "next").select("key", "text", "following")

    def finish(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                texts = [batch.column(1)[k].as_py(), batch.column(2)[k].as_py()]
                yield pa.RecordBatch.from_arrays(_compared(batch.column(0).slice(k, 1), texts, fingerprints([t.encode("utf-8", "surrogatepass") for t in texts])), schema.names[:7])

    done = walked.filter("edge is null").select(*schema.names[:7]).unionByName(pairs.mapInArrow(finish, T.StructType(schema.fields[:7])))
    return done.withColumnRenamed("key", key).withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
