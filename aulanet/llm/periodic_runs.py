"""Periodic runs: passages that repeat themselves word for word with a fixed period.

A run is a stretch of words in which words ``period`` apart are identical, at least twice as long
as its smallest period, and which no neighbouring word extends.  Runs are found by block
convolution.  At scale B, texts are cut into blocks of B words, and each block is looked for at
distances 2B-1 to 4B-2 behind its start.  Of any run whose period lies there, the first part holds
a whole block, which occurs again one period later.  The sum of squared differences between the
block and every stretch of the window behind it comes from a number-theoretic transform.  Where
it is zero, the distance is a candidate period, and the match is extended both ways as far as
words agree.  The scales 1, 2, 4, ... cover every period once.

Transforms are exact modulo a prime.  A sum that is a multiple of it without being zero costs one
comparison of words, and can't add a run.  Blocks with a word that doesn't come again within the
window can't match and are passed over, as are matches inside runs already known whose period is B at
most: they can only be multiples of that period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.llm.words import Words, mix, slices, strings

PRIME = 15 * 2**27 + 1
_ROOT = 31
_BATCH = 1 << 20  # values in one transform
_roots: dict[int, np.ndarray] = {}


def _root_powers(half: int) -> np.ndarray:
    """Powers 0 to half-1 of a root of unity of order 2*half."""
    if half not in _roots:
        base, powers = pow(_ROOT, (PRIME - 1) // (2 * half), PRIME), np.ones(1, np.uint64)
        while len(powers) < half:
            powers = np.concatenate((powers, powers * np.uint64(pow(base, len(powers), PRIME)) % PRIME))
        _roots[half] = powers
    return _roots[half]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, a power of two long; results stand in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pair = rows.reshape(count, -1, 2, half)
        low, high = pair[:, :, 0], pair[:, :, 1]
        rows = np.stack(((low + high) % PRIME, (low + (PRIME - high)) * _root_powers(half) % PRIME), 2)
        half //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` turns into these."""
    count, size = rows.shape
    half = 1
    while half < size:
        pair = rows.reshape(count, -1, 2, half)
        powers = _root_powers(half)
        back = np.concatenate((powers[:1], PRIME - powers[:0:-1])) if half > 1 else powers
        low, high = pair[:, :, 0], pair[:, :, 1] * back % PRIME
        rows = np.stack(((low + high) % PRIME, (low + (PRIME - high)) % PRIME), 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def occurrences(codes: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of every zero of the squared differences, modulo the prime, between the ``block`` codes
    at each start and those a distance of 2*block-1 to 4*block-2 behind.  Codes are below the prime."""
    size, found = 4 * block, []
    padded = np.concatenate((codes, np.zeros(size + 2 * block, np.uint64)))
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(padded * padded % PRIME, dtype=np.uint64)))
    apart = np.arange(2 * block)
    for at in np.array_split(starts, -(-len(starts) * size // _BATCH)) if len(starts) else []:
        pattern, window = np.zeros((len(at), size), np.uint64), np.zeros((len(at), size), np.uint64)
        pattern[:, (-np.arange(block)) % size] = padded[at[:, None] + np.arange(block)]
        window[:, : 3 * block - 1] = padded[at[:, None] + 2 * block - 1 + np.arange(3 * block - 1)]
        products = inverse_transform(transform(pattern) * transform(window) % PRIME)[:, : 2 * block]
        behind = at[:, None] + 2 * block - 1 + apart
        total = (squares[at + block] - squares[at])[:, None] + squares[behind + block] - squares[behind]
        row, place = np.nonzero(total % PRIME == 2 * products % PRIME)
        found.append((at[row], place + 2 * block - 1))
    return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each unbroken stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False]))))
    return edges[::2], edges[1::2]


def runs_of_words(hashes: np.ndarray, row: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs of ``least`` words or more in the word sequences
    that lie one after the other; ``row`` numbers them.  Starts count from the first word of all."""
    n = len(hashes)
    _, codes = np.unique(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)), return_inverse=True)  # no word is equal to one of another text
    order = np.argsort(codes, kind="stable")
    again = np.full(n, n, np.int64)
    follows = codes[order[:-1]] == codes[order[1:]]
    again[order[:-1][follows]] = np.diff(order)[follows]
    limits = np.concatenate((np.flatnonzero(np.diff(row, prepend=-1)), [n]))
    longest = int(np.diff(limits).max(initial=0))
    known, inside = np.zeros((0, 3), np.int64), np.zeros(n + 1, np.int64)
    spread, block = codes.astype(np.uint64) % PRIME, 1
    while 2 * block - 1 <= longest // 2:
        last = 4 * block - 2
        for start, length, _ in known[known[:, 2] <= block]:
            np.maximum(inside[start : start + length], start + length, out=inside[start : start + length])
        near = np.concatenate(([0], np.cumsum(again <= last)))
        starts = np.arange(0, n - block + 1, block)
        starts = starts[(near[starts + block] - near[starts] == block) & (inside[starts] < starts + block + last)]
        at, period = occurrences(spread, starts, block)
        match_end = at + block + period
        new = (match_end <= n) & (inside[at] < match_end)  # inside a known run, a match is a multiple of its period
        at, period = at[new], period[new]
        for p in np.unique(period):
            texts = np.searchsorted(limits, at[period == p], "right")
            for text in np.unique(texts):
                lo, hi = limits[text - 1], limits[text]
                first, end = _stretches(codes[lo : hi - p] == codes[lo + p : hi])
                whole = end - first >= max(p, least - p)
                if whole.any():
                    known = np.concatenate((known, np.column_stack((lo + first, end - first + p, np.full(len(first), p)))[whole]))
        # A period's multiples give the same stretch; the smallest comes first.
        known = known[np.lexsort((known[:, 2], known[:, 1], known[:, 0]))]
        known = known[np.any(np.diff(known[:, :2], axis=0, prepend=-1) != 0, axis=1)]
        block *= 2
    return known


def _collapsed(words: Words, gone: np.ndarray) -> pa.Array:
    """The slice's texts without the words marked in ``gone``, words joined by one space."""
    kept = np.flatnonzero(~gone)
    size = words.end[kept] - words.start[kept] + 1
    ends = np.cumsum(size)
    place = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(words.start[kept] - (ends - size), size)
    data = np.append(words.data, np.uint8(32))[place]
    data[ends - 1] = 32
    per_row = np.bincount(words.row[kept], weights=size, minlength=len(words.offsets) - 1).astype(np.int64)
    hold = np.ones(len(data), bool)
    hold[(np.cumsum(per_row) - 1)[per_row > 0]] = False  # no space behind a text's last word
    return strings(data[hold], np.concatenate(([0], np.cumsum(per_row - (per_row > 0)))))


def find_periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = 12) -> DataFrame:
    """Rows (key, n_words, runs, collapsed): each document's runs of at least ``least`` words, and its text without them.

    ``runs`` is an array of (start, length, period), by start and then period, in words from 0.  ``collapsed``
    keeps the first period of each run and drops the rest; its words are joined by one space.  A word goes
    if any run holds it after that run's first period.  A null or empty text has no words, no runs and an
    empty ``collapsed``.  Repeated rows each get a row, null keys stay null, and an empty table gives an
    empty table.  Other columns are left out.  A text is worked on whole, in memory of some 100 times its size.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def find(batches):
        for batch in batches:
            for lo, hi, words in slices(batch.column(1)):
                known = runs_of_words(words.hashes(), words.row, least)
                gone = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(gone, known[:, 0] + known[:, 2], 1)
                np.add.at(gone, known[:, 0] + known[:, 1], -1)
                first = words.splits[:-1]
                ends = np.searchsorted(known[:, 0], words.splits).astype(np.int32)
                known[:, 0] -= first[words.row[known[:, 0]]] if len(known) else 0
                runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(known[:, k].copy()) for k in (0, 1, 2)], ["start", "length", "period"]))
                collapsed = _collapsed(words, np.cumsum(gone[:-1]) > 0).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(np.diff(words.splits)), runs, collapsed], schema.names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """For rows of ``find_periodic_runs``: the number of runs, the longest run (ties: smallest start, then period)
    with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as back, -r.period as short)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.short")
    others = [c for c in found.columns if c not in ("n_words", "runs", "collapsed", "longest")]
    return found.select(
        *others,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("longest.length * 1000 div -longest.short").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
