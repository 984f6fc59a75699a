"""Packing of tokenised documents into sequences of a fixed length, by minimum bin slack.

A document is cut into full sequences and one shorter rest.  How many rests there are of
each length is all that the packing needs to know.  It fills one sequence after the other:
the longest rest left goes in first, and a subset-sum table over the lengths left, kept as
a bit set, finds the rests that bring the sequence closest to full.  The same filling is
then used as often as the counts allow, so the plan has a bounded size however many
documents there are.  Each rest finds its place from its rank among those of its length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.session import materialize

CAPACITY = 1024
END_ID = 0
MOST_KNOWN = 1_000_000
PARTS = 256

_DOUBLE_SPACE = re.compile(r"\s\s")
_PIECE = re.compile(r" ?[^ \n]+|[ \n]")
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: In words one to a line: a word that starts with white space other than a space, has some in second place, or ends with some.
_ODD_SPACE = re.compile(r"(?:\A|\n)(?:[^\S ]|[^\n][^\S\n])|\s(?:\n|\Z)")


class _Numbered(dict):
    """Numbers words in the order in which they are first looked up, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Token ids of texts.  Where no two white-space characters meet, a byte-level tokenizer never
    joins a word to what follows the space or line break after it, so words are encoded once each
    and remembered.  Other texts, and those with a special token's name, are encoded as a whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._whole("\n")
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.ids, self.ends = array("I"), array("Q", [0])

    def _whole(self, text: str) -> np.ndarray:
        # The batch form doesn't work out where each token stands, which saves time.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self) -> None:
        """Encodes the new words, one to a line, up to 1,000 lines at once."""
        new, self.known.new = self.known.new, []
        for lo in range(0, len(new), 1000):
            words = new[lo : lo + 1000]
            lines = "\n".join(words)
            ids = self._whole(lines)
            ends = np.append(np.flatnonzero(ids == self.line_break[0]), len(ids))
            if len(self.line_break) != 1 or len(ends) != len(words) or _odd_spaces(lines):
                found = [self._whole(w) for w in words]
            else:
                found = [ids[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends)]
            self.ends.extend((len(self.ids) + np.cumsum([len(f) for f in found])).tolist())
            self.ids.frombytes(np.concatenate(found).tobytes())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Each text's ids, for texts that fit in memory together."""
        if len(self.known) > MOST_KNOWN:
            self.forget()
        whole = [bool(_DOUBLE_SPACE.search(t)) or any(s in t for s in self.special) for t in texts]
        numbers = [None if w else np.array(list(map(self.known.__getitem__, _PIECE.findall(t))), np.int64) for t, w in zip(texts, whole)]
        self._learn()
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        for text, at in zip(texts, numbers):
            if at is None:
                yield self._whole(text)
                continue
            sizes = ends[at + 1] - ends[at]
            first = np.cumsum(sizes) - sizes
            yield ids[np.arange(sizes.sum()) + np.repeat(ends[at] - first, sizes)]


def _odd_spaces(lines: str) -> bool:
    """Whether some line starts or ends with white space in a way that changes how lines are encoded together."""
    if " \n" in lines or "\n\n" in lines or lines[0] == "\n" or lines[-1] in " \n":
        return True
    return bool(_OTHER_SPACE.search(lines) and _ODD_SPACE.search(lines))


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """The worker's own encoder, kept from one task to the next."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def cut_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Rows (key, start, length, ids, doc_tokens): each document's tokens in pieces of at most ``capacity``.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers.  Each document ends
    with ``end_id``, so null and empty texts are one piece of one token.  ``tokenizer`` is the path
    of a ``tokenizers`` file with a byte-level model, readable on every executor.
    """
    tokenizer = os.fspath(tokenizer)
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType())])

    def cut(batches):
        encoder = _encoder(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                row, start, length, ids, total = [], [], [], [], []
                for k, found in enumerate(encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(found), capacity):
                        row.append(k)
                        start.append(at)
                        length.append(min(capacity, len(found) - at))
                        ids.append(found[at : at + capacity].tobytes())
                        total.append(len(found))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())], schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def _best_filling(left: np.ndarray, capacity: int) -> dict[int, int]:
    """The longest length left and, by number, the lengths that together with it come closest to ``capacity``."""
    first = int(np.flatnonzero(left)[-1])
    room = capacity - first
    sums, steps = 1, []  # bit s of sums: some lengths so far add up to s
    for length in map(int, np.flatnonzero(left[: room + 1])[::-1]):
        count = min(int(left[length]) - (length == first), room // length)
        before, chunk = sums, 1
        while count > 0:
            take = min(chunk, count)
            sums |= sums << (take * length)
            count, chunk = count - take, chunk * 2
        sums &= (1 << (room + 1)) - 1
        steps.append((length, before))
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    used = {first: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """How to pack ``counts[n]`` pieces of each length n: rows (length, first rank, pieces of this length
    in a sequence, first sequence, offset in the sequence), ordered by length and rank."""
    left, ranked, plan, sequence = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64), [], 0
    while left.any():
        used = _best_filling(left, capacity)
        times, offset = min(int(left[n]) // k for n, k in used.items()), 0
        for n, k in used.items():
            plan.append((n, ranked[n], k, sequence, offset))
            ranked[n] += k * times
            left[n] -= k * times
            offset += n * k
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc_id", "start"), capacity: int = CAPACITY) -> DataFrame:
    """The pieces, none longer than ``capacity``, with ``sequence_id`` and their ``offset`` in that sequence.

    Sequences are numbered from 0 without gaps, and their pieces follow each other without gaps.
    ``order`` names columns that tell pieces apart; pieces equal in them get places of their own.
    An empty table gives an empty table.
    """
    pieces, _ = materialize(pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS))), "pieces")
    parts = pieces.groupBy(length, "_part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in parts.groupBy(length).agg(F.sum("n")).collect():  # one row for each length
        counts[n] = count
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy(length).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.select(F.col(length).alias("_length"), F.col("_part").alias("_at"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    placed = pieces.join(begun, (F.col(length) == F.col("_length")) & (F.col("_part") == F.col("_at")))
    placed = placed.withColumn("_rank", F.col("_before") + F.row_number().over(Window.partitionBy(length, "_part").orderBy(*order)) - 1)
    kept = [c for c in pieces.columns if c != "_part"]
    schema = T.StructType([*[pieces.schema[c] for c in kept], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    keys = plan[:, 0] << 44 | plan[:, 1]

    def place(batches):
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in (length, "_rank"))
            row = plan[np.searchsorted(keys, size << 44 | rank, "right") - 1]
            turn, slot = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(row[:, 3] + turn), pa.array(row[:, 4] + slot * size)], schema.names)

    return placed.select(*kept, "_rank").mapInArrow(place, schema)
