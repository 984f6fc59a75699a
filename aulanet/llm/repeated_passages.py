"""Removal of passages that also stand elsewhere in the corpus, by seeds and extension.

A passage is a window of ``min_words`` consecutive words.  Winnowing picks anchors
from each document: of the short word runs inside a window, the one with the smallest
hash.  Equal windows pick equal anchors, so only anchors that stand at two places or
more can belong to a repeated passage.  They are the seeds.  Around each seed the match
is extended both ways, to every window that picked this anchor.  Windows whose words
start at two places or more are matches; overlapping matches join into maximal repeats,
and their words are removed.

Both counts run over all documents.  A window is known by a 64-bit hash of its words,
and it is only compared with windows around seeds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.llm.blocks import block_count, in_blocks, with_totals
from aulanet.llm.words import Members, RangeHash, Words, counted, slices, strings

ANCHOR_WORDS = 16
_KEYS = "_block int, key long, n long"


def _running(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (a NumPy minimum or maximum) over each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class _Passages:
    """The windows of a slice of documents: the first word of each, and what it is known by."""

    def __init__(self, words: Words, min_words: int, anchor_words: int):
        self.min_words, self.anchor_words = min_words, anchor_words
        self.ranges = RangeHash(words.hashes())
        n = len(words.start)
        self.whole = words.row[: max(0, n - min_words + 1)] == words.row[min_words - 1 :]
        self.first = np.flatnonzero(self.whole)

    def hashes(self, first: np.ndarray) -> np.ndarray:
        return self.ranges.of(first, first + self.min_words)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all short runs, and for each window position the smallest inside it."""
        at = np.arange(len(self.whole) + self.min_words - self.anchor_words)
        runs = self.ranges.of(at, at + self.anchor_words)
        return runs, _running(runs, self.min_words - self.anchor_words + 1, np.minimum)

    def picked(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run that some window picked as its anchor."""
        if not len(self.first):
            return self.first, np.zeros(0, np.uint64)
        runs, least = self.anchors()
        spread = np.zeros(self.min_words - self.anchor_words, np.uint64)
        most = _running(np.concatenate((spread, np.where(self.whole, least, np.uint64(0)), spread)), len(spread) + 1, np.maximum)
        at = np.flatnonzero(most == runs)
        return at, runs[at]

    def around(self, seeds: Members) -> np.ndarray:
        """Hashes of the windows whose anchor is a seed."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        least = self.anchors()[1][self.first]
        return self.hashes(self.first[seeds.have(least)])


def _members(table: pa.Table) -> Members:
    return Members(table.column("key").to_numpy().view(np.uint64))


def _without(words: Words, gone: np.ndarray, single_spaced: bool) -> pa.Array:
    """The slice's texts without the words marked in ``gone``; the words kept are joined by one space."""
    change = np.zeros(len(words.data) + 1, np.int8)
    kept = np.flatnonzero(~gone)
    change[words.start[kept]] += 1
    change[words.end[kept]] -= 1
    hold = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    followed = kept[:-1][words.row[kept[:-1]] == words.row[kept[1:]]]
    hold[words.end[followed]] = True
    data[words.end[followed]] = 32
    if not single_spaced:
        lost = np.bincount(words.row[gone], minlength=len(words.offsets) - 1) > 0
        same = np.repeat(~lost, np.diff(words.offsets))
        data = np.where(same, words.data, data)
        hold |= same
    return strings(data[hold], np.concatenate(([0], np.cumsum(hold)))[words.offsets])


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 35, anchor_words: int = ANCHOR_WORDS, single_spaced: bool = False
) -> DataFrame:
    """The documents with ``text`` freed of repeated passages, and ``n_words`` and ``n_removed``.

    A word goes if a run of ``min_words`` consecutive words that covers it also starts at
    another place, in this or another document; all copies go.  A text that loses no word
    stays as it is, unless ``single_spaced`` asks for its words joined by one space too.
    In the others, the words kept are joined by one space.  A null text has no words and
    stays null.  Repeated rows are documents of their own, so their long passages go.
    All other columns are kept; columns named like the two counts are replaced.
    An empty table gives an empty table.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor has at least one word and at most min_words")
    docs = docs.drop("n_words", "n_removed")
    blocked = in_blocks(docs, block_count(docs, text), key)
    texts = blocked.select("_block", F.col(text).alias("text"))

    def anchors(batches):
        for batch in batches:
            block = batch.column(0).to_numpy()
            for lo, hi, words in slices(batch.column(1)):
                at, found = _Passages(words, min_words, anchor_words).picked()
                yield pa.RecordBatch.from_arrays([pa.array(block[lo:hi][words.row[at]]), pa.array(found.view(np.int64)), pa.array(np.ones(len(at), np.int64))], ["_block", "key", "n"])

    def windows(docs: pa.Table, seeds: pa.Table) -> pa.Table:
        known = _members(seeds)
        found = [_Passages(words, min_words, anchor_words).around(known) for _, _, words in slices(docs.column("text"))] if len(known) else []
        found, n = counted(np.concatenate([np.zeros(0, np.uint64), *found]))
        block = np.full(len(found), docs.column("_block")[0].as_py() if docs.num_rows else 0, np.int32)
        return pa.table({"_block": block, "key": found.view(np.int64), "n": n})

    def cleaned(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        known, out, n_words, n_removed = _members(repeats), [], [], []
        for lo, hi, words in slices(docs.column(text)):
            passages = _Passages(words, min_words, anchor_words)
            change = np.zeros(len(words.start) + min_words + 1, np.int64)
            first = passages.first[known.have(passages.hashes(passages.first))] if len(known) else passages.first[:0]
            change[first] += 1
            change[first + min_words] -= 1
            gone = np.cumsum(change)[: len(words.start)] > 0
            out.append(_without(words, gone, single_spaced).cast(pa.string()))
            n_words.append(np.diff(words.splits))
            n_removed.append(np.bincount(words.row[gone], minlength=hi - lo))
        new = pa.chunked_array(out, pa.string()).combine_chunks() if out else pa.array([], pa.string())
        new = pa.compute.if_else(docs.column(text).is_valid().combine_chunks(), new, None)
        docs = docs.set_column(docs.column_names.index(text), text, new).drop_columns(["_block"])
        counts = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (n_words, n_removed)]
        return docs.append_column("n_words", pa.array(counts[0], pa.int64())).append_column("n_removed", pa.array(counts[1], pa.int64()))

    def repeated(keys: DataFrame) -> DataFrame:
        return with_totals(keys).filter("total > 1").select("_block", "key").groupBy("_block")

    seeds = repeated(texts.mapInArrow(anchors, _KEYS))
    repeats = repeated(texts.groupBy("_block").cogroup(seeds).applyInArrow(windows, _KEYS))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return blocked.groupBy("_block").cogroup(repeats).applyInArrow(cleaned, schema)
