"""Phrases of two to four words that occur together more often than their parts alone suggest.

Frequent words get small numbers, so a phrase is one number of some 30 to 80 bits.  An invertible
permutation spreads these numbers evenly.  The leading bits of the result pick a shard, the next are
the quotient, and the rest is kept as the full remainder, so a filter loses nothing.  A block of
documents sends each shard one counting quotient filter: a bit string that tells how many
remainders each quotient has, the remainders packed in whole bytes, and the counts.  The filters of
a shard are merged in order, adding up counts.

No phrase can be more frequent than its parts.  So phrases with a rare word are never counted, and
the counts of all parts of a frequent phrase are known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulanet.llm.blocks import block_count, in_blocks
from aulanet.llm.words import Words, mix, strings, utf8
from aulanet.session import materialize

SHARD_PHRASES = 1 << 20
BUCKET_WORDS = 1 << 16
SLICE_BYTES = 1 << 20
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[[ord(c) for c in ".,;:!?"]] = 10  # these end a piece, as line ends do
_ROUNDS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Pieces(Words):
    """Lower-cased words of some texts; ``piece`` is a number that grows where a text or a piece of one ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        super().__init__(_BYTES[data], offsets)
        ends = np.cumsum((self.data >= 10) & (self.data <= 13), dtype=np.int64)
        self.piece = ends[self.start] + self.row


def _pieces(texts: pa.Array | pa.ChunkedArray):
    """(first row, row after the last, pieces) for runs of rows of about ``SLICE_BYTES`` or one longer row."""
    at = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        data, offsets = utf8(chunk)
        lo = 0
        while lo < len(chunk):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
            yield at + lo, at + hi, Pieces(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            lo = hi
        at += len(chunk)


def _keys(words: Words, groups: pa.ChunkedArray, lo: int, hi: int) -> np.ndarray:
    """A 64-bit key of each word and its text's group; ``groups`` has the groups' numbers."""
    return mix(words.hashes() + groups.slice(lo, hi - lo).to_numpy().view(np.uint64)[words.row])


def _distinct(words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """A place where each distinct key stands, its number of occurrences, and the words there."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0) if len(keys) else order
    at = order[first]
    size = words.end[at] - words.start[at]
    ends = np.concatenate(([0], np.cumsum(size)))
    place = np.arange(ends[-1]) + np.repeat(words.start[at] - ends[:-1], size)
    return at, np.diff(np.append(first, len(keys))), strings(words.data[place], ends)


class Permutation:
    """An invertible permutation of phrases of ``size`` word numbers of ``bits`` bits each.

    A phrase is two halves: its first words and the others.  Each round changes one half by a hash of the other."""

    def __init__(self, size: int, bits: int):
        self.size, self.bits = size, np.uint64(bits)
        self.left, self.right = bits * -(-size // 2), bits * (size // 2)

    def _round(self, k: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if k % 2:
            return left, right ^ (mix(left + _ROUNDS[k]) & np.uint64((1 << self.right) - 1))
        return left ^ (mix(right + _ROUNDS[k]) & np.uint64((1 << self.left) - 1)), right

    def of(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        left, right = words[0], words[-1]
        if self.size > 2:
            left = left << self.bits | words[1]
        if self.size > 3:
            right = words[2] << self.bits | right
        for k in range(len(_ROUNDS)):
            left, right = self._round(k, left, right)
        return left, right

    def words(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """The word numbers of permuted phrases."""
        for k in reversed(range(len(_ROUNDS))):
            left, right = self._round(k, left, right)
        low = np.uint64((1 << int(self.bits)) - 1)
        first = [left >> self.bits, left & low] if self.size > 2 else [left]
        return [*first, *([right >> self.bits, right & low] if self.size > 3 else [right])]


def _summed(left: np.ndarray, right: np.ndarray, n: np.ndarray | None, right_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (left, right) in ascending order, with their counts added up."""
    if not len(left):
        return left, right, np.zeros(0, np.int64)
    if int(left.max()).bit_length() + right_bits <= 64:
        both = left << np.uint64(right_bits) | right
        order = np.argsort(both)
    else:
        order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
    total = np.diff(np.append(first, len(left))) if n is None else np.add.reduceat(n[order], first)
    return left[first], right[first], total


def write_filter(left: np.ndarray, right: np.ndarray, n: np.ndarray, left_bits: int, right_bits: int) -> bytes:
    """A counting quotient filter of distinct ascending (left, right); the quotient is the start of ``left``."""
    quotient_bits = min(left_bits, max(1, len(left).bit_length() - 1))
    rest = np.uint64(left_bits - quotient_bits)
    quotient, left = left >> rest, left & np.uint64((1 << int(rest)) - 1)
    used = np.zeros((1 << quotient_bits) + len(left), bool)  # a one for each remainder, a zero after each quotient's
    used[quotient.astype(np.int64) + np.arange(len(left))] = True
    low = left << np.uint64(right_bits) | right
    high = left >> np.uint64(64 - right_bits)
    width = -(-(int(rest) + right_bits) // 8)
    remainders = np.column_stack((low, high)).astype("<u8").view(np.uint8)[:, :width]
    more = n > 1
    head = np.array([len(left), quotient_bits, more.sum()], "<i8")
    return b"".join(x.tobytes() for x in (head, np.packbits(used), remainders, np.packbits(more), n[more].astype("<u4")))


def read_filter(data: bytes, left_bits: int, right_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``write_filter`` was given."""
    count, quotient_bits, several = np.frombuffer(data, "<i8", 3).tolist()
    rest = left_bits - quotient_bits
    width, at = -(-(rest + right_bits) // 8), 24
    size = (1 << quotient_bits) + count
    used = np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size)
    at += -(-size // 8)
    remainders = np.zeros((count, 16), np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, count * width, at).reshape(count, width)
    at += count * width
    more = np.unpackbits(np.frombuffer(data, np.uint8, -(-count // 8), at), count=count).astype(bool)
    n = np.ones(count, np.int64)
    n[more] = np.frombuffer(data, "<u4", several, at + -(-count // 8))
    low, high = remainders.view("<u8").astype(np.uint64).T
    left = low >> np.uint64(right_bits) | high << np.uint64(64 - right_bits)
    quotient = np.flatnonzero(used) - np.arange(count)
    return quotient.astype(np.uint64) << np.uint64(rest) | left, low & np.uint64((1 << right_bits) - 1), n


def _words_of_groups(table: pa.Table | pa.RecordBatch) -> pa.Table:
    """Rows (group, word, key, n) from rows (group, number, text): each slice's distinct words of each group."""
    out = []
    for lo, hi, words in _pieces(table.column("text")):
        keys = _keys(words, table.column("number"), lo, hi)
        at, n, word = _distinct(words, keys)
        out.append(pa.table({"group": table.column("group").take(pa.array(lo + words.row[at])), "word": word.cast(pa.string()), "key": keys[at].view(np.int64), "n": n}))
    return pa.concat_tables(out)


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (group, word, n) from rows (group, number, text): how often each lower-cased word occurs in each group."""

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                yield from _words_of_groups(batch).drop_columns(["key"]).to_batches()

    return docs.select("group", "number", "text").mapInArrow(count, "group string, word string, n long").groupBy("group", "word").agg(F.sum("n").alias("n"))


def number_words(words: DataFrame) -> tuple[DataFrame, int]:
    """The words with a number ``id`` from 0, written, and the bits that the largest needs.  Few numbers stay unused."""
    buckets = -(-words.count() // BUCKET_WORDS) or 1
    bucket = F.pmod(F.xxhash64("group", "word"), F.lit(buckets))
    place = F.row_number().over(Window.partitionBy(bucket).orderBy("group", "word")) - 1
    numbered, seen = materialize(words.withColumn("id", place * F.lit(buckets) + bucket), "frequent-words", most=F.max("id"))
    return numbered, max(1, (seen["most"] or 0).bit_length())


def frequent_phrases(docs: DataFrame, words: DataFrame, bits: int, tokens: int, least: int, longest: int = 4) -> DataFrame:
    """Rows (ids, n): phrases of 2 to ``longest`` words that occur ``least`` times or more in a group.

    ``docs`` has rows (key, group, number, text), ``words`` rows (group, word, id) of all words that frequent, with
    numbers of ``bits`` bits.  ``ids`` are the numbers of a phrase's words.  ``tokens`` is the number of all words."""
    shard_bits = min(bits, (tokens // SHARD_PHRASES).bit_length())
    blocked = in_blocks(docs, block_count(docs), "key").select("_block", "group", "number", "text")

    def distinct_words(table: pa.Table) -> pa.Table:
        found = _words_of_groups(table)
        _, first = np.unique(found.column("key").to_numpy(), return_index=True)
        block = pa.array(np.full(len(first), table.column("_block")[0].as_py(), np.int32))
        return found.take(pa.array(first)).select(["group", "word", "key"]).add_column(0, "_block", block)

    def count(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, ids = known.column("key").to_numpy().view(np.uint64), known.column("id").to_numpy()
        order = np.argsort(keys)
        keys, ids, found, pieces, ended = keys[order], ids[order], [], [], 0
        for lo, hi, words in _pieces(table.column("text")) if len(keys) else ():
            own = _keys(words, table.column("number"), lo, hi)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found.append(np.where(keys[at] == own, ids[at], -1))
            pieces.append(words.piece + ended)
            ended += len(words.data) + hi - lo
        numbers, piece = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found, pieces))
        rows = []
        for size in range(2, min(longest, len(numbers)) + 1):
            last = len(numbers) - size + 1
            whole = piece[:last] == piece[size - 1 :]
            for k in range(size):
                whole &= numbers[k : k + last] >= 0
            at, form = np.flatnonzero(whole), Permutation(size, bits)
            left, right, n = _summed(*form.of([numbers[at + k].astype(np.uint64) for k in range(size)]), None, form.right)
            inner = form.left - shard_bits
            shard, left = left >> np.uint64(inner), left & np.uint64((1 << inner) - 1)
            for a, b in zip(*_same(shard)):
                rows.append((size, int(shard[a]), write_filter(left[a:b], right[a:b], n[a:b], inner, form.right)))
        kinds = (("size", pa.int32()), ("shard", pa.int64()), ("filter", pa.binary()))
        return pa.table({c: pa.array([row[k] for row in rows], kind) for k, (c, kind) in enumerate(kinds)})

    def merge(table: pa.Table) -> pa.Table:
        size, shard = table.column("size")[0].as_py(), table.column("shard")[0].as_py()
        form = Permutation(size, bits)
        inner = form.left - shard_bits
        parts = [read_filter(data.as_buffer(), inner, form.right) for data in table.column("filter")]
        left, right, n = _summed(*(np.concatenate(x) for x in zip(*parts)), form.right)
        often = n >= least
        ids = np.column_stack(form.words(left[often] | np.uint64(shard << inner), right[often])).astype(np.int64)
        return pa.table({"ids": pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, pa.array(ids.ravel())), "n": n[often]})

    own = blocked.groupBy("_block").applyInArrow(distinct_words, "_block int, group string, word string, key long")
    known = own.join(words.select("group", "word", "id"), ["group", "word"]).select("_block", "key", "id")
    filters = blocked.groupBy("_block").cogroup(known.groupBy("_block")).applyInArrow(count, "size int, shard long, filter binary")
    return filters.groupBy("size", "shard").applyInArrow(merge, "ids array<long>, n long")


def _same(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of equal values."""
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))
    return first, np.append(first[1:], len(values))


def _with_text(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Rows (group, phrase, size, n): the words of ``ids``, joined by one space."""
    phrases, _ = materialize(phrases.withColumn("row", F.monotonically_increasing_id()), "frequent-phrases")
    each = phrases.select("row", F.posexplode("ids").alias("at", "id")).join(words.select("id", "group", "word"), "id")
    text = each.groupBy("row").agg(F.first("group").alias("group"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    return text.join(phrases, "row").select("group", F.array_join("words.word", " ").alias("phrase"), F.size("ids").alias("size"), "n")


def _part(first, length):
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, text: str = "text", key: str = "doc_id", group: str = "lang", least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """Each group's ``top`` phrases of 2 to 4 words: rows (group, rank, phrase, a, l, r, n, score).

    ``a`` is how often the phrase occurs in the group, ``least`` times or more.  Cut in two, its parts occur ``l`` and
    ``r`` times, and the score is 2,000,000 a / (l + r), rounded down, for the cut where that is least (ties: the
    earliest).  ``n`` counts all words of the group.  A phrase goes if a longer one of these that holds it occurs at
    least ``covered`` percent as often.  Ties in rank go to the more frequent phrase, then to the first by code point.

    Texts are lower-cased (A-Z only).  A phrase doesn't reach over . , ; : ! ? or a line end.  Null texts are empty, and
    null groups are named 'und'.  Repeated rows count each time.  Rows with a null key count too.  A table without such
    phrases gives an empty table.  Texts are held whole, in blocks of some megabytes or one longer text.
    """
    group_name = F.coalesce(F.col(group).cast("string"), F.lit("und"))
    docs = docs.select(F.col(key).alias("key"), group_name.alias("group"), F.xxhash64(group_name).alias("number"), F.coalesce(text, F.lit("")).alias("text"))
    counts, seen = materialize(count_words(docs), "word-counts", tokens=F.sum("n"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("all"))
    words, bits = number_words(counts.filter(F.col("n") >= least))
    found = _with_text(frequent_phrases(docs, words, bits, seen["tokens"] or 0, least), words)
    found, _ = materialize(found.withColumn("words", F.split("phrase", " ")), "phrases")
    known = found.select("group", "phrase", "n").union(words.select("group", F.col("word").alias("phrase"), "n"))
    cuts = found.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select("group", "phrase", "n", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(known.select("group", F.col("phrase").alias("first"), F.col("n").alias("l")), ["group", "first"])
    cuts = cuts.join(known.select("group", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["group", "rest"])
    score = F.expr("cast(n as decimal(19)) * 2000000 div (cast(l as decimal(19)) + r)")
    scored = cuts.groupBy("group", "phrase").agg(F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    longer = found.filter("size > 2").select("group", F.explode(inner).alias("phrase"), "n").groupBy("group", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["group", "phrase"], "left").filter(F.expr(f"longer is null or cast(longer as decimal(19)) * 100 < cast(a as decimal(19)) * {covered}"))
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.select("group", "phrase", "a", "cut.*").withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "group").select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score")
