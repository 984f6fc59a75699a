"""A quality classifier for documents that learns from weak labels.

Simple labellers look at each document: some for junk (shouting, symbols, repetition,
tables of loose words), some for abuse (words and word beginnings that mark documents
labelled as toxic).  They overlap and they err.  Expectation-maximisation estimates from
their votes over all documents how often each is right, and from that how likely each
pattern of votes means a bad document.  These posterior labels train a linear scorer on
hashed words, which then judges every document.

Junk and abuse are told apart by two such models, as a document can be fine in one respect
and bad in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.llm.words import Members, Words, counted, mix, slices

EXAMPLES = 10_000
TRAINING = 10_000
TERMS = 20_000
LEAST_SEEN = 5
STEM_BYTES = 5
STEPS = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
_WEIGHTS = 1 << 18

_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_LOWER = np.zeros(256, np.int64)
_LOWER[97:123] = 1
_ALNUM = np.zeros(256, np.int64)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_MARKS = np.zeros(256, np.int64)
_MARKS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-?()"]] = 1

#: Votes for junk: a signal's name and the value from which it speaks.
JUNK = {"shouting": 0.6, "symbols": 0.06, "loose_symbols": 0.08, "trailing_symbols": 0.1, "repetition": 0.6, "echo": 0.3}
ABUSE = ("word", "stem", "several")
#: Signals that say nothing of a text of a few words: a name in capitals or a word said twice is no junk there.
NEED_LENGTH = [list(JUNK).index(name) for name in ("shouting", "repetition", "echo")]


def signals(words: Words) -> np.ndarray:
    """Each document's share of capitals among ASCII letters, of symbols among its bytes, of words
    without letters or digits, of words that end in a symbol, of words that occurred before, and of words equal to the last one."""
    total = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[words.data])))[words.offsets])
    n, rows = np.diff(words.splits), len(words.offsets) - 1
    hashes = words.hashes()
    letters = np.concatenate(([0], np.cumsum(_ALNUM[words.data])))
    loose = np.bincount(words.row[letters[words.end] == letters[words.start]], minlength=rows)
    trailing = np.bincount(words.row, _MARKS[words.data[words.end - 1]], minlength=rows)
    distinct, _ = counted(hashes >> np.uint64(24) | words.row.astype(np.uint64) << np.uint64(40))
    distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=rows)
    echo = np.bincount(words.row[1:][(hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])], minlength=rows)
    upper, marks = total(_UPPER), total(_MARKS)
    some = np.maximum(n, 1)
    shares = np.column_stack((upper / np.maximum(upper + total(_LOWER), 1), marks / np.maximum(np.diff(words.offsets), 1), loose / some, trailing / some, 1 - distinct / some, echo / some))
    shares[np.ix_(n < 8, NEED_LENGTH)] = 0  # too short to tell
    return shares


def terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct word and word beginning of each document; ``words`` in lower case.
    Hashes have 44 bits, the lowest of which tells beginnings from words."""
    long = words.end - words.start > STEM_BYTES
    stems = words.ranges.of(words.start[long], words.start[long] + STEM_BYTES)
    letters = words.end - (words.data[words.end - 1] < 48)  # without a closing mark
    whole = words.ranges.of(words.start, np.maximum(letters, words.start + 1))
    both = np.concatenate((whole >> np.uint64(20) & ~np.uint64(1), stems >> np.uint64(20) | np.uint64(1)))
    both |= np.concatenate((words.row, words.row[long])).astype(np.uint64) << np.uint64(44)
    both, _ = counted(both)
    return (both >> np.uint64(44)).astype(np.int64), both & np.uint64((1 << 44) - 1)


def marked_terms(examples: DataFrame, text: str, flag: str, most: int = TERMS) -> np.ndarray:
    """Terms that are at least 20 times as frequent in flagged examples as in others, up to ``most``."""

    def count(batches):
        for batch in batches:
            flagged = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for bad in (True, False):
                found = [terms(words)[1] for _, _, words in slices(batch.column(0).filter(pa.array(flagged == bad)), lower=True)]
                term, n = counted(np.concatenate([np.zeros(0, np.uint64), *found]))
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n * bad), pa.array(n * (not bad))], ["term", "bad", "good"])

    examples = examples.select(text, F.coalesce(F.col(flag).cast("boolean"), F.lit(False)).alias("flag"))
    sizes = {r["flag"]: r["n"] for r in examples.groupBy("flag").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True):
        return np.zeros(0, np.uint64)
    lift = F.col("bad") / sizes[True] / ((F.col("good") + 0.5) / (sizes.get(False, 0) + 1))
    total = examples.mapInArrow(count, "term long, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    best = total.filter((F.col("bad") >= max(3, sizes[True] // 200)) & (lift >= 20)).orderBy(lift.desc(), "term").limit(most).select("term")
    return np.array([r[0] for r in best.collect()], np.int64).view(np.uint64)


def votes(words: Words, lower: Words, marked: Members) -> np.ndarray:
    """Each document's pattern of votes for junk and for abuse, as bits of two columns."""
    junk = (signals(words) >= np.array(list(JUNK.values()))) @ (1 << np.arange(len(JUNK)))
    row, term = terms(lower)
    hit = marked.have(term) if len(marked) else np.zeros(len(term), bool)
    stem = (term & np.uint64(1)).astype(bool)
    word, stems = (np.bincount(row[hit & kind], minlength=len(junk)) for kind in (~stem, stem))
    abuse = np.column_stack((word > 0, stems > 0, word + stems > 2)) @ (1 << np.arange(len(ABUSE)))
    return np.column_stack((junk, abuse))


def label_model(patterns: dict[int, int], labellers: int, rounds: int = 100) -> np.ndarray:
    """The probability that a document is bad, for each pattern of votes, from how many documents have it.

    Each labeller has a rate of votes for bad and one for good documents.  They start from the view
    that a document with a vote is bad."""
    bits = (np.arange(1 << labellers)[:, None] >> np.arange(labellers) & 1).astype(float)
    n = np.array([patterns.get(k, 0) for k in range(1 << labellers)], float)
    bad = np.where(bits.any(1), 0.9, 0.01)
    for _ in range(rounds):
        sides = []
        for side in (bad, 1 - bad):
            weight = (n * side).sum()
            rate = ((n * side) @ bits + 0.01) / (weight + 1)
            sides.append(np.log(weight + 1) + bits @ np.log(rate) + (1 - bits) @ np.log(1 - rate))
        bad = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -50, 50)))
    return bad


def _features(words: Words, lower: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row and hashed feature for each scorer: the steps that each document's signals reach for junk, its terms for abuse."""
    shares = signals(words)
    reached, step = np.nonzero((shares[:, :, None] >= STEPS).reshape(len(shares), -1))
    return [(row, (mix(feature.astype(np.uint64)) % np.uint64(_WEIGHTS)).astype(np.int64)) for row, feature in ((reached, step), terms(lower))]


def fit_scorer(row: np.ndarray, feature: np.ndarray, target: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Weights, the last one the constant, of a logistic scorer for soft labels, by adaptive gradient steps."""
    often = np.bincount(feature, minlength=_WEIGHTS) >= LEAST_SEEN  # rarer features say more about their documents than about the label
    row, feature = row[often[feature]], feature[often[feature]]
    weights, seen = np.zeros(_WEIGHTS + 1), np.full(_WEIGHTS + 1, 1e-8)
    size = np.maximum(np.bincount(row, minlength=len(target)), 1) ** 0.5
    for _ in range(rounds):
        score = np.bincount(row, weights[feature], minlength=len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(feature, (error / size)[row], minlength=_WEIGHTS), error.sum()) / len(target) + decay * weights / len(target)
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def judge_documents(docs: DataFrame, examples: DataFrame | None = None, text: str = "text", key: str = "doc_id", flag: str = "toxic", n_examples: int = EXAMPLES, n_training: int = TRAINING) -> DataFrame:
    """The documents with columns ``junk`` and ``abuse``, the scores from 0 to 1, and ``keep``: both are below a half.

    ``examples`` (key, flag) marks some documents as abusive; about ``n_examples`` of them, chosen
    by a hash of the key, teach the abuse labellers their terms.  Without examples no document counts
    as abusive.  Votes are counted over all documents.  The scorer trains on about ``n_training``
    documents chosen in the same way.  Null and empty texts get the scores of a text without words;
    equal texts get equal scores.  Columns of the three names are replaced.
    """
    docs = docs.drop("junk", "abuse", "keep")
    total, place = docs.count(), F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    marked = np.zeros(0, np.uint64)
    if examples is not None:
        known = examples.select(F.col(key), F.col(flag).alias("_flag")).filter(place < (1 << 30) * n_examples // max(n_examples, examples.count()))
        # about n_examples rows, whatever the table's size
        marked = marked_terms(docs.select(key, text).join(F.broadcast(known), key), text, "_flag")
    members = Members(marked)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (_, _, words), (_, _, lower) in zip(slices(batch.column(0)), slices(batch.column(0), lower=True)):
                pattern, n = counted(votes(words, lower, members) @ np.array([1, 1 << 16]))
                yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])

    counts = docs.select(text).mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).collect()  # at most 512 patterns
    models = []
    for shift, labellers in ((0, len(JUNK)), (16, len(ABUSE))):
        patterns: dict[int, int] = {}
        for pattern, n in counts:
            own = pattern >> shift & 0xFFFF
            patterns[own] = patterns.get(own, 0) + n
        models.append(label_model(patterns, labellers))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, labels, at = ([], []), [], 0
        for batch in batches:
            for (lo, hi, words), (_, _, lower) in zip(slices(batch.column(0)), slices(batch.column(0), lower=True)):
                for own, (row, feature) in zip(found, _features(words, lower)):
                    own.append(np.stack((row + at, feature)).astype(np.int32))
                labels.append(votes(words, lower, members))
                at += hi - lo
        if at:
            labels = np.concatenate(labels)
            for own, model in enumerate(models):
                row, feature = np.concatenate(found[own], axis=1)
                yield pa.RecordBatch.from_pydict({"model": pa.array([own], pa.int32()), "weights": [fit_scorer(row, feature, model[labels[:, own]]).astype("<f4").tobytes()]})

    sample = docs.filter(place < (1 << 30) * n_training // max(n_training, total)).select(text).repartition(1)
    fitted = dict(sample.mapInArrow(fit, "model int, weights binary").collect())  # two arrays of fixed length
    weights = np.array([np.frombuffer(fitted[k], "<f4") if k in fitted else np.zeros(_WEIGHTS + 1, np.float32) for k in range(2)])
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text))
            for (lo, hi, words), (_, _, lower) in zip(slices(texts), slices(texts, lower=True)):
                found = [1 / (1 + np.exp(-np.clip(np.bincount(row, w[feature], minlength=hi - lo) + w[-1], -30, 30))) for w, (row, feature) in zip(weights, _features(words, lower))]
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, *map(pa.array, found), pa.array((found[0] < 0.5) & (found[1] < 0.5))], [*names, "junk", "abuse", "keep"])

    schema = T.StructType([*docs.schema.fields, T.StructField("junk", T.DoubleType()), T.StructField("abuse", T.DoubleType()), T.StructField("keep", T.BooleanType())])
    return docs.mapInArrow(score, schema)
