"""Periodic runs against a search that compares every word with every later one, on texts made up here."""

import random

import numpy as np
import pytest

from aulanet.llm.periodic_runs import find_periodic_runs, inverse_transform, run_digests, transform
from test_corpus_operators import words_of

SCHEMA = "doc_id long, text string, runs string"


def every_run(words, least=12):
    """(start, length, smallest period) of all runs, and the words left when each is cut to its first period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j - i + period >= least:
                found.setdefault((i, j - i + period), period)
            i = max(i + 1, j)
    gone = {k for (start, length), period in found.items() for k in range(start + period, start + length)}
    return sorted((*run, period) for run, period in found.items()), " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    """Texts of few different words, many with a repeated stretch, and odd ones."""
    rnd = random.Random(3)
    texts = [None, "", " \n\t ", "one", "la " * 11, "la " * 12, " é " * 40, "a b c " * 9 + "a b"]
    for _ in range(150):
        words = [rnd.choice(["a", "b", "é", "dd", "."][: rnd.randint(1, 5)]) for _ in range(rnd.choice([5, 40, 120]))]
        a, p = rnd.randrange(len(words)), rnd.randint(1, 30)
        if rnd.random() < 0.7:
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return texts


def test_transform_multiplies_exactly():
    rnd = np.random.default_rng(0)
    for size in (2, 4, 64):
        a, b = rnd.integers(0, 2**31 - 2**28, (2, 3, size), dtype=np.uint64)
        prime = 15 * 2**27 + 1
        got = inverse_transform(transform(a % prime) * transform(b % prime) % prime)
        for x, y, z in zip(a, b, got):
            want = [sum(int(x[i]) * int(y[(k - i) % size]) for i in range(size)) % prime for k in range(size)]
            assert z.tolist() == want


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate([*texts, texts[9]])] + [(None, "x " * 30, None)], SCHEMA)
    rows = find_periodic_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = words_of([*texts, texts[9]][row.doc_id] if row.doc_id is not None else "x " * 30)
        runs, collapsed = every_run(words)
        assert ([tuple(r) for r in row.runs], row.collapsed, row.n_words) == (runs, collapsed, len(words)), row.doc_id


def test_long_text_of_one_word_and_a_late_long_period(spark):
    rnd = random.Random(1)
    part = [f"w{rnd.randint(0, 10**6)}" for _ in range(20_000)]
    docs = spark.createDataFrame([(1, "na " * 100_000, None), (2, " ".join([f"v{k}" for k in range(500)] + part + part), None)], SCHEMA)
    one, two = run_digests(find_periodic_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (1, 0, 100_000, 1, 100_000_000)
    assert (two.n_runs, two.start, two.length, two.period) == (1, 500, 40_000, 20_000)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_no_words_give_no_runs(spark, rows):
    got = run_digests(find_periodic_runs(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [(0, None, None, None, None)] * len(rows)
