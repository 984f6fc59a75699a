"""Collocations against plain counting, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aulanet.llm.collocations import Permutation, collocations, read_filter, write_filter

SCHEMA = "doc_id long, lang string, text string, phrase string"


def counted_plainly(rows, least=30, covered=80, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + s] for p, a in often.items() for s in range(2, len(p)) for i in range(len(p) - s + 1) if 100 * a >= covered * count[p[i : i + s]]}
        kept = []
        for p, a in often.items():
            score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up_rows():
    rnd = random.Random(2)
    common = ["New", "york", "é", "\U0001f600", "～", "the", "of", "a", "z9", "x-y"]
    rows = [(None, None, None, None), (0, "en", "", None), (0, "en", " ,, \n", None)]
    for k in range(400):
        words = [rnd.choice(common) if rnd.random() < 0.6 else f"r{rnd.randint(0, 2000)}" for _ in range(rnd.randint(1, 60))]
        if k % 3 == 0:
            words += ["new", "York", "city", "hall"][: rnd.randint(2, 4)]
        rows.append((k % 390, rnd.choice([None, "und", "en", "en", "de"]), "".join(w + rnd.choice([" ", "  ", " ", "\t", ", ", "\n"]) for w in words), "own"))
    return rows


@pytest.mark.parametrize("least, top", [(4, 2000), (30, 2)])
def test_same_as_plain_counting(spark, least, top):
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = counted_plainly(rows, least, top=top)
    assert len(want) > 2 and sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "en", "one two " * 20, None)], [(1, "en", "go. " * 40, None)]])
def test_nothing_frequent_gives_an_empty_table(spark, rows):
    assert collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 17, 21, 31])
@pytest.mark.parametrize("size", [2, 3, 4])
def test_filters_lose_nothing(bits, size):
    rnd, form = np.random.default_rng(bits), Permutation(size, bits)
    words = [rnd.integers(0, 1 << bits, 3000, dtype=np.uint64) for _ in range(size)]
    left, right = form.of(words)
    assert all((a == b).all() for a, b in zip(form.words(left, right), words))
    pairs = sorted(set(zip(left.tolist(), right.tolist())))
    assert len(pairs) == len(set(zip(*(w.tolist() for w in words))))
    left, right = (np.array(x, np.uint64) for x in zip(*pairs))
    n = rnd.choice([1, 1, 2, 70_000], len(pairs))
    for got, want in zip(read_filter(write_filter(left, right, n, form.left, form.right), form.left, form.right), (left, right, n)):
        assert (got == want).all()
