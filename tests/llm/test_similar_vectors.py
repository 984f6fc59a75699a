"""Near-duplicate vectors against a comparison of all pairs, on vectors made up here."""

import numpy as np
import pytest

from aulanet.llm import similar_vectors
from aulanet.llm.similar_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


def compared_plainly(rows, cosine=0.95):
    """vec_id -> (number of links, component), comparing every pair."""
    sound = {k: np.array(v, np.float32).astype(float) for k, v, _ in rows if v is not None and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(sound))
    units = np.array([sound[k] / np.linalg.norm(sound[k]) for k in ids])
    near = units @ units.T >= cosine
    least = ids.copy()
    while True:
        new = np.array([least[row].min() for row in near])
        if (new == least).all():
            break
        least = new
    out = {k: (0, k) for k, _, _ in rows}
    return out | {int(k): (int(n) - 1, int(c)) for k, n, c in zip(ids, near.sum(1), least)}


def made_up_vectors(count=3000):
    """Random vectors, chains and groups of near copies, equal ones, and odd ones."""
    rnd = np.random.default_rng(4)
    rows = rnd.standard_normal((count, 24))
    for k in range(0, count // 2):
        rows[k] = rows[count - 1 - k % 150] + rnd.standard_normal(24) * rnd.choice([0.02, 0.15, 0.25, 0.3])
    rows[10:60] = rows[9]
    rows[60:70] = rows[9] * 2
    odd = [None, [], [0.0] * 24, [float("nan"), *[1.0] * 23], [float("inf"), *[1.0] * 23], [None, *[1.0] * 23], [1.0, 2.0], [1.0, 2.0]]
    rows = [(k, [float(x) for x in row], "own") for k, row in enumerate(rows)]
    return rows + [(count + k, v, None) for k, v in enumerate(odd)]


@pytest.mark.parametrize("part_rows", [similar_vectors.PART_ROWS, 20])
def test_finds_nearly_all_links_and_no_others(spark, monkeypatch, part_rows):
    monkeypatch.setattr(similar_vectors, "PART_ROWS", part_rows)
    rows = made_up_vectors()
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    want = compared_plainly(rows)
    want |= {3006: (1, 3006), 3007: (1, 3006)}  # two equal ones of another length
    assert len(got) == len(rows)
    assert all(got[k].n_links <= n for k, (n, _) in want.items())
    links = sum(n for n, _ in want.values())
    assert links > 10_000 and sum(r.n_links for r in got.values()) >= 0.99 * links
    assert np.mean([got[k].component_id == c for k, (_, c) in want.items()]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("rows", [[], [(5, None, None)], [(5, [1.0, 0.0], None)], [(5, [1.0, 0.0], None), (4, [2.0, 0.0], None), (6, [0.0, 1.0], None)]])
def test_few_vectors(spark, rows):
    got = sorted(tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    want = [(4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)] if len(rows) == 3 else [(k, 0, k, True) for k, _, _ in rows]
    assert got == want
