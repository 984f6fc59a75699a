"""The candidates of a vector search against windows that are counted one by one."""

import numpy as np
import pytest

from aulanet.llm.neighbours import SortedLines


@pytest.mark.parametrize("wanted", [1, 150, 399, 400])
def test_candidates_lie_in_enough_windows(wanted):
    rnd = np.random.default_rng(3)
    vectors = rnd.standard_normal((400, 8))
    vectors[50:60] = vectors[50]
    longest = np.sqrt((vectors**2).sum(1).max())
    index = SortedLines(vectors, longest, lines=16)
    points = np.column_stack((vectors / longest, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(1) / longest**2)))) @ index.lines
    for query in vectors[:20]:
        at, width = np.append(query / np.linalg.norm(query), 0) @ index.lines, 0.4
        while len(want := np.flatnonzero((np.abs(points - at) <= width).sum(1) >= 8)) < wanted:
            width *= 1.25
        assert index.candidates(query, wanted, 0.5).tolist() == (want.tolist() if wanted < 400 else list(range(400)))
