"""Periodic runs against a slow version that tries every period at every place."""

import random

import numpy as np
import pytest

from cartlake.llm import periods
from tests.llm import corpus


def slow_runs(words):
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            stretch = words[i:j + q]
            if length >= max(6, 4 * q) and not any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q)):
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Units repeated some times, partly within each other, between random words."""
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 5) + [rng.choice("abx")]
        words += (unit * rng.randint(1, 8))[:rng.randint(1, 90)] + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 3))]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_slow_version(seed):
    rng = random.Random(seed)
    texts = [periodic_words(rng) for _ in range(30)]
    _, runs, collapsed = periods._collapse([" ".join(t).encode() for t in texts])
    for words, own, left in zip(texts, runs, collapsed, strict=True):
        assert own == slow_runs(words)
        gone = {i for start, length, q in own for i in range(start + q, start + length)}
        assert left == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_successors():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 50, 300)
    low = rng.integers(0, 300, 500)
    high = low + rng.integers(0, 301 - low)
    above = rng.integers(0, 50, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert periods.WaveletTree(values).successors(low, high, above).tolist() == expected


def test_odd_rows_and_long_text(spark):
    rows = [(t, i, "kept") for i, t in enumerate([*corpus.ODD_TEXTS, "x y " * 200_000, "Xy " * 3 + "xy", None])]
    docs = spark.createDataFrame(rows, "text string, runs long, other string")
    found = {r.collapsed: r for r in periods.collapse_runs(docs).collect()}
    assert found["word"].runs == [(0, 5000, 1)] and found["word"].n_words == 5000 and found["word"].other == "kept"
    assert found["x y"].runs == [(0, 400_000, 2)]
    assert found["Xy Xy Xy xy"].runs == [] and found[""].n_words == 0
    assert periods.collapse_runs(docs.limit(0)).count() == 0
