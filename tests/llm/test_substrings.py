import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import substrings
from tests.llm.corpus import SCHEMA, documents, with_repeats


def brute_force(rows, window):
    texts = [(r[1] or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for row, words in zip(rows, texts):
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        out.append((row[0], len(words), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [1, 4, 7])
def test_every_repeated_window_goes(spark, window, monkeypatch):
    rows = with_repeats(documents(window))
    monkeypatch.setattr(substrings, "HASHED_BYTES", 300)  # many pieces, so that repeats meet in the buckets
    monkeypatch.setattr(substrings, "COMPARED_BYTES", 100 * window)  # more buckets than partitions
    found = substrings.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), window)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, window)


def test_windows_with_the_same_hash_are_told_apart_by_the_second(monkeypatch):
    """All first hashes are forced to be the same; only the two places of "a b c" are alike."""
    monkeypatch.setattr(substrings, "_BYTE_VALUES", np.zeros(256, np.uint64))
    texts = pa.array([b"a b c d", b"x a b c", b"p q r s t"], pa.large_binary())
    hashes, checks, owner, place = substrings.window_hashes(texts, 3)
    assert len(set(hashes.tolist())) == 1 and len(hashes) == 7
    order, same = substrings._together(hashes, checks)
    (at,) = np.flatnonzero(same)
    assert [(owner[i], place[i]) for i in sorted(order[at:at + 2])] == [(0, 0), (1, 1)]


def test_hashing_takes_little_memory_beside_the_texts():
    texts = pa.array([b"some plain words of one long text " * 30_000] * 4, pa.large_binary())
    substrings._powers.cache_clear()
    tracemalloc.start()
    substrings.window_hashes(texts)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 40 << 20 and peak < 200 << 20


def test_no_rows(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
