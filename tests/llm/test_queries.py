"""The queries over a folder of small tables against plain Python: counts, digests and held-out rows."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
import xxhash

from cartlake.llm import queries
from tests.llm import corpus


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents made up for the tests, some sharing passages, and benchmark items taken from them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = corpus.documents(seed=21, n=70, longest=120)
    items = [("i1", " ".join(words_of(docs[3][1])[:14])), ("i2", "C, the OF a"), ("i10", None), ("i3", "nowhere to be found in any of these made up texts at all")]
    spark.createDataFrame(docs, corpus.SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [(r[0], r[1]) for r in docs], items


def test_repeated_passages(spark, tables):
    folder, docs, _ = tables
    texts = {d: words_of(t) for d, t in docs}
    windows = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    expected = set()
    for d, words in texts.items():
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.add((d, len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert any(n for _, _, n, _ in expected)
    assert {tuple(r) for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_benchmark_leaks(spark, tables):
    folder, docs, items = tables
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = set()
    for d, text in docs:
        words, hit, found = split(text), set(), set()
        for name, item in items:
            wanted = split(item)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(name)
        expected.add((d, len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)))
    assert any(r[-1] for r in expected)
    assert {tuple(r) for r in queries.benchmark_leaks(spark, folder).collect()} == expected


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    prints = {}
    for d, text in docs:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:  # as often as any chain can be long
        step = {d: min(root[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
        if step == root:
            break
        root = step
    found = {tuple(r) for r in queries.near_duplicates(spark, folder).collect()}
    assert found == {(d, f"{p:016x}", root[d]) for d, p in prints.items()}


def test_held_out_documents(spark, tables):
    folder, docs, _ = tables
    remainder = lambda d, n: zlib.crc32(str(d).encode()) % n == 2
    languages = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in languages} == {d: remainder(d, 4) for d, _ in docs}
    assert {r.lang_pred for r in languages if not any(c.isalpha() for c in dict(docs)[r.doc_id] or "")} == {"und"}
    assert {r.doc_id: r.held_out for r in queries.text_likelihoods(spark, folder).collect()} == {d: remainder(d, 7) for d, _ in docs}
