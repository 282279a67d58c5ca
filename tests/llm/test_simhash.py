import random

import numpy as np
import pytest
import xxhash

from cartlake.llm import simhash
from cartlake.llm.components import connected_components
from tests.llm.corpus import SCHEMA, documents, with_repeats


def roots_of(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(30)] + [
        (rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)] + [(-5, -7), (-7, -5), (400, 400)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = roots_of((a, b) for a, b in edges if a != b)
    assert {r.node: r.root for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rows = with_repeats(documents(5, n=150, longest=12))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), max_bits=12).collect()
    codes = [slow_fingerprint(r[1]) for r in rows]
    assert sorted((r.doc_id is None, r.doc_id, r.fingerprint % (1 << 64)) for r in found if r.doc_id is not None) == sorted(
        (False, r[0], c) for r, c in zip(rows, codes) if r[0] is not None)
    links = [(i, j) for i in range(len(rows)) for j in range(i, len(rows)) if bin(codes[i] ^ codes[j]).count("1") <= 12]
    roots = roots_of(links)
    least = {root: min((rows[i][0] for i in roots if roots[i] == root and rows[i][0] is not None), default=None) for root in set(roots.values())}
    assert sorted((r.fingerprint % (1 << 64), str(r.component_id)) for r in found) == sorted((codes[i], str(least[roots[i]])) for i in roots)
    assert len(least) < len(rows) - 20


@pytest.mark.parametrize("seed", range(5))
def test_tiles_connect_all_near_codes(seed):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = codes[rng.integers(0, 40, 1500)] ^ (np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64))
    codes = np.unique(np.concatenate((codes, near)))
    left, right = codes[::2].copy(), codes[1::2].copy()
    a, b = simhash.near_pairs(left, right, 3)
    assert len(a) < len(codes)
    expected = roots_of((int(x), int(y)) for x in left for y in right if int(x ^ y).bit_count() <= 3)
    assert roots_of(zip(a.tolist(), b.tolist())) == expected


def test_one_of_each_group_stays(spark):
    rows = with_repeats(documents(6, n=80))
    rows += [(None, f"number {i} of several texts without an id {i * i}", *rows[0][2:]) for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    codes = [slow_fingerprint(r[1]) for r in rows]
    roots = roots_of((a, b) for a in codes for b in codes if (a ^ b).bit_count() <= simhash.MAX_BITS)
    least = {}
    for row, code in zip(rows, codes):
        least[roots[code]] = min(least.get(roots[code], (True, 0)), (row[0] is None, row[0] or 0))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = [(roots[slow_fingerprint(r.text)], (r.doc_id is None, r.doc_id or 0)) for r in kept.collect()]
    assert sorted(found) == sorted(least.items())
    assert sum(no_id for no_id, _ in least.values()) > 3 and len({i for _, i in least.values()}) < len(least)


def test_both_texts_under_one_id_stay(spark):
    texts = ["the first of two texts that have nothing in common", "quite another one about fish, chips and vinegar"]
    docs = spark.createDataFrame([(7, t) for t in [*texts, texts[0]]], "doc_id long, text string")
    assert sorted(r.text for r in simhash.keep_one_of_each_group(docs).collect()) == sorted(texts)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.keep_one_of_each_group(empty).count() == 0
