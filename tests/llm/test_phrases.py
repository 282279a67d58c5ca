"""Phrase mining against a slow version that counts every phrase in plain Python."""

import re
from collections import Counter

import pytest

from cartlake.llm import phrases
from tests.llm import corpus


def slow_collocations(rows, min_count, top, percent):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if n >= min_count and len(p) > 1}
        inside = {}
        for p, n in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(n, inside.get(p[i:i + size], 0))
        scored = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) < percent * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("min_count, top, percent", [(1, 2000, 80), (3, 2000, 80), (2, 7, 50), (5, 100, 100)])
def test_collocations_equal_slow_version(spark, min_count, top, percent):
    rows = corpus.with_repeats(corpus.documents(seed=min_count, n=80))
    docs = spark.createDataFrame(rows, corpus.SCHEMA).repartition(3)
    found = phrases.collocations(docs, min_count, top, percent)
    assert {tuple(r) for r in found.collect()} == slow_collocations([(r[1], r[2]) for r in rows], min_count, top, percent)


def test_no_texts_and_clashing_columns(spark):
    empty = spark.createDataFrame([], corpus.SCHEMA)
    assert phrases.collocations(empty).count() == 0
    rows = [(i, "never mind the gap", None, i, i) for i in range(30)]
    docs = spark.createDataFrame(rows, "n long, text string, lang string, word long, at long")
    assert [(r.lang, r.phrase, r.a, r.score) for r in phrases.collocations(docs).collect()] == [("und", "never mind the gap", 30, 1_000_000)]
