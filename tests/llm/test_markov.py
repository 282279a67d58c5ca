"""The hidden Markov model against sums over all state sequences, word counts in plain Python, and held-out texts."""

import math
from collections import Counter
from itertools import product

import numpy as np

from cartlake.llm import markov
from tests.llm import corpus


def small_model(monkeypatch, states=3, classes=5):
    monkeypatch.setattr(markov, "STATES", states)
    monkeypatch.setattr(markov, "CLASSES", classes)
    rng = np.random.default_rng(3)
    normal = lambda x: x / x.sum(axis=-1, keepdims=True)
    return markov.Model(normal(rng.random(states)), normal(rng.random((states, states))),
                        np.vstack((normal(rng.random((states, classes))).T, np.ones(states))))


def test_recursions_equal_sums_over_all_paths(monkeypatch):
    model = small_model(monkeypatch)
    texts = [[0, 4, 2, 2, 5], [1], [3, 3, 0, 1]]
    sizes = np.array(list(map(len, texts)))
    classes, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
    totals, first, moves, emitted = [], np.zeros(3), np.zeros((3, 3)), np.zeros((6, 3))
    for text in texts:
        paths = {}
        for path in product(range(3), repeat=len(text)):
            chance = model.first[path[0]] * math.prod(model.follow[a, b] for a, b in zip(path, path[1:]))
            paths[path] = chance * math.prod(model.emit[c, s] for c, s in zip(text, path))
        totals.append(sum(paths.values()))
        for path, chance in paths.items():
            weight = chance / totals[-1]
            first[path[0]] += weight
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight
            for c, s in zip(text, path):
                emitted[c, s] += weight
    assert np.allclose(markov.log_likelihood(classes, starts, sizes, model), np.log10(totals))
    expected = np.concatenate((first, moves.ravel(), emitted[:-1].ravel()))
    assert np.allclose(markov.expected_counts(classes, starts, sizes, model), expected, atol=1e-5)


def test_counts_and_base_score(spark):
    rows = [(r[0], None if r[0] is None else r[0] % 4 == 1, r[1], "x") for r in corpus.with_repeats(corpus.documents(seed=4))]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string, n string").repartition(3)
    split = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for _, held, text, _ in rows if not held for w in split(text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((doc_id or -1, len(split(text)), sum(w in counts for w in split(text)), n,
                       round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(text)), 6)) for doc_id, _, text, _ in rows)
    found = markov.score_texts(docs).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_chances_of_one_word_add_up(spark):
    """All known words, each alone, and one unknown word have a total chance of one; so have the base scores."""
    known = [f"w{i}" for i in range(40)]
    rows = [(0, False, " ".join(known[i % 40] for i in range(j, j * 7 % 400))) for j in range(1, 40)]
    rows += [(1, True, w) for w in known] + [(1, True, "never"), (2, True, "")]
    scores = markov.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).where("doc_id > 0").collect()
    end = next(r for r in scores if r.doc_id == 2)
    assert math.isclose(sum(10 ** r.base_score for r in scores if r.doc_id == 1) / 10 ** end.base_score + 10 ** end.base_score, 1, rel_tol=1e-9)
    assert sum(10 ** r.score for r in scores) < 1


def test_held_out_texts_are_likelier_than_by_counts(spark):
    """Made-up texts in two languages without common words: the model has to find them by itself."""
    rng = np.random.default_rng(5)
    rows = [(i, i % 5 == 0, " ".join(f"{'ab'[i % 2]}{min(rng.zipf(1.5), 300)}" for _ in range(60))) for i in range(400)]
    found = markov.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).where("held_out").collect()
    assert sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found) > 0.2


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, held_out boolean, text string"
    assert markov.score_texts(spark.createDataFrame([], schema)).count() == 0
    only = markov.score_texts(spark.createDataFrame([(1, True, "a b")], schema)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score, round(only.score, 9)) == (3, 0, 0, 0.0, 0.0)
