"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
edges marked) of a language, most frequent first.  A text gets the language
whose profile is nearest by out-of-place distance: the mean difference between
an n-gram's rank in the text and in the profile, where an n-gram that the
profile lacks counts as a whole profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.text import map_texts, pieces, utf8

PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Characters handled at once; a longer text is cut at white space, which no n-gram spans.
SPAN = 1 << 20
#: Distinct n-grams a task holds per language before it hands its counts on.
HELD_GRAMS = 1 << 20
EDGE = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _spans(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SPAN:
        end = next((i for i in range(start + SPAN, len(text)) if text[i].isspace()), len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams of a text, 21 bits a character."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    letter = np.concatenate(([False], _letters()[points], [False]))
    marked = np.full(len(points) + 2, EDGE, dtype=np.uint64)
    marked[1:-1][letter[1:-1]] = points[letter[1:-1]]
    letter[1:] |= letter[:-1]  # keep the first of a run of other characters: the edge after a word
    letter[0] = True
    x = marked[letter]
    pairs = x[:-1] << np.uint64(21) | x[1:]
    triples = (pairs[:-1] << np.uint64(21) | x[2:])[x[1:-1] != EDGE]
    return np.concatenate((x[x != EDGE], pairs, triples))


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of some texts together, ascending, and how often each occurs."""
    found = [np.unique(_grams(span), return_counts=True) for text in texts for span in _spans(text)]
    return found[0] if len(found) == 1 else _merged(found)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(lang: str) -> pa.RecordBatch:
        codes, counts = _merged(held.pop(lang))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
            names=["lang", "gram", "n"])

    for batch in batches:
        for piece in pieces(batch, "text", SPAN):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(piece.column("lang").to_pylist(), utf8(piece.column("text"))):
                by_lang.setdefault(lang, []).append(text.decode())
            for lang, texts in by_lang.items():
                # No n-gram spans white space, so the texts can be counted as one.
                held.setdefault(lang, []).append(gram_counts(["\n".join(texts)]))
                if len(held[lang]) >= 16:
                    held[lang] = [_merged(held[lang])]
                    if len(held[lang][0][0]) > HELD_GRAMS:
                        yield rows(lang)
    for lang in list(held):
        yield rows(lang)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Rank-order profile of every language in `labelled` (text, lang).

    Rows without text or language teach nothing.  Returns lang, gram, rank
    (from 0); n-grams of equal frequency rank by their code.
    """
    known = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = known.mapInArrow(_count_by_language, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order) - 1)
    return ranked.where(F.col("rank") < size).select("lang", "gram", "rank")


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Replace `text` by `lang_pred` and `score` (one minus the mean distance, 0 to 1).

    A null text, one without letters, and any text when no profile was learned
    give `und` and 0.  Of equally near languages the first by name wins.  The
    profiles (at most `size` rows a language) go to every task.
    """
    rows = profiles.collect()
    langs = sorted({r.lang for r in rows})
    known = np.array(sorted({r.gram for r in rows}), dtype=np.uint64)
    ranks = np.full((len(known), len(langs)), -1, dtype=np.int32)
    for r in rows:
        ranks[np.searchsorted(known, np.uint64(r.gram)), langs.index(r.lang)] = r.rank

    def nearest(text: bytes) -> tuple[str, float]:
        codes, counts = gram_counts([text.decode()])
        if not langs or not len(codes):
            return UNDETERMINED, 0.0
        top = codes[np.argsort(-counts, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        theirs = np.where((known[at] == top)[:, None], ranks[at], -1)
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None]))
        mean = apart.mean(axis=0) / size
        best = int(np.argmin(mean))
        return langs[best], float(1 - mean[best])

    return map_texts(docs, lambda texts: list(zip(*map(nearest, texts))), "lang_pred string, score double")
