"""Benchmark passages in training text, found with a suffix automaton of the benchmark's words."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.text import map_texts
from cartlake.session import prepare, shared_dir

WINDOW = 10
MAX_COVERAGE = 0.5
#: Benchmark words in one automaton (about 160 bytes each in every task); more are searched one automaton after another.
AUTOMATON_WORDS = 500_000

#: Digits, letters and all bytes of other characters make words; ASCII capitals count as small letters.
_FOLD = bytes(b if b > 127 or chr(b) in string.digits + string.ascii_lowercase
              else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class PassageAutomaton:
    """Generalised suffix automaton over the words of many items.

    It knows every window of `window` consecutive words of an item, and an item
    of fewer words as one window.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        #: The only or first word that leads on from a state, and where it leads; other words are in `more`.
        self.word, self.to = array("i", [-1]), array("i", [0])
        self.more: dict[int, dict[int, int]] = {}
        self.link, self.length = array("i", [-1]), array("i", [0])
        coded = [(name, array("i", [self.ids.setdefault(w, len(self.ids)) for w in words])) for name, words in items if words]
        for _, word_ids in coded:
            state = 0
            for w in word_ids:
                state = self._extend(state, w)
        #: Windows that end at a state: words and the items they stand in.  States of one item alone share an entry.
        self.windows: list[dict[int, set[str]] | None] = [None] * len(self.link)
        several: set[int] = set()
        for name, word_ids in coded:
            size = min(window, len(word_ids))
            own = {size: {name}}
            state = 0
            for i, w in enumerate(word_ids):
                state = self.next(state, w)
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 < size:
                    continue
                held = self.windows[state]
                if held is None:
                    self.windows[state] = own
                elif held is not own:
                    if state not in several:
                        several.add(state)
                        held = self.windows[state] = {n: set(names) for n, names in held.items()}
                    held.setdefault(size, set()).add(name)
        self.shortest = min((min(window, len(w)) for _, w in coded), default=0)
        #: The nearest state with windows among a state and its suffixes; 0 if there is none.
        self.nearest = array("i", [0]) * len(self.link)
        for state in np.argsort(np.array(self.length), kind="stable")[1:].tolist():
            self.nearest[state] = state if self.windows[state] else self.nearest[self.link[state]]

    def next(self, state: int, word: int) -> int:
        """The state that a word leads to, or 0."""
        if self.word[state] == word:
            return self.to[state]
        return self.more[state].get(word, 0) if state in self.more else 0

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _add(self, length: int, link: int) -> int:
        for column, value in ((self.word, -1), (self.to, 0), (self.length, length), (self.link, link)):
            column.append(value)
        return len(self.link) - 1

    def _copy(self, state: int, word: int, old: int) -> int:
        """Split off the suffixes of `old` that also end after `state`."""
        new = self._add(self.length[state] + 1, self.link[old])
        self.word[new], self.to[new] = self.word[old], self.to[old]
        if old in self.more:
            self.more[new] = dict(self.more[old])
        self.link[old] = new
        while state >= 0 and self.next(state, word) == old:
            self._lead(state, word, new)
            state = self.link[state]
        return new

    def _extend(self, state: int, word: int) -> int:
        known = self.next(state, word)
        if known:
            return known if self.length[known] == self.length[state] + 1 else self._copy(state, word, known)
        new = self._add(self.length[state] + 1, 0)
        while state >= 0 and not self.next(state, word):
            self._lead(state, word, new)
            state = self.link[state]
        if state >= 0:
            known = self.next(state, word)
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._copy(state, word, known)
        return new

    def _known_runs(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Stretches of benchmark words that are long enough for a window; no match reaches over another word."""
        ids = np.array([self.ids.get(w, -1) for w in words], dtype=np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                yield start, ids[start:end].tolist()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal stretches [start, end) of words covered by windows, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest:
            return spans, items
        for start, ids in self._known_runs(words):
            state = matched = 0
            for end, w in enumerate(ids, start + 1):
                following = self.next(state, w)
                while state and not following:
                    state = self.link[state]
                    matched = self.length[state]
                    following = self.next(state, w)
                if following:
                    state, matched = following, matched + 1
                if matched < self.shortest:
                    continue
                longest, at = 0, self.nearest[state]
                while at:
                    for size, names in self.windows[at].items():
                        if size <= matched:
                            longest = max(longest, size)
                            items |= names
                    at = self.nearest[self.link[at]]
                if longest:
                    begin = end - longest
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append((begin, end))
        return spans, items


def _automata(items: DataFrame, window: int) -> Iterator[PassageAutomaton]:
    """Automata of at most about AUTOMATON_WORDS words each, so that neither the driver nor a task holds all items."""
    held: list[tuple[str, list[bytes]]] = []
    size = 0
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where(F.col("text").isNotNull())
    for row in named.toLocalIterator():
        words = words_of(row.text.encode())
        if held and size + len(words) > AUTOMATON_WORDS:
            yield PassageAutomaton(held, window)
            held, size = [], 0
        held.append((row.item, words))
        size += len(words)
    yield PassageAutomaton(held, window)


def _char_spans(text: bytes, words: list[bytes], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches in characters of the text."""
    if not spans:
        return []
    folded = np.frombuffer(text.translate(_FOLD), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], folded != 32, [0])))).reshape(-1, 2)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
    return [(int(chars[edges[a, 0]]), int(chars[edges[b - 1, 1]])) for a, b in spans]


SPAN = "struct<start: long, end: long, from: long, to: long>"


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """Put n_words, spans and items in the place of the text of `docs` (or beside it).

    `items` (item_id, text) are benchmark items; a word of a document is covered
    if it lies in an occurrence of `window` consecutive words of an item, or of
    a whole item that has fewer.  spans are covered stretches in words
    [start, end) and characters [from, to); stretches from different automata
    may overlap.  items are the ids, as text, of items found.  Null texts and
    items have no words.
    """
    shared_dir(prepare(docs.sparkSession))
    found, n = docs, 0
    for n, automaton in enumerate(_automata(items, window), 1):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def search(texts: list[bytes], shared=shared) -> list[tuple]:
            rows = []
            for text in texts:
                words = words_of(text)
                spans, names = shared.value.find(words)
                rows.append((len(words), [dict(zip(("start", "end", "from", "to"), (*s, *c)))
                                          for s, c in zip(spans, _char_spans(text, words, spans))], sorted(names)))
            return list(zip(*rows))

        if n > 1:  # one automaton in memory at a time
            found = found.checkpoint()
        found = map_texts(found, search, f"n_words_{n} long, spans_{n} array<{SPAN}>, items_{n} array<string>", keep_text=True)
    own = [f"{c}_{i}" for i in range(1, n + 1) for c in ("n_words", "spans", "items")]
    return found.select(
        *[c for c in found.columns if c not in own and (keep_text or c != "text")], F.col("n_words_1").alias("n_words"),
        F.array_sort(F.concat(*[f"spans_{i}" for i in range(1, n + 1)])).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*[f"items_{i}" for i in range(1, n + 1)]))).alias("items"))


def covered_words(spans: str = "spans") -> Column:
    """Words that lie in any of the spans, which are sorted by their start."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The rows and columns of `docs` with benchmark passages cut out of their texts.

    Rows go of which the passages cover more than `max_coverage` of the words.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = find_passages(rows, items, window, keep_text=True)
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    cut = F.aggregate(F.col("spans"), start, lambda a, s: F.struct(
        F.concat(a["text"], F.substring(F.col("text"), a["end"] + 1, F.greatest(F.lit(0), s["from"] - a["end"]))).alias("text"),
        F.greatest(a["end"], s["to"]).alias("end")),
        lambda a: F.concat(a["text"], F.substring(F.col("text"), a["end"] + 1, F.length("text"))))
    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(cut)
    return found.where(covered_words() <= max_coverage * F.col("n_words")).select(
        *[(clean if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
