"""Passages that repeat one unit over and over, by internal pattern matching.

A run is a stretch of words with a smallest period q that fills it at least four
times.  Blocks of B = 1, 2, 4, ... words begin at every half block.  If B is the
power of two from q up, some block lies in the run together with its next
occurrence, which is exactly q words on.  So each block asks for its next
occurrence within the B words behind its start: the occurrences of a block are
an interval of the suffix array, and a wavelet tree over that array finds the
smallest position in it above the block's own.  Blocks in a row with the same
answer form a progression; it gives the period, and the run up to less than half
a block at either end, which is then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from cartlake.llm.text import map_texts

#: A run holds its unit so many times, and so many words.
MIN_REPEATS, MIN_WORDS = 4, 6


class WaveletTree:
    """Counts and order statistics over any range of a sequence of numbers, one bit vector for each binary digit."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)))
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, end: np.ndarray) -> np.ndarray:
        word, rest = end >> 6, (end & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def successors(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The smallest number greater than `above` in each range [low, high), -1 if there is none."""
        start, end, smaller = low, high, np.zeros(len(low), dtype=np.int64)
        for bit, packed, before, zeros in self.levels:  # how many numbers are no greater
            a, b = self._ones(packed, before, start), self._ones(packed, before, end)
            right = (above >> bit & 1).astype(bool)
            smaller += np.where(right, end - start - (b - a), 0)
            start, end = np.where(right, zeros + a, start - a), np.where(right, zeros + b, end - b)
        place = smaller + (end - start)
        found = place < high - low
        start, end, place, value = low[found], high[found], place[found], np.zeros(int(found.sum()), dtype=np.int64)
        for bit, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, start), self._ones(packed, before, end)
            left = end - start - (b - a)
            right = place >= left
            place = np.where(right, place - left, place)
            value |= right.astype(np.int64) << bit
            start, end = np.where(right, zeros + a, start - a), np.where(right, zeros + b, end - b)
        result = np.full(len(low), -1)
        result[found] = value
        return result


def _suffix_array(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Positions ordered by the words from there on, each text by itself, and the intervals of repeated blocks.

    `begins` and `ends` give each position's text.  Prefix doubling: each step
    orders blocks of twice as many words, and only those that aren't unique yet.
    The intervals are (block length, first words, low, high).
    """
    n, size, longest = len(words), 1, int((ends - begins).max(initial=0))
    rank = np.zeros(n, dtype=np.int64)
    suffixes, active, second = np.arange(n), np.arange(n), begins * (int(words.max(initial=0)) + 1) + words
    blocks = []
    while True:
        order = np.lexsort((second, rank[active]))
        active, second = active[order], second[order]
        was = rank[active]
        old = np.concatenate(([True], was[1:] != was[:-1]))
        new = old | np.concatenate(([True], second[1:] != second[:-1]))
        at = np.arange(len(active))
        place = was + at - at[old][np.cumsum(old) - 1]
        suffixes[place] = active
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank[active] = place[first][group]
        sizes = np.diff(np.append(first, len(active)))[group]
        active, sizes = active[sizes > 1], sizes[sizes > 1]
        step = max(1, size // 2)
        asked = ((active - begins[active]) % step == 0) & (active + size <= ends[active])
        low = rank[active[asked]]
        blocks.append((size, active[asked], low, low + sizes[asked]))
        if not len(active) or MIN_REPEATS * size > 2 * longest:
            return suffixes, blocks
        behind = active + size
        second = np.where(behind < ends[active], rank[np.minimum(behind, n - 1)] + 1, 0)
        size *= 2


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of all runs in texts of so many `words` each, given as numbers one after the other; ordered by start, then period."""
    if not len(words):
        return words, words, words
    ends = np.repeat(np.cumsum(sizes), sizes)
    begins = ends - np.repeat(sizes, sizes)
    suffixes, blocks = _suffix_array(words, begins, ends)
    tree = WaveletTree(suffixes - begins[suffixes])
    runs = [np.empty((3, 0), dtype=np.int64)]
    for size, start, low, high in blocks:
        order = np.argsort(start)
        start, low, high = start[order], low[order], high[order]
        own = start - begins[start]
        period = tree.successors(low, high, own) - own
        near = (period <= size) & (2 * period > size)
        start, period, step = start[near], period[near], max(1, size // 2)
        first = np.ones(len(start), dtype=bool)
        first[1:] = (np.diff(start) != step) | (np.diff(period) != 0) | (np.diff(begins[start]) != 0)
        last = start[np.append(first[1:], True)[:len(first)]]
        start, period = start[first], period[first]
        end = last + size + period
        long = end - start + 2 * (step - 1) >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        start, end, period = start[long], end[long], period[long]
        steps = np.arange(1, step)
        back = start[:, None] - steps
        same = (back >= begins[start][:, None]) & (words[np.maximum(back, 0)] == words[np.maximum(back, 0) + period[:, None]])
        on = end[:, None] + steps - 1
        last_word = np.minimum(on, len(words) - 1)
        more = (on < ends[start][:, None]) & (words[last_word] == words[last_word - period[:, None]])
        start, end = (start - np.logical_and.accumulate(same, axis=1).sum(axis=1), end + np.logical_and.accumulate(more, axis=1).sum(axis=1))
        whole = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs.append(np.stack((start, end, period))[:, whole])
    start, end, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int, int]]], list[str]]:
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [t.split() for t in texts]
    sizes = np.array([len(s) for s in split], dtype=np.int64)
    words = np.fromiter((numbers[w] for s in split for w in s), dtype=np.int64, count=int(sizes.sum()))
    offsets = np.cumsum(sizes) - sizes
    start, end, period = find_runs(words, sizes)
    owner = np.searchsorted(offsets + sizes, start, side="right")
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for text, a, b, q in zip(owner.tolist(), (start - offsets[owner]).tolist(), (end - offsets[owner]).tolist(), period.tolist()):
        runs[text].append((a, b - a, q))
        dropped.setdefault(text, np.zeros(len(split[text]), dtype=bool))[a + q:b] = True
    for text, gone in dropped.items():
        split[text] = [split[text][i] for i in np.flatnonzero(~gone).tolist()]
    return sizes.tolist(), runs, [b" ".join(s).decode() for s in split]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Put n_words, runs and `collapsed` in the place of the column text of `docs`; columns with these names are replaced.

    Words are separated by ASCII white space.  runs lists every maximal stretch
    of at least six words that holds its smallest unit four times or more: start
    (word number, from 0), length and period, ordered by start, then period.
    collapsed is the text without the repeats of a unit, its words joined by one
    space.  Null and empty texts have no words; repeated rows don't matter.
    """
    return map_texts(docs, _collapse, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
