"""Repeated word passages: every window of words that occurs more than once is removed.

Windows are told apart by two independent rolling Rabin-Karp hashes, 80 bits
together once there are 256 buckets; among 10 billion windows a mistaken pair
is expected once in 20,000 runs.  A task hashes all windows
of the texts it reads, settles repeats among them itself, and sends one packed
list of the rest to each bucket of hash values; so a window that fills the
corpus arrives at its bucket once per task piece, not once per copy.  A
bucket reports which places repeat in one packed list for each home, a group of
texts by key, where they meet the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.text import pieces
from cartlake.session import prepare

WINDOW = 35
#: Bytes of text whose windows are hashed together.
HASHED_BYTES = 1 << 22
#: Bytes of text whose words are hashed together; the tables of powers, which a worker keeps, are as long.
WORD_BYTES = 1 << 17
#: Bytes of text whose windows are compared together, about: their hashes are held in memory.
COMPARED_BYTES = 1 << 25
#: Odd factors of the rolling hashes over bytes and over words, and the seed of the byte values.
BYTE_FACTOR, WORD_FACTOR, SEED = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 11
#: Bytes that are sent of a window's hash, whose bucket stands for the highest ones, and of its second, independent hash.
SENT, SENT_CHECK = 7, 2

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: What each byte counts in the first and in the second hash.
_BYTE_VALUES, _CHECK_VALUES = np.random.default_rng(SEED).integers(1, 1 << 63, (2, 256), dtype=np.uint64)


@lru_cache(maxsize=8)
def _powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """factor ** i and its inverse modulo 2 ** 64, for i below size."""
    both = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _rolled(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """Polynomial hashes of values[start:end], alike wherever they stand, from prefix sums."""
    power, inverse = _powers(factor, 1 << max(10, len(values).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)])))
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def _word_hashes(values: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words data[start:end] by the value of each byte, some words at a time."""
    cuts = [0, *(np.flatnonzero(np.diff(starts // WORD_BYTES)) + 1).tolist(), len(starts)]
    parts = [np.empty(0, np.uint64)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            first = starts[a]
            parts.append(_rolled(values[data[first:ends[b - 1]]], starts[a:b] - first, ends[a:b] - first, BYTE_FACTOR))
    return np.concatenate(parts)


def window_hashes(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, end of the second hash, text and first word of every window in some texts (binary, no nulls), in order."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edge = inside[1:] != inside[:-1]
    # Two texts may meet without white space between them.
    touch = np.unique(offsets[1:-1])
    touch = touch[inside[touch] & inside[touch + 1]]
    starts = np.sort(np.concatenate((np.flatnonzero(edge & inside[1:]), touch)))
    ends = np.sort(np.concatenate((np.flatnonzero(edge & inside[:-1]), touch)))
    first = np.searchsorted(starts, offsets)  # first word of each text
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    at = np.arange(max(0, len(starts) - window + 1))
    at = at[owner[at] == owner[at + window - 1]]
    hashes, checks = (_rolled(_word_hashes(values, data, starts, ends), at, at + window, WORD_FACTOR) for values in (_BYTE_VALUES, _CHECK_VALUES))
    return hashes, checks.astype(np.uint16), owner[at], at - first[owner[at]]


def _together(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which windows alike in both hashes are neighbours, and whether each but the first is like the one before."""
    order = np.argsort(hashes, kind="stable")
    if not len(order):
        return order, np.empty(0, bool)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    del ordered
    shared = np.flatnonzero(np.append(same, False) | np.concatenate(([False], same)))
    windows = order[shared]
    order[shared] = windows[np.lexsort((checks[windows], hashes[windows]))]
    return order, same & (checks[order[1:]] == checks[order[:-1]])


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes first: small numbers leave long runs of zeros, which compress."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


PLACES = "texts binary, counts binary, places binary"


def _packed(keys: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places of windows, those of a text together: the texts' keys, how many each has, and the places."""
    new = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    steps = np.diff(place, prepend=0)
    steps[new] = place[new]
    return keys[owner[new]].tobytes(), _planes(np.diff(np.append(new, len(owner)))), _planes(steps)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Text key and place of every window of a packed list."""
    counts = _from_planes(row["counts"]).astype(np.int64)
    starts = np.cumsum(counts) - counts
    sums = np.cumsum(_from_planes(row["places"]), dtype=np.uint32)
    before = np.where(starts > 0, sums[starts - 1], np.uint32(0))
    return np.repeat(np.frombuffer(row["texts"], dtype=np.uint64), counts), sums - np.repeat(before, counts)


def _all_places(table: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray]:
    rows = table.to_pylist()
    found = [_unpacked(r) for r in rows] or [(np.empty(0, np.uint64), np.empty(0, np.uint32))]
    return rows, *(np.concatenate(x) for x in zip(*found))


def _share(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part, of so many equal ones, of all 64-bit values that a hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _bytes_of(column: pa.ChunkedArray) -> np.ndarray:
    """All bytes of a binary column without nulls, one value after another."""
    parts = []
    for chunk in column.chunks:
        chunk = chunk.cast(pa.large_binary())
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]])
    return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint8)])


def _repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Text key and place of all windows of a bucket whose hashes occur more than once; lists without hashes are known to repeat."""
    sent = _bytes_of(table.column("hashes")).reshape(-1, SENT + SENT_CHECK)
    hashes = np.zeros((len(sent), 8), dtype=np.uint8)
    hashes[:, :SENT] = sent[:, :SENT]
    order, same = _together(hashes.view("<u8").ravel(), np.ascontiguousarray(sent[:, SENT:]).view("<u2").ravel())
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    del hashes, order, same
    # Places are unpacked list by list, and only those of repeated windows are held.
    found, start = [(np.empty(0, np.uint64), np.empty(0, np.uint32))], 0
    lists = table.select(["texts", "counts", "places"])
    sizes = pc.binary_length(table.column("hashes")).to_numpy() // (SENT + SENT_CHECK)
    for i, size in enumerate(sizes.tolist()):
        here = repeated[start:start + size]
        start += size
        if not size or here.any():
            keys, places = _unpacked(lists.slice(i, 1).to_pylist()[0])
            found.append((keys[here], places[here]) if size else (keys, places))
    keys, places = (np.concatenate(x) for x in zip(*found))
    return keys, places


def repeated_windows(docs: DataFrame, buckets: int, homes: int, window: int = WINDOW) -> DataFrame:
    """Packed places of windows of `docs` (key, text) that occur elsewhere too, by home of their text.

    Windows are compared in so many buckets, one after another in memory.
    """
    most = HASHED_BYTES

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", most):
                keys = piece.column("key").to_numpy().view(np.uint64)
                hashes, checks, owner, place = window_hashes(pc.fill_null(piece.column("text").cast(pa.large_binary()), b""), window)
                if not len(hashes):
                    continue
                order, same = _together(hashes, checks)
                same = np.concatenate(([False], same))
                known, one = np.empty((2, len(hashes)), dtype=bool)
                known[order], one[order] = same | np.append(same[1:], False), ~same
                rows = []
                if known.any():
                    rows.append((int(hashes[0] % np.uint64(buckets)), *_packed(keys, owner[known], place[known]), b""))
                bucket = _share(hashes, buckets)
                sent = np.flatnonzero(one)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                cuts = np.searchsorted(bucket[sent], np.arange(buckets + 1, dtype=np.uint64))
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    at = sent[cuts[b]:cuts[b + 1]]
                    low = hashes[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT]
                    both = np.hstack((low, checks[at].astype("<u2").view(np.uint8).reshape(-1, SENT_CHECK)))
                    rows.append((b, *_packed(keys, owner[at], place[at]), both.tobytes()))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                                 names=["bucket", "texts", "counts", "places", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        keys, places = _repeated(table)
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order].astype(np.int64)
        home = _share(keys, homes)
        cuts = np.searchsorted(home, np.arange(homes + 1, dtype=np.uint64))
        texts, owner = np.unique(keys, return_inverse=True)
        rows = [(h, *_packed(texts, owner[cuts[h]:cuts[h + 1]], places[cuts[h]:cuts[h + 1]])) for h in np.flatnonzero(np.diff(cuts)).tolist()]
        columns = list(zip(*rows)) or [()] * 4
        return pa.table([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                        names=["home", "texts", "counts", "places"])

    return docs.mapInArrow(hashed, f"bucket int, {PLACES}, hashes binary").groupBy("bucket").applyInArrow(compare, f"home long, {PLACES}")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """n_words, n_removed and `kept` of every row of `docs` (doc_id, text).

    Words are separated by ASCII white space.  A word is removed if it lies in
    `window` consecutive words of its text that also start anywhere else in the
    texts given, its own included; all copies go, the first as well.  kept is
    the other words joined by one space.  Null texts have no words.  Of rows
    alike in doc_id and text each is a copy of the others.
    """
    # Buckets and homes follow the size of the texts, so that neither outgrows a task's memory.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(prepare(docs.sparkSession).conf.get("spark.sql.shuffle.partitions")), size // COMPARED_BYTES)
    homes = 2 * buckets
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    home = F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * homes, 32)

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        keys = texts.column("key").to_numpy().view(np.uint64)
        _, hit, places = _all_places(repeats)
        order = np.argsort(hit, kind="stable")
        places = places[order].astype(np.int64)
        first, end = (np.searchsorted(hit[order], keys, side=s).tolist() for s in ("left", "right"))
        counts, removed, kept = [], [], []
        for text, a, b in zip(texts.column("text"), first, end):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if a < b:
                n = len(words) + 1
                covered = np.cumsum(np.bincount(places[a:b], minlength=n) - np.bincount(places[a:b] + window, minlength=n))[:-1]
                words = [words[i] for i in np.flatnonzero(covered == 0).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.table([texts.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                        names=["doc_id", "n_words", "n_removed", "kept"])

    result = rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept"))
    repeats = repeated_windows(rows.drop("doc_id"), buckets, homes, window)
    return rows.withColumn("home", home).groupBy("home").cogroup(repeats.groupBy("home")).applyInArrow(cut, result.schema)
