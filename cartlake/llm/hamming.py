"""Exact nearest binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and each segment has a table of the
codes by value.  If two codes differ in d bits, some segment differs in at most
d / segments of them; so once every table has been searched out to a radius,
all codes up to a certain distance have been seen.  The radius grows until the
kth nearest code verified so far lies within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16
#: Codes indexed at once in a task, queries sent to it at once, table cells probed at once, and pairs compared at once.
INDEXED, QUERIES, PROBES, PAIRS = 1 << 18, 1 << 16, 1 << 20, 1 << 19


def sign_codes(vectors: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold `bits` numbers, and their codes as 16-bit segments: a bit is set where the number is above 0."""
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == bits)
    numbers = pc.fill_null(pc.list_flatten(vectors.take(pa.array(rows))), 0).to_numpy(zero_copy_only=False)
    ones = np.pad(numbers.reshape(len(rows), bits) > 0, ((0, 0), (0, -bits % SEGMENT)))
    return rows, np.packbits(ones, axis=1, bitorder="little").view("<u2")


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit words, which are compared faster than segments."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4)))).view(np.uint64)


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    """All 16-bit values with `radius` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), radius)], dtype=np.uint16)


class SegmentIndex:
    """Tables of one set of codes by the value of each segment.

    Of codes that are alike only the `k` + 1 smallest ids are kept, each once;
    no result can hold more.
    """

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (codes[1:] != codes[:-1]).any(axis=1)
        once = new.copy()
        once[1:] |= ids[1:] != ids[:-1]
        ids, codes, new = ids[once], codes[once], new[once]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        kept = np.arange(len(ids)) - first <= k
        self.ids, self.codes, self.k = ids[kept], codes[kept], k
        self.words = _words(self.codes)
        self.tables = []
        for column in self.codes.T:
            rows = np.argsort(column, kind="stable")
            values, starts = np.unique(column[rows], return_index=True)
            self.tables.append((rows, values, np.append(starts, len(rows))))

    def _candidates(self, segment: int, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and row whose segments differ in exactly `radius` bits, about PAIRS at a time."""
        rows, known, starts = self.tables[segment]
        flips = _flips(radius)
        if len(flips) < len(known):
            probes = values[:, None] ^ flips
            cell = np.minimum(np.searchsorted(known, probes), len(known) - 1)
            query, at = np.nonzero(known[cell] == probes)
            cell = cell[query, at]
        else:  # fewer cells than ways to flip bits: look at each cell
            query, cell = np.nonzero(np.bitwise_count(values[:, None] ^ known) == radius)
        sizes = starts[cell + 1] - starts[cell]
        ends = np.cumsum(sizes)
        # A cell holds INDEXED rows at most, so one more than fits does no harm.
        cuts = np.flatnonzero(np.diff(ends // PAIRS, prepend=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
            if a < b:
                size = sizes[a:b]
                within = np.arange(size.sum()) - np.repeat(ends[a:b] - size - (ends[a] - size[0]), size)
                yield np.repeat(query[a:b], size), rows[np.repeat(starts[cell[a:b]], size) + within]

    def search(self, ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and distance of the `k` nearest codes of other ids, for all queries; smaller ids win ties."""
        n_segments = codes.shape[1]
        words = _words(codes)
        found = [np.empty(0, dtype=np.int64)] * 3  # query, row, distance
        done = []
        active = np.arange(len(ids))
        # Distance of each query's kth nearest so far: what lies farther is dropped at once.
        limit = np.full(len(ids), SEGMENT * n_segments)
        parts, waiting = [], 0

        def settle() -> None:
            nonlocal found, waiting
            if parts:
                found = self._nearest(*(np.concatenate(x) for x in zip(found, *parts)))
                full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) >= self.k)
                limit[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
                parts.clear()
                waiting = 0

        for step in range((SEGMENT + 1) * n_segments):
            radius, segment = divmod(step, n_segments)
            group = max(1, PROBES // min(len(_flips(radius)), len(self.tables[segment][1])))
            for i in range(0, len(active), group):
                some = active[i:i + group]
                for query, row in self._candidates(segment, codes[some, segment], radius):
                    query = some[query]
                    distance = np.bitwise_count(words[query] ^ self.words[row]).sum(axis=1, dtype=np.int64)
                    near = np.flatnonzero((distance <= limit[query]) & (self.ids[row] != ids[query]))
                    parts.append([query[near], row[near], distance[near]])
                    waiting += len(near)
                    if waiting >= PAIRS:
                        settle()
            settle()
            # Every code within `step` bits has now been met in some segment.
            held = np.bincount(found[0][found[2] <= step], minlength=len(ids))
            covered = held[found[0]] >= self.k
            done.append([x[covered] for x in found])
            found = [x[~covered] for x in found]
            active = active[held[active] < self.k]
            if not len(active):
                break
        query, row, distance = (np.concatenate(x) for x in zip(*done, found))
        return query, self.ids[row], distance

    def _nearest(self, query: np.ndarray, row: np.ndarray, distance: np.ndarray) -> list[np.ndarray]:
        """The `k` nearest ids of each query, every id by its nearest row."""
        ids = self.ids[row]
        order = np.lexsort((distance, ids, query))
        new = np.ones(len(query), dtype=bool)
        new[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
        first = order[new]
        first = first[np.lexsort((ids[first], distance[first], query[first]))]
        query, row, distance = query[first], row[first], distance[first]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return [x[place < self.k] for x in (query, row, distance)]


def _coded(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        rows, codes = sign_codes(batch.column("vector"), bits)
        yield batch.column("id").to_numpy(zero_copy_only=False)[rows], codes


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10, bits: int | None = None) -> DataFrame:
    """The `k` rows of `vectors` nearest to each row of `queries`, both (id, vector), by Hamming distance of sign codes.

    Returns query_id, rank (from 1), id and distance; smaller ids win ties and a
    row isn't its own neighbour; rows that share an id count as the nearest of them.  Rows without an id or without exactly `bits`
    numbers, by default as many as most vectors have, have no code and take no
    part; a null number counts as 0.

    The queries go to the tasks in blocks of about QUERIES; every task searches
    the rows it has read, and only the nearest of each task are shuffled.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select(F.col("id").cast("long").alias("id"), "vector").where(F.col("id").isNotNull()) for t in (vectors, queries))
    if bits is None:
        widths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
        usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
        bits = usual.width if usual else SEGMENT
    blocks = max(1, -(-queries.count() // QUERIES))
    parts = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        coded = list(_coded(asked.to_batches(), bits)) or [(np.empty(0, np.int64), np.empty((0, -(-bits // SEGMENT)), np.uint16))]
        shared = spark.sparkContext.broadcast(tuple(np.concatenate(x) for x in zip(*coded)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, codes = shared.value
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def nearest() -> pa.RecordBatch:
                index = SegmentIndex(*(np.concatenate(x) for x in zip(*held)), k)
                query, row_id, distance = index.search(ids, codes)
                return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(row_id), pa.array(distance)],
                                                  names=["query_id", "id", "distance"])

            for own in _coded(batches, bits):
                if len(own[0]):
                    held.append(own)
                if sum(len(x) for x, _ in held) >= INDEXED:
                    yield nearest()
                    held.clear()
            if held and len(ids):
                yield nearest()

        parts.append(vectors.mapInArrow(search, "query_id long, id long, distance long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    found = found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance")
