"""SimHash near-duplicates: fingerprints within a few bits, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.components import connected_components
from cartlake.llm.text import map_texts
from cartlake.session import prepare, shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of one tile, and of one block within it.
TILE, BLOCK = 1 << 14, 1 << 9
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash, as a signed integer, of a text's word shingles; 0 without words.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A text of fewer words than a shingle has is one shingle.  A bit is set if it
    is set in more than half of the shingles' hashes, repeats included.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED):
        part = hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace `text` by its `fingerprint` (long)."""
    return map_texts(docs, lambda texts: [[fingerprint(t, words) for t in texts]], "fingerprint long")


def _quarters(codes: np.ndarray) -> np.ndarray:
    """Set bits in each quarter of the codes; their distance is a lower bound of the codes' distance."""
    return np.bitwise_count(codes.view("<u2").reshape(-1, 4)).astype(np.int16)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of consecutive fingerprints: their smallest and largest bit count, and the fingerprints packed."""
    def tile(codes: np.ndarray) -> pa.RecordBatch:
        bits = np.bitwise_count(codes.view(np.uint64))
        return pa.RecordBatch.from_arrays(
            [pa.array([int(codes[0])]), pa.array([int(bits.min())], pa.int32()), pa.array([int(bits.max())], pa.int32()),
             pa.array([codes.tobytes()], pa.binary())], names=["tile", "least", "most", "codes"])

    held = np.empty(0, dtype=np.int64)
    for batch in batches:
        held = np.concatenate((held, batch.column("code").to_numpy()))
        while len(held) >= TILE:
            yield tile(held[:TILE])
            held = held[TILE:]
    if len(held):
        yield tile(held)


def _gap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least distance in bit counts between blocks, from each block's [least, most] by quarter."""
    return np.maximum(0, np.maximum(a[:, None, 0] - b[None, :, 1], b[None, :, 0] - a[:, None, 1])).sum(axis=2)


def _blocks(codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    counts = _quarters(codes)
    order = np.lexsort(counts.T)
    codes, counts = codes[order], counts[order]
    cuts = range(0, len(codes), BLOCK)
    spans = np.stack([[counts[i:i + BLOCK].min(axis=0), counts[i:i + BLOCK].max(axis=0)] for i in cuts])
    return [codes[i:i + BLOCK] for i in cuts], spans


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect what the edges (a, b) connect: from each node to its component's smallest."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y, root[x], root[y]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            away = root != np.arange(len(nodes))
            return nodes[away], nodes[root[away]]
        root = new


def near_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all codes of the two tiles within `max_bits` of each other, at most one for each code."""
    blocks, spans = _blocks(left)
    others, other_spans = _blocks(right)
    a = b = np.empty(0, dtype=np.uint64)
    for i, j in np.argwhere(_gap(spans, other_spans) <= max_bits):
        x, y = np.nonzero(np.bitwise_count(blocks[i][:, None] ^ others[j][None, :]) <= max_bits)
        if len(x):
            a, b = np.concatenate((a, blocks[i][x])), np.concatenate((b, others[j][y]))
            if len(a) > TILE * 8:
                a, b = _forest(a, b)
    return _forest(a, b)


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints (column code) within `max_bits`, not every such pair.

    Fingerprints sorted by their number of set bits are packed into tiles.  Two
    tiles meet only if some of their bit counts differ by no more than the
    radius; then blocks within them are compared by exclusive-or.
    """
    shared_dir(prepare(codes.sparkSession))
    quarters = [F.bit_count(F.shiftrightunsigned("code", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    ranged = codes.select("code").distinct().repartitionByRange(F.bit_count("code"), *quarters, "code")
    tiles = ranged.sortWithinPartitions(F.bit_count("code"), *quarters, "code").mapInArrow(
        _pack, "tile long, least int, most int, codes binary").checkpoint()
    spans = tiles.drop("codes")
    near = spans.select(F.col("tile").alias("a"), F.explode(F.sequence("least", "most")).alias("bits")).join(
        spans.select(F.col("tile").alias("b"), F.explode(F.sequence(F.col("least") - max_bits, F.col("most") + max_bits)).alias("bits")),
        "bits").where(F.col("a") <= F.col("b")).select("a", "b").distinct()
    pairs = near.join(tiles.select(F.col("tile").alias("a"), F.col("codes").alias("left")), "a").join(
        tiles.select(F.col("tile").alias("b"), F.col("codes").alias("right")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = near_pairs(*(np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right)), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    # A stated number keeps adaptive execution from merging pairs by their few bytes: they are all work.
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "a", "b").select("left", "right").mapInArrow(compare, "a long, b long")


def _components(coded: DataFrame, member: Column, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Root of every fingerprint (code, root), and the least `member` of every root (root, least)."""
    shared_dir(prepare(coded.sparkSession))
    classes = coded.groupBy(F.col("fingerprint").alias("code")).agg(F.min(member).alias("least")).checkpoint()
    roots = connected_components(link_fingerprints(classes, max_bits))
    rooted = classes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "least", F.coalesce("root", "code").alias("root"))
    return rooted.select("code", "root"), rooted.groupBy("root").agg(F.min("least").alias("least"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of `docs` (doc_id, text).

    Documents are linked if their fingerprints differ in at most `max_bits`
    bits; a component's id is its smallest doc_id, null if it has none.  Null
    and empty texts have fingerprint 0 and are linked like any other.
    """
    shared_dir(prepare(docs.sparkSession))
    coded = fingerprints(docs.select("doc_id", "text"), words).checkpoint()
    rooted, least = _components(coded, F.col("doc_id"), max_bits)
    ids = rooted.join(least, "root").select(F.col("code").alias("fingerprint"), F.col("least").alias("component_id"))
    return coded.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of `docs`, with all columns, of each group of near-duplicates.

    It is the one with the smallest doc_id, null last, and then the smallest
    text hash; of rows alike in both any one stays.
    """
    version = F.xxhash64("text")
    coded = fingerprints(docs.select("doc_id", version.alias("version"), "text"), words)
    _, least = _components(coded, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version"), max_bits)
    first = least.select(F.col("least.doc_id").alias("first"), F.col("least.version").alias("first_version"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"), version.alias("version"))
    kept = rows.join(first, F.col("key").eqNullSafe(F.col("first")) & (F.col("version") == F.col("first_version")))
    return kept.groupBy("key", "version").agg(F.first("doc").alias("doc")).select("doc.*")
