"""Phrases that occur more often than their parts suggest, by a weighted de Bruijn graph of words.

An edge of the graph is a phrase of four words and leads from the node of its
first three to the node of its last three; its weight is how often it occurs.
Where a piece of text ends, the edge is cut short.  So only edges are gathered
from the texts: a node occurs as often as its edges leave it, cut ones
included, and two words as often as the nodes that begin with them.

Words that are too rare for any phrase end an edge like the end of a piece does,
which changes no count of phrases without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.language import UNDETERMINED
from cartlake.llm.vocabulary import MARK, MARK_WORD, count_words, from_planes, listed_words, planes, with_known_words, write_blocks

#: Occurrences from which a phrase counts, and phrases reported per language.
MIN_COUNT, TOP = 30, 2000
#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 1_000_000
#: Words whose edges share a bucket, about, and edges held before alike ones are added up.
BUCKET_WORDS, HELD_EDGES = 1 << 20, 1 << 21
_EDGE = ["w1", "w2", "w3", "w4"]
_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", MARK * 10)


def split_pieces(text: bytes) -> list[bytes]:
    """Words with ASCII letters lower-cased, and a mark after each piece of the text."""
    return (text.lower().translate(_ENDS) + MARK).replace(MARK, b" " + MARK + b" ").split()


def _merged(edges: np.ndarray) -> np.ndarray:
    """Edges (four words and the weight of each) in order, alike ones added up."""
    edges = edges[:, np.lexsort(edges[3::-1])]
    new = np.ones(edges.shape[1], dtype=bool)
    new[1:] = (edges[:4, 1:] != edges[:4, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return np.vstack((edges[:4, first], np.add.reduceat(edges[4], first))) if len(first) else edges


def _edges(keys: pa.Array, sizes: np.ndarray, tokens: np.ndarray, known: pa.Table, buckets: int) -> pa.Table:
    """Edges of a block, packed by bucket of their node; 0 stands for what ends an edge."""
    ids = np.zeros(tokens.max(initial=0) + 1, dtype=np.int64)
    ids[known.column("at").to_numpy()] = known.column("id").to_numpy()
    words = np.concatenate((ids[tokens], [0, 0, 0]))
    at = np.flatnonzero((words[:-3] > 0) & (words[1:-2] > 0))
    third = words[at + 2]
    edges = _merged(np.stack((words[at], words[at + 1], third, np.where(third > 0, words[at + 3], 0), np.ones_like(at))))
    bucket = (edges[0] * 1_000_003 + edges[1]) * 1_000_003 + edges[2]
    bucket = (bucket ^ (bucket >> 29)) % buckets
    order = np.argsort(bucket, kind="stable")
    bucket, edges = bucket[order], edges[:, order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    packed = [pa.compress(planes(edges[:, i:j].ravel()), codec="zstd", asbytes=True) for i, j in zip(cuts, cuts[1:])]
    return pa.table([pa.array(bucket[cuts[:-1]]), pa.array(np.diff(cuts)), pa.array(packed, pa.binary())], names=["bucket", "size", "edges"])


def _flows(edges: np.ndarray, min_count: int) -> pa.RecordBatch:
    """Sum all edges of some nodes to frequent edges and nodes, and to pairs, where -1 stands for the words that these lack.

    The nodes of a pair lie in several buckets, so all pairs are kept.
    """
    *words, weights = _merged(edges)
    new, found = np.zeros(len(weights), dtype=bool), []
    new[:1] = True
    new[1:] = words[0][1:] != words[0][:-1]
    for size in (2, 3, 4):
        new[1:] |= words[size - 1][1:] != words[size - 1][:-1]
        first = np.flatnonzero(new)
        sums = np.add.reduceat(weights, first)
        kept = (words[size - 1][first] > 0) & ((size == 2) | (sums >= min_count))
        found.append(np.vstack([w[first[kept]] for w in words[:size]] + [np.full(int(kept.sum()), -1)] * (4 - size) + [sums[kept]]))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=[*_EDGE, "n"])


def _bucket_flows(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Flows of one bucket after the other; rows come in the order of their buckets."""
    current, held = None, []
    for batch in batches:
        for bucket, size, packed in zip(*(batch.column(c) for c in ("bucket", "size", "edges"))):
            if bucket.as_py() != current and held:
                yield _flows(np.concatenate(held, axis=1), min_count)
                held = []
            current = bucket.as_py()
            held.append(from_planes(pa.decompress(packed.as_buffer(), 40 * size.as_py(), codec="zstd")).reshape(5, -1))
            if sum(e.shape[1] for e in held[1:]) > HELD_EDGES:
                held = [_merged(np.concatenate(held, axis=1))]
    if held:
        yield _flows(np.concatenate(held, axis=1), min_count)


def _frequent_phrases(edges: DataFrame, min_count: int) -> DataFrame:
    """ids (of two to four words) and n of the phrases that occur often enough."""
    sums = edges.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        partial(_bucket_flows, min_count=min_count), ", ".join(f"{c} long" for c in [*_EDGE, "n"]))
    return sums.groupBy(*_EDGE).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select(
        F.filter(F.array(*_EDGE), lambda word: word > 0).alias("ids"), "n")


def _parts(ids: Column) -> Column:
    """The phrases of two words and more inside a longer one."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(ids) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(ids) - size + 1), lambda start: F.slice(ids, start, size))))


def _compacted(phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that mostly occur within one longer phrase.

    A node that passes all it receives from one edge to another lies inside an
    unary path; it has the weight of its edges and goes here, as do the pairs
    inside it.
    """
    around = phrases.where(F.size("ids") > 2).select(F.explode(_parts(F.col("ids"))).alias("ids"), F.col("n").alias("around"))
    most = around.groupBy("ids").agg(F.max("around").alias("around"))
    return phrases.join(most, "ids", "left").where(F.coalesce(100 * F.col("around") < percent * F.col("n"), F.lit(True))).select("ids", "n")


def _scored(kept: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the cut with the lowest score: l and r, occurrences of the parts, and score."""
    cuts = F.transform(F.sequence(F.lit(1), F.size("ids") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("ids", F.lit(1), k).alias("first"), F.slice("ids", k + 1, F.size("ids") - k).alias("rest")))
    cut = kept.select("ids", "n", F.explode(cuts).alias("cut")).select("ids", "n", "cut.*")
    both = cut.join(counts.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first").join(
        counts.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest")
    # As decimals: the product may pass 64 bits.
    score = F.expr(f"(CAST({2 * SCORE_SCALE} AS DECIMAL(10, 0)) * CAST(n AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    return both.groupBy("ids", "n").agg(lowest).select("ids", F.col("n").alias("a"), "lowest.l", "lowest.r", "lowest.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, percent: int = COVERED_PERCENT) -> DataFrame:
    """The `top` phrases of two to four words of each language in `docs` (lang, text).

    Texts end a piece at . , ; : ! ? and line ends; phrases don't cross these.
    A phrase that occurs at least `min_count` times scores twice its occurrences
    over those of its two parts, in millionths, at the cut where this is lowest.
    Phrases of which `percent` or more lie within one longer phrase are dropped.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its
    parts), n (words of the language) and score.  Equal scores are ordered by a,
    then by phrase.  A null lang counts as "und", null and empty texts have no
    words, and repeated rows count each time.
    """
    blocks = write_blocks(docs.select(F.lit(None).cast("int").alias("key"), F.coalesce("lang", F.lit(UNDETERMINED)).alias("kind"),
                                      F.lit(True).alias("counted"), "text"), split_pieces)
    frequent = count_words(blocks).where((F.col("n") >= min_count) & (F.col("word") != MARK_WORD))
    # Frequent words get small numbers, which take less room in the edges.
    words = frequent.orderBy(F.desc("n")).withColumn("id", F.monotonically_increasing_id() + 1).checkpoint()
    buckets = 1 + (words.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    edges = with_known_words(blocks, words.select("kind", "word", "id"), partial(_edges, buckets=buckets), "bucket long, size long, edges binary")
    phrases = _frequent_phrases(edges, min_count).checkpoint()
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))
    scored = _scored(_compacted(phrases, percent), counts)
    spelled = scored.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "kind", "word"), "id").groupBy(
        "ids", "a", "l", "r", "score").agg(F.first("kind").alias("lang"), F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    totals = listed_words(blocks).where(F.col("word") != MARK_WORD).groupBy("kind").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, F.col("lang") == F.col("kind")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
