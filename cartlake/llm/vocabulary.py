"""Texts as numbered words, for vocabularies that no single machine has to hold.

Texts are stored in blocks of a few megabytes.  A block numbers its own words and
lists them once, with their counts.  Counts over all texts are grouped from these
lists, and what is known of each word is joined to the lists again, so a word
travels once per block and not once per occurrence.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from cartlake.llm.text import pieces, utf8
from cartlake.session import prepare, shared_dir

#: What a split function puts where words don't follow each other; no UTF-8 text holds this byte.
MARK = b"\xff"
#: The mark as a word of the vocabulary; no word holds white space.
MARK_WORD = "\n"
_BLOCK = "block long, sizes binary, tokens binary, kinds array<string>, words array<string>, counts array<long>"


def planes(numbers: np.ndarray, size: int = 8) -> bytes:
    """Numbers of `size` bytes with all first bytes first: small ones leave long runs of zeros, which compress."""
    return numbers.astype(f"<i{size}").view(np.uint8).reshape(-1, size).T.tobytes()


def from_planes(packed: bytes | pa.Buffer, size: int = 8) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(size, -1).T).view(f"<i{size}").ravel().astype(np.int64, copy=False)


def _number(piece: pa.RecordBatch, split: Callable[[bytes], list[bytes]]) -> dict[str, pa.Array | list]:
    fresh = count()
    numbers: dict[str | None, dict[bytes, int]] = defaultdict(lambda: defaultdict(fresh.__next__))
    parts = []
    for kind, text in zip(piece.column("kind").to_pylist(), utf8(piece.column("text"))):
        words = split(text)
        parts.append(np.fromiter(map(numbers[kind].__getitem__, words), dtype=np.int64, count=len(words)))
    tokens, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
    order = np.argsort(np.concatenate([np.fromiter(own.values(), dtype=np.int64, count=len(own)) for own in numbers.values()]))
    words = [MARK_WORD.encode() if w == MARK else w for own in numbers.values() for w in own]
    kinds = pa.array(list(numbers), pa.string()).take(pa.array(np.repeat(np.arange(len(numbers)), [len(own) for own in numbers.values()])))
    counted = np.repeat(piece.column("counted").to_numpy(zero_copy_only=False).astype(bool), sizes)
    return {"sizes": [planes(sizes, 4)], "tokens": [planes(tokens, 4)], "kinds": [kinds.take(pa.array(order))],
            "words": [pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(order))],
            "counts": [np.bincount(tokens[counted], minlength=len(order))]}


def write_blocks(docs: DataFrame, split: Callable[[bytes], list[bytes]]) -> DataFrame:
    """Store `docs` (key, kind, counted, text) in blocks in the shared folder, and return them.

    `split` turns a UTF-8 text, empty for null, into words and MARKs.  Each kind
    (null is one) has a vocabulary of its own.  A block holds the `keys` of its
    texts, their `sizes` and `tokens`, numbers into `kinds` and `words`, and
    `counts`: how often each word occurs in the texts with `counted`.
    """
    spark = prepare(docs.sparkSession)
    schema = StructType([*StructType.fromDDL(_BLOCK).fields, StructField("keys", ArrayType(docs.schema["key"].dataType))])
    arrow = to_arrow_schema(schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for piece in pieces(batch, "text"):
                key = piece.column("key")
                columns = _number(piece, split) | {"block": [next(blocks)], "keys": pa.ListArray.from_arrays(pa.array([0, len(key)], pa.int32()), key)}
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for f in arrow for c in [columns[f.name]]], schema=arrow)

    path = f"{shared_dir(spark)}/blocks-{uuid.uuid4().hex}"
    docs.select("key", "kind", "counted", "text").mapInArrow(number, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def listed_words(blocks: DataFrame) -> DataFrame:
    """Every word of every block: block, at (its number there), kind, word and n."""
    return blocks.select("block", F.posexplode(F.arrays_zip("kinds", "words", "counts")).alias("at", "w")).select(
        "block", "at", F.col("w.kinds").alias("kind"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))


def count_words(blocks: DataFrame) -> DataFrame:
    """kind, word and n of all words in counted texts; the mark is one of them."""
    return listed_words(blocks).where("n > 0").groupBy("kind", "word").agg(F.sum("n").alias("n"))


def with_known_words(blocks: DataFrame, known: DataFrame, compute: Callable[[pa.Array, np.ndarray, np.ndarray, pa.Table], pa.Table],
                     schema: StructType | str) -> DataFrame:
    """Apply `compute` to every block, with the rows of `known` (kind, word, ...) for its words.

    It gets the block's keys, sizes and tokens, the last two as numbers, and a
    table with `at`, the word's number in the block, and the further columns of
    `known`.
    """
    rest = [c for c in known.columns if c not in ("kind", "word")]
    words = known.select(F.col("kind").alias("k"), F.col("word").alias("w"), *rest)
    found = listed_words(blocks).select("block", "at", "kind", "word").join(
        words, F.col("kind").eqNullSafe(F.col("k")) & (F.col("word") == F.col("w"))).select("block", "at", *rest)

    def run(block: pa.Table, rows: pa.Table) -> pa.Table:
        sizes, tokens = (from_planes(block.column(c)[0].as_py(), 4) for c in ("sizes", "tokens"))
        return compute(block.column("keys")[0].values, sizes, tokens, rows)

    return blocks.select(F.col("block").alias("number"), "keys", "sizes", "tokens").groupBy("number").cogroup(found.groupBy("block")).applyInArrow(run, schema)
