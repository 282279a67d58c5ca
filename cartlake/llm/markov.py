"""Likelihood of texts under a hidden Markov language model.

A few latent states, such as languages and kinds of text, follow each other from
word to word, and each has its own distribution over classes of words.  A common
word is a class by itself, up to chance; rare ones share a class by their ending.
Within a class a word is as likely as its share of the training texts.  So the
states' tables have a fixed size, while the word counts grow with the corpus:
they are joined to the words of each block of texts and never held whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from cartlake.llm.vocabulary import MARK, count_words, with_known_words, write_blocks
from cartlake.session import shared_dir

STATES, CLASSES = 8, 1 << 15
#: Occurrences from which a word has a class of its own.
COMMON = 50
#: Rounds of training; texts are cut into stretches of so many words for it, but never for scoring.
ROUNDS, STRETCH = 8, 256
#: Share of the words' overall distribution in that of each state.
SMOOTHING = 0.02


def split_words(text: bytes) -> list[bytes]:
    """Words with ASCII letters lower-cased, and a mark for the end of the text."""
    return [*text.lower().split(), MARK]


@dataclass
class Model:
    """Chances of the first state, of each state after each, and of each class in each state; the last row of `emit` is for unknown words."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray

    @classmethod
    def estimated(cls, counts: np.ndarray, shares: np.ndarray) -> Model:
        """From expected counts, as `expected_counts` packs them, smoothed by the classes' overall shares."""
        k = STATES
        first, follow, emit = counts[:k] + 1 / k, counts[k:k + k * k].reshape(k, k) + 1 / k, counts[k + k * k:].reshape(-1, k)
        weight = SMOOTHING * emit.sum(axis=0) + 1
        emit = (emit + weight * shares[:, None]) / (emit.sum(axis=0) + weight)
        return cls(first / first.sum(), follow / follow.sum(axis=1, keepdims=True), np.vstack((emit, np.ones(k))))

    @classmethod
    def initial(cls, shares: np.ndarray) -> Model:
        """States that tend to stay, told apart by chance."""
        emit = shares[:, None] * np.exp(np.random.default_rng(STATES).normal(size=(len(shares), STATES)))
        emit /= np.maximum(emit.sum(axis=0), 1e-300)
        stay = np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), stay, np.vstack((emit, np.ones(STATES))))


def _by_step(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from the longest to the shortest, and how many of them have each step."""
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")


def log_likelihood(classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, model: Model) -> np.ndarray:
    """log10 chance of each whole sequence of classes, by the scaled forward recursion."""
    order, active = _by_step(sizes)
    starts, total = starts[order], np.zeros(len(sizes))
    state = np.broadcast_to(model.first, (len(sizes), STATES))
    for step, n in enumerate(active.tolist()):
        state = (state[:n] @ model.follow if step else state[:n]) * model.emit[classes[starts[:n] + step]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty(len(sizes))
    result[order] = total
    return result


def expected_counts(classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, model: Model) -> np.ndarray:
    """How often each state comes first, follows each state and emits each class, by the forward and backward recursions; packed one after the other."""
    order, active = _by_step(sizes)
    starts, follow, emit = starts[order], model.follow.astype(np.float32), model.emit.astype(np.float32)
    begins = np.concatenate(([0], np.cumsum(active)))
    seen = np.concatenate([classes[starts[:n] + step] for step, n in enumerate(active.tolist())] or [np.empty(0, np.int64)])
    chance = emit[seen]
    states = np.empty_like(chance)
    for step, n in enumerate(active.tolist()):
        now = slice(begins[step], begins[step + 1])
        before = states[begins[step - 1]:begins[step - 1] + n] @ follow if step else model.first.astype(np.float32)
        forward = before * chance[now]
        scale = forward.sum(axis=1, keepdims=True)
        np.divide(forward, scale, out=states[now])
        chance[now] /= scale
    moves = np.zeros((STATES, STATES))
    behind = np.empty((0, STATES), dtype=np.float32)  # chance of what follows, from the state after on
    for step in reversed(range(len(active))):
        now, m = slice(begins[step], begins[step + 1]), len(behind)
        rest = np.ones((active[step], STATES), dtype=np.float32)
        moves += (states[now][:m].T @ behind) * follow
        rest[:m] = behind @ follow.T
        states[now] *= rest
        behind = chance[now] * rest
    emitted = np.stack([np.bincount(seen, weights=states[:, k], minlength=len(emit))[:-1] for k in range(STATES)], axis=1)
    return np.concatenate((states[:len(sizes)].sum(axis=0, dtype=np.float64), moves.ravel(), emitted.ravel()))


def _stretches(sizes: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of stretches of at most STRETCH words that make up the used texts."""
    starts = (np.cumsum(sizes) - sizes)[used]
    sizes = sizes[used]
    parts = -(-sizes // STRETCH)
    at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + at * STRETCH, np.minimum(STRETCH, np.repeat(sizes, parts) - at * STRETCH)


def _code(keys: pa.Array, sizes: np.ndarray, tokens: np.ndarray, known: pa.Table, n_tokens: int, n_words: int) -> pa.Table:
    """Classes of a block's words, and per text what doesn't depend on states: the base score and log10 chance of the words within their classes."""
    at, n_distinct, unknown = known.column("at").to_numpy(), int(tokens.max()) + 1, 1 / (n_tokens + n_words + 1)
    counts, classes, within = np.zeros(n_distinct, np.int64), np.full(n_distinct, CLASSES), np.full(n_distinct, unknown)
    counts[at], classes[at] = known.column("n").to_numpy(), known.column("class").to_numpy()
    within[at] = (1 - unknown) * (counts[at] + 1) / known.column("class_total").to_numpy()
    first = np.cumsum(sizes) - sizes
    per_text = [np.add.reduceat(values[tokens], first) for values in ((counts > 0).astype(np.int64), np.log10((counts + 1) * unknown), np.log10(within))]
    return pa.table([pa.array([k]) for k in (keys.to_pylist(), sizes.astype("<i8").tobytes(), classes[tokens].astype("<u2").tobytes(),
                                             *(x.tolist() for x in per_text))], names=["keys", "sizes", "classes", "n_known", "base", "within"])


def _train(coded: DataFrame, shares: np.ndarray) -> Model:
    """Baum-Welch: every round adds up the expected counts of all training texts, in a tree, and estimates the model anew."""
    model = Model.initial(shares)
    rows = coded.select("sizes", "classes", F.transform("keys", lambda k: ~k["held_out"]).alias("used")).rdd

    def expected(blocks: Iterator, shared) -> Iterator[np.ndarray]:
        total = np.zeros(STATES + STATES ** 2 + STATES * CLASSES)
        for block in blocks:
            classes = np.frombuffer(block.classes, dtype="<u2").astype(np.int64)
            total += expected_counts(classes, *_stretches(np.frombuffer(block.sizes, dtype="<i8"), np.array(block.used)), shared.value)
        yield total

    for _ in range(ROUNDS):
        shared = coded.sparkSession.sparkContext.broadcast(model)
        model = Model.estimated(rows.mapPartitions(partial(expected, shared=shared)).treeReduce(np.add, depth=3), shares)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Likelihood of every text of `docs` (doc_id, held_out, text), learned from those that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that
    occur in training texts), train_tokens, base_score and score.  base_score is
    the log10 chance by smoothed word counts alone, score that by the model;
    both leave the same chance for a word never seen.  Words are separated by
    ASCII white space.  Null and empty texts are an end only, a null held_out
    counts as false, and repeated rows count each time.
    """
    spark = docs.sparkSession
    key = F.struct("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = write_blocks(docs.select(key.alias("key"), F.lit(None).cast("string").alias("kind"), (~key["held_out"]).alias("counted"), "text"), split_words)
    name = F.when(F.col("n") >= COMMON, F.col("word")).otherwise(F.concat(F.lit(" "), F.right("word", F.lit(2))))
    words = count_words(blocks).withColumn("class", F.pmod(F.xxhash64(name), F.lit(CLASSES)))
    folder = f"{shared_dir(spark)}/likelihood-{uuid.uuid4().hex}"
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    # At most one row per class.
    totals = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("n_words")).toPandas()
    shares, n_tokens, n_words = np.zeros(CLASSES), int(totals["n"].sum()), int(totals["n_words"].sum())
    shares[totals["class"]] = totals["n"] / max(1, n_tokens)
    known = words.join(words.groupBy("class").agg(F.sum(F.col("n") + 1).alias("class_total")), "class")
    schema = StructType([StructField("keys", ArrayType(blocks.schema["keys"].dataType.elementType)), *StructType.fromDDL(
        "sizes binary, classes binary, n_known array<long>, base array<double>, within array<double>").fields])
    with_known_words(blocks, known, partial(_code, n_tokens=n_tokens, n_words=n_words), schema).write.parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")
    shared = spark.sparkContext.broadcast(_train(coded, shares) if n_tokens else Model.initial(shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                classes, sizes = (np.frombuffer(block[name].as_buffer(), dtype=t).astype(np.int64) for name, t in (("classes", "<u2"), ("sizes", "<i8")))
                total = log_likelihood(classes, np.cumsum(sizes) - sizes, sizes, shared.value) + block["within"].values.to_numpy()
                yield pa.RecordBatch.from_arrays([block["keys"].values, pa.array(sizes), *(block[c].values for c in ("n_known", "base")), pa.array(total)],
                                                 names=["key", "n_tokens", "n_known", "base_score", "score"])

    result = StructType([StructField("key", schema["keys"].dataType.elementType), *StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double").fields])
    return coded.mapInArrow(score, result).select("key.*", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
