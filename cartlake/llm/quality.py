"""Text quality scores: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn the Gaussian kernel over standardised statistics
into a linear model, so that the normal equations can be summed up partition by
partition.  Isotonic regression on rows kept out of the fit turns its output
into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartlake.llm.text import map_texts
from cartlake.session import prepare, shared_dir

N_FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
SEED = 5
#: Of 5 parts of the labelled rows, by hash of their text's statistics, one calibrates and the others fit.
PARTS = 5
#: Steps of the uncalibrated score between which calibration doesn't tell.
STEPS = 2000

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_HIGH = _BYTES >= 128
_STOP = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _HIGH | _STOP | _SPACE)


def statistics(text: bytes) -> list[float]:
    """Length, characters, repetition and line shape of a text; every text has the same number of them."""
    n = max(1, len(text))
    found = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = found[found > 0] / n
    words = text.split()
    counts = Counter(words)
    n_words = max(1, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    n_lines = max(1, len(lines))
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) if words else np.zeros(1)
    return [
        float(np.log1p(len(words))), float(np.log1p(n_lines)), float(np.log1p(n_words / n_lines)),
        float(sizes.mean()), float(sizes.std()), float(np.log1p(sizes.max())),
        *(float(found[kind].sum() / n) for kind in (_UPPER, _DIGIT, _HIGH, _STOP, _SYMBOL, _SPACE)),
        float(-(share * np.log2(share)).sum()),
        float(np.log1p(len(counts)) / np.log1p(n_words)), max(counts.values(), default=0) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        len(set(lines)) / n_lines, sum(x.rstrip()[-1:] in b".!?" for x in lines) / n_lines,
        sum(n for w, n in counts.items() if w.isalpha()) / n_words,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Put `stats` in the place of the text; null texts count as empty."""
    return map_texts(docs, lambda texts: [list(map(statistics, texts))], "stats array<double>")


@dataclass
class QualityModel:
    """What scores a row of statistics; arrays, whose size the training data doesn't change."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((np.ones(len(x)), waves))

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            total = blocks[-1][1] + w
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + v * w) / total, total, blocks[-1][2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("stats")
    return column.flatten().to_numpy().reshape(len(column), -1)


def train(labelled: DataFrame, n_features: int = N_FEATURES) -> QualityModel:
    """Fit a model to `labelled` (stats, label 0 or 1).

    The driver gets sums whose size depends on the number of features alone.
    Without labelled rows every score is 0.5.
    """
    rows = labelled.select("stats", F.col("label").cast("double").alias("label"),
                           (F.pmod(F.xxhash64("stats"), F.lit(PARTS)) == 0).alias("calibrates")).where("label is not null")
    size = len(statistics(b""))
    moments = rows.agg(*[f(F.col("stats")[i]).alias(f"{n}{i}") for i in range(size) for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(size)])
    scale = np.array([max(moments[f"s{i}"] or 0.0, 1e-6) for i in range(size)])
    rng = np.random.default_rng(SEED)
    model = QualityModel(mean, scale, rng.normal(0, 1 / KERNEL_WIDTH, (size, n_features)), rng.uniform(0, 2 * np.pi, n_features),
                         np.zeros(n_features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's part of the normal equations, cell by cell."""
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            x = model.features(_matrix(batch))
            total += x.T @ np.column_stack((x, batch.column("label").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    fits = rows.where(~F.col("calibrates")).select("stats", "label")
    cells = fits.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    if not cells.num_rows or not np.any(cells.column("value").to_numpy()):
        return model
    total = np.zeros((n_features + 1) * (n_features + 2))
    total[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    total = total.reshape(n_features + 1, n_features + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[0, 0] * np.eye(n_features + 1), total[:, -1])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(np.clip(model.raw(_matrix(batch)), -1, 2) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], names=["step", "label"])

    held = rows.where("calibrates").select("stats", "label").mapInArrow(steps, "step long, label double").groupBy("step").agg(
        F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("step").toArrow()
    if held.num_rows:
        model.steps = held.column("step").to_numpy() / STEPS
        model.levels = isotonic(held.column("mean").to_numpy(), held.column("n").to_numpy())
    else:  # too few rows to calibrate with
        model.levels = np.array([0.0, 1.0])
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Put `score` (0 to 1, higher: label 1 is likelier) in the place of the column stats, and of one of that name."""
    kept = [f for f in stats.schema.fields if f.name not in ("stats", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(np.clip(model.score(_matrix(batch)), 0, 1))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), scores], names=[*(f.name for f in kept), "score"])

    return stats.mapInArrow(run, StructType([*kept, StructField("score", DoubleType())]))


def measure(docs: DataFrame) -> DataFrame:
    """`document_statistics`, computed once and kept in the shared folder."""
    shared_dir(prepare(docs.sparkSession))
    return document_statistics(docs).checkpoint()
