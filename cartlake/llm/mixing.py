"""Mix sources to target sizes by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.text import map_texts
from cartlake.session import prepare, shared_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: Documents numbered within one task; more are numbered in several and added up.
STRETCH = 100_000
SEED = 17


def measure(docs: DataFrame) -> DataFrame:
    """Replace `text` by `size`, its number of words separated by ASCII white space (null: 0), kept in the shared folder."""
    shared_dir(prepare(docs.sparkSession))
    return map_texts(docs, lambda texts: [[len(t.split()) for t in texts]], "size long").checkpoint()


def mixture_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                    most_copies: float = MOST_COPIES) -> DataFrame:
    """source, source_size, n_docs and target (all in words) of every source in `sizes` (source, size).

    Sources in code-point order, null last, take the weights in turn and split
    `share` times the total size by weight.  No target is above `most_copies`
    times its source; what a source can't take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # One row a source from here on.
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("full_at", F.asc_nulls_last("source"))
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    filled = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_copies)).withColumn(
        "full_at", F.col("limit") / F.col("weight"))
    # If all sources before this one are full, the others get this much for each unit of weight.
    level = (F.sum("source_size").over(whole) * share - F.sum("limit").over(by_limit.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) + F.col("limit")) / F.sum("weight").over(rest)
    levels = filled.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole)
    return levels.withColumn("final", final).select(
        "source", "source_size", "n_docs", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit")).alias("target"))


def systematic_copies(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Add source_size, target and `copies`, how often the mix takes a document, to `sizes` (doc_id, source, size, ...).

    Within a source every document expects target / source_size copies.  The
    expected copies are summed up along the source, from one random offset, and
    a document is taken once for each whole number its stretch reaches.  The
    documents stand in order of size, so that long and short ones are taken in
    proportion.  The same rows give the same copies; in a source without words
    nothing is taken.
    """
    kind = F.floor(F.log2(F.col("size") + 1) * 8)
    stretches = F.ceil(F.col("n_docs") / STRETCH)
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]).select(
        "*", kind.alias("kind"), F.pmod(F.xxhash64("doc_id"), stretches).alias("stretch"))
    counts = rows.groupBy("source", "kind", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("kind", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("source").alias("s"), F.col("kind").alias("k"), F.col("stretch").alias("t"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "kind", "stretch").orderBy("size", "doc_id")
    placed = rows.withColumn("place", F.row_number().over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("kind") == F.col("k")) & (F.col("stretch") == F.col("t")))
    # Every document of a source expects the same, so the prefix sum is a product and exact.
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    upto = lambda place: F.floor(place * expected + offset)
    place = F.col("start") + F.col("place")
    return placed.select(*sizes.columns, "source_size", "target", (upto(place) - upto(place - 1)).alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most_copies: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """The mix of `docs`: each row, all columns, as often as `systematic_copies` says, with `copy` counting from 1.

    Rows alike in doc_id, source and text are taken equally often.  A column
    `copy` of `docs` is replaced.
    """
    version = F.xxhash64("text")
    sizes = measure(docs.select("doc_id", "source", version.alias("version"), "text"))
    taken = systematic_copies(sizes, mixture_targets(sizes, weights, share, most_copies), seed).groupBy(
        F.col("doc_id").alias("d"), F.col("source").alias("s"), F.col("version").alias("v")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.col("source").alias("from"), version.alias("version"))
    both = rows.join(taken.where(F.col("copies") > 0), F.col("id").eqNullSafe(F.col("d")) & F.col("from").eqNullSafe(F.col("s")) & (
        F.col("version") == F.col("v")))
    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"]
    return both.select(*rest, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
