"""What visitors do in order: the visits that lead to an order, and the moves from product to product."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import MONEY_DECIMAL
from cartlake.operators.gold import ACTIVE_STATUSES
from cartlake.session import prepare, shared_dir

#: Chance that a shopper follows a move instead of jumping to any product.
FOLLOW = 0.85
#: Steps of the flow scores; each cuts their error to FOLLOW times what it was, so this many leave less than 1e-9 of a score.
FLOW_STEPS = 150
#: Up to this many pairs of products with moves (24 bytes each) are scored in one task, more by joins.
PAIRS_IN_A_TASK = 5_000_000
VISIT, ORDER = 0, 1


def with_previous(rows: DataFrame, key: str, time: str, tie: str, values: list[str]) -> DataFrame:
    """Add `previous`, the values (a struct) of the row before within `key` by `time`, then `tie`; NULL for the first.

    Rows are put in order by key and hour, and only the last row of each hour is
    passed on to the next one, so a very busy key is shared by many tasks.
    """
    rows = rows.withColumn("hour", F.date_trunc("hour", time))
    value = F.struct(*values)
    here = F.lag(value).over(Window.partitionBy(key, "hour").orderBy(time, tie))
    hours = rows.groupBy(key, "hour").agg(F.max_by(value, F.struct(time, tie)).alias("last"))
    earlier = hours.select(key, "hour", F.lag("last").over(Window.partitionBy(key).orderBy("hour")).alias("earlier"))
    return rows.withColumn("here", here).join(earlier, [key, "hour"]).withColumn(
        "previous", F.coalesce("here", "earlier")).drop("here", "earlier", "hour")


# ---------------------------------------------------------------- referrers

def _credit(steps: pa.Table) -> pa.Table:
    """Removal effects and credited revenue from the numbers of steps between referrers."""
    rows = steps.to_pylist()
    names = sorted({r["referrer"] for r in rows if r["kind"] == VISIT}, key=lambda name: (name is None, name or ""))
    at = {name: i for i, name in enumerate(names)}
    moves, first, bought, visits = np.zeros((len(names), len(names))), *np.zeros((3, len(names)))
    revenue = Decimal(0)
    for r in rows:
        follows = r["previous_kind"] == VISIT
        if r["kind"] == VISIT:
            visits[at[r["referrer"]]] += r["n"]
            (moves[at[r["previous_referrer"]]] if follows else first)[at[r["referrer"]]] += r["n"]
        elif follows:
            bought[at[r["previous_referrer"]]] += r["n"]
            revenue += r["amount"] or 0
    effect = credited = np.zeros(len(names))
    if bought.any():
        # Visits to expect from each referrer on; those that lead neither to a visit nor an order end the journey.
        expected = np.linalg.inv(np.eye(len(names)) - moves / visits[:, None])
        order_chance = expected @ (bought / visits)
        first = first / first.sum()
        seen_chance = first @ expected / np.diag(expected)
        # Orders lost without a referrer are those of journeys that pass it.
        effect = np.maximum(seen_chance * order_chance / (first @ order_chance), 0.0)
        credited = float(revenue) * effect / effect.sum()
    return pa.table({"referrer": pa.array(names, pa.string()), "removal_effect": effect, "credited_revenue": credited})


def channel_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue credited to each referrer by the share of orders that would be lost without it.

    A customer's visits since their last order form a journey, which ends in the
    next order or in none.  Journeys are read as a chain in which each step
    depends only on the referrer before.  One task solves the chain from the
    numbers of steps between referrers; its memory grows with the square of the
    number of different referrers (200 MB for 5,000), not with the events.
    """
    visits = events.where("customer_id IS NOT NULL AND event_timestamp IS NOT NULL").groupBy("customer_id", "session_id").agg(
        F.min(F.struct("event_timestamp", "event_id", "referrer")).alias("first"))
    steps = visits.select("customer_id", F.col("first.event_timestamp").alias("time"), F.lit(VISIT).alias("kind"), F.col("session_id").alias("id"),
                          F.col("first.referrer").alias("referrer"), F.lit(None).cast(MONEY_DECIMAL).alias("amount"))
    bought = orders.where(F.col("status").isin(ACTIVE_STATUSES) & F.col("order_timestamp").isNotNull()).select(
        "customer_id", F.col("order_timestamp").alias("time"), F.lit(ORDER).alias("kind"), F.col("order_id").alias("id"),
        F.lit(None).cast("string").alias("referrer"), F.col("total_amount").cast(MONEY_DECIMAL).alias("amount"))
    in_order = with_previous(steps.unionByName(bought).withColumn("tie", F.struct("kind", "id")), "customer_id", "time", "tie", ["kind", "referrer"])
    counts = in_order.groupBy("kind", "referrer", F.col("previous.kind").alias("previous_kind"), F.col("previous.referrer").alias("previous_referrer")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))
    return counts.groupBy().applyInArrow(_credit, "referrer string, removal_effect double, credited_revenue double")


# ---------------------------------------------------------------- products

def flow_scores(moves: DataFrame, products: DataFrame, steps: int = FLOW_STEPS) -> DataFrame:
    """Share of an endless shopper's steps spent on each of `products` (product_id), given `moves` (product_id, to, n) between them.

    Jumps are equally likely to end on any product, so each score is in
    proportion to one plus what flows in, and all are brought to a sum of 1 at
    the end.  Both tables should be stored ones, since they are read repeatedly.
    """
    out = moves.groupBy(F.col("product_id").alias("from")).agg(F.sum("n").alias("out"))
    pairs = moves.join(out, F.col("product_id") == F.col("from")).select("from", "to", (FOLLOW * F.col("n") / F.col("out")).alias("share"))
    if moves.count() <= PAIRS_IN_A_TASK:
        def flow(table: pa.Table) -> pa.Table:
            names = pa.chunked_array([*table["from"].chunks, *table["to"].chunks]).combine_chunks().dictionary_encode()
            source, target = names.indices.to_numpy().reshape(2, -1)
            share, score = table["share"].to_numpy(), np.ones(len(names.dictionary))
            for _ in range(steps):
                score = 1 + np.bincount(target, score[source] * share, len(score))
            return pa.table({"product_id": names.dictionary, "score": score})

        scores = pairs.groupBy().applyInArrow(flow, "product_id string, score double")
    else:
        pairs = pairs.repartition("from").checkpoint()
        scores = products.select("product_id", F.lit(1.0).alias("score"))
        for step in range(1, steps + 1):
            scores = pairs.join(scores, F.col("from") == F.col("product_id")).groupBy(F.col("to").alias("product_id")).agg(
                (1 + F.sum(F.col("share") * F.col("score"))).alias("score"))
            # Products that nothing flows to keep the score 1.
            scores = products.select("product_id").join(scores, "product_id", "left").select("product_id", F.coalesce("score", F.lit(1.0)).alias("score"))
            if step % 5 == 0:
                scores = scores.checkpoint()
    scored = products.select("product_id").join(scores, "product_id", "left").select("product_id", F.coalesce("score", F.lit(1.0)).alias("score")).checkpoint()
    total = scored.agg(F.sum("score").alias("total"))
    return scored.join(F.broadcast(total)).select("product_id", (F.col("score") / F.col("total")).alias("flow_score"))


def product_flow_rank(events: DataFrame) -> DataFrame:
    """Moves to and from every viewed product within web sessions, and its share of an endless shopper's steps."""
    shared_dir(prepare(events.sparkSession))
    views = events.where("event_type = 'product_view' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL").select(
        "session_id", "event_timestamp", "event_id", "product_id")
    in_order = with_previous(views, "session_id", "event_timestamp", "event_id", ["product_id"])
    # One row per pair of products; views without a move before them have no source.
    pairs = in_order.select(F.when(F.col("previous.product_id") != F.col("product_id"), F.col("previous.product_id")).alias("from"), F.col("product_id").alias("to")).groupBy(
        "from", "to").agg(F.count("*").alias("n")).checkpoint()
    moves = pairs.where("from IS NOT NULL")
    ends = moves.select(F.col("from").alias("product_id"), F.lit(0).cast("long").alias("moves_in"), F.col("n").alias("moves_out")).unionByName(
        pairs.select(F.col("to").alias("product_id"), F.when(F.col("from").isNotNull(), F.col("n")).otherwise(0).alias("moves_in"), F.lit(0).cast("long").alias("moves_out")))
    products = ends.groupBy("product_id").agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out")).checkpoint()
    return products.join(flow_scores(moves.withColumnRenamed("from", "product_id"), products), "product_id")
