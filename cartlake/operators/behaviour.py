"""How shoppers behave: the way from a product view to a purchase, and buyer scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.session import prepare, shared_dir

#: Event types on the way to a purchase, in order, and the column that counts sessions reaching each.
FUNNEL = {"product_view": "viewed", "add_to_cart": "carted", "checkout_start": "checked_out", "purchase": "purchased"}
#: Scores go from 1 to this.
BEST_SCORE = 5


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Sessions that reach each step of the funnel, by the referrer of their earliest event.

    A session reaches a step with an event that isn't earlier than one with
    which it reached the step before.  Events are first merged by session and
    second, so a session with very many events sends few rows to its task.
    """
    timed = events.where(F.col("event_timestamp").isNotNull())
    moments = timed.groupBy("session_id", "event_timestamp").agg(
        F.min(F.struct("event_id", "referrer")).alias("first"),
        *[F.max(F.coalesce(F.col("event_type") == step, F.lit(False))).alias(name) for step, name in FUNNEL.items()])
    so_far = Window.partitionBy("session_id").orderBy("event_timestamp")
    before = None
    for name in FUNNEL.values():
        here = F.col(name) if before is None else F.col(name) & F.col(before)
        moments, before = moments.withColumn(name, F.max(here).over(so_far)), name
    sessions = moments.groupBy("session_id").agg(
        F.min(F.struct("event_timestamp", "first")).alias("start"), *[F.max(name).alias(name) for name in FUNNEL.values()])
    return sessions.groupBy(F.col("start.first.referrer").alias("referrer")).agg(
        F.count("*").alias("sessions"), *[F.count_if(name).alias(name) for name in FUNNEL.values()]).withColumn(
        "conversion_rate", F.col("purchased") / F.col("sessions"))


def rfm_scores(customer_ltv: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every buyer in ``customer_ltv``, each scored from 1 (worst) to 5.

    A score tells how many fifths of the buyers are strictly worse, so equal
    values share it.  Buyers are counted by value, in ranges of values; only
    the value at which each score begins goes to all of them.
    """
    spark = prepare(customer_ltv.sparkSession)
    shared_dir(spark)
    measures = {
        "recency_score": F.coalesce(F.unix_date("last_order_date"), F.lit(-(1 << 31))),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.round("total_spend", 2),
    }
    buyers = customer_ltv.where(F.col("total_orders") > 0).select(
        "customer_id", *[c.cast("double").alias(name) for name, c in measures.items()]).checkpoint()
    values = buyers.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy("measure", "x").agg(F.count("*").alias("n")).repartitionByRange(ranges, "measure", "x").withColumn(
        "range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("measure").orderBy("range")
    starts = counts.groupBy("measure", "range").agg(F.sum("n").alias("in_range")).select(
        "measure", "range", (F.sum("in_range").over(earlier) - F.col("in_range")).alias("start"),
        F.sum("in_range").over(Window.partitionBy("measure")).alias("total"))
    within = Window.partitionBy("measure", "range").orderBy("x")
    worse = F.col("start") + F.sum("n").over(within) - F.col("n")
    begins = [F.min(F.when(BEST_SCORE * F.col("worse") >= s * F.col("total"), F.col("x"))) for s in range(1, BEST_SCORE)]
    # One row, with the values at which the scores 2 to 5 begin (NULL if nobody has one).
    cuts = counts.join(starts, ["measure", "range"]).withColumn("worse", worse).groupBy("measure").agg(
        F.array(*begins).alias("begins")).groupBy().pivot("measure", list(measures)).agg(F.first("begins"))
    cuts = cuts.select(*[F.col(m).alias(f"{m}_begins") for m in measures])

    def score(measure: str) -> Column:
        return (1 + F.size(F.filter(f"{measure}_begins", lambda begin: begin <= F.col(measure)))).alias(measure)

    return buyers.join(F.broadcast(cuts)).select("customer_id", *map(score, measures))
