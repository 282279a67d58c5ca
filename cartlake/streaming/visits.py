"""Web visits as events arrive: a visit ends when its visitor does nothing for half an hour.

Every micro-batch adds its events to the stored ones and works out anew the
visits of the visitors it touches, from all their events.  So an event may come
as late as it likes and may join two visits into one.  A replayed batch rewrites
only its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake import session as _session
from cartlake.operators.silver import clickstream_typed
from cartlake.streaming import upsert

#: A longer pause than this ends a visit.
PAUSE = "INTERVAL 30 MINUTES"


def _merged(spans: DataFrame, *keys: str) -> DataFrame:
    """Join spans of time within `keys` that follow each other without a longer pause."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    after_pause = F.col("started_at") > F.lag("ended_at").over(in_order) + F.expr(PAUSE)
    numbered = spans.withColumn("after_pause", F.coalesce(after_pause, F.lit(False)).cast("int"))
    return numbered.withColumn("visit", F.sum("after_pause").over(in_order)).groupBy(*keys, "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("visit")


def visits_of(events: DataFrame) -> DataFrame:
    """The visits that typed events with a `visitor_id` form; events without time belong to none.

    Events are joined by visitor and day first, which leaves at most 48 spans of a
    day, so a visitor with very many events is shared by many tasks.
    """
    moments = events.where("event_timestamp IS NOT NULL").select(
        "visitor_id", F.to_date("event_timestamp").alias("day"), F.col("event_timestamp").alias("started_at"), F.col("event_timestamp").alias("ended_at"),
        F.lit(1).cast("long").alias("events"), F.coalesce("is_purchase", F.lit(False)).cast("long").alias("purchases"))
    return _merged(_merged(moments, "visitor_id", "day").drop("day"), "visitor_id")


def write_visits(spark: SparkSession, table_path: str, batch_id: int) -> None:
    """Work out the visits of all visitors whose events batch `batch_id` adds or changes."""
    events = f"{table_path}/events"
    versions = upsert.stored_versions(spark, events).withColumn("visitor_id", F.coalesce("customer_id", "session_id"))
    arrived = spark.read.parquet(f"{events}/batches/batch={batch_id}").select("event_id")
    touched = versions.join(arrived, "event_id", "left_semi").select("visitor_id").distinct()
    # An event's latest version may name another visitor, so all versions of their events are compared.
    theirs = versions.join(touched, "visitor_id", "left_semi").select("event_id")
    visits = visits_of(upsert.latest_versions(versions.join(theirs, "event_id", "left_semi")))
    # A visitor left without visits keeps one row without times, which replaces the earlier ones.
    touched.join(visits, "visitor_id", "left").write.mode("overwrite").parquet(f"{table_path}/visits/batch={batch_id}")


def follow_visits(spark: SparkSession, input_dir: str, table_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream arriving clickstream files into the table of visits at ``table_path``."""
    _session.prepare(spark)
    return upsert.run_upsert_stream(
        spark, input_dir, "clickstream", "created_at", clickstream_typed, f"{table_path}/events", checkpoint, max_files_per_trigger,
        available_now, after_batch=lambda batch_id: write_visits(spark, table_path, batch_id))


def read_visits(spark: SparkSession, table_path: str) -> DataFrame:
    """All visits so far; one is live if it ended at most half an hour before the latest event."""
    stored = spark.read.parquet(f"{table_path}/visits")
    newest = F.max("batch").over(Window.partitionBy("visitor_id"))
    visits = stored.withColumn("newest", newest).where("batch = newest AND started_at IS NOT NULL").drop("batch", "newest")
    now = visits.agg(F.max("ended_at").alias("now"))
    return visits.join(F.broadcast(now)).withColumn("is_live", F.col("ended_at") >= F.col("now") - F.expr(PAUSE)).drop("now")
