"""Comparisons of tables with each other and with what was known earlier.

Every check counts per key before it joins, so a key with a large share of the
rows never makes a join partition hot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import MONEY_DECIMAL, split_items
from cartlake.functions.parse import parse_date, parse_timestamp
from cartlake.operators.gold import ACTIVE_STATUSES, successful_payments
from cartlake.operators.silver import orders_typed
from cartlake.schemas import RAW_COLUMNS

#: Table that each key column belongs to, and the columns that refer to it.
REFERENCES = {
    ("customers_clean", "customer_id"): [
        ("orders_enriched", "customer_id"), ("payments_validated", "customer_id"),
        ("clickstream_sessions", "customer_id"), ("shipments_enriched", "customer_id")],
    ("orders_enriched", "order_id"): [("payments_validated", "order_id"), ("shipments_enriched", "order_id")],
    ("products_clean", "product_id"): [
        ("inventory_clean", "product_id"), ("clickstream_sessions", "product_id"), ("orders_enriched", "product_ids")],
}
#: Share of orphans, in percent, from which a reference fails.
MAX_ORPHANS_PCT = 1.0
#: Amounts closer than this are equal.
HALF_A_CENT = 0.005


def reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """References between the silver tables and how many of them point to a row that doesn't exist.

    One row per referring column.  NULL and empty text refer to nothing; the
    items of ``product_ids`` count one by one, repeats included.
    """
    parts = []
    for (owner, key), columns in REFERENCES.items():
        found = None
        for table, column in columns:
            value = F.explode(split_items(column)) if column == "product_ids" else F.col(column)
            values = tables[table].select(value.alias("value")).where(F.col("value") != "")
            counted = values.groupBy("value").agg(F.count("*").alias("n")).select(
                F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "n")
            found = counted if found is None else found.unionByName(counted)
        known = tables[owner].select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
        parts.append(found.join(known, "value", "left").groupBy("table", "column").agg(
            F.sum("n").alias("refs"), F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("orphans")))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    spark = counts.sparkSession
    listed = spark.createDataFrame([c for columns in REFERENCES.values() for c in columns], "table string, column string")
    refs, orphans = (F.coalesce(c, F.lit(0)) for c in ("refs", "orphans"))
    share = F.when(refs > 0, orphans / refs).otherwise(0.0)
    return listed.join(counts, ["table", "column"], "left").select(
        "table", "column", refs.alias("reference_count"), orphans.alias("orphan_count"),
        F.round(share * 100.0, 4).alias("metric"), F.lit(MAX_ORPHANS_PCT).alias("threshold"),
        F.when(share * 100.0 < MAX_ORPHANS_PCT, "PASS").otherwise("FAIL").alias("status"))


def payment_issues(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and received payments that don't match: one row per order with its first issue.

    Active orders should be paid in full; cancelled and returned ones shouldn't
    have kept any money.  Orders that are pending or of unknown status owe nothing yet.
    """
    received = successful_payments(payments, "amount").groupBy("order_id").agg(
        F.coalesce(F.sum(F.col("amount").cast(MONEY_DECIMAL)), F.lit(0)).alias("paid"), F.count("*").alias("received"))
    ordered = orders.select("order_id", "status", "total_amount", F.lit(True).alias("exists"))
    n = F.coalesce("received", F.lit(0))
    paid = F.coalesce("paid", F.lit(0).cast(MONEY_DECIMAL))
    active, undone = F.col("status").isin(ACTIVE_STATUSES), F.col("status").isin("cancelled", "returned")
    over = paid - F.col("total_amount").cast(MONEY_DECIMAL)
    issue = (F.when(F.col("exists").isNull(), "no_order")
             .when(undone & (n > 0), "refund_due")
             .when(active & F.col("total_amount").isNull(), "no_total")
             .when(active & (n == 0), "unpaid")
             .when(active & (over <= -HALF_A_CENT), "underpaid")
             .when(active & (over >= HALF_A_CENT), "overpaid"))
    return ordered.join(received, "order_id", "full").select(
        "order_id", issue.alias("issue"), F.when(active, F.col("total_amount")).when(undone, 0.0).alias("amount_due"),
        paid.cast("double").alias("amount_paid"), n.alias("payments_received")).where(F.col("issue").isNotNull())


def changed_orders(orders: DataFrame, since: _dt.datetime, until: _dt.datetime) -> DataFrame:
    """Current version at ``until`` of every raw order with a version later than ``since``.

    Both times carry their zone.  ``is_new`` marks orders without a version at
    ``since``; ``previous_order_date`` is the date they had then.  The marts of
    the dates in ``order_date`` and ``previous_order_date`` need recomputing.
    """
    key, *rest = RAW_COLUMNS["orders"]
    stamp = parse_timestamp("updated_at")
    version = F.struct(stamp.alias("stamp"), *rest)
    # Ties go to the greatest remaining columns, as when the silver table is built.
    latest = orders.where(stamp <= F.lit(until)).groupBy(key).agg(
        F.max(version).alias("now"), F.max(F.when(stamp <= F.lit(since), version)).alias("before"))
    changed = latest.where(F.col("now.stamp") > F.lit(since)).select(
        key, *[F.col("now")[c].alias(c) for c in rest],
        F.struct(F.col("before").isNull().alias("is_new"), parse_date("before.order_date").alias("order_date")).alias("_replaced"))
    return orders_typed(changed, until.date()).select(
        key, *rest, F.col("_replaced.is_new").alias("is_new"), F.col("_replaced.order_date").alias("previous_order_date"))


def snapshot_completeness(snapshots: DataFrame, customers: DataFrame, scheduled: list[_dt.date]) -> DataFrame:
    """Customers stored per snapshot date against those known by the end of that day.

    ``customers`` holds raw versions; a customer is known from the day of the
    first one whose ``updated_at`` parses.  Every scheduled date has a row, and
    so has every other date that is stored.
    """
    first = customers.groupBy("customer_id").agg(F.to_date(F.min(parse_timestamp("updated_at"))).alias("known_from")).where(
        F.col("known_from").isNotNull())
    per_customer = snapshots.groupBy("snapshot_date", "customer_id").agg(F.count("*").alias("n"))
    is_known = F.coalesce(F.col("known_from") <= F.col("snapshot_date"), F.lit(False))
    stored = per_customer.join(first, "customer_id", "left").groupBy("snapshot_date").agg(
        F.sum("n").alias("row_count"), F.count("*").alias("customers_stored"), F.count_if(is_known).alias("both"))
    dates = snapshots.sparkSession.createDataFrame([(d,) for d in scheduled], "snapshot_date date")
    wanted = dates.unionByName(stored.select("snapshot_date")).distinct()
    # One row a day from here on.
    new_customers = first.groupBy(F.col("known_from").alias("day")).agg(F.count("*").alias("n"))
    days = new_customers.unionByName(wanted.select(F.col("snapshot_date").alias("day"), F.lit(0).cast("long").alias("n")))
    known = days.groupBy("day").agg(F.sum("n").alias("n")).select(
        F.col("day").alias("snapshot_date"), F.sum("n").over(Window.orderBy("day")).alias("customers_known"))
    both = wanted.join(known, "snapshot_date").join(stored, "snapshot_date", "left").fillna(0)
    missing, unexpected = F.col("customers_known") - F.col("both"), F.col("customers_stored") - F.col("both")
    return both.select(
        "snapshot_date", "row_count", "customers_stored", "customers_known",
        missing.alias("customers_missing"), unexpected.alias("customers_unexpected"),
        ((missing == 0) & (unexpected == 0) & (F.col("row_count") == F.col("customers_stored"))).alias("is_complete"))
