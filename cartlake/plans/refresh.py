"""Incremental refresh of the daily revenue mart after late order and payment changes.

The mart is kept in one folder per refresh, each holding all rows of the order
dates it replaced.  A date counts as its newest folder has it.  A refresh that
is run again writes its own folder anew and touches no other, so a stop at any
point does no harm.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.columns import MONEY_DECIMAL
from cartlake.functions.parse import parse_timestamp
from cartlake.operators import gold, silver


def revenue_as_known(raw: dict[str, DataFrame], moment: _dt.datetime) -> DataFrame:
    """daily_revenue over the raw versions of orders, payments and customers up to ``moment`` (with its zone)."""
    known = {name: t.where(parse_timestamp("updated_at") <= F.lit(moment)) for name, t in raw.items()}
    orders = silver.orders_enriched(known["orders"], silver.customers_clean(known["customers"], moment.date()), moment.date())
    return gold.daily_revenue(orders, silver.payments_validated(known["payments"]))


def changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order dates, NULL among them, of which any mart row differs."""
    both = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("side").alias("more")).where("more <> 0").select("order_date").distinct()


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order dates whose number of orders or gross revenue (from half a cent up) differs between two states of the mart."""
    both = before.withColumn("is_new", F.lit(False)).unionByName(after.withColumn("is_new", F.lit(True)))

    def total(column: str, kind: str, new: bool):
        return F.coalesce(F.sum(F.when(F.col("is_new") == new, F.col(column).cast(kind))), F.lit(0).cast(kind))

    days = both.groupBy("order_date").agg(
        total("total_orders", "long", False).alias("orders_before"), total("total_orders", "long", True).alias("orders_after"),
        total("gross_revenue", MONEY_DECIMAL, False).alias("old"), total("gross_revenue", MONEY_DECIMAL, True).alias("new"))
    return days.where((F.col("orders_before") != F.col("orders_after")) | (F.abs(F.col("new") - F.col("old")) >= 0.005)).select(
        "order_date", "orders_before", "orders_after", F.col("old").cast("double").alias("revenue_before"),
        F.col("new").cast("double").alias("revenue_after"))


def write_dates(mart: DataFrame, dates: DataFrame, path: str, moment: _dt.datetime) -> None:
    """Replace ``dates`` of the stored mart by their rows in ``mart``; a date without any keeps an empty row as a mark."""
    rows = dates.select(F.col("order_date").alias("date")).join(mart, F.col("date").eqNullSafe(F.col("order_date")), "left")
    whole = rows.select(F.col("date").alias("order_date"), *[c for c in mart.columns if c != "order_date"])
    whole.write.mode("overwrite").parquet(f"{path}/version={moment:%Y%m%d%H%M%S}")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart as of its last refresh."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(F.col("order_date").alias("date")).agg(F.max("version").alias("newest"))
    current = rows.join(newest, F.col("order_date").eqNullSafe(F.col("date")) & (F.col("version") == F.col("newest")))
    return current.where(F.col("total_orders").isNotNull()).drop("date", "newest", "version")
