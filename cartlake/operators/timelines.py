"""Results that depend on what came first: versions that held, buyers within days, tenure, queues for stock, changes of level."""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import MONEY_DECIMAL, date_value, normalize_enum, split_items
from cartlake.functions.parse import parse_timestamp
from cartlake.operators.gold import ACTIVE_STATUSES, successful_payments
from cartlake.operators.silver import SEGMENTS
from cartlake.schemas import RAW_COLUMNS

OPEN_STATUSES = ["pending", "confirmed"]
#: A revenue level lasts at least so many days, and a change of level costs so many times the noise.
MIN_LEVEL_DAYS, SHIFT_PENALTY = 7, 3.0


# ---------------------------------------------------------------- versions

def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Segment and state of every version of a customer, and from when until when (exclusive, NULL: still) it holds.

    Versions whose ``updated_at`` doesn't parse are left out.  Of several at one
    time the one counts that ``customers_clean`` would keep.
    """
    key, *others = RAW_COLUMNS["customers"]
    stamped = raw_customers.withColumn("version_at", parse_timestamp("updated_at")).where(F.col("version_at").isNotNull())
    same_time = Window.partitionBy(key, "version_at").orderBy(*(F.col(c).desc_nulls_last() for c in others))
    kept = stamped.withColumn("place", F.row_number().over(same_time)).where("place = 1")
    until = F.lead("version_at").over(Window.partitionBy(key).orderBy("version_at"))
    return kept.select(key, normalize_enum("segment", SEGMENTS, "unknown", lower=True).alias("segment"), "state", "version_at", until.alias("until"))


def orders_as_of_customer(orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Every order with the segment and state that its customer had when ordering.

    All three attributes are NULL if the customer is unknown or had no version
    yet, or if the order has no time.  The orders of one customer meet a handful
    of versions, of which one holds, so a customer with very many orders can be
    split over tasks.
    """
    versions = customer_versions(raw_customers).select(
        F.col("customer_id").alias("known_id"), F.col("segment").alias("segment_at_order"), F.col("state").alias("state_at_order"), "version_at", "until")
    held = (F.col("customer_id") == F.col("known_id")) & (F.col("version_at") <= F.col("order_timestamp")) & (
        F.col("until").isNull() | (F.col("order_timestamp") < F.col("until")))
    return orders.select("order_id", "customer_id", "order_timestamp", "status", "total_amount").join(versions, held, "left").drop("known_id", "until")


# ---------------------------------------------------------------- distinct buyers

def rolling_unique_buyers(orders: DataFrame, payments: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Exact number of distinct buyers per channel within the last days, for every day up to the latest order.

    An order keeps its buyer within a window of n days until the nth day after
    it or until the buyer's next order, whichever comes first.  So each day of a
    buyer adds one and takes it away again later, and running sums of these give
    the numbers; no set of buyers is ever held.  The last window should be the
    longest: it decides which days are listed.
    """
    counted = orders.where(F.col("status").isin(ACTIVE_STATUSES) & F.col("order_date").isNotNull()).join(
        successful_payments(payments), "order_id", "left_semi")
    days = counted.select("channel", "customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("channel", "customer_id").orderBy("order_date"))
    spans = days.withColumn("following", following).select("channel", F.col("order_date").alias("start"), F.inline(F.array(*(
        F.struct(F.lit(n).alias("days"), F.least(F.date_add("order_date", n), F.coalesce("following", F.date_add("order_date", n))).alias("end"))
        for n in windows))))
    steps = spans.select("channel", "days", F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))))
    # One row per channel and day from here on.
    daily = steps.groupBy("channel", "day").agg(*(F.sum(F.when(F.col("days") == n, F.col("step")).otherwise(0)).alias(f"buyers_{n}d") for n in windows))
    in_order = Window.partitionBy("channel").orderBy("day")
    names = [f"buyers_{n}d" for n in windows]
    running = daily.select("channel", "day", F.lead("day").over(in_order).alias("next"),
                           *(F.sum(c).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in names)).where(F.col(names[-1]) > 0)
    latest = counted.agg(F.max("order_date").alias("latest"))
    filled = running.crossJoin(F.broadcast(latest)).where(F.col("day") <= F.col("latest")).select(
        "channel", F.explode(F.sequence("day", F.least(F.date_sub("next", 1), F.col("latest")))).alias("day"), *names)
    return filled


# ---------------------------------------------------------------- survival

def churn_survival(customers: DataFrame, as_of) -> DataFrame:
    """Share of customers still active after each length of tenure at which someone churned, per segment (product-limit estimate).

    Customers who haven't churned by ``as_of`` count as at risk for as long as
    they have been seen.  Left out are those without signup date, churned ones
    without churn date, and tenures below 0.
    """
    day = date_value(as_of)
    is_churned = F.coalesce("is_churned", F.lit(False))
    ended = is_churned & (F.col("churn_date") <= day)
    seen = customers.where(~is_churned | F.col("churn_date").isNotNull()).select(
        "segment", F.datediff(F.when(ended, F.col("churn_date")).otherwise(day), "signup_date").alias("tenure_days"), ended.alias("ended"))
    # At most one row per segment and day of tenure from here on.
    tenures = seen.where("tenure_days >= 0").groupBy("segment", "tenure_days").agg(
        F.count("*").alias("customers"), F.count_if("ended").alias("churned"))
    in_order = Window.partitionBy("segment").orderBy("tenure_days")
    at_risk = F.sum("customers").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    counted = tenures.withColumn("at_risk", at_risk).where("churned > 0")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select("segment", "tenure_days", "at_risk", "churned", survival.alias("survival"))


# ---------------------------------------------------------------- stock

def stock_allocation(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock handed out to open orders, first come first served, and what can't be served (inventory_id NULL).

    Units asked for and units in stock are both numbered through per product, so
    a stock row serves the orders whose numbers overlap its own.  The numbers are
    summed by hour first, so a best seller's orders aren't counted in one task.
    """
    asked = orders.where(F.col("status").isin(OPEN_STATUSES)).select(
        "order_id", "order_timestamp", F.date_trunc("hour", "order_timestamp").alias("hour"), F.explode(split_items("product_ids")).alias("product_id"))
    units = asked.where("product_id <> ''").groupBy("product_id", "hour", "order_timestamp", "order_id").agg(F.count("*").alias("units"))
    per_hour = units.groupBy("product_id", "hour").agg(F.sum("units").alias("in_hour"))
    before = F.sum("in_hour").over(Window.partitionBy("product_id").orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    hours = per_hour.select(F.col("product_id").alias("p"), F.col("hour").alias("h"), (before - F.col("in_hour")).alias("before"))
    within = F.sum("units").over(Window.partitionBy("product_id", "hour").orderBy(
        F.col("order_timestamp").asc_nulls_last(), "order_id").rowsBetween(Window.unboundedPreceding, 0))
    queue = units.withColumn("within", within).join(hours, (F.col("product_id") == F.col("p")) & F.col("hour").eqNullSafe(F.col("h"))).select(
        "order_id", "product_id", "units", (F.col("before") + F.col("within")).alias("last"))

    stocked = inventory.where("quantity_available > 0").select("product_id", "inventory_id", "warehouse_id", F.col("quantity_available").cast("long").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("product_id").orderBy("inventory_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = stocked.withColumn("to", up_to).withColumn("from", F.col("to") - F.col("n")).drop("n")
    # Behind a product's stock lies what can't be served.
    none_left = rows.groupBy("product_id").agg(F.max("to").alias("from")).select(
        "product_id", F.lit(None).cast("string").alias("inventory_id"), F.lit(None).cast("string").alias("warehouse_id"), F.lit(2 ** 62).alias("to"), "from")
    stock = rows.unionByName(none_left).withColumnRenamed("product_id", "stocked_id")
    first = F.col("last") - F.col("units")
    served = queue.join(stock, (F.col("product_id") == F.col("stocked_id")) & (first < F.col("to")) & (F.col("from") < F.col("last")), "left")
    return served.select("order_id", "product_id", "inventory_id", "warehouse_id",
                         F.coalesce(F.least("last", "to") - F.greatest(first, F.col("from")), "units").alias("units"))


# ---------------------------------------------------------------- changes of level

def _levels(y: np.ndarray, penalty: float) -> list[int]:
    """Where new levels begin, so that squared differences from their means plus a penalty for each cut are least.

    Of equal sums the one with the fewest and then the earliest cuts wins.
    """
    n = len(y)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (y - y.mean(), (y - y.mean()) ** 2))
    best, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    best[n] = 0.0
    for start in range(n - MIN_LEVEL_DAYS, -1, -1):
        ends = np.arange(start + MIN_LEVEL_DAYS, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        cost = spread + best[ends] + np.where(ends < n, penalty, 0.0)
        n_cuts = cuts[ends] + (ends < n)
        end = np.lexsort((ends, n_cuts, cost > cost.min() + 1e-9))[0]
        best[start], cuts[start], following[start] = cost[end], n_cuts[end], ends[end]
    found, at = [], 0
    while n and following[at] < n:
        at = int(following[at])
        found.append(at)
    return found


def revenue_shifts(orders: DataFrame, payments: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Days from ``first`` to ``last`` on which a channel's daily revenue moved to a lastingly different level.

    Levels are sought in the logarithm of revenue.  Channels that earn nothing on
    more than half of the days are left out.  Only daily totals, one row per
    channel and day, reach the search.
    """
    paid = orders.where(F.col("status").isin(ACTIVE_STATUSES) & F.col("order_date").between(F.lit(first), F.lit(last))).join(
        successful_payments(payments), "order_id")
    daily = paid.groupBy("channel", "order_date").agg(F.sum(F.col("total_amount").cast(MONEY_DECIMAL)).cast("double").alias("revenue"))
    n_days = (last - first).days + 1

    def search(days: pd.DataFrame) -> pd.DataFrame:
        revenue = np.zeros(n_days)
        revenue[[(d - first).days for d in days["order_date"]]] = days["revenue"].fillna(0.0)
        y = np.log1p(revenue)
        noise = float(np.mean(np.diff(y) ** 2)) / 2 if n_days > 1 else 0.0
        cuts = _levels(y, SHIFT_PENALTY * noise * math.log(n_days)) if 2 * int((revenue > 0).sum()) >= n_days else []
        edges = [0, *cuts, n_days]
        means = [float(revenue[a:b].mean()) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"channel": [days["channel"].iloc[0]] * len(cuts), "shift_date": [first + _dt.timedelta(days=c) for c in cuts],
                             "revenue_before": means[:-1], "revenue_after": means[1:]}).astype({"channel": object, "shift_date": object})

    return daily.groupBy("channel").applyInPandas(search, "channel string, shift_date date, revenue_before double, revenue_after double")
