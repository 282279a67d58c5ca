"""Feature layer: one labelled row per entity as model input.

Every table ends with numeric NULL and NaN replaced by 0 (dates, text and
booleans stay NULL), after all derived columns are computed.  Lookback
windows count rows with ``date >= as_of - N`` and have no upper bound, so a
backdated snapshot must be given inputs filtered to what was known then
(see ``customer_features_backfill``).

Each family of windows is folded into one conditional aggregate per entity
(one scan, one shuffle), and entity tables are joined to those aggregates,
never to raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import (
    count_true,
    date_value,
    fill_zero,
    money_avg,
    money_stddev,
    money_sum,
    ordinal_encode,
)
from cartlake.operators.gold import ACTIVE_STATUSES, order_items, successful_payments
from cartlake.session import new_run_root

LOOKBACK_DAYS = [7, 30, 90, 180]
PRODUCT_LOOKBACK_DAYS = [7, 30, 90]

# Category codes of the churn features.
SEGMENT_CODES = {"bronze": 0, "silver": 1, "gold": 2, "platinum": 3}
GENDER_CODES = {"M": 0, "F": 1, "Other": 2}
CONTACT_CHANNEL_CODES = {"none": 0, "sms": 1, "email": 2, "app": 3}

# Category codes of the order risk features (unlisted values get the last code).
SALES_CHANNEL_CODES = {"web": 0, "mobile_app": 1, "in_store": 2}
PAYMENT_METHOD_CODES = {"credit_card": 0, "debit_card": 1, "paypal": 2, "apple_pay": 3}

# Category codes of the delivery features (unlisted values get -1, or 2 for channels).
CARRIER_CODES = {"USPS": 0, "FedEx": 1, "UPS": 2, "DHL": 3, "Amazon Logistics": 4}
WAREHOUSE_CODES = {"WH_EAST": 0, "WH_WEST": 1, "WH_CENTRAL": 2, "WH_SOUTH": 3}
DELIVERY_CHANNEL_CODES = {"web": 0, "mobile_app": 1}

# Days of supply given to products without recent sales.
NO_SALES_DAYS_OF_SUPPLY = 999.0

CUSTOMER_FEATURE_COLUMNS = [
    "customer_id", "age", "segment", "gender", "preferred_channel", "customer_tenure_days", "is_churned",
    "signup_date", "total_orders", "total_spend", "avg_order_value", "last_order_date", "first_order_date",
    "stddev_order_value", "n_anomalous_orders",
    *[f"{m}_{n}d" for n in LOOKBACK_DAYS for m in ("orders", "spend", "avg_order")],
    "n_payments", "n_failed_payments", "payment_failure_rate", "clicks_30d", "sessions_30d", "purchases_30d",
    "add_to_cart_30d", "avg_session_duration_30d", "days_since_last_order", "order_frequency_per_month",
    "segment_encoded", "gender_encoded", "channel_encoded",
]


def customer_features(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, clickstream: DataFrame, as_of
) -> DataFrame:
    """Churn model inputs per customer; label ``is_churned``.

    Orders of any status count once per successful payment.  Payment failure
    figures use every payment by its own customer id; web activity uses
    identified events of the last 30 days.
    """
    as_of_col = date_value(as_of)
    paid = successful_payments(payments)
    pairs = orders.select("order_id", "customer_id", "order_date", "total_amount", "is_anomaly").join(paid, "order_id")
    window_aggs = []
    for n in LOOKBACK_DAYS:
        inside = F.col("order_date") >= F.date_sub(as_of_col, n)
        amount = F.when(inside, F.col("total_amount"))
        window_aggs += [
            F.count_if(inside).alias(f"orders_{n}d"),
            money_sum(amount).alias(f"spend_{n}d"),
            money_avg(amount).alias(f"avg_order_{n}d"),
        ]
    order_stats = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_spend"),
        money_avg("total_amount").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        money_stddev("total_amount").alias("stddev_order_value"),
        count_true("is_anomaly").alias("n_anomalous_orders"),
        *window_aggs,
    )
    payment_stats = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        count_true("is_failed").alias("n_failed_payments"),
        F.avg(F.col("is_failed").cast("int")).alias("payment_failure_rate"),
    )
    recent = clickstream.where(
        F.col("customer_id").isNotNull() & (F.col("event_date") >= F.date_sub(as_of_col, 30))
    )
    web_stats = recent.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("clicks_30d"),
        F.count_distinct("session_id").alias("sessions_30d"),
        count_true("is_purchase").alias("purchases_30d"),
        count_true("is_add_to_cart").alias("add_to_cart_30d"),
        F.avg("session_duration_s").alias("avg_session_duration_30d"),
    )
    base = customers.select(
        "customer_id", "age", "segment", "gender", "preferred_channel", "customer_tenure_days", "is_churned",
        "signup_date",
    )
    j = (
        base.join(order_stats, "customer_id", "left")
        .join(payment_stats, "customer_id", "left")
        .join(web_stats, "customer_id", "left")
    )
    tenure = F.col("customer_tenure_days")
    out = j.select(
        "*",
        F.datediff(as_of_col, F.col("last_order_date")).alias("days_since_last_order"),
        F.when(tenure > 0, F.col("total_orders") / (tenure / 30.0)).otherwise(F.lit(0.0))
        .alias("order_frequency_per_month"),
        ordinal_encode("segment", SEGMENT_CODES).alias("segment_encoded"),
        ordinal_encode("gender", GENDER_CODES).alias("gender_encoded"),
        ordinal_encode("preferred_channel", CONTACT_CHANNEL_CODES).alias("channel_encoded"),
    ).select(*CUSTOMER_FEATURE_COLUMNS)
    return fill_zero(out)


def product_features(products: DataFrame, orders: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Demand model inputs per product; label ``orders_30d``.

    A product without recent sales gets 999 days of supply; one with sales but
    no stock rows gets 0 (its NULL stock is filled last).
    """
    as_of_col = date_value(as_of)
    items = order_items(orders, ACTIVE_STATUSES, "order_date")
    demand = items.groupBy("product_id").agg(
        *[F.count_if(F.col("order_date") >= F.date_sub(as_of_col, n)).alias(f"orders_{n}d")
          for n in PRODUCT_LOOKBACK_DAYS]
    )
    stock = inventory.groupBy("product_id").agg(
        F.sum("quantity_available").cast("long").alias("total_available"),
        F.sum("quantity_on_hand").cast("long").alias("total_on_hand"),
        F.count_distinct("warehouse_id").alias("num_warehouses"),
        F.avg("days_since_restock").alias("avg_days_since_restock"),
        count_true("needs_reorder").alias("n_reorder_flags"),
    )
    base = products.select(
        "product_id", "product_name", "category", "sub_category", "brand", "unit_price", "unit_cost",
        "margin_pct", "weight_kg", "is_active", "margin_bucket", "price_tier",
    )
    j = base.join(demand, "product_id", "left").join(stock, "product_id", "left")
    rate = F.col("orders_30d") / 30.0
    out = j.select(
        *base.columns, "orders_7d", "orders_30d", "orders_90d",
        "total_available", "total_on_hand", "num_warehouses", "avg_days_since_restock", "n_reorder_flags",
        F.when(F.col("orders_90d") > 0, F.col("orders_30d") / (F.col("orders_90d") / 3.0))
        .otherwise(F.lit(0.0)).alias("velocity_trend_30_90"),
        rate.alias("daily_sales_rate_30d"),
        F.when(rate > 0, F.col("total_available") / rate).otherwise(F.lit(NO_SALES_DAYS_OF_SUPPLY))
        .alias("days_of_supply"),
        F.col("is_active").cast("int").alias("is_active_int"),
        ordinal_encode("margin_bucket", {"high": 2, "medium": 1}, 0).alias("margin_bucket_encoded"),
    )
    return fill_zero(out)


def order_risk_features(orders: DataFrame, payments: DataFrame, customer_feats: DataFrame, as_of=None) -> DataFrame:
    """Anomaly model inputs per order and payment (any status); label ``is_anomaly``.

    The amount z-score compares an order with its customer's non-cancelled
    orders, the scored order included.  An unpaid order appears once.
    """
    baseline = orders.where(F.col("status") != "cancelled").groupBy("customer_id").agg(
        money_avg("total_amount").alias("cust_avg_order"),
        money_stddev("total_amount").alias("cust_stddev_order"),
        F.count(F.lit(1)).alias("cust_total_orders"),
    )
    pays = payments.select("order_id", "payment_id", "payment_method", "payment_lag_minutes", "is_failed")
    feats = customer_feats.select("customer_id", "segment_encoded", "customer_tenure_days")
    # Customer tables first: orders then meet customers in one join, whose hot customers can be split.
    per_customer = baseline.join(feats, "customer_id", "full")
    j = orders.join(pays, "order_id", "left").join(per_customer, "customer_id", "left")
    std = F.col("cust_stddev_order")
    subtotal = F.col("subtotal")
    out = j.select(
        "order_id", "payment_id", "customer_id", "order_date", "total_amount", "num_items", "discount_amount",
        "tax_amount", "subtotal", "payment_lag_minutes",
        F.when(std > 0, (F.col("total_amount") - F.col("cust_avg_order")) / std).otherwise(F.lit(0.0))
        .alias("amount_z_score"),
        "cust_avg_order", "cust_stddev_order", "cust_total_orders", "customer_tenure_days",
        "order_hour", "order_dow", "is_weekend",
        (F.col("cust_total_orders") == 1).cast("int").alias("is_first_order"),
        F.col("order_hour").between(0, 5).cast("int").alias("is_night_order"),
        F.col("promo_code").isNotNull().cast("int").alias("has_promo"),
        F.when((subtotal.isNotNull()) & (subtotal != 0),
               (F.try_divide(F.col("discount_amount"), subtotal) > 0.30).cast("int"))
        .otherwise(F.lit(0)).alias("high_discount"),
        "is_failed",
        ordinal_encode("channel", SALES_CHANNEL_CODES, 3).alias("channel_encoded"),
        ordinal_encode("payment_method", PAYMENT_METHOD_CODES, 4).alias("payment_method_encoded"),
        "segment_encoded", "is_anomaly",
    )
    return fill_zero(out)


def lane_sums(shipments: DataFrame) -> DataFrame:
    """Sums and counts behind the delay statistics, per carrier, warehouse and status, as written to the shared folder.

    Spark knows the size of a written table, so it sends these few rows to the
    shipments instead of shuffling all shipments by carrier and by warehouse.
    """
    measures = ("on_time", "transit_days", "delay_days", "is_delayed")
    sums = shipments.groupBy("carrier", "origin_warehouse", "status").agg(
        *[f(F.col(c).cast("int")).alias(f"{c}_{n}") for c in measures for n, f in (("sum", F.sum), ("n", F.count))])
    path = f"{new_run_root(shipments.sparkSession, 'statistics')}/lane_sums"
    sums.write.parquet(path)
    return shipments.sparkSession.read.parquet(path)


def delivery_features(shipments: DataFrame, orders: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Delay model inputs per shipment; label ``is_delayed`` (0/1).

    ``delay_days`` is carried for analysis although it reveals the label; a
    model must not use it.  Carrier and warehouse statistics are joined back to
    every shipment; they are taken over ``known`` shipments, by default all.
    """
    sums = lane_sums(shipments if known is None else known)
    delivered = F.col("status") == "delivered"
    carrier_stats = sums.where(delivered).groupBy("carrier").agg(
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(name) for c, name in (
            ("on_time", "carrier_ontime_rate"), ("transit_days", "carrier_avg_transit"), ("delay_days", "carrier_avg_delay"))])
    warehouse_stats = sums.groupBy("origin_warehouse").agg(F.try_divide(F.sum("is_delayed_sum"), F.sum("is_delayed_n")).alias("wh_delay_rate"))
    order_attrs = orders.select("order_id", "num_items", "total_amount", "channel")
    j = (
        shipments.join(order_attrs, "order_id", "left")
        .join(carrier_stats, "carrier", "left")
        .join(warehouse_stats, "origin_warehouse", "left")
    )
    dow = F.dayofweek("shipped_at")
    out = j.select(
        "shipment_id", "order_id", "customer_id", "num_items", "total_amount", "weight_kg", "shipping_cost",
        F.hour("shipped_at").alias("ship_hour"),
        dow.alias("ship_dow"),
        F.month("shipped_at").alias("ship_month"),
        dow.isin(1, 7).cast("int").alias("is_weekend_ship"),
        "carrier_ontime_rate", "carrier_avg_transit", "carrier_avg_delay", "wh_delay_rate",
        ordinal_encode("carrier", CARRIER_CODES).alias("carrier_encoded"),
        ordinal_encode("origin_warehouse", WAREHOUSE_CODES).alias("warehouse_encoded"),
        ordinal_encode("channel", DELIVERY_CHANNEL_CODES, 2).alias("channel_encoded"),
        F.col("is_delayed").cast("int").alias("is_delayed"),
        "delay_days",
    )
    return fill_zero(out)
