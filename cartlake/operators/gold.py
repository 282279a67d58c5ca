"""Gold layer: business marts over the silver tables.

Each mart keeps its own rule for which orders count, as the business defines
it; the marts are deliberately not reconciled with each other:

==================  =====================  ==================================
mart                needs a 'success'      order statuses
                    payment
==================  =====================  ==================================
daily_revenue       yes (one row each)     confirmed, shipped, delivered
customer_ltv        yes (one row each)     those and returned
product_performance no                     confirmed, shipped, delivered
==================  =====================  ==================================

Aggregates are always computed before they are joined to their entity table,
so a customer or product with a large share of the orders never makes a join
partition hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import (
    MONEY_DECIMAL,
    count_true,
    date_value,
    money_avg,
    money_sum,
    safe_ratio,
    split_items,
    sum_true_or_null,
)

ACTIVE_STATUSES = ["confirmed", "shipped", "delivered"]
LTV_STATUSES = ACTIVE_STATUSES + ["returned"]


def successful_payments(payments: DataFrame, *cols: str) -> DataFrame:
    """Payments whose status is exactly 'success' (one row per payment)."""
    return payments.where(F.col("payment_status") == "success").select("order_id", *cols)


def pct_2(num, den):
    """``num / den * 100`` rounded half up to 2 places."""
    return F.round(F.try_divide(num.cast("double") * 100.0, den.cast("double")), 2)


def daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue KPIs of paid active orders per day, channel, segment, payment method and weekend flag.

    Every successful payment of an active order counts as one order, so an
    order paid twice counts twice.
    """
    paid = successful_payments(payments, "payment_method")
    pairs = orders.where(F.col("status").isin(ACTIVE_STATUSES)).join(paid, "order_id")
    keys = ["order_date", "channel", "customer_segment", "payment_method", "is_weekend"]
    total = F.col("total_amount").cast(MONEY_DECIMAL)
    discount = F.col("discount_amount").cast(MONEY_DECIMAL)
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(total).alias("_gross"),
        F.sum(discount).alias("_discounts"),
        money_sum("tax_amount").alias("total_tax"),
        F.sum(total - discount).cast("double").alias("net_revenue"),
        money_avg("total_amount").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("num_items").cast("long").alias("total_items_sold"),
        count_true("is_anomaly").alias("anomalous_orders"),
    )
    gross = F.col("_gross").cast("double")
    return g.select(
        *keys,
        "total_orders",
        gross.alias("gross_revenue"),
        F.col("_discounts").cast("double").alias("total_discounts"),
        "total_tax", "net_revenue", "avg_order_value", "unique_customers",
        "total_items_sold", "anomalous_orders",
        safe_ratio(gross, F.col("unique_customers"), 0.0).alias("revenue_per_customer"),
        F.when(F.col("_gross") > 0, pct_2(F.col("_discounts"), F.col("_gross")))
        .otherwise(F.lit(0.0)).alias("discount_rate_pct"),
    )


def customer_ltv(orders: DataFrame, payments: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Lifetime spend, spend tier and recency for every customer, buyers or not."""
    paid = successful_payments(payments)
    pairs = orders.where(F.col("status").isin(LTV_STATUSES)).join(paid, "order_id")
    per_customer = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_spend"),
        money_avg("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("active_days"),
        count_true("is_anomaly").alias("anomalous_orders"),
    )
    base = customers.select(
        "customer_id", "full_name", "email", "segment", "state", "signup_date",
        "customer_tenure_days", "is_churned", "churn_date", "preferred_channel", "age", "gender",
    )
    j = base.join(per_customer, "customer_id", "left")
    spend = F.coalesce(F.col("total_spend"), F.lit(0.0))
    orders_n = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    tenure = F.col("customer_tenure_days")
    return j.select(
        *base.columns,
        orders_n.alias("total_orders"),
        spend.alias("total_spend"),
        "avg_order_value", "first_order_date", "last_order_date", "active_days",
        F.coalesce(F.col("anomalous_orders"), F.lit(0)).cast("long").alias("anomalous_orders"),
        F.when(spend >= 5000, "top").when(spend >= 1000, "high").when(spend >= 200, "medium")
        .when(spend > 0, "low").otherwise("no_purchase").alias("ltv_tier"),
        F.datediff(date_value(as_of), F.col("last_order_date")).alias("days_since_last_order"),
        F.when(tenure > 0, orders_n / (tenure / 30.0)).alias("orders_per_month"),
    )


def order_items(orders: DataFrame, statuses=ACTIVE_STATUSES, *cols: str) -> DataFrame:
    """One row per listed product of each order with one of ``statuses``.

    Repeats and empty items are kept; a NULL list adds nothing.
    """
    return orders.where(F.col("status").isin(statuses)).select(
        *cols, F.explode(split_items("product_ids")).alias("product_id")
    )


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly attributed revenue, buyers, estimated units and profit per product, ranked in its category.

    Each listed product is credited the whole order total, once per listing;
    the figure is an attribution, never company revenue.
    """
    items = order_items(orders, ACTIVE_STATUSES, "customer_id", "order_date", "total_amount")
    monthly = items.groupBy("product_id", F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("times_ordered"),
        F.count_distinct("customer_id").alias("unique_buyers"),
        F.sum(F.col("total_amount").cast(MONEY_DECIMAL)).alias("_revenue"),
        money_avg("total_amount").alias("avg_basket_value"),
    )
    attrs = products.select(
        "product_id", "product_name", "category", "sub_category", "brand", "unit_price", "unit_cost",
        "margin_pct", "margin_bucket", "price_tier", "is_active",
    )
    j = monthly.join(attrs, "product_id", "left")
    revenue = F.col("_revenue").cast("double")
    price = F.col("unit_price")
    units = F.when(
        price > 0, F.try_divide(F.col("_revenue"), price.cast(MONEY_DECIMAL)).try_cast("int")
    ).otherwise(F.lit(0))
    cogs = units * F.col("unit_cost")
    rank_window = Window.partitionBy("category", "year_month").orderBy(F.col("attributed_revenue").desc_nulls_last())
    out = j.select(
        "product_id", "year_month", "times_ordered", "unique_buyers",
        revenue.alias("attributed_revenue"), "avg_basket_value",
        "product_name", "category", "sub_category", "brand", "unit_price", "unit_cost", "margin_pct",
        "margin_bucket", "price_tier", "is_active",
        units.alias("estimated_units_sold"),
        cogs.alias("estimated_cogs"),
        (revenue - cogs).alias("estimated_gross_profit"),
    )
    return out.withColumn("category_revenue_rank", F.rank().over(rank_window))


def inventory_health(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock totals, value and overall status per product that has stock rows.

    Stock value uses the product's catalogue cost, not the stock row's own.
    Stock rows are summed per product first, then the catalogue is joined.
    """
    per_product = inventory.groupBy("product_id").agg(
        F.sum("quantity_on_hand").cast("long").alias("total_qty_on_hand"),
        F.sum("quantity_available").cast("long").alias("total_qty_available"),
        F.sum("quantity_reserved").cast("long").alias("total_qty_reserved"),
        F.count_distinct("warehouse_id").alias("num_warehouses"),
        count_true("needs_reorder").alias("warehouses_needing_reorder"),
        F.avg("days_since_restock").alias("avg_days_since_restock"),
    )
    attrs = products.select("product_id", "product_name", "category", "unit_price", "unit_cost", "is_active")
    j = per_product.join(attrs, "product_id", "left")
    value = (F.col("total_qty_on_hand").cast("decimal(20,0)") * F.col("unit_cost").cast(MONEY_DECIMAL)).cast("double")
    return j.select(
        "product_id", "product_name", "category", "unit_price", "unit_cost", "is_active",
        "total_qty_on_hand", "total_qty_available", "total_qty_reserved", "num_warehouses",
        "warehouses_needing_reorder", "avg_days_since_restock",
        value.alias("total_inventory_value"),
        F.when(F.col("total_qty_available") == 0, "out_of_stock")
        .when(F.col("warehouses_needing_reorder") > 0, "low_stock")
        .otherwise("healthy").alias("overall_stock_status"),
    )


def fulfillment_kpis(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly shipment counts, delay and on-time rates, transit and cost per carrier, warehouse and channel.

    Rates divide by all shipments of the group, delivered or not.
    """
    channels = orders.select("order_id", "channel")
    j = shipments.join(channels, "order_id", "left")
    week = F.date_trunc("week", F.col("shipped_at")).cast("date").alias("week")
    g = j.groupBy(week, "carrier", "origin_warehouse", "channel").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        sum_true_or_null("is_delayed").alias("delayed_shipments"),
        sum_true_or_null("on_time").alias("on_time_shipments"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.avg("delay_days").alias("avg_delay_days"),
        money_sum("shipping_cost").alias("total_shipping_cost"),
        money_avg("shipping_cost").alias("avg_shipping_cost"),
    )
    return g.select(
        "week", "carrier", "origin_warehouse", "channel", "total_shipments", "delayed_shipments",
        "on_time_shipments", "avg_transit_days", "avg_delay_days", "total_shipping_cost", "avg_shipping_cost",
        pct_2(F.col("on_time_shipments"), F.col("total_shipments")).alias("on_time_rate_pct"),
        pct_2(F.col("delayed_shipments"), F.col("total_shipments")).alias("delay_rate_pct"),
    )


GOLD_TABLES = ["daily_revenue", "customer_ltv", "product_performance", "inventory_health", "fulfillment_kpis"]

