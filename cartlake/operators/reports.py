"""Saved reports over the gold marts.

These answer the recurring business questions (recent revenue, channels,
top customers, churn risk, top products, stock-outs, carriers, weekends,
quality results, month-over-month growth).  Means are unweighted means of
mart rows and distinct counts of mart rows add up across groups, as the
reports have always been read; money and rates are rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import MONEY_DECIMAL, date_value, mean_half_up, money_sum

HIGH_VALUE_TIERS = ["top", "high"]
ALERT_STATUSES = ["out_of_stock", "low_stock"]


def money_total_2(c: str):
    """Exact sum of a money column, rounded half up to 2 places."""
    return F.round(F.sum(F.col(c).cast(MONEY_DECIMAL)), 2).cast("double")


def _mean2(c: str):
    return F.round(F.avg(c), 2)


def revenue_last_30d(daily_revenue: DataFrame, as_of) -> DataFrame:
    """Daily revenue totals from ``as_of - 30`` on, newest first."""
    recent = daily_revenue.where(F.col("order_date") >= F.date_sub(date_value(as_of), 30))
    return recent.groupBy("order_date").agg(
        money_sum("gross_revenue").alias("daily_gross_revenue"),
        money_sum("net_revenue").alias("daily_net_revenue"),
        F.sum("total_orders").alias("daily_orders"),
        _mean2("avg_order_value").alias("avg_order_value"),
        F.sum("unique_customers").alias("daily_active_customers"),
        mean_half_up("discount_rate_pct").alias("avg_discount_rate_pct"),
    ).orderBy(F.col("order_date").desc())


def revenue_by_channel_90d(daily_revenue: DataFrame, as_of) -> DataFrame:
    """Revenue, orders, discounts and active days per channel over the last 90 days."""
    recent = daily_revenue.where(F.col("order_date") >= F.date_sub(date_value(as_of), 90))
    return recent.groupBy("channel").agg(
        F.count_distinct("order_date").alias("active_days"),
        F.sum("total_orders").alias("total_orders"),
        money_total_2("gross_revenue").alias("total_revenue"),
        _mean2("avg_order_value").alias("avg_order_value"),
        money_total_2("total_discounts").alias("total_discounts"),
        mean_half_up("discount_rate_pct").alias("avg_discount_pct"),
    ).orderBy(F.col("total_revenue").desc())


def top_customers(customer_ltv: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest lifetime spend."""
    return (
        customer_ltv.where(F.col("total_orders") > 0)
        .select(
            "customer_id", "full_name", "email", "segment", "state", "total_orders",
            F.round("total_spend", 2).alias("total_spend"),
            F.round("avg_order_value", 2).alias("avg_order_value"),
            "ltv_tier", "days_since_last_order",
            F.round("orders_per_month", 3).alias("orders_per_month"),
            "is_churned", "customer_tenure_days",
        )
        .orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def churn_risk_cohort(customer_ltv: DataFrame) -> DataFrame:
    """Unchurned top/high-tier customers whose last order was 60 to 180 days ago."""
    return (
        customer_ltv.where(
            (F.col("is_churned") == F.lit(False))
            & F.col("ltv_tier").isin(HIGH_VALUE_TIERS)
            & F.col("days_since_last_order").between(60, 180)
        )
        .select(
            "customer_id", "full_name", "email", "segment",
            F.round("total_spend", 2).alias("total_spend"),
            "ltv_tier", "days_since_last_order", "total_orders", "is_churned",
        )
        .orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
    )


def top_products_month(product_performance: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest attributed revenue in the month of ``as_of``."""
    month = F.date_format(date_value(as_of), "yyyy-MM")
    return (
        product_performance.where(F.col("year_month") == month)
        .select(
            "product_id", "product_name", "category", "brand", "times_ordered", "unique_buyers",
            F.round("attributed_revenue", 2).alias("attributed_revenue"),
            "estimated_units_sold",
            F.round("estimated_gross_profit", 2).alias("estimated_gross_profit"),
            "margin_bucket", "price_tier", "category_revenue_rank",
        )
        .orderBy(F.col("attributed_revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )


def stockout_alerts(inventory_health: DataFrame) -> DataFrame:
    """Active products that are out of stock or low on stock."""
    return (
        inventory_health.where(F.col("overall_stock_status").isin(ALERT_STATUSES) & (F.col("is_active") == F.lit(True)))
        .select(
            "product_id", "product_name", "category", "overall_stock_status", "total_qty_available",
            "total_qty_on_hand", "warehouses_needing_reorder", "num_warehouses",
            F.round("total_inventory_value", 2).alias("total_inventory_value"),
            F.round("avg_days_since_restock", 1).alias("avg_days_since_restock"),
        )
        .orderBy("overall_stock_status", "total_qty_available", "product_id")
    )


def carrier_scorecard(fulfillment_kpis: DataFrame, as_of) -> DataFrame:
    """Per-carrier shipments, delays, rates, transit and cost over the last twelve weeks."""
    recent = fulfillment_kpis.where(F.col("week") >= F.date_sub(date_value(as_of), 84))
    return recent.groupBy("carrier").agg(
        F.sum("total_shipments").alias("total_shipments"),
        F.sum("delayed_shipments").alias("delayed_shipments"),
        mean_half_up("on_time_rate_pct").alias("avg_on_time_rate_pct"),
        _mean2("avg_transit_days").alias("avg_transit_days"),
        _mean2("avg_delay_days").alias("avg_delay_days"),
        money_total_2("total_shipping_cost").alias("total_shipping_cost"),
        _mean2("avg_shipping_cost").alias("avg_cost_per_shipment"),
    ).orderBy(F.col("avg_on_time_rate_pct").desc())


def weekend_split(daily_revenue: DataFrame) -> DataFrame:
    """Weekend against weekday revenue, orders, order value and discount rate."""
    return daily_revenue.groupBy("is_weekend").agg(
        F.count_distinct("order_date").alias("days"),
        F.sum("total_orders").alias("total_orders"),
        money_total_2("gross_revenue").alias("total_revenue"),
        _mean2("avg_order_value").alias("avg_order_value"),
        mean_half_up("discount_rate_pct").alias("avg_discount_pct"),
    ).orderBy("is_weekend")


def quality_rollup(report: DataFrame) -> DataFrame:
    """Quality results per table, rule and status: count, mean metric, latest check."""
    return report.groupBy("table", "rule_name", "status").agg(
        F.count(F.lit(1)).alias("n_checks"),
        mean_half_up("metric", 4, 4).alias("avg_metric"),
        F.max("checked_at").alias("last_checked"),
    ).orderBy(F.col("status").desc(), F.col("table").asc())


def mom_growth(daily_revenue: DataFrame) -> DataFrame:
    """Monthly gross revenue and orders with growth against the previous month present.

    Months are few (one row each), so the single ordered window over them is
    cheap; it runs after the monthly aggregation, never over raw rows.
    """
    monthly = daily_revenue.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        money_total_2("gross_revenue").alias("gross_revenue"),
        F.sum("total_orders").alias("total_orders"),
    )
    w = Window.orderBy(F.col("year_month").asc_nulls_first())
    prev_rev = F.lag("gross_revenue").over(w)
    prev_orders = F.lag("total_orders").over(w)

    def growth(cur, prev):
        return F.round(F.when(prev != 0, (cur - prev) / prev * 100.0), 2)

    return monthly.select(
        "year_month", "gross_revenue", "total_orders",
        prev_rev.alias("prev_revenue"),
        growth(F.col("gross_revenue"), prev_rev).alias("revenue_growth_pct"),
        growth(F.col("total_orders").cast("double"), prev_orders.cast("double")).alias("order_growth_pct"),
    ).orderBy(F.col("year_month").asc_nulls_first())
