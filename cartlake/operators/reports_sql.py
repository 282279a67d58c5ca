"""Reference SQL (DuckDB dialect) for the reports and dashboard figures, used to test the operators.

Each query inlines the mart it reads (from ``gold_sql``) as a common table
expression over the raw extracts.
"""

from __future__ import annotations

from cartlake.operators.features_sql import FEATURES_SQL
from cartlake.operators.gold_sql import (
    CUSTOMER_LTV_SQL,
    DAILY_REVENUE_SQL,
    FULFILLMENT_KPIS_SQL,
    INVENTORY_HEALTH_SQL,
    PRODUCT_PERFORMANCE_SQL,
)
from cartlake.operators.silver_sql import AS_OF


def over(name: str, sql: str, body: str) -> str:
    return f"WITH {name} AS ({sql})\n{body}"


def mean_half_up(c: str, places: int = 2, scale: int = 2) -> str:
    """Mean rounded half up, by integer arithmetic on units of 10^-scale."""
    u = f"CAST(round({c} * {10 ** scale}) AS BIGINT)"
    s = f"SUM({u})"
    d = f"(COUNT({u}) * {10 ** (scale - places)})"
    return (f"(CASE WHEN {d} > 0 THEN (CASE WHEN {s} >= 0 THEN ({s} * 2 + {d}) // ({d} * 2) "
            f"ELSE -((-{s} * 2 + {d}) // ({d} * 2)) END) / {float(10 ** places)} END)")


REVENUE_LAST_30D_SQL = over("daily_revenue", DAILY_REVENUE_SQL, f"""
SELECT order_date, CAST(SUM(CAST(gross_revenue AS DECIMAL(22,4))) AS DOUBLE) AS daily_gross_revenue,
       CAST(SUM(CAST(net_revenue AS DECIMAL(22,4))) AS DOUBLE) AS daily_net_revenue,
       SUM(total_orders) AS daily_orders, round(AVG(avg_order_value), 2) AS avg_order_value,
       SUM(unique_customers) AS daily_active_customers, {mean_half_up('discount_rate_pct')} AS avg_discount_rate_pct
FROM daily_revenue WHERE order_date >= DATE '{AS_OF}' - 30 GROUP BY order_date ORDER BY order_date DESC
""")

REVENUE_BY_CHANNEL_90D_SQL = over("daily_revenue", DAILY_REVENUE_SQL, f"""
SELECT channel, COUNT(DISTINCT order_date) AS active_days, SUM(total_orders) AS total_orders,
       CAST(round(SUM(CAST(gross_revenue AS DECIMAL(22,4))), 2) AS DOUBLE) AS total_revenue, round(AVG(avg_order_value), 2) AS avg_order_value,
       CAST(round(SUM(CAST(total_discounts AS DECIMAL(22,4))), 2) AS DOUBLE) AS total_discounts, {mean_half_up('discount_rate_pct')} AS avg_discount_pct
FROM daily_revenue WHERE order_date >= DATE '{AS_OF}' - 90 GROUP BY channel ORDER BY total_revenue DESC
""")

TOP_CUSTOMERS_SQL = over("customer_ltv", CUSTOMER_LTV_SQL, """
SELECT customer_id, full_name, email, segment, state, total_orders, round(total_spend, 2) AS total_spend,
       round(avg_order_value, 2) AS avg_order_value, ltv_tier, days_since_last_order,
       round(orders_per_month, 3) AS orders_per_month, is_churned, customer_tenure_days
FROM customer_ltv WHERE total_orders > 0 ORDER BY round(total_spend, 2) DESC, customer_id LIMIT 20
""")

CHURN_RISK_COHORT_SQL = over("customer_ltv", CUSTOMER_LTV_SQL, """
SELECT customer_id, full_name, email, segment, round(total_spend, 2) AS total_spend, ltv_tier,
       days_since_last_order, total_orders, is_churned
FROM customer_ltv
WHERE is_churned = FALSE AND ltv_tier IN ('top', 'high') AND days_since_last_order BETWEEN 60 AND 180
ORDER BY total_spend DESC
""")

TOP_PRODUCTS_MONTH_SQL = over("product_performance", PRODUCT_PERFORMANCE_SQL, f"""
SELECT product_id, product_name, category, brand, times_ordered, unique_buyers,
       round(attributed_revenue, 2) AS attributed_revenue, estimated_units_sold,
       round(estimated_gross_profit, 2) AS estimated_gross_profit, margin_bucket, price_tier, category_revenue_rank
FROM product_performance WHERE year_month = strftime(DATE '{AS_OF}', '%Y-%m')
ORDER BY round(attributed_revenue, 2) DESC, product_id LIMIT 10
""")

STOCKOUT_ALERTS_SQL = over("inventory_health", INVENTORY_HEALTH_SQL, """
SELECT product_id, product_name, category, overall_stock_status, total_qty_available, total_qty_on_hand,
       warehouses_needing_reorder, num_warehouses, round(total_inventory_value, 2) AS total_inventory_value,
       round(avg_days_since_restock, 1) AS avg_days_since_restock
FROM inventory_health
WHERE overall_stock_status IN ('out_of_stock', 'low_stock') AND is_active = TRUE
ORDER BY overall_stock_status, total_qty_available
""")

CARRIER_SCORECARD_SQL = over("fulfillment_kpis", FULFILLMENT_KPIS_SQL, f"""
SELECT carrier, SUM(total_shipments) AS total_shipments, SUM(delayed_shipments) AS delayed_shipments,
       {mean_half_up('on_time_rate_pct')} AS avg_on_time_rate_pct, round(AVG(avg_transit_days), 2) AS avg_transit_days,
       round(AVG(avg_delay_days), 2) AS avg_delay_days, CAST(round(SUM(CAST(total_shipping_cost AS DECIMAL(22,4))), 2) AS DOUBLE) AS total_shipping_cost,
       round(AVG(avg_shipping_cost), 2) AS avg_cost_per_shipment
FROM fulfillment_kpis WHERE week >= DATE '{AS_OF}' - 84 GROUP BY carrier ORDER BY avg_on_time_rate_pct DESC
""")

WEEKEND_SPLIT_SQL = over("daily_revenue", DAILY_REVENUE_SQL, f"""
SELECT is_weekend, COUNT(DISTINCT order_date) AS days, SUM(total_orders) AS total_orders,
       CAST(round(SUM(CAST(gross_revenue AS DECIMAL(22,4))), 2) AS DOUBLE) AS total_revenue, round(AVG(avg_order_value), 2) AS avg_order_value,
       {mean_half_up('discount_rate_pct')} AS avg_discount_pct
FROM daily_revenue GROUP BY is_weekend ORDER BY is_weekend
""")

MOM_GROWTH_SQL = over("daily_revenue", DAILY_REVENUE_SQL, """
, monthly AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(round(SUM(CAST(gross_revenue AS DECIMAL(22,4))), 2) AS DOUBLE) AS gross_revenue,
         SUM(total_orders) AS total_orders
  FROM daily_revenue GROUP BY 1
), lagged AS (
  SELECT *, lag(gross_revenue) OVER (ORDER BY year_month NULLS FIRST) AS prev_revenue,
         lag(total_orders) OVER (ORDER BY year_month NULLS FIRST) AS prev_orders
  FROM monthly
)
SELECT year_month, gross_revenue, total_orders, prev_revenue,
       round((gross_revenue - prev_revenue) / NULLIF(prev_revenue, 0) * 100.0, 2) AS revenue_growth_pct,
       round((total_orders - prev_orders) / NULLIF(CAST(prev_orders AS DOUBLE), 0) * 100.0, 2) AS order_growth_pct
FROM lagged ORDER BY year_month NULLS FIRST
""")

REVENUE_TREND_SQL = over("daily_revenue", DAILY_REVENUE_SQL, """
SELECT 'day' AS grain, strftime(order_date, '%Y-%m-%d') AS period,
       COALESCE(CAST(SUM(CAST(gross_revenue AS DECIMAL(30,4))) AS DOUBLE), 0) AS gross_revenue,
       COALESCE(CAST(SUM(CAST(net_revenue AS DECIMAL(30,4))) AS DOUBLE), 0) AS net_revenue,
       COALESCE(CAST(SUM(CAST(total_discounts AS DECIMAL(30,4))) AS DOUBLE), 0) AS total_discounts
FROM daily_revenue WHERE order_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', strftime(order_date, '%Y-%m'),
       COALESCE(CAST(SUM(CAST(gross_revenue AS DECIMAL(30,4))) AS DOUBLE), 0),
       COALESCE(CAST(SUM(CAST(net_revenue AS DECIMAL(30,4))) AS DOUBLE), 0),
       COALESCE(CAST(SUM(CAST(total_discounts AS DECIMAL(30,4))) AS DOUBLE), 0)
FROM daily_revenue WHERE order_date IS NOT NULL GROUP BY 2
""")

HIGH_VALUE_CHURN_RISK_SQL = over("customer_ltv", CUSTOMER_LTV_SQL, """
SELECT customer_id, full_name, segment, total_spend, total_orders, days_since_last_order, ltv_tier
FROM customer_ltv
WHERE ltv_tier IN ('top', 'high') AND is_churned = FALSE AND COALESCE(days_since_last_order, 999) > 60
ORDER BY total_spend DESC, customer_id LIMIT 20
""")

TOP_PRODUCTS_ALL_TIME_SQL = over("product_performance", PRODUCT_PERFORMANCE_SQL, """
SELECT product_id, product_name, category,
       COALESCE(CAST(SUM(CAST(attributed_revenue AS DECIMAL(30,4))) AS DOUBLE), 0) AS attributed_revenue
FROM product_performance
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, product_name, category ORDER BY attributed_revenue DESC, product_id LIMIT 10
""")

CARRIER_PERFORMANCE_SQL = over("fulfillment_kpis", FULFILLMENT_KPIS_SQL, """
SELECT carrier, CAST(COALESCE(SUM(total_shipments), 0) AS BIGINT) AS total_shipments,
       CAST(COALESCE(SUM(on_time_shipments), 0) AS BIGINT) AS on_time_shipments,
       CAST(COALESCE(SUM(delayed_shipments), 0) AS BIGINT) AS delayed_shipments,
       round_even(COALESCE(SUM(on_time_shipments), 0) * 100.0 / COALESCE(SUM(total_shipments), 0), 1) AS on_time_rate_pct,
       AVG(avg_transit_days) AS avg_transit_days
FROM fulfillment_kpis WHERE carrier IS NOT NULL GROUP BY carrier
""")

WEEKLY_SHIPMENTS_SQL = over("fulfillment_kpis", FULFILLMENT_KPIS_SQL, """
SELECT week, CAST(COALESCE(SUM(total_shipments), 0) AS BIGINT) AS total_shipments,
       CAST(COALESCE(SUM(on_time_shipments), 0) AS BIGINT) AS on_time_shipments,
       CAST(COALESCE(SUM(delayed_shipments), 0) AS BIGINT) AS delayed_shipments
FROM fulfillment_kpis WHERE week IS NOT NULL GROUP BY week
""")

CATEGORY_VELOCITY_SQL = over("product_features", FEATURES_SQL["product_features"], """
SELECT category, CAST(COALESCE(SUM(orders_30d), 0) AS BIGINT) AS orders_30d
FROM product_features WHERE category IS NOT NULL GROUP BY category ORDER BY orders_30d DESC, category
""")

TOP_VELOCITY_PRODUCTS_SQL = over("product_features", FEATURES_SQL["product_features"], """
SELECT product_id, product_name, category, orders_7d, orders_30d, orders_90d, velocity_trend_30_90, days_of_supply
FROM product_features ORDER BY orders_30d DESC, product_id LIMIT 20
""")

CARRIER_FEATURE_RATE_SQL = over("delivery_features", FEATURES_SQL["delivery_features"], """
SELECT carrier_encoded, AVG(carrier_ontime_rate) AS carrier_ontime_rate FROM delivery_features GROUP BY carrier_encoded
""")

REPORTS_SQL = {
    "revenue_last_30d": REVENUE_LAST_30D_SQL,
    "revenue_by_channel_90d": REVENUE_BY_CHANNEL_90D_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "churn_risk_cohort": CHURN_RISK_COHORT_SQL,
    "top_products_month": TOP_PRODUCTS_MONTH_SQL,
    "stockout_alerts": STOCKOUT_ALERTS_SQL,
    "carrier_scorecard": CARRIER_SCORECARD_SQL,
    "weekend_split": WEEKEND_SPLIT_SQL,
    "mom_growth": MOM_GROWTH_SQL,
    "revenue_trend": REVENUE_TREND_SQL,
    "high_value_churn_risk": HIGH_VALUE_CHURN_RISK_SQL,
    "top_products_all_time": TOP_PRODUCTS_ALL_TIME_SQL,
    "carrier_performance": CARRIER_PERFORMANCE_SQL,
    "weekly_shipments": WEEKLY_SHIPMENTS_SQL,
    "category_velocity": CATEGORY_VELOCITY_SQL,
    "top_velocity_products": TOP_VELOCITY_PRODUCTS_SQL,
    "carrier_feature_rate": CARRIER_FEATURE_RATE_SQL,
}
