"""Reference SQL (DuckDB dialect) for the gold marts, used to test the operators.

Each query is self-contained over the raw extracts: the silver tables are
inlined as common table expressions from ``silver_sql``.  Money is summed as
DECIMAL(22,4) and only then cast to DOUBLE, like the operators do.
"""

from __future__ import annotations

from cartlake.operators.silver_sql import (
    AS_OF,
    CUSTOMERS_CLEAN_SQL,
    INVENTORY_CLEAN_SQL,
    ORDERS_ENRICHED_SQL,
    ORDERS_TYPED_SQL,
    PAYMENTS_VALIDATED_SQL,
    PRODUCTS_CLEAN_SQL,
    SHIPMENTS_ENRICHED_SQL,
)


def with_tables(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n"


def dsum(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(22,4))) AS DOUBLE)"


def davg(c: str) -> str:
    return f"(CAST(SUM(CAST({c} AS DECIMAL(22,4))) AS DOUBLE) / NULLIF(COUNT({c}), 0))"


DAILY_REVENUE_BODY = f"""
SELECT o.order_date, o.channel, o.customer_segment, p.payment_method, o.is_weekend,
       COUNT(*) AS total_orders,
       {dsum('o.total_amount')} AS gross_revenue,
       {dsum('o.discount_amount')} AS total_discounts,
       {dsum('o.tax_amount')} AS total_tax,
       CAST(SUM(CAST(o.total_amount AS DECIMAL(22,4)) - CAST(o.discount_amount AS DECIMAL(22,4))) AS DOUBLE) AS net_revenue,
       {davg('o.total_amount')} AS avg_order_value,
       COUNT(DISTINCT o.customer_id) AS unique_customers,
       CAST(SUM(o.num_items) AS BIGINT) AS total_items_sold,
       COUNT(*) FILTER (WHERE o.is_anomaly) AS anomalous_orders,
       CASE WHEN COUNT(DISTINCT o.customer_id) > 0
            THEN {dsum('o.total_amount')} / COUNT(DISTINCT o.customer_id) ELSE 0.0 END AS revenue_per_customer,
       CASE WHEN SUM(CAST(o.total_amount AS DECIMAL(22,4))) > 0
            THEN round({dsum('o.discount_amount')} * 100.0 / {dsum('o.total_amount')}, 2) ELSE 0.0 END AS discount_rate_pct
FROM orders_enriched o JOIN payments_validated p ON o.order_id = p.order_id
WHERE o.status IN ('confirmed', 'shipped', 'delivered') AND p.payment_status = 'success'
GROUP BY o.order_date, o.channel, o.customer_segment, p.payment_method, o.is_weekend
"""

DAILY_REVENUE_SQL = with_tables(
    orders_enriched=ORDERS_ENRICHED_SQL, payments_validated=PAYMENTS_VALIDATED_SQL) + DAILY_REVENUE_BODY

CUSTOMER_LTV_BODY = f"""
, agg AS (
  SELECT o.customer_id, COUNT(*) AS total_orders, {dsum('o.total_amount')} AS total_spend,
         {davg('o.total_amount')} AS avg_order_value, MIN(o.order_date) AS first_order_date,
         MAX(o.order_date) AS last_order_date, COUNT(DISTINCT o.order_date) AS active_days,
         COUNT(*) FILTER (WHERE o.is_anomaly) AS anomalous_orders
  FROM orders_enriched o JOIN payments_validated p ON o.order_id = p.order_id
  WHERE o.status IN ('confirmed', 'shipped', 'delivered', 'returned') AND p.payment_status = 'success'
  GROUP BY o.customer_id
)
SELECT c.customer_id, c.full_name, c.email, c.segment, c.state, c.signup_date, c.customer_tenure_days,
       c.is_churned, c.churn_date, c.preferred_channel, c.age, c.gender,
       COALESCE(a.total_orders, 0) AS total_orders, COALESCE(a.total_spend, 0.0) AS total_spend,
       a.avg_order_value, a.first_order_date, a.last_order_date, a.active_days,
       COALESCE(a.anomalous_orders, 0) AS anomalous_orders,
       CASE WHEN COALESCE(a.total_spend, 0) >= 5000 THEN 'top' WHEN COALESCE(a.total_spend, 0) >= 1000 THEN 'high'
            WHEN COALESCE(a.total_spend, 0) >= 200 THEN 'medium' WHEN COALESCE(a.total_spend, 0) > 0 THEN 'low'
            ELSE 'no_purchase' END AS ltv_tier,
       CAST(DATE '{AS_OF}' - a.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN c.customer_tenure_days > 0
            THEN COALESCE(a.total_orders, 0) / (c.customer_tenure_days / 30.0) END AS orders_per_month
FROM customers_clean c LEFT JOIN agg a ON c.customer_id = a.customer_id
"""

CUSTOMER_LTV_SQL = with_tables(
    customers_clean=CUSTOMERS_CLEAN_SQL, orders_enriched=ORDERS_ENRICHED_SQL,
    payments_validated=PAYMENTS_VALIDATED_SQL).rstrip() + CUSTOMER_LTV_BODY

PRODUCT_PERFORMANCE_BODY = """
, items AS (
  SELECT customer_id, order_date, total_amount, unnest(string_split(product_ids, '|')) AS product_id
  FROM orders_enriched WHERE status IN ('confirmed', 'shipped', 'delivered')
), monthly AS (
  SELECT product_id, strftime(order_date, '%Y-%m') AS year_month, COUNT(*) AS times_ordered,
         COUNT(DISTINCT customer_id) AS unique_buyers,
         SUM(CAST(total_amount AS DECIMAL(22,4))) AS revenue_dec,
         CAST(SUM(CAST(total_amount AS DECIMAL(22,4))) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_basket_value
  FROM items GROUP BY product_id, strftime(order_date, '%Y-%m')
), joined AS (
  SELECT m.product_id, m.year_month, m.times_ordered, m.unique_buyers, CAST(m.revenue_dec AS DOUBLE) AS attributed_revenue,
         m.avg_basket_value, p.product_name, p.category, p.sub_category, p.brand, p.unit_price, p.unit_cost,
         p.margin_pct, p.margin_bucket, p.price_tier, p.is_active,
         CASE WHEN p.unit_price > 0
              THEN TRY_CAST(CAST(m.revenue_dec * 10000 AS HUGEINT) // CAST(CAST(p.unit_price AS DECIMAL(22,4)) * 10000 AS HUGEINT) AS INTEGER)
              ELSE 0 END AS estimated_units_sold
  FROM monthly m LEFT JOIN products_clean p ON m.product_id = p.product_id
)
SELECT product_id, year_month, times_ordered, unique_buyers, attributed_revenue, avg_basket_value, product_name,
       category, sub_category, brand, unit_price, unit_cost, margin_pct, margin_bucket, price_tier, is_active,
       estimated_units_sold, estimated_units_sold * unit_cost AS estimated_cogs,
       attributed_revenue - estimated_units_sold * unit_cost AS estimated_gross_profit,
       CAST(rank() OVER (PARTITION BY category, year_month ORDER BY attributed_revenue DESC NULLS LAST) AS INTEGER)
         AS category_revenue_rank
FROM joined
"""

PRODUCT_PERFORMANCE_SQL = with_tables(
    orders_enriched=ORDERS_ENRICHED_SQL, products_clean=PRODUCTS_CLEAN_SQL).rstrip() + PRODUCT_PERFORMANCE_BODY

INVENTORY_HEALTH_BODY = """
, agg AS (
  SELECT product_id, SUM(quantity_on_hand) AS on_hand, SUM(quantity_available) AS available,
         SUM(quantity_reserved) AS reserved, COUNT(DISTINCT warehouse_id) AS num_warehouses,
         COUNT(*) FILTER (WHERE needs_reorder) AS warehouses_needing_reorder,
         AVG(days_since_restock) AS avg_days_since_restock
  FROM inventory_clean GROUP BY product_id
)
SELECT a.product_id, p.product_name, p.category, p.unit_price, p.unit_cost, p.is_active,
       CAST(a.on_hand AS BIGINT) AS total_qty_on_hand, CAST(a.available AS BIGINT) AS total_qty_available,
       CAST(a.reserved AS BIGINT) AS total_qty_reserved, a.num_warehouses, a.warehouses_needing_reorder,
       a.avg_days_since_restock,
       CAST(CAST(a.on_hand AS DECIMAL(20,0)) * CAST(p.unit_cost AS DECIMAL(22,4)) AS DOUBLE) AS total_inventory_value,
       CASE WHEN a.available = 0 THEN 'out_of_stock' WHEN a.warehouses_needing_reorder > 0 THEN 'low_stock'
            ELSE 'healthy' END AS overall_stock_status
FROM agg a LEFT JOIN products_clean p ON a.product_id = p.product_id
"""

INVENTORY_HEALTH_SQL = with_tables(
    inventory_clean=INVENTORY_CLEAN_SQL, products_clean=PRODUCTS_CLEAN_SQL).rstrip() + INVENTORY_HEALTH_BODY

FULFILLMENT_KPIS_BODY = f"""
, agg AS (
  SELECT CAST(date_trunc('week', s.shipped_at) AS DATE) AS week, s.carrier, s.origin_warehouse, o.channel,
         COUNT(*) AS total_shipments,
         CAST(SUM(CAST(s.is_delayed AS INTEGER)) AS BIGINT) AS delayed_shipments,
         CAST(SUM(CAST(s.on_time AS INTEGER)) AS BIGINT) AS on_time_shipments,
         AVG(s.transit_days) AS avg_transit_days, AVG(s.delay_days) AS avg_delay_days,
         {dsum('s.shipping_cost')} AS total_shipping_cost, {davg('s.shipping_cost')} AS avg_shipping_cost
  FROM shipments_enriched s LEFT JOIN orders_typed o ON s.order_id = o.order_id
  GROUP BY ALL
)
SELECT *, round(on_time_shipments * 100.0 / total_shipments, 2) AS on_time_rate_pct,
       round(delayed_shipments * 100.0 / total_shipments, 2) AS delay_rate_pct
FROM agg
"""

FULFILLMENT_KPIS_SQL = with_tables(
    shipments_enriched=SHIPMENTS_ENRICHED_SQL, orders_typed=ORDERS_TYPED_SQL).rstrip() + FULFILLMENT_KPIS_BODY

GOLD_SQL = {
    "daily_revenue": DAILY_REVENUE_SQL,
    "customer_ltv": CUSTOMER_LTV_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "inventory_health": INVENTORY_HEALTH_SQL,
    "fulfillment_kpis": FULFILLMENT_KPIS_SQL,
}
