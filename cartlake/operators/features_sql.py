"""Reference SQL (DuckDB dialect) for the feature tables, used to test the operators.

Written window by window with FILTER clauses; NULL filling is explicit
COALESCE per numeric column.  Sample standard deviations use integer-cent
moments, as the operators do.
"""

from __future__ import annotations

from cartlake.operators.gold_sql import davg, dsum, with_tables
from cartlake.operators.silver_sql import (
    AS_OF,
    CLICKSTREAM_SESSIONS_SQL,
    CUSTOMERS_CLEAN_SQL,
    INVENTORY_CLEAN_SQL,
    ORDERS_ENRICHED_SQL,
    PAYMENTS_VALIDATED_SQL,
    PRODUCTS_CLEAN_SQL,
    SHIPMENTS_ENRICHED_SQL,
)


def stddev_cents(c: str) -> str:
    cents = f"CAST(CAST({c} AS DECIMAL(20,2)) * 100 AS HUGEINT)"
    return (f"CASE WHEN COUNT({c}) > 1 THEN sqrt(CAST(COUNT({c}) * SUM({cents} * {cents}) - SUM({cents}) * SUM({cents}) "
            f"AS DOUBLE) / CAST(COUNT({c}) * (COUNT({c}) - 1) AS DOUBLE)) / 100.0 END")


def z(c: str, alias: str | None = None) -> str:
    return f"COALESCE({c}, 0) AS {alias or c.split('.')[-1]}"


def _windows() -> str:
    parts = []
    for n in (7, 30, 90, 180):
        cond = f"order_date >= DATE '{AS_OF}' - {n}"
        parts.append(
            f"COUNT(*) FILTER (WHERE {cond}) AS orders_{n}d, "
            f"CAST(SUM(CAST(total_amount AS DECIMAL(22,4))) FILTER (WHERE {cond}) AS DOUBLE) AS spend_{n}d, "
            f"CAST(SUM(CAST(total_amount AS DECIMAL(22,4))) FILTER (WHERE {cond}) AS DOUBLE) "
            f"/ NULLIF(COUNT(total_amount) FILTER (WHERE {cond}), 0) AS avg_order_{n}d")
    return ",\n  ".join(parts)


CUSTOMER_FEATURES_BODY = f"""
, pairs AS (
  SELECT o.customer_id, o.order_date, o.total_amount, o.is_anomaly
  FROM orders_enriched o JOIN payments_validated p ON o.order_id = p.order_id WHERE p.payment_status = 'success'
), ord AS (
  SELECT customer_id, COUNT(*) AS total_orders, {dsum('total_amount')} AS total_spend,
  {davg('total_amount')} AS avg_order_value, MAX(order_date) AS last_order_date, MIN(order_date) AS first_order_date,
  {stddev_cents('total_amount')} AS stddev_order_value, COUNT(*) FILTER (WHERE is_anomaly) AS n_anomalous_orders,
  {_windows()}
  FROM pairs GROUP BY customer_id
), pay AS (
  SELECT customer_id, COUNT(*) AS n_payments, COUNT(*) FILTER (WHERE is_failed) AS n_failed_payments,
         AVG(CAST(is_failed AS INTEGER)) AS payment_failure_rate
  FROM payments_validated GROUP BY customer_id
), web AS (
  SELECT customer_id, COUNT(*) AS clicks_30d, COUNT(DISTINCT session_id) AS sessions_30d,
         COUNT(*) FILTER (WHERE is_purchase) AS purchases_30d, COUNT(*) FILTER (WHERE is_add_to_cart) AS add_to_cart_30d,
         AVG(session_duration_s) AS avg_session_duration_30d
  FROM clickstream_sessions WHERE customer_id IS NOT NULL AND event_date >= DATE '{AS_OF}' - 30 GROUP BY customer_id
)
SELECT c.customer_id, {z('c.age')}, c.segment, c.gender, c.preferred_channel, {z('c.customer_tenure_days')},
       c.is_churned, c.signup_date, {z('o.total_orders')}, {z('o.total_spend')}, {z('o.avg_order_value')},
       o.last_order_date, o.first_order_date, {z('o.stddev_order_value')}, {z('o.n_anomalous_orders')},
       {", ".join(z(f"o.{m}_{n}d") for n in (7, 30, 90, 180) for m in ("orders", "spend", "avg_order"))},
       {z('p.n_payments')}, {z('p.n_failed_payments')}, {z('p.payment_failure_rate')},
       {z('w.clicks_30d')}, {z('w.sessions_30d')}, {z('w.purchases_30d')}, {z('w.add_to_cart_30d')},
       {z('w.avg_session_duration_30d')},
       COALESCE(CAST(DATE '{AS_OF}' - o.last_order_date AS INTEGER), 0) AS days_since_last_order,
       COALESCE(CASE WHEN c.customer_tenure_days > 0 THEN o.total_orders / (c.customer_tenure_days / 30.0) ELSE 0.0 END, 0)
         AS order_frequency_per_month,
       CASE c.segment WHEN 'bronze' THEN 0 WHEN 'silver' THEN 1 WHEN 'gold' THEN 2 WHEN 'platinum' THEN 3 ELSE -1 END
         AS segment_encoded,
       CASE c.gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 WHEN 'Other' THEN 2 ELSE -1 END AS gender_encoded,
       CASE c.preferred_channel WHEN 'none' THEN 0 WHEN 'sms' THEN 1 WHEN 'email' THEN 2 WHEN 'app' THEN 3 ELSE -1 END
         AS channel_encoded
FROM customers_clean c LEFT JOIN ord o ON c.customer_id = o.customer_id
LEFT JOIN pay p ON c.customer_id = p.customer_id LEFT JOIN web w ON c.customer_id = w.customer_id
"""

CUSTOMER_FEATURES_CTES = with_tables(
    customers_clean=CUSTOMERS_CLEAN_SQL, orders_enriched=ORDERS_ENRICHED_SQL,
    payments_validated=PAYMENTS_VALIDATED_SQL, clickstream_sessions=CLICKSTREAM_SESSIONS_SQL).rstrip()

CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_CTES + CUSTOMER_FEATURES_BODY

PRODUCT_FEATURES_SQL = with_tables(
    products_clean=PRODUCTS_CLEAN_SQL, orders_enriched=ORDERS_ENRICHED_SQL,
    inventory_clean=INVENTORY_CLEAN_SQL).rstrip() + f"""
, items AS (
  SELECT order_date, unnest(string_split(product_ids, '|')) AS product_id
  FROM orders_enriched WHERE status IN ('confirmed', 'shipped', 'delivered')
), demand AS (
  SELECT product_id, COUNT(*) FILTER (WHERE order_date >= DATE '{AS_OF}' - 7) AS orders_7d,
         COUNT(*) FILTER (WHERE order_date >= DATE '{AS_OF}' - 30) AS orders_30d,
         COUNT(*) FILTER (WHERE order_date >= DATE '{AS_OF}' - 90) AS orders_90d
  FROM items GROUP BY product_id
), stock AS (
  SELECT product_id, SUM(quantity_available) AS total_available, SUM(quantity_on_hand) AS total_on_hand,
         COUNT(DISTINCT warehouse_id) AS num_warehouses, AVG(days_since_restock) AS avg_days_since_restock,
         COUNT(*) FILTER (WHERE needs_reorder) AS n_reorder_flags
  FROM inventory_clean GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category, p.sub_category, p.brand, {z('p.unit_price')}, {z('p.unit_cost')},
       {z('p.margin_pct')}, {z('p.weight_kg')}, p.is_active, p.margin_bucket, p.price_tier,
       {z('d.orders_7d')}, {z('d.orders_30d')}, {z('d.orders_90d')}, {z('s.total_available')}, {z('s.total_on_hand')},
       {z('s.num_warehouses')}, {z('s.avg_days_since_restock')}, {z('s.n_reorder_flags')},
       CASE WHEN d.orders_90d > 0 THEN d.orders_30d / (d.orders_90d / 3.0) ELSE 0.0 END AS velocity_trend_30_90,
       COALESCE(d.orders_30d / 30.0, 0) AS daily_sales_rate_30d,
       COALESCE(CASE WHEN d.orders_30d / 30.0 > 0 THEN s.total_available / (d.orders_30d / 30.0) ELSE 999.0 END, 0)
         AS days_of_supply,
       COALESCE(CAST(p.is_active AS INTEGER), 0) AS is_active_int,
       CASE p.margin_bucket WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END AS margin_bucket_encoded
FROM products_clean p LEFT JOIN demand d ON p.product_id = d.product_id LEFT JOIN stock s ON p.product_id = s.product_id
"""

ORDER_RISK_FEATURES_SQL = CUSTOMER_FEATURES_CTES + CUSTOMER_FEATURES_BODY.replace(
    "SELECT c.customer_id,", ", customer_features AS (SELECT c.customer_id,", 1).rstrip() + f"""
), baseline AS (
  SELECT customer_id, {davg('total_amount')} AS cust_avg_order, {stddev_cents('total_amount')} AS cust_stddev_order,
         COUNT(*) AS cust_total_orders
  FROM orders_enriched WHERE status <> 'cancelled' GROUP BY customer_id
)
SELECT o.order_id, p.payment_id, o.customer_id, o.order_date, {z('o.total_amount')}, {z('o.num_items')},
       {z('o.discount_amount')}, {z('o.tax_amount')}, {z('o.subtotal')}, {z('p.payment_lag_minutes')},
       COALESCE(CASE WHEN b.cust_stddev_order > 0 THEN (o.total_amount - b.cust_avg_order) / b.cust_stddev_order
                     ELSE 0.0 END, 0) AS amount_z_score,
       {z('b.cust_avg_order')}, {z('b.cust_stddev_order')}, {z('b.cust_total_orders')}, {z('f.customer_tenure_days')},
       {z('o.order_hour')}, {z('o.order_dow')}, o.is_weekend,
       COALESCE(CAST(b.cust_total_orders = 1 AS INTEGER), 0) AS is_first_order,
       COALESCE(CAST(o.order_hour BETWEEN 0 AND 5 AS INTEGER), 0) AS is_night_order,
       CAST(o.promo_code IS NOT NULL AS INTEGER) AS has_promo,
       COALESCE(CASE WHEN o.subtotal IS NOT NULL AND o.subtotal <> 0
                     THEN CAST(o.discount_amount / o.subtotal > 0.30 AS INTEGER) ELSE 0 END, 0) AS high_discount,
       p.is_failed,
       CASE o.channel WHEN 'web' THEN 0 WHEN 'mobile_app' THEN 1 WHEN 'in_store' THEN 2 ELSE 3 END AS channel_encoded,
       CASE p.payment_method WHEN 'credit_card' THEN 0 WHEN 'debit_card' THEN 1 WHEN 'paypal' THEN 2
            WHEN 'apple_pay' THEN 3 ELSE 4 END AS payment_method_encoded,
       {z('f.segment_encoded')}, o.is_anomaly
FROM orders_enriched o LEFT JOIN payments_validated p ON o.order_id = p.order_id
LEFT JOIN baseline b ON o.customer_id = b.customer_id LEFT JOIN customer_features f ON o.customer_id = f.customer_id
"""

DELIVERY_FEATURES_SQL = with_tables(
    shipments_enriched=SHIPMENTS_ENRICHED_SQL, orders_enriched=ORDERS_ENRICHED_SQL).rstrip() + """
, carrier_stats AS (
  SELECT carrier, AVG(CAST(on_time AS INTEGER)) AS carrier_ontime_rate, AVG(transit_days) AS carrier_avg_transit,
         AVG(delay_days) AS carrier_avg_delay
  FROM shipments_enriched WHERE status = 'delivered' GROUP BY carrier
), wh_stats AS (
  SELECT origin_warehouse, AVG(CAST(is_delayed AS INTEGER)) AS wh_delay_rate FROM shipments_enriched GROUP BY origin_warehouse
)
SELECT s.shipment_id, s.order_id, s.customer_id, COALESCE(o.num_items, 0) AS num_items,
       COALESCE(o.total_amount, 0) AS total_amount, COALESCE(s.weight_kg, 0) AS weight_kg,
       COALESCE(s.shipping_cost, 0) AS shipping_cost,
       COALESCE(CAST(hour(s.shipped_at) AS INTEGER), 0) AS ship_hour,
       COALESCE(CAST(dayofweek(s.shipped_at) + 1 AS INTEGER), 0) AS ship_dow,
       COALESCE(CAST(month(s.shipped_at) AS INTEGER), 0) AS ship_month,
       COALESCE(CAST(dayofweek(s.shipped_at) IN (0, 6) AS INTEGER), 0) AS is_weekend_ship,
       COALESCE(c.carrier_ontime_rate, 0) AS carrier_ontime_rate, COALESCE(c.carrier_avg_transit, 0) AS carrier_avg_transit,
       COALESCE(c.carrier_avg_delay, 0) AS carrier_avg_delay, COALESCE(w.wh_delay_rate, 0) AS wh_delay_rate,
       CASE s.carrier WHEN 'USPS' THEN 0 WHEN 'FedEx' THEN 1 WHEN 'UPS' THEN 2 WHEN 'DHL' THEN 3
            WHEN 'Amazon Logistics' THEN 4 ELSE -1 END AS carrier_encoded,
       CASE s.origin_warehouse WHEN 'WH_EAST' THEN 0 WHEN 'WH_WEST' THEN 1 WHEN 'WH_CENTRAL' THEN 2
            WHEN 'WH_SOUTH' THEN 3 ELSE -1 END AS warehouse_encoded,
       CASE o.channel WHEN 'web' THEN 0 WHEN 'mobile_app' THEN 1 ELSE 2 END AS channel_encoded,
       COALESCE(CAST(s.is_delayed AS INTEGER), 0) AS is_delayed, COALESCE(s.delay_days, 0) AS delay_days
FROM shipments_enriched s LEFT JOIN orders_enriched o ON s.order_id = o.order_id
LEFT JOIN carrier_stats c ON s.carrier = c.carrier LEFT JOIN wh_stats w ON s.origin_warehouse = w.origin_warehouse
"""

FEATURES_SQL = {
    "customer_features": CUSTOMER_FEATURES_SQL,
    "product_features": PRODUCT_FEATURES_SQL,
    "order_risk_features": ORDER_RISK_FEATURES_SQL,
    "delivery_features": DELIVERY_FEATURES_SQL,
}
