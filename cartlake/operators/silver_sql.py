"""Reference SQL (DuckDB dialect) for the silver tables, used to test the operators.

Each constant is one complete query over the raw extracts registered as views
under their file names (``shoppers``, ``shop_orders`` ...).  Written
independently of the DataFrame code: window ranking for the latest version,
regular-expression guards for parsing.
"""

from __future__ import annotations

from cartlake.schemas import RAW_COLUMNS

# Snapshot date the reference SQL is written for.
AS_OF = "2024-12-31"


def ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S') END")


def dt(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def integer(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def dbl(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


def boolean(c: str) -> str:
    return f"CASE WHEN {c} = '1' THEN TRUE WHEN {c} = '0' THEN FALSE END"


def initcap(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


def latest(table: str, source: str, stamp: str) -> str:
    cols = RAW_COLUMNS[table]
    key = cols[0]
    order = ", ".join([f"{ts(stamp)} DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in cols[1:]])
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
            f"FROM {source}) WHERE rn = 1)")


CUSTOMERS_CLEAN_SQL = f"""
SELECT customer_id, first_name, last_name, lower(trim(email)) AS email, phone, city, state, zip_code, country,
       {dt('signup_date')} AS signup_date,
       CASE WHEN lower(segment) IN ('bronze','silver','gold','platinum') THEN lower(segment) ELSE 'unknown' END AS segment,
       {integer('age')} AS age,
       CASE WHEN gender IN ('M','F','Other') THEN gender END AS gender,
       CASE WHEN lower(preferred_channel) IN ('email','sms','app','none') THEN lower(preferred_channel) ELSE 'none' END AS preferred_channel,
       {boolean('is_churned')} AS is_churned,
       {dt('churn_date')} AS churn_date,
       {ts('created_at')} AS created_at,
       {ts('updated_at')} AS updated_at,
       concat_ws(' ', {initcap('first_name')}, {initcap('last_name')}) AS full_name,
       CAST(DATE '{AS_OF}' - {dt('signup_date')} AS INTEGER) AS customer_tenure_days
FROM {latest('customers', 'shoppers', 'updated_at')}
"""

PRODUCTS_CLEAN_SQL = f"""
SELECT product_id, product_name, {initcap('trim(category)')} AS category, sub_category,
       {initcap('trim(brand)')} AS brand, sku,
       {dbl('unit_cost')} AS unit_cost, {dbl('unit_price')} AS unit_price, {dbl('margin_pct')} AS margin_pct,
       {dbl('weight_kg')} AS weight_kg, {boolean('is_active')} AS is_active, {dt('launch_date')} AS launch_date,
       supplier_id, {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
       CASE WHEN {dbl('margin_pct')} >= 60 THEN 'high' WHEN {dbl('margin_pct')} >= 35 THEN 'medium' ELSE 'low' END AS margin_bucket,
       CASE WHEN {dbl('unit_price')} >= 500 THEN 'premium' WHEN {dbl('unit_price')} >= 100 THEN 'mid' ELSE 'value' END AS price_tier
FROM {latest('products', 'products', 'updated_at')}
"""

ORDERS_TYPED_SQL = f"""
SELECT order_id, customer_id, {dt('order_date')} AS order_date, {ts('order_timestamp')} AS order_timestamp,
       CASE WHEN lower(status) IN ('pending','confirmed','shipped','delivered','cancelled','returned') THEN lower(status) ELSE 'unknown' END AS status,
       channel, {integer('num_items')} AS num_items, product_ids,
       {dbl('subtotal')} AS subtotal, {dbl('discount_amount')} AS discount_amount, {dbl('tax_amount')} AS tax_amount,
       CASE WHEN {dbl('total_amount')} > 0 THEN {dbl('total_amount')} END AS total_amount,
       currency, promo_code, {boolean('is_anomaly')} AS is_anomaly,
       {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at
FROM {latest('orders', 'shop_orders', 'updated_at')}
"""

ORDERS_ENRICHED_SQL = f"""
WITH customers_clean AS ({CUSTOMERS_CLEAN_SQL}), o AS ({ORDERS_TYPED_SQL})
SELECT o.*, CAST(hour(o.order_timestamp) AS INTEGER) AS order_hour,
       CAST(dayofweek(o.order_date) + 1 AS INTEGER) AS order_dow,
       CAST(month(o.order_date) AS INTEGER) AS order_month,
       dayofweek(o.order_date) IN (0, 6) AS is_weekend,
       CAST(DATE '{AS_OF}' - o.order_date AS INTEGER) AS days_since_order,
       c.segment AS customer_segment, c.state AS customer_state
FROM o LEFT JOIN customers_clean c ON o.customer_id = c.customer_id
"""

PAYMENTS_VALIDATED_SQL = f"""
SELECT payment_id, order_id, customer_id, payment_method, payment_status, {dbl('amount')} AS amount,
       currency, gateway, transaction_id, failure_reason,
       {ts('paid_at')} AS paid_at, {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
       payment_status = 'failed' AS is_failed, payment_status = 'refunded' AS is_refunded,
       (epoch({ts('paid_at')}) - epoch({ts('created_at')})) / 60.0 AS payment_lag_minutes
FROM {latest('payments', 'payments', 'updated_at')}
"""

_AVAILABLE = (f"greatest(coalesce({integer('quantity_on_hand')} - {integer('quantity_reserved')}, 0), 0)")

INVENTORY_CLEAN_SQL = f"""
SELECT inventory_id, product_id, warehouse_id,
       {integer('quantity_on_hand')} AS quantity_on_hand, {integer('quantity_reserved')} AS quantity_reserved,
       {integer('reorder_point')} AS reorder_point, {integer('reorder_quantity')} AS reorder_quantity,
       {dbl('unit_cost')} AS unit_cost, {dt('last_restocked')} AS last_restocked,
       {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
       CAST({_AVAILABLE} AS INTEGER) AS quantity_available,
       CASE WHEN {_AVAILABLE} = 0 THEN 'out_of_stock'
            WHEN {_AVAILABLE} <= {integer('reorder_point')} THEN 'low_stock' ELSE 'in_stock' END AS stock_status,
       {_AVAILABLE} <= {integer('reorder_point')} AS needs_reorder,
       CAST(DATE '{AS_OF}' - {dt('last_restocked')} AS INTEGER) AS days_since_restock
FROM {latest('inventory', 'inventory', 'updated_at')}
"""

CLICKSTREAM_SESSIONS_SQL = f"""
SELECT event_id, session_id, customer_id, product_id, event_type, page_url, referrer, device_type, browser,
       {integer('session_duration_s')} AS session_duration_s,
       {ts('event_timestamp')} AS event_timestamp, {ts('created_at')} AS created_at,
       CAST({ts('event_timestamp')} AS DATE) AS event_date,
       CAST(hour({ts('event_timestamp')}) AS INTEGER) AS event_hour,
       event_type = 'purchase' AS is_purchase, event_type = 'add_to_cart' AS is_add_to_cart,
       CASE WHEN device_type IN ('mobile', 'tablet') THEN 'mobile' ELSE 'desktop' END AS device_category
FROM {latest('clickstream', 'clickstream', 'created_at')}
"""

SHIPMENTS_ENRICHED_SQL = f"""
SELECT shipment_id, order_id, customer_id, carrier, tracking_number, status, origin_warehouse, destination_zip,
       {ts('shipped_at')} AS shipped_at, {dt('estimated_delivery')} AS estimated_delivery,
       {dt('actual_delivery')} AS actual_delivery, {boolean('is_delayed')} AS is_delayed,
       {integer('delay_days')} AS delay_days, {dbl('weight_kg')} AS weight_kg, {dbl('shipping_cost')} AS shipping_cost,
       {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
       CAST({dt('actual_delivery')} - CAST({ts('shipped_at')} AS DATE) AS INTEGER) AS transit_days,
       {dt('actual_delivery')} <= {dt('estimated_delivery')} AS on_time
FROM {latest('shipments', 'shipments', 'updated_at')}
"""

SILVER_SQL = {
    "customers_clean": CUSTOMERS_CLEAN_SQL,
    "products_clean": PRODUCTS_CLEAN_SQL,
    "orders_enriched": ORDERS_ENRICHED_SQL,
    "payments_validated": PAYMENTS_VALIDATED_SQL,
    "inventory_clean": INVENTORY_CLEAN_SQL,
    "clickstream_sessions": CLICKSTREAM_SESSIONS_SQL,
    "shipments_enriched": SHIPMENTS_ENRICHED_SQL,
}
