"""Fixed layouts of the raw extracts and the names of every layer table.

Every raw column is text; the order below is the file order, which also
decides tie-breaks between versions of a row (see ``functions.columns.latest_per_key``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extract columns, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "customers": [
        "customer_id", "first_name", "last_name", "email", "phone", "city", "state",
        "zip_code", "country", "signup_date", "segment", "age", "gender",
        "preferred_channel", "is_churned", "churn_date", "created_at", "updated_at",
    ],
    "products": [
        "product_id", "product_name", "category", "sub_category", "brand", "sku",
        "unit_cost", "unit_price", "margin_pct", "weight_kg", "is_active", "launch_date",
        "supplier_id", "created_at", "updated_at",
    ],
    "orders": [
        "order_id", "customer_id", "order_date", "order_timestamp", "status", "channel",
        "num_items", "product_ids", "subtotal", "discount_amount", "tax_amount",
        "total_amount", "currency", "promo_code", "is_anomaly", "created_at", "updated_at",
    ],
    "payments": [
        "payment_id", "order_id", "customer_id", "payment_method", "payment_status",
        "amount", "currency", "gateway", "transaction_id", "failure_reason", "paid_at",
        "created_at", "updated_at",
    ],
    "inventory": [
        "inventory_id", "product_id", "warehouse_id", "quantity_on_hand",
        "quantity_reserved", "reorder_point", "reorder_quantity", "unit_cost",
        "last_restocked", "created_at", "updated_at",
    ],
    "clickstream": [
        "event_id", "session_id", "customer_id", "product_id", "event_type", "page_url",
        "referrer", "device_type", "browser", "session_duration_s", "event_timestamp",
        "created_at",
    ],
    "shipments": [
        "shipment_id", "order_id", "customer_id", "carrier", "tracking_number", "status",
        "origin_warehouse", "destination_zip", "shipped_at", "estimated_delivery",
        "actual_delivery", "is_delayed", "delay_days", "weight_kg", "shipping_cost",
        "created_at", "updated_at",
    ],
}

# Bronze table name -> name of the raw extract it is landed from.
EXTRACT_FILES: dict[str, str] = {
    "customers": "shoppers",
    "products": "products",
    "orders": "shop_orders",
    "payments": "payments",
    "inventory": "inventory",
    "clickstream": "clickstream",
    "shipments": "shipments",
}

# Bronze tables written with directory partitions.
BRONZE_PARTITIONS: dict[str, str] = {
    "customers": "country",
    "products": "category",
    "inventory": "warehouse_id",
}

# Lineage columns added on landing.
LINEAGE_COLUMNS = ["_source_table", "_source_file", "_batch_id", "_ingested_at", "_ingestion_date"]

# The expected tables of each layer, in build order.
LAYER_TABLES: dict[str, list[str]] = {
    "bronze": ["customers", "products", "orders", "payments", "inventory", "clickstream", "shipments"],
    "silver": [
        "customers_clean", "products_clean", "orders_enriched", "payments_validated",
        "inventory_clean", "clickstream_sessions", "shipments_enriched",
    ],
    "gold": ["daily_revenue", "customer_ltv", "product_performance", "inventory_health", "fulfillment_kpis"],
    "features": ["customer_features", "product_features", "order_risk_features", "delivery_features"],
}

# Silver table -> bronze table it is built from.
SILVER_SOURCE: dict[str, str] = {
    "customers_clean": "customers",
    "products_clean": "products",
    "orders_enriched": "orders",
    "payments_validated": "payments",
    "inventory_clean": "inventory",
    "clickstream_sessions": "clickstream",
    "shipments_enriched": "shipments",
}

# Key of each silver table.
SILVER_KEYS: dict[str, str] = {
    "customers_clean": "customer_id",
    "products_clean": "product_id",
    "orders_enriched": "order_id",
    "payments_validated": "payment_id",
    "inventory_clean": "inventory_id",
    "clickstream_sessions": "event_id",
    "shipments_enriched": "shipment_id",
}

QUALITY_REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("checked_at", T.StringType()),
])

AUDIT_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

STEP_LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw extract, in file order."""
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]])
