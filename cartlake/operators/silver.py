"""Silver layer: one current, typed, normalised row per key.

Each operator takes a raw or bronze table (all text), keeps the latest version
of every key (``latest_per_key``), parses the text into types and derives the
business columns.  Bronze lineage ``_batch_id`` and ``_ingested_at`` ride
along when present; the other lineage columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import date_value, latest_per_key, normalize_enum, tier
from cartlake.functions.parse import parse_bool, parse_date, parse_double, parse_int, parse_timestamp
from cartlake.schemas import LINEAGE_COLUMNS, RAW_COLUMNS

KEPT_LINEAGE = ["_batch_id", "_ingested_at"]

# Allowed values of normalised enums.
SEGMENTS = ["bronze", "silver", "gold", "platinum"]
GENDERS = ["M", "F", "Other"]
CONTACT_CHANNELS = ["email", "sms", "app", "none"]
ORDER_STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled", "returned"]


def _dedup(raw: DataFrame, table: str, stamp: str) -> DataFrame:
    """Latest version per key by the parsed ``stamp``; lineage columns ride along."""
    cols = RAW_COLUMNS[table]
    extra = [c for c in raw.columns if c in KEPT_LINEAGE]
    narrowed = raw.select(*cols, *extra)
    return latest_per_key(narrowed, cols[0], parse_timestamp(F.col(stamp)))


# Columns carried through typing unchanged when present: bronze lineage, the
# version ordering used by incremental upserts and what a changed order replaces.
PASSTHROUGH = KEPT_LINEAGE + ["_order", "_replaced"]


def _lineage(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in PASSTHROUGH if c in df.columns]


def customers_clean(customers: DataFrame, as_of) -> DataFrame:
    """Current customer master: normalised segment, gender and channel, clean email, full name, tenure."""
    d = _dedup(customers, "customers", "updated_at")
    signup = parse_date(F.col("signup_date"))
    return d.select(
        "customer_id", "first_name", "last_name",
        F.lower(F.trim(F.col("email"))).alias("email"),
        "phone", "city", "state", "zip_code", "country",
        signup.alias("signup_date"),
        normalize_enum("segment", SEGMENTS, "unknown", lower=True).alias("segment"),
        parse_int("age").alias("age"),
        F.when(F.col("gender").isin(GENDERS), F.col("gender")).alias("gender"),
        normalize_enum("preferred_channel", CONTACT_CHANNELS, "none", lower=True).alias("preferred_channel"),
        parse_bool("is_churned").alias("is_churned"),
        parse_date("churn_date").alias("churn_date"),
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        F.concat_ws(" ", F.initcap("first_name"), F.initcap("last_name")).alias("full_name"),
        F.datediff(date_value(as_of), signup).alias("customer_tenure_days"),
        *_lineage(d),
    )


def products_clean(products: DataFrame) -> DataFrame:
    """Current catalogue: typed prices, tidy category and brand, margin bucket and price tier."""
    d = _dedup(products, "products", "updated_at")
    margin = parse_double("margin_pct")
    price = parse_double("unit_price")
    return d.select(
        "product_id", "product_name",
        F.initcap(F.trim(F.col("category"))).alias("category"),
        "sub_category",
        F.initcap(F.trim(F.col("brand"))).alias("brand"),
        "sku",
        parse_double("unit_cost").alias("unit_cost"),
        price.alias("unit_price"),
        margin.alias("margin_pct"),
        parse_double("weight_kg").alias("weight_kg"),
        parse_bool("is_active").alias("is_active"),
        parse_date("launch_date").alias("launch_date"),
        "supplier_id",
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        tier(margin, [(60, "high"), (35, "medium")], "low").alias("margin_bucket"),
        tier(price, [(500, "premium"), (100, "mid")], "value").alias("price_tier"),
        *_lineage(d),
    )


def orders_typed(d: DataFrame, as_of) -> DataFrame:
    """Type order rows (one version each), normalise status and add calendar columns (no dedup)."""
    order_date = parse_date("order_date")
    order_ts = parse_timestamp("order_timestamp")
    total = parse_double("total_amount")
    dow = F.dayofweek(order_date)
    return d.select(
        "order_id", "customer_id",
        order_date.alias("order_date"),
        order_ts.alias("order_timestamp"),
        normalize_enum("status", ORDER_STATUSES, "unknown", lower=True).alias("status"),
        "channel",
        parse_int("num_items").alias("num_items"),
        "product_ids",
        parse_double("subtotal").alias("subtotal"),
        parse_double("discount_amount").alias("discount_amount"),
        parse_double("tax_amount").alias("tax_amount"),
        F.when(total > 0, total).alias("total_amount"),
        "currency", "promo_code",
        parse_bool("is_anomaly").alias("is_anomaly"),
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        F.hour(order_ts).alias("order_hour"),
        dow.alias("order_dow"),
        F.month(order_date).alias("order_month"),
        dow.isin(1, 7).alias("is_weekend"),
        F.datediff(date_value(as_of), order_date).alias("days_since_order"),
        *_lineage(d),
    )


def orders_enriched(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Current order headers with normalised status, calendar columns and the customer's segment and state.

    ``customers`` is ``customers_clean`` output (one row per customer), so the
    left join never multiplies orders.
    """
    return add_customer_attributes(orders_current(orders, as_of), customers)


def orders_current(orders: DataFrame, as_of) -> DataFrame:
    """Latest version of each order, typed, without customer attributes.

    For consumers that need only order columns, this skips the customer
    dedup and join that ``orders_enriched`` carries.
    """
    return orders_typed(_dedup(orders, "orders", "updated_at"), as_of)


def add_customer_attributes(typed: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_segment`` and ``customer_state`` from one-row-per-customer ``customers``."""
    attrs = customers.select(
        "customer_id",
        F.col("segment").alias("customer_segment"),
        F.col("state").alias("customer_state"),
    )
    lineage = [c for c in PASSTHROUGH if c in typed.columns]
    out_cols = [c for c in typed.columns if c not in lineage] + ["customer_segment", "customer_state"] + lineage
    return typed.join(attrs, "customer_id", "left").select(*out_cols)


def payments_validated(payments: DataFrame) -> DataFrame:
    """Current payment attempts with failed/refunded flags and the payment lag in minutes."""
    d = _dedup(payments, "payments", "updated_at")
    paid_at = parse_timestamp("paid_at")
    created = parse_timestamp("created_at")
    return d.select(
        "payment_id", "order_id", "customer_id", "payment_method", "payment_status",
        parse_double("amount").alias("amount"),
        "currency", "gateway", "transaction_id", "failure_reason",
        paid_at.alias("paid_at"),
        created.alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        (F.col("payment_status") == "failed").alias("is_failed"),
        (F.col("payment_status") == "refunded").alias("is_refunded"),
        ((F.unix_seconds(paid_at) - F.unix_seconds(created)) / 60.0).alias("payment_lag_minutes"),
        *_lineage(d),
    )


def inventory_clean(inventory: DataFrame, as_of) -> DataFrame:
    """Current stock rows with available quantity, stock status, reorder flag and restock age."""
    d = _dedup(inventory, "inventory", "updated_at")
    on_hand = parse_int("quantity_on_hand")
    reserved = parse_int("quantity_reserved")
    reorder = parse_int("reorder_point")
    available = F.greatest(F.coalesce(F.try_subtract(on_hand, reserved), F.lit(0)), F.lit(0))
    restocked = parse_date("last_restocked")
    return d.select(
        "inventory_id", "product_id", "warehouse_id",
        on_hand.alias("quantity_on_hand"),
        reserved.alias("quantity_reserved"),
        reorder.alias("reorder_point"),
        parse_int("reorder_quantity").alias("reorder_quantity"),
        parse_double("unit_cost").alias("unit_cost"),
        restocked.alias("last_restocked"),
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        available.alias("quantity_available"),
        F.when(available == 0, F.lit("out_of_stock"))
        .when(available <= reorder, F.lit("low_stock"))
        .otherwise(F.lit("in_stock")).alias("stock_status"),
        (available <= reorder).alias("needs_reorder"),
        F.datediff(date_value(as_of), restocked).alias("days_since_restock"),
        *_lineage(d),
    )


def clickstream_typed(events: DataFrame) -> DataFrame:
    """Type one event row and derive its date, hour, flags and device category (no dedup)."""
    ts = parse_timestamp("event_timestamp")
    return events.select(
        "event_id", "session_id", "customer_id", "product_id", "event_type", "page_url",
        "referrer", "device_type", "browser",
        parse_int("session_duration_s").alias("session_duration_s"),
        ts.alias("event_timestamp"),
        parse_timestamp("created_at").alias("created_at"),
        F.to_date(ts).alias("event_date"),
        F.hour(ts).alias("event_hour"),
        (F.col("event_type") == "purchase").alias("is_purchase"),
        (F.col("event_type") == "add_to_cart").alias("is_add_to_cart"),
        F.when(F.col("device_type").isin("mobile", "tablet"), F.lit("mobile"))
        .otherwise(F.lit("desktop")).alias("device_category"),
        *_lineage(events),
    )


def clickstream_sessions(clickstream: DataFrame) -> DataFrame:
    """One typed row per web event: the copy that arrived last (latest ``created_at``)."""
    return clickstream_typed(_dedup(clickstream, "clickstream", "created_at"))


def shipments_enriched(shipments: DataFrame) -> DataFrame:
    """Current shipment state with transit days and the on-time flag."""
    d = _dedup(shipments, "shipments", "updated_at")
    shipped = parse_timestamp("shipped_at")
    estimated = parse_date("estimated_delivery")
    actual = parse_date("actual_delivery")
    return d.select(
        "shipment_id", "order_id", "customer_id", "carrier", "tracking_number", "status",
        "origin_warehouse", "destination_zip",
        shipped.alias("shipped_at"),
        estimated.alias("estimated_delivery"),
        actual.alias("actual_delivery"),
        parse_bool("is_delayed").alias("is_delayed"),
        parse_int("delay_days").alias("delay_days"),
        parse_double("weight_kg").alias("weight_kg"),
        parse_double("shipping_cost").alias("shipping_cost"),
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        F.datediff(actual, F.to_date(shipped)).alias("transit_days"),
        (actual <= estimated).alias("on_time"),
        *_lineage(d),
    )


def drop_bronze_lineage(df: DataFrame) -> DataFrame:
    """Drop the bronze-only lineage columns if present."""
    return df.drop(*[c for c in LINEAGE_COLUMNS if c not in KEPT_LINEAGE])
