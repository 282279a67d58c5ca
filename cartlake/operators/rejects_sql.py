"""Reference SQL (DuckDB dialect) for values that cleaning can't read, used to test the operators."""

from __future__ import annotations

from cartlake.operators.silver_sql import boolean, dbl, dt, integer, ts

#: Typed columns of each extract, by how they are read.
_TYPED = {
    "shoppers": {dt: "signup_date churn_date", integer: "age", boolean: "is_churned", ts: "created_at updated_at"},
    "products": {dbl: "unit_cost unit_price margin_pct weight_kg", boolean: "is_active", dt: "launch_date", ts: "created_at updated_at"},
    "shop_orders": {dt: "order_date", integer: "num_items", dbl: "subtotal discount_amount tax_amount total_amount", boolean: "is_anomaly",
                    ts: "order_timestamp created_at updated_at"},
    "payments": {dbl: "amount", ts: "paid_at created_at updated_at"},
    "inventory": {integer: "quantity_on_hand quantity_reserved reorder_point reorder_quantity", dbl: "unit_cost", dt: "last_restocked",
                  ts: "created_at updated_at"},
    "clickstream": {integer: "session_duration_s", ts: "event_timestamp created_at"},
    "shipments": {dt: "estimated_delivery actual_delivery", boolean: "is_delayed", integer: "delay_days", dbl: "weight_kg shipping_cost",
                  ts: "shipped_at created_at updated_at"},
}
REJECTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source_table, '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM {table} "
    f"WHERE trim({c}) <> '' AND ({read(c)}) IS NULL GROUP BY {c}"
    for table, kinds in _TYPED.items() for read, columns in kinds.items() for c in columns.split())
