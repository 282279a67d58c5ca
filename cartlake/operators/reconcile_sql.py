"""Reference SQL (DuckDB dialect) for reconciliations, the funnel and buyer scores, used to test the operators."""

from __future__ import annotations

from cartlake.operators.gold_sql import CUSTOMER_LTV_SQL, DAILY_REVENUE_SQL, with_tables
from cartlake.operators.silver_sql import (
    CLICKSTREAM_SESSIONS_SQL,
    CUSTOMERS_CLEAN_SQL,
    INVENTORY_CLEAN_SQL,
    ORDERS_TYPED_SQL,
    PAYMENTS_VALIDATED_SQL,
    PRODUCTS_CLEAN_SQL,
    SHIPMENTS_ENRICHED_SQL,
    ts,
)


def _references(table: str, column: str, owner: str, key: str, values: str | None = None) -> str:
    values = values or f"SELECT {column} AS v FROM {table}"
    return (f"SELECT '{table}' AS t, '{column}' AS c, v NOT IN (SELECT {key} FROM {owner}) AS orphan "
            f"FROM ({values}) WHERE v <> ''")


_ITEMS = "SELECT unnest(string_split(product_ids, '|')) AS v FROM orders_enriched"
REFERENTIAL_INTEGRITY_CHECK_SQL = with_tables(
    customers_clean=CUSTOMERS_CLEAN_SQL, products_clean=PRODUCTS_CLEAN_SQL, orders_enriched=ORDERS_TYPED_SQL,
    payments_validated=PAYMENTS_VALIDATED_SQL, inventory_clean=INVENTORY_CLEAN_SQL,
    clickstream_sessions=CLICKSTREAM_SESSIONS_SQL, shipments_enriched=SHIPMENTS_ENRICHED_SQL,
    refs=" UNION ALL ".join([
        *[_references(t, "customer_id", "customers_clean", "customer_id")
          for t in ("orders_enriched", "payments_validated", "clickstream_sessions", "shipments_enriched")],
        *[_references(t, "order_id", "orders_enriched", "order_id") for t in ("payments_validated", "shipments_enriched")],
        *[_references(t, "product_id", "products_clean", "product_id") for t in ("inventory_clean", "clickstream_sessions")],
        _references("orders_enriched", "product_ids", "products_clean", "product_id", _ITEMS),
    ])) + """
SELECT t AS "table", c AS "column", COUNT(*) AS reference_count, COUNT(*) FILTER (orphan) AS orphan_count,
       round(COUNT(*) FILTER (orphan) / COUNT(*) * 100.0, 4) AS metric, 1.0::DOUBLE AS threshold,
       CASE WHEN COUNT(*) FILTER (orphan) * 100 < COUNT(*) THEN 'PASS' ELSE 'FAIL' END AS status
FROM refs GROUP BY t, c
"""

ORDER_PAYMENT_RECONCILIATION_SQL = with_tables(o=ORDERS_TYPED_SQL, p=PAYMENTS_VALIDATED_SQL) + """
, paid AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(coalesce(amount, 0) AS DECIMAL(22,4))) AS amount
           FROM p WHERE payment_status = 'success' GROUP BY order_id)
, active AS (SELECT o.order_id, total_amount, coalesce(amount, 0) AS amount, coalesce(n, 0) AS n
             FROM o LEFT JOIN paid USING (order_id) WHERE status IN ('confirmed', 'shipped', 'delivered'))
, issues AS (
  SELECT order_id, 'no_order' AS issue, CAST(NULL AS DOUBLE) AS amount_due, amount, n FROM paid ANTI JOIN o USING (order_id)
  UNION ALL
  SELECT order_id, 'refund_due', 0, amount, n FROM paid JOIN o USING (order_id) WHERE status IN ('cancelled', 'returned')
  UNION ALL
  SELECT order_id, CASE WHEN total_amount IS NULL THEN 'no_total' WHEN n = 0 THEN 'unpaid'
                        WHEN amount < CAST(total_amount AS DECIMAL(22,4)) THEN 'underpaid' ELSE 'overpaid' END,
         total_amount, amount, n
  FROM active WHERE total_amount IS NULL OR n = 0 OR abs(amount - CAST(total_amount AS DECIMAL(22,4))) >= 0.005)
SELECT order_id, issue, amount_due, CAST(amount AS DOUBLE) AS amount_paid, n AS payments_received FROM issues
"""


def _known_at(sql: str, moment: str) -> str:
    """A query over only the raw versions known at a moment."""
    for table in ("shop_orders", "payments", "shoppers"):
        sql = sql.replace(f"FROM {table})", f"FROM (SELECT * FROM {table} WHERE {ts('updated_at')} <= TIMESTAMP '{moment}'))")
    return sql


ORDERS_DAILY_DELTA_SQL = with_tables(before=_known_at(ORDERS_TYPED_SQL, "2024-12-01 01:00:00"), now=_known_at(ORDERS_TYPED_SQL, "2024-12-08 01:00:00")) + """
SELECT now.*, before.order_id IS NULL AS is_new, before.order_date AS previous_order_date
FROM now LEFT JOIN before USING (order_id) WHERE now.updated_at > TIMESTAMP '2024-12-01 01:00:00'
"""

DAILY_REVENUE_REFRESH_SQL = with_tables(
    old=_known_at(DAILY_REVENUE_SQL, "2024-12-01 01:00:00"), new=_known_at(DAILY_REVENUE_SQL, "2024-12-08 01:00:00"),
    a="SELECT order_date, SUM(total_orders) AS n, SUM(CAST(gross_revenue AS DECIMAL(22,4))) AS x FROM old GROUP BY 1",
    b="SELECT order_date, SUM(total_orders) AS n, SUM(CAST(gross_revenue AS DECIMAL(22,4))) AS x FROM new GROUP BY 1",
    d="""SELECT coalesce(a.order_date, b.order_date) AS order_date, coalesce(a.n, 0) AS m, coalesce(b.n, 0) AS n,
                coalesce(a.x, 0) AS x, coalesce(b.x, 0) AS y
         FROM a FULL JOIN b ON a.order_date IS NOT DISTINCT FROM b.order_date""") + """
SELECT order_date, m AS orders_before, n AS orders_after, CAST(x AS DOUBLE) AS revenue_before, CAST(y AS DOUBLE) AS revenue_after
FROM d WHERE m <> n OR abs(x - y) >= 0.005
"""

BACKFILL_PARTITION_CHECK_SQL = f"""
WITH dates AS (
  SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)) - INTERVAL 1 DAY AS DATE) AS d
  UNION SELECT snapshot_date FROM churn_snapshots),
known AS (SELECT DISTINCT d, customer_id FROM dates JOIN shoppers ON CAST({ts('updated_at')} AS DATE) <= d),
stored AS (SELECT snapshot_date AS d, customer_id, COUNT(*) AS n FROM churn_snapshots GROUP BY ALL),
pairs AS (SELECT coalesce(k.d, s.d) AS d, k.customer_id AS k, s.customer_id AS s, n
         FROM known k FULL JOIN stored s ON k.d = s.d AND k.customer_id = s.customer_id)
SELECT dates.d AS snapshot_date, CAST(coalesce(SUM(n), 0) AS BIGINT) AS row_count, COUNT(s) AS customers_stored,
       COUNT(k) AS customers_known, COUNT(*) FILTER (k IS NOT NULL AND s IS NULL) AS customers_missing,
       COUNT(*) FILTER (k IS NULL AND s IS NOT NULL) AS customers_unexpected,
       COUNT(*) FILTER ((k IS NULL) <> (s IS NULL) OR n > 1) = 0 AS is_complete
FROM dates LEFT JOIN pairs USING (d) GROUP BY dates.d
"""


def _step(name: str, event_type: str, before: str | None) -> str:
    """Earliest time at which each session reaches a step after the one before."""
    after = f"JOIN {before} b ON e.session_id = b.session_id AND e.event_timestamp >= b.at" if before else ""
    return f"{name} AS (SELECT e.session_id, MIN(e.event_timestamp) AS at FROM e {after} WHERE e.event_type = '{event_type}' GROUP BY 1)"


CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM ({CLICKSTREAM_SESSIONS_SQL}) WHERE event_timestamp IS NOT NULL),
s AS (SELECT session_id, referrer FROM e
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) = 1),
{_step('v', 'product_view', None)}, {_step('c', 'add_to_cart', 'v')}, {_step('k', 'checkout_start', 'c')}, {_step('p', 'purchase', 'k')}
SELECT referrer, COUNT(*) AS sessions, COUNT(v.at) AS viewed, COUNT(c.at) AS carted, COUNT(k.at) AS checked_out,
       COUNT(p.at) AS purchased, COUNT(p.at) / COUNT(*) AS conversion_rate
FROM s LEFT JOIN v USING (session_id) LEFT JOIN c USING (session_id) LEFT JOIN k USING (session_id) LEFT JOIN p USING (session_id)
GROUP BY referrer
"""


def _score(order: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order}) - 1) // COUNT(*) OVER () AS INTEGER)"


CUSTOMER_RFM_SQL = f"""
SELECT customer_id, {_score('last_order_date NULLS FIRST')} AS recency_score, {_score('total_orders')} AS frequency_score,
       {_score('round(total_spend, 2)')} AS monetary_score
FROM ({CUSTOMER_LTV_SQL}) WHERE total_orders > 0
"""

RECONCILE_SQL = {
    "referential_integrity_check": REFERENTIAL_INTEGRITY_CHECK_SQL,
    "order_payment_reconciliation": ORDER_PAYMENT_RECONCILIATION_SQL,
    "orders_daily_delta": ORDERS_DAILY_DELTA_SQL,
    "daily_revenue_refresh": DAILY_REVENUE_REFRESH_SQL,
    "backfill_partition_check": BACKFILL_PARTITION_CHECK_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
}
