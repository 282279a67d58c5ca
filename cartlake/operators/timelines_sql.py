"""Reference SQL (DuckDB dialect) for results that depend on order in time, used to test the operators."""

from __future__ import annotations

from cartlake.operators.gold_sql import with_tables
from cartlake.operators.silver_sql import AS_OF, CUSTOMERS_CLEAN_SQL, INVENTORY_CLEAN_SQL, ORDERS_TYPED_SQL, PAYMENTS_VALIDATED_SQL, ts
from cartlake.schemas import RAW_COLUMNS

_OTHERS = ", ".join(f"v.{c} DESC NULLS LAST" for c in RAW_COLUMNS["customers"][1:])
ORDERS_AS_OF_CUSTOMER_SQL = with_tables(o=ORDERS_TYPED_SQL, v=f"SELECT *, {ts('updated_at')} AS version_at FROM shoppers") + f"""
, matched AS (
  SELECT o.order_id, o.customer_id, o.order_timestamp, o.status, o.total_amount, v.version_at,
         CASE WHEN v.customer_id IS NULL THEN NULL WHEN lower(v.segment) IN ('bronze', 'silver', 'gold', 'platinum') THEN lower(v.segment)
              ELSE 'unknown' END AS segment_at_order, v.state AS state_at_order,
         row_number() OVER (PARTITION BY o.order_id ORDER BY v.version_at DESC NULLS LAST, {_OTHERS}) AS place
  FROM o LEFT JOIN v ON o.customer_id = v.customer_id AND v.version_at <= o.order_timestamp)
SELECT order_id, customer_id, order_timestamp, status, total_amount, segment_at_order, state_at_order, version_at FROM matched WHERE place = 1
"""

_COUNTED = """SELECT channel, customer_id, order_date FROM o WHERE order_date IS NOT NULL AND status IN ('confirmed', 'shipped', 'delivered')
              AND order_id IN (SELECT order_id FROM p WHERE payment_status = 'success')"""
ROLLING_UNIQUE_BUYERS_SQL = with_tables(
    o=ORDERS_TYPED_SQL, p=PAYMENTS_VALIDATED_SQL, c=_COUNTED,
    days="SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM c") + """
SELECT c.channel, day, COUNT(DISTINCT customer_id) FILTER (day - order_date < 7) AS buyers_7d,
       COUNT(DISTINCT customer_id) FILTER (day - order_date < 30) AS buyers_30d, COUNT(DISTINCT customer_id) AS buyers_90d
FROM days JOIN c ON order_date BETWEEN day - 89 AND day GROUP BY c.channel, day
"""

CHURN_SURVIVAL_SQL = with_tables(c=CUSTOMERS_CLEAN_SQL) + f"""
, seen AS (
  SELECT segment, coalesce(is_churned AND churn_date <= DATE '{AS_OF}', false) AS ended,
         CASE WHEN is_churned AND churn_date <= DATE '{AS_OF}' THEN churn_date ELSE DATE '{AS_OF}' END - signup_date AS tenure
  FROM c WHERE signup_date IS NOT NULL AND NOT (coalesce(is_churned, false) AND churn_date IS NULL))
, steps AS (
  SELECT a.segment, a.tenure, (SELECT COUNT(*) FROM seen s WHERE s.segment = a.segment AND s.tenure >= a.tenure) AS at_risk, COUNT(*) AS churned
  FROM seen a WHERE ended AND tenure >= 0 GROUP BY a.segment, a.tenure)
SELECT segment, CAST(tenure AS INTEGER) AS tenure_days, at_risk, churned,
       (SELECT product(1 - b.churned / b.at_risk) FROM steps b WHERE b.segment = steps.segment AND b.tenure <= steps.tenure) AS survival
FROM steps
"""

STOCK_ALLOCATION_SQL = with_tables(
    o=ORDERS_TYPED_SQL, i=INVENTORY_CLEAN_SQL,
    asked="""SELECT order_id, order_timestamp, unnest(string_split(product_ids, '|')) AS product_id FROM o WHERE status IN ('pending', 'confirmed')""",
    unit="""SELECT order_id, product_id, row_number() OVER (PARTITION BY product_id ORDER BY order_timestamp NULLS LAST, order_id) AS n
            FROM asked WHERE product_id <> ''""",
    stocked="""SELECT product_id, inventory_id, warehouse_id, row_number() OVER (PARTITION BY product_id ORDER BY inventory_id) AS n
               FROM (SELECT *, unnest(range(quantity_available)) FROM i) WHERE product_id IS NOT NULL""") + """
SELECT order_id, product_id, inventory_id, warehouse_id, COUNT(*) AS units
FROM unit LEFT JOIN stocked USING (product_id, n) GROUP BY ALL
"""

TIMELINES_SQL = {
    "orders_as_of_customer": ORDERS_AS_OF_CUSTOMER_SQL,
    "rolling_unique_buyers": ROLLING_UNIQUE_BUYERS_SQL,
    "churn_survival": CHURN_SURVIVAL_SQL,
    "stock_allocation": STOCK_ALLOCATION_SQL,
}
