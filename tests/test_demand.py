import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlake.operators import demand, silver
from cartlake.plans import jobs, runs
from cartlake.plans.inputs import Sources
from cartlake.schemas import RAW_COLUMNS, raw_schema

DAY = dt.date(2024, 9, 30)


def _items(orders, first, last):
    items = demand.order_items(orders.where(F.col("order_date").between(first, last)), demand.ACTIVE_STATUSES)
    return {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_months_sales(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    forecast = {r.product_id: r.forecast_30d for r in jobs.demand_forecast_model(spark, source).collect()}
    src = Sources(spark, source)
    assert set(forecast) == {r.product_id for r in src.products_clean.select("product_id").collect()}
    assert min(forecast.values()) >= 0
    sold = _items(src.orders_current, DAY + dt.timedelta(1), DAY + dt.timedelta(30))
    before = _items(src.orders_current, DAY - dt.timedelta(29), DAY)
    model = sum((f - sold.get(p, 0)) ** 2 for p, f in forecast.items())
    naive = sum((before.get(p, 0) - sold.get(p, 0)) ** 2 for p in forecast)
    assert model <= 0.8 * naive


def _orders(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS["orders"]) for r in rows], raw_schema("orders"))


def test_later_versions_and_undated_orders_stay_out(spark):
    base = {"customer_id": "C1", "product_ids": "P1|P1|P2", "status": "shipped", "order_date": "2024-09-30", "updated_at": "2024-09-30T23:59:59"}
    rows = [{**base, "order_id": "O1"}, {**base, "order_id": "O1", "status": "cancelled", "updated_at": "2024-10-01T00:00:00"},
            {**base, "order_id": "O2", "order_date": "2024-10-01"}, {**base, "order_id": "O3", "order_date": "soon"},
            {**base, "order_id": "O4", "updated_at": None}, {**base, "order_id": "O5", "order_date": "2024-08-31"}]
    products = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_id string")
    sales = demand.period_sales(products, runs.orders_as_known(_orders(spark, rows), DAY), DAY)
    assert {r.product_id: r.sold[:3] for r in sales.collect()} == {"P1": [2, 2, 0], "P2": [1, 1, 0], "P3": [0, 0, 0]}


def test_without_sales_nothing_is_expected(spark):
    products = spark.createDataFrame([("P1",)], "product_id string")
    found = demand.forecast_demand(demand.period_sales(products, silver.orders_current(_orders(spark, []), DAY), DAY)).collect()
    assert [tuple(r) for r in found] == [("P1", 0.0)]
