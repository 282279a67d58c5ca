"""Hand-built rows for the business rules' edge cases.

All rows below are made up for the tests.  Raw rows are all text, as the
extracts deliver them; unnamed columns are NULL.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlake.operators import features, gold, reports, silver, analytics
from cartlake.schemas import RAW_COLUMNS, raw_schema

AS_OF = dt.date(2024, 3, 31)


def raw(spark, table, rows):
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, raw_schema(table))


def one(df, **where):
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_customers_latest_version_and_normalisation(spark):
    df = silver.customers_clean(raw(spark, "customers", [
        {"customer_id": "C1", "segment": "silver", "gender": "M", "preferred_channel": "sms",
         "updated_at": "2024-01-01T00:00:00", "signup_date": "2024-03-01"},
        {"customer_id": "C1", "segment": "GOLD", "gender": "m", "preferred_channel": None,
         "updated_at": "2024-02-01T00:00:00", "signup_date": "2024-03-01"},
        {"customer_id": "C2", "segment": " gold", "age": "x", "email": "  A@B.COM "},
        {"customer_id": "C3", "first_name": "mARY ann", "last_name": None, "age": " 41.0"},
        # Tie on updated_at: the version greater in the other columns (as text) wins.
        {"customer_id": "C4", "first_name": "a", "updated_at": "2024-01-01T00:00:00"},
        {"customer_id": "C4", "first_name": "b", "updated_at": "2024-01-01T00:00:00"},
        # An unparsable stamp loses to any parsable one.
        {"customer_id": "C5", "first_name": "z", "updated_at": "yesterday"},
        {"customer_id": "C5", "first_name": "y", "updated_at": "2023-01-01T00:00:00"},
    ]), AS_OF)
    c1 = one(df, customer_id="C1")
    assert (c1.segment, c1.gender, c1.preferred_channel, c1.customer_tenure_days) == ("gold", None, "none", 30)
    c2 = one(df, customer_id="C2")
    assert (c2.segment, c2.full_name, c2.age, c2.email) == ("unknown", "", None, "a@b.com")
    c3 = one(df, customer_id="C3")
    assert (c3.full_name, c3.age) == ("Mary Ann", 41)
    assert one(df, customer_id="C4").first_name == "b"
    assert one(df, customer_id="C5").first_name == "y"
    assert df.count() == 5


def test_product_bands(spark):
    rows = [{"product_id": f"P{i}", "margin_pct": m, "unit_price": p, "category": c}
            for i, (m, p, c) in enumerate([("60", "500", "home & garden "), ("35", "100", None),
                                           ("34.99", "99.99", " BOOKS"), (None, None, "x"),
                                           ("50", "1,299.00", "y"), ("50", "-5", "z")])]
    df = silver.products_clean(raw(spark, "products", rows))
    got = {r.product_id: (r.margin_bucket, r.price_tier, r.category, r.unit_price) for r in df.collect()}
    assert got["P0"] == ("high", "premium", "Home & Garden", 500.0)
    assert got["P1"] == ("medium", "mid", None, 100.0)
    assert got["P2"] == ("low", "value", "Books", 99.99)
    assert got["P3"] == ("low", "value", "X", None)
    assert got["P4"][3] is None
    assert got["P5"][3] == -5.0


def test_orders_status_totals_and_calendar(spark):
    customers = silver.customers_clean(raw(spark, "customers", [{"customer_id": "C1", "segment": "gold",
                                                                  "state": "NY"}]), AS_OF)
    df = silver.orders_enriched(raw(spark, "orders", [
        {"order_id": "O1", "customer_id": "C9", "total_amount": "0.00", "status": "lost",
         "order_date": "2024-03-31", "order_timestamp": "2024-03-31T05:59:00"},
        {"order_id": "O2", "customer_id": "C1", "total_amount": "12.50", "status": " shipped",
         "order_date": "2024-03-29", "num_items": "two"},
        {"order_id": "O3", "customer_id": "C1", "total_amount": "1,204.50", "status": "Delivered",
         "num_items": "3.7"},
    ]), customers, AS_OF)
    o1 = one(df, order_id="O1")
    assert (o1.total_amount, o1.status, o1.order_dow, o1.is_weekend, o1.customer_segment, o1.order_hour,
            o1.days_since_order) == (None, "unknown", 1, True, None, 5, 0)
    o2 = one(df, order_id="O2")
    assert (o2.status, o2.customer_segment, o2.customer_state, o2.num_items, o2.is_weekend) == \
        ("unknown", "gold", "NY", None, False)
    o3 = one(df, order_id="O3")
    assert (o3.status, o3.total_amount, o3.num_items, o3.is_weekend) == ("delivered", None, 3, None)


def test_payment_lag_and_flags(spark):
    df = silver.payments_validated(raw(spark, "payments", [
        {"payment_id": "A", "order_id": "O", "payment_status": "success",
         "created_at": "2024-01-01T00:00:00", "paid_at": "2024-01-01T00:01:30"},
        {"payment_id": "B", "order_id": "O", "payment_status": "FAILED", "created_at": "2024-01-01T00:00:00"},
        {"payment_id": "C", "order_id": "O", "payment_status": None},
    ]))
    a, b, c = (one(df, payment_id=k) for k in "ABC")
    assert (a.payment_lag_minutes, a.is_failed) == (1.5, False)
    assert (b.payment_lag_minutes, b.is_failed) == (None, False)
    assert (c.is_failed, c.is_refunded) == (None, None)


def test_stock_states(spark):
    df = silver.inventory_clean(raw(spark, "inventory", [
        {"inventory_id": "I1", "quantity_on_hand": "5", "quantity_reserved": "9", "reorder_point": "3"},
        {"inventory_id": "I2", "quantity_on_hand": "13", "quantity_reserved": "10", "reorder_point": "3"},
        {"inventory_id": "I3", "quantity_on_hand": None, "quantity_reserved": "1", "reorder_point": "3"},
        {"inventory_id": "I4", "quantity_on_hand": " 40", "quantity_reserved": "0", "reorder_point": None},
    ]), AS_OF)
    got = {r.inventory_id: (r.quantity_available, r.stock_status, r.needs_reorder) for r in df.collect()}
    assert got == {"I1": (0, "out_of_stock", True), "I2": (3, "low_stock", True),
                   "I3": (0, "out_of_stock", True), "I4": (40, "in_stock", None)}


def test_events_and_shipments(spark):
    ev = silver.clickstream_sessions(raw(spark, "clickstream", [
        {"event_id": "E1", "session_id": "S", "device_type": "tablet", "session_duration_s": "NaN",
         "created_at": "2024-01-01T00:00:00"},
        {"event_id": "E1", "session_id": "S", "device_type": "Mobile", "session_duration_s": "12.5",
         "created_at": "2024-01-02T00:00:00"},
        {"event_id": "E2", "session_id": "S", "device_type": None, "event_type": "purchase"},
    ]))
    e1, e2 = one(ev, event_id="E1"), one(ev, event_id="E2")
    assert (e1.device_category, e1.session_duration_s) == ("desktop", 12)
    assert (e2.device_category, e2.is_purchase, e2.is_add_to_cart) == ("desktop", True, False)
    sh = silver.shipments_enriched(raw(spark, "shipments", [
        {"shipment_id": "S1", "order_id": "O", "shipped_at": "2024-03-01T10:00:00",
         "estimated_delivery": "2024-03-05", "actual_delivery": "2024-03-05", "delay_days": "1.5"},
        {"shipment_id": "S2", "order_id": "O", "shipped_at": "2024-03-01T10:00:00",
         "estimated_delivery": "2024-03-05"},
    ]))
    s1, s2 = one(sh, shipment_id="S1"), one(sh, shipment_id="S2")
    assert (s1.on_time, s1.transit_days, s1.delay_days) == (True, 4, 1)
    assert (s2.on_time, s2.transit_days) == (None, None)


@pytest.fixture
def order_set(spark):
    customers = silver.customers_clean(raw(spark, "customers", [
        {"customer_id": "C1", "segment": "gold", "signup_date": "2023-01-01"}]), AS_OF)
    orders = silver.orders_enriched(raw(spark, "orders", [
        {"order_id": "O1", "customer_id": "C1", "status": "delivered", "order_date": "2024-03-23",
         "total_amount": "100.00", "discount_amount": "10.00", "channel": "web", "product_ids": "A|A|B"},
    ]), customers, AS_OF)
    payments = silver.payments_validated(raw(spark, "payments", [
        {"payment_id": "P1", "order_id": "O1", "payment_status": "success", "payment_method": "card"},
        {"payment_id": "P2", "order_id": "O1", "payment_status": "success", "payment_method": "card"},
    ]))
    products = silver.products_clean(raw(spark, "products", [
        {"product_id": "A", "unit_price": "30", "unit_cost": "10", "category": "x"},
        {"product_id": "B", "unit_price": "0", "unit_cost": "1", "category": "x"}]))
    return customers, orders, payments, products


def test_double_payment_counts_twice(order_set):
    _, orders, payments, _ = order_set
    r = gold.daily_revenue(orders, payments).collect()[0]
    assert (r.total_orders, r.gross_revenue, r.net_revenue, r.unique_customers, r.discount_rate_pct) == \
        (2, 200.0, 180.0, 1, 10.0)


def test_attribution_units_and_profit(order_set):
    _, orders, _, products = order_set
    df = gold.product_performance(orders, products)
    a, b = one(df, product_id="A"), one(df, product_id="B")
    assert (a.times_ordered, a.attributed_revenue, a.estimated_units_sold, a.estimated_gross_profit) == \
        (2, 200.0, 6, 140.0)
    assert (b.attributed_revenue, b.estimated_units_sold) == (100.0, 0)
    assert (a.category_revenue_rank, b.category_revenue_rank) == (1, 2)


def test_rank_ties_leave_gaps(spark):
    rows = [{"order_id": f"O{i}", "customer_id": "C", "status": "shipped", "order_date": "2024-03-01",
             "total_amount": amt, "product_ids": p} for i, (amt, p) in enumerate([("9", "A"), ("9", "B"), ("5", "C")])]
    customers = silver.customers_clean(raw(spark, "customers", [{"customer_id": "C"}]), AS_OF)
    orders = silver.orders_enriched(raw(spark, "orders", rows), customers, AS_OF)
    products = silver.products_clean(raw(spark, "products", [{"product_id": p, "category": "k"} for p in "ABC"]))
    ranks = {r.product_id: r.category_revenue_rank for r in gold.product_performance(orders, products).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_ltv_tiers(spark):
    spends = {"C1": "5000", "C2": "1000", "C3": "200", "C4": "0.01"}
    customers = silver.customers_clean(raw(spark, "customers", [{"customer_id": c, "signup_date": "2024-03-01"}
                                                                 for c in list(spends) + ["C5"]]), AS_OF)
    orders = silver.orders_enriched(raw(spark, "orders", [
        {"order_id": f"O{c}", "customer_id": c, "status": "returned", "total_amount": s, "order_date": "2024-01-31"}
        for c, s in spends.items()]), customers, AS_OF)
    payments = silver.payments_validated(raw(spark, "payments", [
        {"payment_id": f"P{c}", "order_id": f"O{c}", "payment_status": "success"} for c in spends]))
    got = {r.customer_id: (r.ltv_tier, r.avg_order_value, r.total_orders, r.days_since_last_order)
           for r in gold.customer_ltv(orders, payments, customers, AS_OF).collect()}
    assert [got[c][0] for c in ["C1", "C2", "C3", "C4", "C5"]] == ["top", "high", "medium", "low", "no_purchase"]
    assert got["C5"][1:] == (None, 0, None)
    assert got["C1"][3] == 60


def test_inventory_value_uses_catalogue_cost_and_rates(spark):
    inv = silver.inventory_clean(raw(spark, "inventory", [
        {"inventory_id": "I1", "product_id": "A", "quantity_on_hand": "10", "unit_cost": "7",
         "quantity_reserved": "0", "reorder_point": "1"}]), AS_OF)
    products = silver.products_clean(raw(spark, "products", [{"product_id": "A", "unit_cost": "2"}]))
    r = gold.inventory_health(inv, products).collect()[0]
    assert (r.total_inventory_value, r.overall_stock_status) == (20.0, "healthy")
    ship = silver.shipments_enriched(raw(spark, "shipments", [
        {"shipment_id": "S1", "order_id": "O", "carrier": "UPS", "shipped_at": "2024-03-04T00:00:00",
         "estimated_delivery": "2024-03-08", "actual_delivery": "2024-03-08"},
        {"shipment_id": "S2", "order_id": "O", "carrier": "UPS", "shipped_at": "2024-03-05T00:00:00"},
        {"shipment_id": "S3", "order_id": "O", "carrier": "DHL", "shipped_at": "2024-03-05T00:00:00"},
    ]))
    orders = spark.createDataFrame([("O", "web")], "order_id string, channel string")
    got = {r.carrier: (r.on_time_rate_pct, r.week) for r in gold.fulfillment_kpis(ship, orders).collect()}
    assert got["UPS"] == (50.0, dt.date(2024, 3, 4))
    assert got["DHL"][0] is None


def test_lookback_edges_and_recency_of_non_buyers(spark):
    customers = silver.customers_clean(raw(spark, "customers", [
        {"customer_id": "C1", "segment": "gold", "signup_date": "2024-01-01"},
        {"customer_id": "C2", "segment": "unknown-tier"}]), AS_OF)
    orders = silver.orders_enriched(raw(spark, "orders", [
        {"order_id": f"O{i}", "customer_id": "C1", "status": "cancelled", "order_date": d, "total_amount": "10"}
        for i, d in enumerate(["2024-03-23", "2024-03-24", "2024-04-01"])]), customers, AS_OF)
    payments = silver.payments_validated(raw(spark, "payments", [
        {"payment_id": f"P{i}", "order_id": f"O{i}", "payment_status": "success"} for i in range(3)]))
    events = silver.clickstream_sessions(raw(spark, "clickstream", [{"event_id": "E", "session_id": "S"}]))
    got = {r.customer_id: r for r in features.customer_features(customers, orders, payments, events, AS_OF).collect()}
    assert (got["C1"].orders_7d, got["C1"].orders_30d, got["C1"].total_orders) == (2, 3, 3)
    c2 = got["C2"]
    assert (c2.days_since_last_order, c2.last_order_date, c2.segment_encoded, c2.total_spend) == (0, None, -1, 0.0)


def test_days_of_supply_sentinels(spark):
    customers = silver.customers_clean(raw(spark, "customers", [{"customer_id": "C"}]), AS_OF)
    orders = silver.orders_enriched(raw(spark, "orders", [
        {"order_id": "O", "customer_id": "C", "status": "shipped", "order_date": "2024-03-30", "product_ids": "B"}]),
        customers, AS_OF)
    products = silver.products_clean(raw(spark, "products", [{"product_id": "A"}, {"product_id": "B"}]))
    inv = silver.inventory_clean(raw(spark, "inventory", [{"inventory_id": "I", "product_id": "A",
                                                            "quantity_on_hand": "5", "quantity_reserved": "0"}]), AS_OF)
    got = {r.product_id: r.days_of_supply for r in features.product_features(products, orders, inv, AS_OF).collect()}
    assert got == {"A": 999.0, "B": 0.0}


def test_amount_z_scores_and_flags(spark):
    customers = silver.customers_clean(raw(spark, "customers", [{"customer_id": "C"}, {"customer_id": "D"}]), AS_OF)
    orders = silver.orders_enriched(raw(spark, "orders", [
        {"order_id": "O1", "customer_id": "C", "status": "delivered", "total_amount": "10"},
        {"order_id": "O2", "customer_id": "C", "status": "delivered", "total_amount": "20"},
        {"order_id": "O3", "customer_id": "C", "status": "delivered", "total_amount": "30"},
        {"order_id": "O4", "customer_id": "D", "status": "delivered", "total_amount": "5", "subtotal": "0",
         "discount_amount": "1", "order_timestamp": "2024-03-01T05:59:00", "channel": "phone"},
    ]), customers, AS_OF)
    payments = silver.payments_validated(raw(spark, "payments", [{"payment_id": "P", "order_id": "O9"}]))
    feats = spark.createDataFrame([("C", 2, 10)], "customer_id string, segment_encoded int, customer_tenure_days int")
    got = {r.order_id: r for r in features.order_risk_features(orders, payments, feats, AS_OF).collect()}
    assert [got[o].amount_z_score for o in ("O1", "O2", "O3")] == [-1.0, 0.0, 1.0]
    o4 = got["O4"]
    assert (o4.amount_z_score, o4.is_first_order, o4.is_night_order, o4.high_discount, o4.channel_encoded,
            o4.payment_method_encoded, o4.segment_encoded, o4.payment_id) == (0.0, 1, 1, 0, 3, 4, 0, None)


def test_unlisted_carrier_without_deliveries(spark):
    ship = silver.shipments_enriched(raw(spark, "shipments", [
        {"shipment_id": "S1", "order_id": "O", "carrier": "Regional Courier", "status": "in_transit",
         "origin_warehouse": "WH_NORTH", "is_delayed": "1"}]))
    orders = silver.orders_enriched(raw(spark, "orders", [{"order_id": "O", "customer_id": "C", "channel": "web"}]),
                                    silver.customers_clean(raw(spark, "customers", [{"customer_id": "C"}]), AS_OF),
                                    AS_OF)
    r = features.delivery_features(ship, orders).collect()[0]
    assert (r.carrier_encoded, r.carrier_ontime_rate, r.warehouse_encoded, r.wh_delay_rate, r.channel_encoded,
            r.is_delayed) == (-1, 0.0, -1, 1.0, 0, 1)


def test_churn_windows_differ_between_report_and_dashboard(spark):
    ltv = spark.createDataFrame(
        [(f"C{d}", "top", False, d, 6000.0, 3) for d in (60, 180, 181)] + [("CN", "high", False, None, 1500.0, 1)],
        "customer_id string, ltv_tier string, is_churned boolean, days_since_last_order int, total_spend double, "
        "total_orders long").withColumns({"full_name": F.lit(None).cast("string"), "email": F.lit(None).cast("string"),
                                          "segment": F.lit("gold")})
    cohort = {r.days_since_last_order for r in reports.churn_risk_cohort(ltv).collect()}
    dash = {r.days_since_last_order for r in analytics.high_value_churn_risk(ltv).collect()}
    assert cohort == {60, 180}
    assert dash == {180, 181, None}


def test_growth_against_previous_month_present(spark):
    mart = spark.createDataFrame([(dt.date(2024, 1, 5), 100.0, 1), (dt.date(2024, 3, 5), 150.0, 3)],
                                 "order_date date, gross_revenue double, total_orders long")
    got = [(r.year_month, r.revenue_growth_pct, r.order_growth_pct) for r in reports.mom_growth(mart).collect()]
    assert got == [("2024-01", None, None), ("2024-03", 50.0, 200.0)]
