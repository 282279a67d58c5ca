import os

import pytest

from cartlake.operators.reconcile_sql import RECONCILE_SQL
from cartlake.plans import jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", list(RECONCILE_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_root, name, folder):
    source = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, source), duck(source), RECONCILE_SQL[name])


def test_steps_out_of_order_do_not_count(spark):
    from cartlake.operators.behaviour import conversion_funnel

    rows = [  # made up for the test: session, second, event, type, referrer
        ("a", 1, "1", "product_view", "ad"), ("a", 1, "2", "add_to_cart", None), ("a", 1, "3", "checkout_start", None),
        ("a", 2, "4", "purchase", None),
        ("b", 1, "5", "add_to_cart", None), ("b", 2, "6", "product_view", "ad"), ("b", 3, "7", "purchase", "ad"),
        ("c", None, "8", "purchase", "ad"),
    ]
    events = spark.createDataFrame(rows, "session_id string, s long, event_id string, event_type string, referrer string")
    found = conversion_funnel(events.selectExpr("*", "timestamp_seconds(s) AS event_timestamp"))
    assert {tuple(r) for r in found.collect()} == {("ad", 1, 1, 1, 1, 1, 1.0), (None, 1, 1, 0, 0, 0, 0.0)}


def test_refreshed_mart_equals_a_new_one(spark, sf0001, tmp_path):
    from cartlake.plans import refresh
    from cartlake.plans.inputs import Sources
    from tests.compare import rows_of_spark

    raw = {t: Sources(spark, sf0001).raw(t) for t in ("orders", "payments", "customers")}
    old, new = (refresh.revenue_as_known(raw, t).cache() for t in (jobs.DELTA_SINCE, jobs.DELTA_UNTIL))
    gone = old.orderBy("order_date").first()["order_date"]
    new = new.where(~new["order_date"].eqNullSafe(gone))  # a date that loses all its rows
    path = str(tmp_path / "mart")
    refresh.write_dates(old, old.select("order_date").distinct(), path, jobs.DELTA_SINCE)
    changed = refresh.changed_dates(old, new)
    assert 0 < changed.count() < old.select("order_date").distinct().count()
    for _ in range(2):  # a rerun changes nothing
        refresh.write_dates(new, changed, path, jobs.DELTA_UNTIL)
        assert rows_of_spark(refresh.read_mart(spark, path).select(new.columns)) == rows_of_spark(new)
