import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cartlake.plans import jobs, layers, runs
from cartlake.plans.inputs import Sources
from cartlake.schemas import EXTRACT_FILES, LAYER_TABLES, RAW_COLUMNS

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def lake(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    bronze = {r.source_table: r.rows_written for r in layers.ingest_bronze(spark, sf0001, root).collect()}
    silver = {r.table_name: r.row_count for r in layers.build_silver(spark, root, AS_OF).collect()}
    gold = {r.table_name: r.row_count for r in layers.build_gold(spark, root, AS_OF).collect()}
    feats = {r.table_name: r.row_count for r in layers.build_features(spark, root, AS_OF).collect()}
    return root, bronze, silver, gold, feats


def test_bronze_keeps_every_row_as_text(spark, sf0001, lake):
    root, bronze, *_ = lake
    for table, extract in EXTRACT_FILES.items():
        assert bronze[table] == spark.read.parquet(f"{sf0001}/{extract}.parquet").count()
    cust = layers.read_bronze(spark, root, "customers")
    assert cust.columns[:18] == RAW_COLUMNS["customers"]
    assert {"_source_table", "_source_file", "_batch_id", "_ingested_at", "_ingestion_date"} <= set(cust.columns)
    assert cust.select("_batch_id").distinct().count() == 1
    assert any(name.startswith("country=") for name in os.listdir(f"{root}/bronze/customers"))


def test_silver_counts_equal_distinct_raw_keys(spark, sf0001, lake):
    root, _, silver, *_ = lake
    for name, table in [("customers_clean", "customers"), ("orders_enriched", "orders"),
                        ("clickstream_sessions", "clickstream")]:
        key = RAW_COLUMNS[table][0]
        raw = spark.read.parquet(f"{sf0001}/{EXTRACT_FILES[table]}.parquet")
        assert silver[name] == raw.select(key).distinct().count()
    written = spark.read.parquet(f"{root}/silver/orders_enriched")
    assert {"_batch_id", "_ingested_at", "_silver_processed_at"} <= set(written.columns)
    assert "_source_table" not in written.columns


def test_layers_equal_lazy_jobs(spark, sf0001, lake):
    root, _, _, gold, feats = lake
    src = Sources(spark, sf0001, AS_OF)
    lazy = jobs.marts(src)
    for name in LAYER_TABLES["gold"]:
        written = spark.read.parquet(f"{root}/gold/{name}").drop("_gold_updated_at")
        assert gold[name] == lazy[name].count()
        assert written.exceptAll(lazy[name]).count() == 0
    cf = spark.read.parquet(f"{root}/features/customer_features")
    assert cf.select("_feature_snapshot_date").distinct().collect()[0][0] == AS_OF
    assert feats["order_risk_features"] == spark.read.parquet(f"{root}/features/order_risk_features").count()


def test_rebuilding_silver_gives_the_same_tables(spark, lake):
    root = lake[0]
    before = spark.read.parquet(f"{root}/silver/customers_clean").drop("_silver_processed_at").collect()
    layers.build_silver(spark, root, AS_OF, tables=["customers_clean"])
    after = spark.read.parquet(f"{root}/silver/customers_clean").drop("_silver_processed_at").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_unreadable_tables_are_logged_not_raised(spark, tmp_path):
    root, audit_path = str(tmp_path / "empty-lake"), str(tmp_path / "audit")
    stats = jobs.log_table_stats(spark, root, audit_path, "run9", dt.datetime(2024, 5, 1)).collect()
    assert len(stats) == 23 and {(r.row_count, r.column_count) for r in stats} == {(-1, -1)}
    events = spark.read.parquet(audit_path).collect()
    assert len(events) == 23 and {e.event_type for e in events} == {"table_stats_error"}
    assert {e.row_count for e in events} == {-1}


def test_scan_csv_pads_short_rows_and_drops_extra_fields(spark, tmp_path):
    from cartlake.sources.raw import scan_csv

    # Made-up extract lines for the test.
    path = tmp_path / "inventory.csv"
    header = ",".join(RAW_COLUMNS["inventory"])
    path.write_text(header + "\nI1,P1,WH_EAST\nI2,P2,WH_WEST,1,2,3,4,5.00,2024-01-01,a,b,EXTRA,MORE\n")
    rows = {r.inventory_id: r for r in scan_csv(spark, str(path), "inventory").collect()}
    assert rows["I1"].quantity_on_hand is None and rows["I1"].warehouse_id == "WH_EAST"
    assert rows["I2"].updated_at == "b"


def test_audited_run_logs_every_step(spark, sf0001, tmp_path):
    root, audit_path = str(tmp_path / "lake"), str(tmp_path / "lake" / "audit" / "events")
    spark.read.parquet(f"{sf0001}/audit_events.parquet").write.parquet(audit_path)
    before = spark.read.parquet(audit_path).agg(F.max("id")).first()[0]
    result = runs.audited_daily_run(spark, sf0001, root, audit_path, AS_OF, raise_on_failure=False).collect()
    events = spark.read.parquet(audit_path).where(F.col("id") > before)
    types = {r.event_type: r["count"] for r in events.groupBy("event_type").count().collect()}
    gate_failed = types.get("step_failed", 0) > 0
    assert types["pipeline_start"] == 1 and types["quality_result"] == 23
    assert types["step_start"] == len(result)
    if not gate_failed:
        assert len(result) == 23 and types["pipeline_end"] == 1
        assert all(r.status == "success" for r in result)
    assert events.select("id").distinct().count() == events.count()


def test_backfill_ignores_what_arrived_later(spark):
    from cartlake.plans.runs import customer_features_backfill
    from cartlake.schemas import raw_schema

    def raw(table, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS[table]) for r in rows], raw_schema(table))

    # Made-up change rows: a second order, a payment and an event arrive after the first snapshot.
    data = {
        "customers": raw("customers", [{"customer_id": "C", "signup_date": "2024-01-01",
                                        "updated_at": "2024-01-01T00:00:00"}]),
        "orders": raw("orders", [
            {"order_id": "O1", "customer_id": "C", "order_date": "2024-02-01", "total_amount": "10",
             "updated_at": "2024-02-01T00:00:00"},
            {"order_id": "O2", "customer_id": "C", "order_date": "2024-02-10", "total_amount": "30",
             "updated_at": "2024-03-05T00:00:00"}]),
        "payments": raw("payments", [
            {"payment_id": "P1", "order_id": "O1", "payment_status": "success", "updated_at": "2024-02-01T00:00:00"},
            {"payment_id": "P2", "order_id": "O2", "payment_status": "success", "updated_at": "2024-03-05T00:00:00"}]),
        "clickstream": raw("clickstream", [
            {"event_id": "E", "session_id": "S", "customer_id": "C", "event_timestamp": "2024-03-01T00:00:00",
             "created_at": "2024-03-02T00:00:00"}]),
    }
    got = {r.snapshot_date: r for r in customer_features_backfill(data, ["2024-02-29", "2024-03-31"]).collect()}
    feb, mar = got[dt.date(2024, 2, 29)], got[dt.date(2024, 3, 31)]
    assert (feb.total_orders, feb.total_spend, feb.clicks_30d) == (1, 10.0, 0)
    assert (mar.total_orders, mar.total_spend, mar.clicks_30d) == (2, 40.0, 1)


def test_backfill_replaces_only_given_dates(spark, tmp_path):
    path = str(tmp_path / "bf")
    a = spark.createDataFrame([(dt.date(2024, 1, 31), "C", 1)], "snapshot_date date, customer_id string, v int")
    b = spark.createDataFrame([(dt.date(2024, 2, 29), "C", 2)], "snapshot_date date, customer_id string, v int")
    c = spark.createDataFrame([(dt.date(2024, 1, 31), "C", 3)], "snapshot_date date, customer_id string, v int")
    for df in (a, b, c):
        runs.write_backfill(df, path)
    got = {r.snapshot_date: r.v for r in runs.read_backfill(spark, path).collect()}
    assert got == {dt.date(2024, 1, 31): 3, dt.date(2024, 2, 29): 2}


def test_backfill_job_keeps_other_dates(spark, sf0001):
    from cartlake.session import shared_dir

    first = jobs.customer_features_backfill(spark, sf0001, ["2024-02-29", "2024-03-31"])
    n = first.where("snapshot_date = '2024-02-29'").count()
    again = jobs.customer_features_backfill(spark, sf0001, ["2024-03-31"])
    assert {r.snapshot_date for r in again.select("snapshot_date").distinct().collect()} == {dt.date(2024, 3, 31)}
    stored = runs.read_backfill(spark, f"{shared_dir(spark)}/published/features/customer_features_backfill")
    assert stored.where("snapshot_date = '2024-02-29'").count() == n > 0
    assert stored.groupBy("snapshot_date", "customer_id").count().where("count > 1").isEmpty()


def test_quality_gate_publishes_its_report(spark, sf001):
    from cartlake.sources.published import read_published

    gate = jobs.quality_gate(spark, sf001).first()
    assert gate.gate_passed and read_published(spark, "gold", "quality_report").count() == gate.rules
    assert jobs.table_preview(spark, sf001, n=3).count() == 3


def test_tables_that_need_no_other_are_built_at_the_same_time(spark):
    import threading

    together, done = threading.Barrier(3, timeout=60), []

    def build(table):
        if table != "orders_enriched":
            together.wait()  # goes on once three builds are running
        done.append(table)
        return table.upper()

    tables = ["customers_clean", "orders_enriched", "products_clean", "inventory_clean"]
    assert layers.build_together(spark, tables, build) == [t.upper() for t in tables]
    assert done.index("customers_clean") < done.index("orders_enriched")


def test_audited_run_works_on_a_layer_at_once_and_logs_all_of_it_before_it_stops(spark, tmp_path, monkeypatch):
    import threading

    together = threading.Barrier(len(LAYER_TABLES["bronze"]), timeout=60)

    def ingest(*args):
        together.wait()  # goes on once every bronze table is being ingested
        raise OSError("no such extract")

    monkeypatch.setattr(layers, "ingest_bronze", ingest)
    audit_path = str(tmp_path / "audit")
    result = runs.audited_daily_run(spark, "", str(tmp_path), audit_path, AS_OF, raise_on_failure=False).collect()
    assert [tuple(r) for r in result] == [("bronze", t, "failed", None) for t in LAYER_TABLES["bronze"]]
    failed = spark.read.parquet(audit_path).where("event_type = 'step_failed'").collect()
    assert {(r.table_name, r.error_type) for r in failed} == {(t, "OSError") for t in LAYER_TABLES["bronze"]}
