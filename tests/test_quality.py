import pytest
from pyspark.sql import functions as F

from cartlake.operators import quality
from cartlake.operators.silver_sql import AS_OF
from cartlake.plans import jobs
from cartlake.plans.inputs import Sources


@pytest.fixture(scope="module")
def hundred(spark):
    # 100 made-up rows: 5 NULL names, one repeated key, one value out of range, one value outside the enum.
    rows = []
    for i in range(100):
        key = "k1" if i == 99 else f"k{i}"
        name = None if i < 5 else f"n{i}"
        value = 500 if i == 7 else 50
        kind = "zzz" if i == 9 else "a"
        rows.append((key, name, value, kind))
    return spark.createDataFrame(rows, "key string, name string, value int, kind string")


def statuses(df):
    return {(r.rule_name, r.column): (r.status, r.metric, r.threshold) for r in df.collect()}


def test_rule_outcomes_on_a_hundred_rows(hundred):
    rules = quality.TableRules(key=["key"], null_columns=["name", "missing_col"], enums={"kind": ["a", "b"]},
                               ranges={"value": (0, 100)})
    got = statuses(quality.table_rule_results(hundred, "t", rules, "2024-01-01T00:00:00"))
    assert got[("row_count_check", "*")] == ("PASS", 100.0, 100.0)
    assert got[("null_check", "name")] == ("PASS", 5.0, 5.0)
    assert got[("duplicate_check", "['key']")] == ("PASS", 1.0, 1.0)
    assert got[("range_check", "value")] == ("WARN", 1.0, 1.0)
    assert got[("enum_check", "kind")] == ("FAIL", 1.0, 1.0)
    assert ("null_check", "missing_col") not in got


def test_empty_table_fails_only_row_count(spark):
    empty = spark.createDataFrame([], "key string, name string, value int, kind string")
    rules = quality.TableRules(key=["key"], null_columns=["name"], enums={"kind": ["a"]}, ranges={"value": (0, 1)})
    got = statuses(quality.table_rule_results(empty, "t", rules, "x"))
    assert got.pop(("row_count_check", "*"))[0] == "FAIL"
    assert {v[0] for v in got.values()} == {"PASS"}
    assert {v[1] for v in got.values()} == {0.0}


def test_standard_suite_has_23_rules_and_counts_match(spark, sf001):
    report = jobs.quality_report(spark, sf001, AS_OF, checked_at="2024-12-31T00:00:00")
    rows = report.collect()
    assert len(rows) == 23
    per_table = {}
    for r in rows:
        per_table[r.table] = per_table.get(r.table, 0) + 1
    assert per_table == {"customers_clean": 6, "orders_enriched": 7, "payments_validated": 5,
                         "shipments_enriched": 5}
    src = Sources(spark, sf001, AS_OF)
    orders = src.orders_enriched
    n = orders.count()
    nulls = orders.where(F.col("total_amount").isNull()).count()
    r = next(r for r in rows if r.table == "orders_enriched" and r.column == "total_amount")
    assert r.metric == round(nulls / n * 100, 2)
    rc = next(r for r in rows if r.table == "orders_enriched" and r.rule_name == "row_count_check")
    assert rc.metric == n and rc.message.startswith("Row count")


def test_gate_summary_and_rollups(spark):
    report = spark.createDataFrame(
        [("t1", "null_check", "a", "PASS", 0.0, 5.0, "m", "2024-01-01T00:00:00"),
         ("t1", "enum_check", "b", "FAIL", 3.0, 1.0, "m", "2024-01-02T00:00:00"),
         ("t2", "range_check", "c", "WARN", 2.0, 1.0, "m", "2024-01-01T00:00:00")],
        quality.QUALITY_REPORT_SCHEMA)
    gate = quality.gate_summary(report).collect()[0]
    assert (gate.rules, gate.passed, gate.warned, gate.failed, gate.gate_passed) == (3, 1, 1, 1, False)
    summary = {(r.scope, r.name): r for r in quality.quality_summary(report).collect()}
    assert summary[("overall", "all")].checks == 3
    assert summary[("table", "t1")].last_checked == "2024-01-02T00:00:00"
    assert summary[("table", "t1")].pass_rate_pct == 50.0
    details = quality.quality_details(report).collect()
    assert {r.status for r in details} == {"WARN", "FAIL"}
    assert quality.quality_details(report, ["PASS"], "t2").count() == 0


def test_range_check_standard_cases(spark, sf001):
    df = jobs.dq_range_check(spark, sf001, AS_OF)
    got = {(r.table, r.column): r for r in df.collect()}
    assert set(got) == {("customers_clean", "age"), ("orders_enriched", "total_amount"),
                        ("inventory_clean", "quantity_on_hand")}
    assert all(r.status in ("PASS", "WARN") and r.threshold == 1.0 for r in got.values())


def test_gate_raises_after_publishing(spark, tmp_path):
    from cartlake.plans.jobs import run_quality_gate
    import datetime as dt

    report = spark.createDataFrame(
        [("t1", "enum_check", "b", "FAIL", 3.0, 1.0, "m", "2024-01-02T00:00:00")], quality.QUALITY_REPORT_SCHEMA)
    root, audit_path = str(tmp_path / "lake"), str(tmp_path / "lake" / "audit")
    with pytest.raises(quality.QualityGateFailed):
        run_quality_gate(spark, report, root, audit_path, "run1", dt.datetime(2024, 1, 3))
    assert spark.read.parquet(f"{root}/gold/quality_report").count() == 1
    logged = spark.read.parquet(audit_path).collect()
    assert [(e.event_type, e.status, e.rule_name) for e in logged] == [("quality_result", "FAIL", "enum_check")]


def test_single_rule_functions(hundred):
    assert quality.dq_row_count(hundred, "t", 101).collect()[0].status == "FAIL"
    assert quality.dq_nulls(hundred, "t", ["name"], 0.04).collect()[0].status == "FAIL"
    assert quality.dq_duplicates(hundred, "t", "key").collect()[0].status == "PASS"
    assert quality.dq_range(hundred, "t", "value", 0, 1000).collect()[0].status == "PASS"
    assert quality.dq_enum(hundred, "t", "kind", ["a", "zzz"]).collect()[0].status == "PASS"
