"""Runnable jobs: each takes a session and the folder of raw extracts and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They build the
silver tables lazily from the extracts (``Sources``) and apply the operators.
Marts, features and scores replace their published table in the cluster's shared
folder (``spark.checkpoint.dir``) and are returned as written; whole layer runs
and intermediate tables go to a fresh run folder there.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import session as _session
from cartlake.operators import analytics, audit, baskets, behaviour, drift, features, journeys, quality, reconcile, rejects, reports, timelines
from cartlake.plans import layers, refresh
from cartlake.plans.inputs import Sources, as_date
from cartlake.schemas import EXTRACT_FILES, LAYER_TABLES
from cartlake.sources.published import publish
from cartlake.sources.raw import read_table, write_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- silver

def customers_clean(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """One current, typed, normalised row per customer."""
    return Sources(spark, source, as_of).customers_clean


def products_clean(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """One current typed row per product with margin bucket and price tier."""
    return Sources(spark, source, as_of).products_clean


def orders_enriched(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Latest version of each order, typed, with calendar and customer attributes."""
    return Sources(spark, source, as_of).orders_enriched


def payments_validated(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Deduplicated payment attempts with failure/refund flags and payment lag."""
    return Sources(spark, source, as_of).payments_validated


def inventory_clean(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Deduplicated stock rows with availability, status, reorder flag and restock age."""
    return Sources(spark, source, as_of).inventory_clean


def clickstream_sessions(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Deduplicated, typed web events."""
    return Sources(spark, source, as_of).clickstream_sessions


def shipments_enriched(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Latest state of each shipment with transit days and on-time flag."""
    return Sources(spark, source, as_of).shipments_enriched


# ---------------------------------------------------------------- gold

def marts(src: Sources) -> layers.BuiltOnUse:
    """The five gold marts over the silver tables; only what is used is planned."""
    return layers.gold_marts(src.silver, src.as_of, "orders_current")


def _publish_gold(spark: SparkSession, source: str, name: str, as_of=None) -> DataFrame:
    src = Sources(spark, source, as_of)
    mart = marts(src)[name]
    stamped = mart.withColumn("_gold_updated_at", F.lit(_session.run_timestamp()).cast("timestamp"))
    return publish(stamped, "gold", name).drop("_gold_updated_at")


def daily_revenue(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Daily revenue KPIs of paid active orders; writes the mart and returns it."""
    return _publish_gold(spark, source, "daily_revenue", as_of)


def customer_ltv(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Lifetime value, tier and recency per customer; writes the mart and returns it."""
    return _publish_gold(spark, source, "customer_ltv", as_of)


def product_performance(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Monthly attributed product revenue with category rank; writes the mart and returns it."""
    return _publish_gold(spark, source, "product_performance", as_of)


def inventory_health(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Stock position and status per stocked product; writes the mart and returns it."""
    return _publish_gold(spark, source, "inventory_health", as_of)


def fulfillment_kpis(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Weekly shipment KPIs per carrier, warehouse and channel; writes the mart and returns it."""
    return _publish_gold(spark, source, "fulfillment_kpis", as_of)


# ---------------------------------------------------------------- features

def _feature_tables(src: Sources, customer_feats: Callable[[], DataFrame] | None = None) -> layers.BuiltOnUse:
    """The four feature tables; order risk reads ``customer_feats``, by default the customer features as planned."""
    tables = layers.BuiltOnUse({
        "customer_features": lambda: features.customer_features(
            src.customers_clean, src.orders_current, src.payments_validated, src.clickstream_sessions, src.as_of),
        "product_features": lambda: features.product_features(
            src.products_clean, src.orders_current, src.inventory_clean, src.as_of),
        "order_risk_features": lambda: features.order_risk_features(
            src.orders_current, src.payments_validated,
            customer_feats() if customer_feats else tables["customer_features"], src.as_of),
        "delivery_features": lambda: features.delivery_features(src.shipments_enriched, src.orders_current),
    })
    return tables


def _publish_features(spark: SparkSession, source: str, name: str, as_of=None) -> DataFrame:
    src = Sources(spark, source, as_of)

    def published(table: str) -> DataFrame:
        stamped = tables[table].withColumns({
            "_feature_snapshot_date": F.lit(src.as_of),
            "_feature_created_at": F.lit(_session.run_timestamp()).cast("timestamp"),
        })
        return publish(stamped, "features", table).drop("_feature_snapshot_date", "_feature_created_at")

    tables = _feature_tables(src, lambda: published("customer_features"))
    return published(name)


def customer_features(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Churn model inputs per customer; writes the feature table and returns it."""
    return _publish_features(spark, source, "customer_features", as_of)


def product_features(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Demand model inputs per product; writes the feature table and returns it."""
    return _publish_features(spark, source, "product_features", as_of)


def order_risk_features(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Anomaly model inputs per order and payment; reads customer features as written."""
    return _publish_features(spark, source, "order_risk_features", as_of)


def delivery_features(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Delay model inputs per shipment; writes the feature table and returns it."""
    return _publish_features(spark, source, "delivery_features", as_of)


# ---------------------------------------------------------------- reports

def revenue_last_30d(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Daily revenue totals from the revenue mart for the last 30 days, newest first."""
    src = Sources(spark, source, as_of)
    return reports.revenue_last_30d(marts(src)["daily_revenue"], src.as_of)


def revenue_by_channel_90d(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Revenue, orders, discounts and active days per sales channel over the last 90 days."""
    src = Sources(spark, source, as_of)
    return reports.revenue_by_channel_90d(marts(src)["daily_revenue"], src.as_of)


def top_customers(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The twenty customers with the highest lifetime spend."""
    return reports.top_customers(marts(Sources(spark, source, as_of))["customer_ltv"])


def churn_risk_cohort(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """High-value customers not marked churned whose last order was 60 to 180 days ago."""
    return reports.churn_risk_cohort(marts(Sources(spark, source, as_of))["customer_ltv"])


def top_products_month(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The ten products with the highest attributed revenue in the month of as_of."""
    src = Sources(spark, source, as_of)
    return reports.top_products_month(marts(src)["product_performance"], src.as_of)


def stockout_alerts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Active products that are out of stock or low on stock, for restocking."""
    return reports.stockout_alerts(marts(Sources(spark, source, as_of))["inventory_health"])


def carrier_scorecard(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per-carrier shipments, delays, rates, transit and cost over the last twelve weeks."""
    src = Sources(spark, source, as_of)
    return reports.carrier_scorecard(marts(src)["fulfillment_kpis"], src.as_of)


def weekend_split(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Weekend against weekday revenue, orders, order value and discount rate."""
    return reports.weekend_split(marts(Sources(spark, source, as_of))["daily_revenue"])


def mom_growth(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Monthly gross revenue and orders with growth against the previous month present."""
    return reports.mom_growth(marts(Sources(spark, source, as_of))["daily_revenue"])


# ---------------------------------------------------------------- quality

def _silver_for_quality(src: Sources) -> dict[str, DataFrame]:
    return {n: src.silver(n) for n in quality.STANDARD_SUITE}


def quality_report(spark: SparkSession, source: str, as_of=None, checked_at: str | None = None) -> DataFrame:
    """The standard 23 quality rules over four silver tables."""
    return quality.quality_report(_silver_for_quality(Sources(spark, source, as_of)), checked_at)


def _written_report(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    # The report is evaluated once and read back, so every summary sees the same rows.
    root = _session.new_run_root(spark, "quality")
    write_table(quality_report(spark, source, as_of), root, "gold", "quality_report")
    return read_table(spark, root, "gold", "quality_report")


def quality_summary(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """PASS/WARN/FAIL counts, pass rate and latest check: overall, per table and per rule."""
    return quality.quality_summary(_written_report(spark, source, as_of))


def quality_details(spark: SparkSession, source: str, as_of=None, statuses=("WARN", "FAIL"),
                    table: str | None = None) -> DataFrame:
    """Quality rules with the chosen statuses (default WARN and FAIL), optionally for one table."""
    return quality.quality_details(_written_report(spark, source, as_of), statuses, table)


def quality_rollup(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Quality results per table, rule and status with counts, mean metric and latest check."""
    return reports.quality_rollup(_written_report(spark, source, as_of))


def dq_range_check(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Range rules on customer age, order totals and stock on hand."""
    src = Sources(spark, source, as_of)
    tables = {t: src.silver(t) for t in ("customers_clean", "orders_enriched", "inventory_clean")}
    return quality.dq_range_check(tables)


def run_quality_gate(spark: SparkSession, report: DataFrame, root: str, audit_path: str, run_id: str,
                     run_ts: _dt.datetime, raise_on_failure: bool = True) -> DataFrame:
    """Publish the report, append its results to the audit log, then fail if any rule is FAIL.

    Returns the one-row gate summary when the gate passes (or when
    ``raise_on_failure`` is off).
    """
    write_table(report, root, "gold", "quality_report")
    written = read_table(spark, root, "gold", "quality_report")
    existing = _session.read_if_exists(spark, audit_path)
    audit.append_audit_events(audit.new_events(existing, None, written, run_id, run_ts), audit_path)
    summary = quality.gate_summary(written)
    if raise_on_failure:
        failed = summary.first()["failed"]
        if failed:
            raise quality.QualityGateFailed(f"{failed} quality rule(s) failed")
    return summary


def _lake_with_audit(spark: SparkSession, source: str) -> tuple[str, str]:
    """A fresh lake folder holding a copy of the existing audit log (so new ids continue after it)."""
    root = _session.new_run_root(spark, "lake")
    audit_path = f"{root}/audit/audit_events"
    spark.read.parquet(f"{source}/audit_events.parquet").write.mode("overwrite").parquet(audit_path)
    return root, audit_path


def quality_gate(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Publish the quality report and its audit events, then fail if any rule failed; returns the gate summary."""
    root, audit_path = _lake_with_audit(spark, source)
    report = publish(quality_report(spark, source, as_of), "gold", "quality_report")
    return run_quality_gate(spark, report, root, audit_path,
                            _session.new_batch_id(), _session.run_timestamp())


def append_audit_events(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Append this run's silver table statistics and quality results to a copy of the audit log.

    Returns the appended events.  The log copy lives in a fresh lake folder,
    so the given log is never modified.
    """
    src = Sources(spark, source, as_of)
    root, audit_path = _lake_with_audit(spark, source)
    run_id, run_ts = _session.new_batch_id(), _session.run_timestamp()
    for name in quality.STANDARD_SUITE:
        write_table(src.silver(name), root, "silver", name)
    written = {n: read_table(spark, root, "silver", n) for n in quality.STANDARD_SUITE}
    stats = layers.table_counts(spark, root, "silver", list(quality.STANDARD_SUITE))
    report = quality.quality_report(written, _session.iso_text(run_ts))
    existing = spark.read.parquet(audit_path)
    events = audit.new_events(existing, stats, report, run_id, run_ts)
    write_table(events, root, "audit", "pending_events")
    batch = read_table(spark, root, "audit", "pending_events")
    audit.append_audit_events(batch, audit_path)
    return batch


def audited_daily_run(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The nightly batch with every step in a copy of the audit log; a failing gate stops before features."""
    from cartlake.plans import runs

    root, audit_path = _lake_with_audit(spark, source)
    return runs.audited_daily_run(spark, source, root, audit_path, as_date(as_of), raise_on_failure=False)


# Month-end snapshots the backfill job rebuilds by default.
BACKFILL_DATES = ["2024-09-30", "2024-10-31", "2024-11-30", "2024-12-31"]


def customer_features_backfill(spark: SparkSession, source: str, snapshot_dates=None) -> DataFrame:
    """Point-in-time churn features for month-end snapshots; replaces these dates of the stored table and no others."""
    from cartlake.plans import runs

    return runs.backfill_from_extracts(spark, source, snapshot_dates or BACKFILL_DATES,
                                       f"{_session.shared_dir(spark)}/published/features/customer_features_backfill")


def feature_drift(spark: SparkSession, source: str, before="2024-06-30", after="2024-12-31") -> DataFrame:
    """How far each input of the churn model has moved between two snapshots."""
    dates = [as_date(before), as_date(after)]
    return drift.feature_drift(customer_features_backfill(spark, source, dates), *dates)


# ---------------------------------------------------------------- audit log

def _events(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/audit_events.parquet")


def failed_steps(spark: SparkSession, source: str) -> DataFrame:
    """Failed steps of all runs with error type and message, newest first."""
    return audit.failed_steps(_events(spark, source))


def row_count_history(spark: SparkSession, source: str) -> DataFrame:
    """Row counts of every table per run from the audit log."""
    return audit.row_count_history(_events(spark, source))


def quality_failures(spark: SparkSession, source: str) -> DataFrame:
    """Failed quality rules recorded in the audit log, newest first."""
    return audit.quality_failures(_events(spark, source))


def run_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per-run counts of steps, statistics, rows observed, step time and quality results."""
    return audit.run_summary(_events(spark, source))


def run_history(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Audit events of all runs newest first, or of one run in time order."""
    return audit.run_history(_events(spark, source), run_id)


def recent_steps(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """The latest records of the plain step log."""
    return audit.recent_steps(spark.read.parquet(f"{source}/step_log.parquet"), n)


# ---------------------------------------------------------------- dashboard analytics

def executive_kpis(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """One row of ten headline KPIs across revenue, customers, churn and delivery."""
    m = marts(Sources(spark, source, as_of))
    return analytics.executive_kpis(m["daily_revenue"], m["customer_ltv"], m["fulfillment_kpis"])


def revenue_trend(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Gross, net and discounts per day and per month."""
    return analytics.revenue_trend(marts(Sources(spark, source, as_of))["daily_revenue"])


def revenue_breakdown(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Gross revenue and orders by channel, customer segment and weekend flag."""
    return analytics.revenue_breakdown(marts(Sources(spark, source, as_of))["daily_revenue"])


def customer_distribution(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Customers per segment and per lifetime-value tier."""
    return analytics.customer_distribution(marts(Sources(spark, source, as_of))["customer_ltv"])


def high_value_churn_risk(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Top twenty unchurned high-value customers with no order for over sixty days."""
    return analytics.high_value_churn_risk(marts(Sources(spark, source, as_of))["customer_ltv"])


def top_products_all_time(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The ten products with the highest attributed revenue over all months."""
    return analytics.top_products_all_time(marts(Sources(spark, source, as_of))["product_performance"])


def product_revenue_breakdown(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Attributed revenue by category, by margin bucket, and by month and category."""
    return analytics.product_revenue_breakdown(marts(Sources(spark, source, as_of))["product_performance"])


def inventory_breakdown(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Products per overall stock status and stock value per category."""
    return analytics.inventory_breakdown(marts(Sources(spark, source, as_of))["inventory_health"])


def stock_alerts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Count of products needing stock attention and the first thirty of them."""
    return analytics.stock_alerts(marts(Sources(spark, source, as_of))["inventory_health"])


def carrier_performance(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per-carrier shipment totals with a shipment-weighted on-time rate."""
    return analytics.carrier_performance(marts(Sources(spark, source, as_of))["fulfillment_kpis"])


def weekly_shipments(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Total, on-time and delayed shipments per week."""
    return analytics.weekly_shipments(marts(Sources(spark, source, as_of))["fulfillment_kpis"])


def _written_features(spark: SparkSession, source: str, as_of=None) -> layers.BuiltOnUse:
    """The feature tables; each is written under a fresh folder and read back when it is first asked for."""
    root = _session.new_run_root(spark, "features")

    def written(name: str) -> DataFrame:
        write_table(tables[name], root, "features", name)
        return read_table(spark, root, "features", name)

    out = layers.BuiltOnUse({name: partial(written, name) for name in LAYER_TABLES["features"]})
    tables = _feature_tables(Sources(spark, source, as_of), lambda: out["customer_features"])
    return out


def label_rate(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Size, positives and positive rate of each model label, and churn rate per segment."""
    f = _written_features(spark, source, as_of)
    return analytics.label_rate(f["customer_features"], f["order_risk_features"], f["delivery_features"])


def category_velocity(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Thirty-day ordered item volume per product category."""
    src = Sources(spark, source, as_of)
    return analytics.category_velocity(_feature_tables(src)["product_features"])


def top_velocity_products(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The twenty products with the most ordered items in the last thirty days."""
    src = Sources(spark, source, as_of)
    return analytics.top_velocity_products(_feature_tables(src)["product_features"])


def carrier_feature_rate(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Mean carrier on-time rate per encoded carrier in the delivery features."""
    src = Sources(spark, source, as_of)
    return analytics.carrier_feature_rate(_feature_tables(src)["delivery_features"])


def histogram(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Equal-width histograms of the dashboard's mart and feature presets."""
    src = Sources(spark, source, as_of)
    f = _written_features(spark, source, as_of)
    return analytics.dashboard_histograms(marts(src)["customer_ltv"], f["customer_features"],
                                          f["product_features"], f["order_risk_features"], f["delivery_features"])


def five_number_summary(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Exact minimum, quartiles, median and maximum of every numeric feature column."""
    _session.shared_dir(spark)
    return analytics.five_number_summary(_written_features(spark, source, as_of))


def approx_five_number_summary(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Approximate quartiles with exact count, minimum and maximum of every numeric feature column."""
    return analytics.approx_five_number_summary(_written_features(spark, source, as_of))


def column_profile(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Type, NULL count and NULL share of every column of the gold marts and feature tables."""
    src = Sources(spark, source, as_of)
    tables = dict(marts(src)) | dict(_written_features(spark, source, as_of))
    return analytics.column_profile(tables)


def scatter_sample(spark: SparkSession, source: str, as_of=None, n: int = 2000) -> DataFrame:
    """Deterministic samples of complete customer rows for the recency-spend and clicks-spend charts."""
    src = Sources(spark, source, as_of)
    f = _written_features(spark, source, as_of)
    return analytics.scatter_sample(marts(src)["customer_ltv"], f["customer_features"], n)


# ---------------------------------------------------------------- behaviour and reconciliation

def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Web sessions that get from viewing a product to cart, checkout and purchase, per referrer."""
    return behaviour.conversion_funnel(Sources(spark, source).clickstream_sessions)


def customer_rfm(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, frequency and spend."""
    return behaviour.rfm_scores(marts(Sources(spark, source, as_of))["customer_ltv"])


def channel_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Revenue credited to each referrer by how much it contributes on customers' way to an order."""
    src = Sources(spark, source)
    return journeys.channel_attribution(src.clickstream_sessions, src.orders_current)


def product_flow_rank(spark: SparkSession, source: str) -> DataFrame:
    """Products scored by how shoppers move between them while browsing."""
    return journeys.product_flow_rank(Sources(spark, source).clickstream_sessions)


def frequent_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Sets of products that are often bought together, with support and lift."""
    return baskets.frequent_baskets(Sources(spark, source).orders_current)


def referential_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """References between the silver tables, and how many point to a row that doesn't exist."""
    src = Sources(spark, source)
    return reconcile.reference_check({
        "customers_clean": src.customers_clean, "products_clean": src.products_clean,
        "orders_enriched": src.orders_current, "payments_validated": src.payments_validated,
        "inventory_clean": src.inventory_clean, "clickstream_sessions": src.clickstream_sessions,
        "shipments_enriched": src.shipments_enriched,
    })


def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Orders and received payments that don't match."""
    src = Sources(spark, source)
    return reconcile.payment_issues(src.orders_current, src.payments_validated)


# The week between two runs that the delta job covers by default.
DELTA_SINCE = _dt.datetime(2024, 12, 1, 1, tzinfo=_dt.timezone.utc)
DELTA_UNTIL = _dt.datetime(2024, 12, 8, 1, tzinfo=_dt.timezone.utc)


def orders_daily_delta(spark: SparkSession, source: str, since: _dt.datetime = DELTA_SINCE,
                       until: _dt.datetime = DELTA_UNTIL) -> DataFrame:
    """Orders that changed between two runs, with the order dates whose marts need recomputing."""
    return reconcile.changed_orders(Sources(spark, source).raw("orders"), since, until)


def daily_revenue_refresh(spark: SparkSession, source: str, since: _dt.datetime = DELTA_SINCE,
                          until: _dt.datetime = DELTA_UNTIL) -> DataFrame:
    """Bring the revenue mart from one run's state to the next one's, and return the days whose totals were restated."""
    src = Sources(spark, source)
    root = _session.new_run_root(spark, "refresh")
    raw = {t: src.raw(t) for t in ("orders", "payments", "customers")}
    before, after = (f"{root}/known/{name}" for name in ("before", "after"))
    refresh.revenue_as_known(raw, since).write.parquet(before)
    refresh.revenue_as_known(raw, until).write.parquet(after)
    old, new = spark.read.parquet(before), spark.read.parquet(after)
    mart = f"{root}/gold/daily_revenue"
    refresh.write_dates(old, old.select("order_date").distinct(), mart, since)
    refresh.write_dates(new, refresh.changed_dates(old, new), mart, until)
    return refresh.restated_days(old, new)


def backfill_partition_check(spark: SparkSession, source: str, scheduled: list[_dt.date] | None = None) -> DataFrame:
    """Stored snapshots of the churn features against the customers known at each date (by default, month ends of 2023 and 2024)."""
    if scheduled is None:
        firsts = [_dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 25)]
        scheduled = [d - _dt.timedelta(days=1) for d in firsts]
    snapshots = _session.prepare(spark).read.parquet(f"{source}/churn_snapshots.parquet")
    return reconcile.snapshot_completeness(snapshots, Sources(spark, source).raw("customers"), scheduled)


def rejected_values(spark: SparkSession, source: str) -> DataFrame:
    """Values per source column that cleaning can't read; the raw rows that hold them go to quarantine tables."""
    src = Sources(spark, source)
    parts = []
    for (table, extract), cleaned in zip(EXTRACT_FILES.items(), LAYER_TABLES["silver"], strict=True):
        schema = src.silver(cleaned).schema
        quarantined = publish(rejects.rows_with_rejects(src.raw(table), schema), "quarantine", extract)
        parts.append(rejects.rejected_values(quarantined, schema, extract))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- order in time

def orders_as_of_customer(spark: SparkSession, source: str) -> DataFrame:
    """Every order with the segment and state its customer had when ordering."""
    src = Sources(spark, source)
    return timelines.orders_as_of_customer(src.orders_current, src.raw("customers"))


def rolling_unique_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Distinct buyers per sales channel over the last 7, 30 and 90 days, for every day."""
    src = Sources(spark, source)
    return timelines.rolling_unique_buyers(src.orders_current, src.payments_validated)


def churn_survival(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Share of customers still active after each length of tenure, per segment."""
    src = Sources(spark, source, as_of)
    return timelines.churn_survival(src.customers_clean, src.as_of)


def stock_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Warehouse stock handed out to open orders, first come first served, and what can't be served."""
    src = Sources(spark, source)
    return timelines.stock_allocation(src.orders_current, src.inventory_clean)


def revenue_shifts(spark: SparkSession, source: str, first="2023-01-01", last="2024-12-31") -> DataFrame:
    """Days on which a sales channel's revenue moved to a lastingly different level."""
    src = Sources(spark, source)
    return timelines.revenue_shifts(src.orders_current, src.payments_validated, as_date(first), as_date(last))


# ---------------------------------------------------------------- models

def _scores(spark: SparkSession, source: str, table: str, spec_name: str, as_of=None) -> DataFrame:
    from cartlake.operators import models

    spec = getattr(models, spec_name)
    if table == "delivery_features":
        # Carrier and warehouse statistics tell about labels, so they come from training rows only.
        src = Sources(spark, source, as_of)
        known = src.shipments_enriched.where(~models.is_holdout(spec.holdout_key))
        # Training reads its input many times; kept as it is dealt, the rows fall into the same folds.
        feats = features.delivery_features(src.shipments_enriched, src.orders_current, known).persist()
    else:
        feats = _written_features(spark, source, as_of)[table]
    scores = publish(models.train_and_score(feats, spec), "models", spec.score)
    feats.unpersist()
    return scores


def churn_model(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Churn probability for every customer; customers ending in 0 or 5 are held out of training."""
    return _scores(spark, source, "customer_features", "CHURN", as_of)


def order_anomaly_model(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Anomaly probability for every order-payment row; orders ending in 0 or 5 are held out."""
    return _scores(spark, source, "order_risk_features", "ORDER_ANOMALY", as_of)


def delivery_delay_model(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Delay probability for every shipment; shipments ending in 0 or 5 are held out."""
    return _scores(spark, source, "delivery_features", "DELIVERY_DELAY", as_of)


def demand_forecast_model(spark: SparkSession, source: str, as_of="2024-09-30") -> DataFrame:
    """Items of every product expected in the thirty days after ``as_of``, from the orders known on that day."""
    from cartlake.operators import demand
    from cartlake.plans import runs

    src = Sources(spark, source, as_of)
    orders = runs.orders_as_known(src.raw("orders"), src.as_of)
    root = _session.new_run_root(spark, "models")
    write_table(demand.period_sales(src.products_clean, orders, src.as_of), root, "models", "period_sales")
    return publish(demand.forecast_demand(read_table(spark, root, "models", "period_sales")), "models", "demand_forecast")


# ---------------------------------------------------------------- layer runs and catalogue

def bronze_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Land the seven extracts as bronze tables in a fresh lake folder; one row per table."""
    root = _session.new_run_root(spark, "lake")
    return layers.ingest_bronze(spark, source, root)


def silver_build(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Land the extracts as bronze, then build the seven silver tables; one row per table."""
    root = _session.new_run_root(spark, "lake")
    layers.ingest_bronze(spark, source, root)
    return layers.build_silver(spark, root, as_date(as_of))


def gold_build(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Land, build silver, then build the five gold marts; one row per mart."""
    root = _session.new_run_root(spark, "lake")
    layers.ingest_bronze(spark, source, root)
    layers.build_silver(spark, root, as_date(as_of))
    return layers.build_gold(spark, root, as_date(as_of))


def feature_build(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Land, build silver, then build the four feature tables; one row per table."""
    root = _session.new_run_root(spark, "lake")
    layers.ingest_bronze(spark, source, root)
    layers.build_silver(spark, root, as_date(as_of))
    return layers.build_features(spark, root, as_date(as_of))


def full_lake(spark: SparkSession, source: str, as_of=None) -> str:
    """Run every layer into a fresh lake folder; returns its path."""
    root = _session.new_run_root(spark, "lake")
    d = as_date(as_of)
    layers.ingest_bronze(spark, source, root)
    layers.build_silver(spark, root, d)
    layers.build_gold(spark, root, d)
    layers.build_features(spark, root, d)
    write_table(quality.quality_report({n: read_table(spark, root, "silver", n) for n in quality.STANDARD_SUITE}),
                root, "gold", "quality_report")
    return root


def layer_sql_catalog(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Run every layer, register each table as a <layer>__<table> view and list them."""
    return layers.register_layers(spark, full_lake(spark, source, as_of))


def log_table_stats(spark: SparkSession, root: str, audit_path: str, run_id: str,
                    run_ts: _dt.datetime) -> DataFrame:
    """Row and column counts of the expected tables under ``root``; unreadable ones are logged.

    Each unreadable table gets a ``table_stats_error`` audit event; the job
    itself never fails on them.
    """
    stats = audit.table_stats(spark, root)
    write_table(stats, root, "audit", "table_stats")
    written = read_table(spark, root, "audit", "table_stats")
    errors = written.where(F.col("row_count") < 0).select("layer", "table_name", "row_count")
    existing = _session.read_if_exists(spark, audit_path)
    if not errors.isEmpty():
        audit.append_audit_events(audit.new_events(existing, errors, None, run_id, run_ts), audit_path)
    return written


def table_stats(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Row and column count of every expected table after a full run, tolerating unreadable ones."""
    root = full_lake(spark, source, as_of)
    audit_path = f"{root}/audit/audit_events"
    spark.read.parquet(f"{source}/audit_events.parquet").write.mode("overwrite").parquet(audit_path)
    return log_table_stats(spark, root, audit_path, _session.new_batch_id(), _session.run_timestamp())


def table_inventory(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Presence, data files, size and last change of the 23 expected tables after a full run."""
    return audit.table_inventory(spark, full_lake(spark, source, as_of))


def layer_health(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Availability, files and size per layer and overall after a full run."""
    return audit.layer_health(audit.table_inventory(spark, full_lake(spark, source, as_of)))


def table_preview(spark: SparkSession, source: str, as_of=None, view: str = "silver__orders_enriched",
                  n: int = 10) -> DataFrame:
    """A few rows of one layer table (default silver__orders_enriched, 10 rows)."""
    layer, table = view.split("__", 1)
    root = _session.new_run_root(spark, "lake")
    d = as_date(as_of)
    layers.ingest_bronze(spark, source, root)
    if layer != "bronze":
        layers.build_silver(spark, root, d)
    layers.register_layers(spark, root)
    return layers.preview(spark, view, n).drop("_batch_id", "_ingested_at", "_silver_processed_at")
