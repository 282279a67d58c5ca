"""Audited nightly run and point-in-time feature backfill.

The audited run builds bronze, silver, gold, the quality gate and features
under one run id, logging every step to the append-only audit table.  Run
events are a handful per table, created by the run itself; they are numbered
on the driver after reading the log's current largest id (one scalar).
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import session as _session
from cartlake.functions.parse import parse_date, parse_timestamp
from cartlake.operators import audit, features, quality, silver
from cartlake.plans import layers
from cartlake.plans.inputs import as_date
from cartlake.schemas import LAYER_TABLES
from cartlake.sources.raw import read_extract, read_table, write_table

log = logging.getLogger(__name__)

RUN_RESULT_SCHEMA = "layer string, table_name string, status string, row_count bigint"


class StepFailed(RuntimeError):
    """A step of the run failed; it has been logged before this is raised."""


class AuditTrail:
    """Buffers a run's events and appends them to the audit table in small batches."""

    def __init__(self, spark: SparkSession, path: str, run_id: str, pipeline: str = "nightly_batch"):
        self.spark, self.path, self.run_id, self.pipeline = spark, path, run_id, pipeline
        self.pending: list[dict] = []

    def emit(self, event_type: str, **fields) -> None:
        now = _dt.datetime.now(_dt.timezone.utc)
        self.pending.append({"run_id": self.run_id, "event_type": event_type, "ts": now,
                             "pipeline": self.pipeline, **fields})

    def _next_id(self) -> int:
        log_so_far = _session.read_if_exists(self.spark, self.path)
        top = log_so_far.agg(F.max("id")).first()[0] if log_so_far is not None else None
        return (top or 0) + 1

    def flush(self) -> bool:
        if not self.pending:
            return True
        try:
            start = self._next_id()
            for i, row in enumerate(self.pending):
                row["id"] = start + i
            ok = audit.append_audit_events(audit.audit_events_frame(self.spark, self.pending), self.path)
        except Exception as exc:
            log.warning("audit append failed: %s", exc)
            ok = False
        self.pending = []
        return ok

    def append_frame(self, events: DataFrame) -> bool:
        self.flush()
        return audit.append_audit_events(events, self.path)


def _table_rows(spark: SparkSession, root: str, layer: str, table: str) -> int:
    return read_table(spark, root, layer, table).select(F.lit(1)).count()


def audited_daily_run(spark: SparkSession, raw_root: str, root: str, audit_path: str, as_of,
                      raise_on_failure: bool = True, fmt: str = "parquet") -> DataFrame:
    """Raw extracts -> bronze -> silver -> gold -> quality gate -> features, every step audited.

    Returns one row per table step (layer, table_name, status, row_count).
    Steps of a layer that don't need each other run at the same time.  A
    failing step or gate is logged first and then stops the run (raising when
    ``raise_on_failure``); steps already running end first and are logged too.
    Rerunning with the same ``as_of`` rewrites every table, so a restart after a
    failure ends with the same tables as an uninterrupted run.
    """
    _session.prepare(spark)
    as_of = as_date(as_of)
    run_id = _session.new_batch_id()
    run_ts = _session.run_timestamp()
    trail = AuditTrail(spark, audit_path, run_id)
    results: list[tuple] = []

    def finish() -> DataFrame:
        order = [(layer, t) for layer, tables in LAYER_TABLES.items() for t in tables]
        return spark.createDataFrame(sorted(results, key=lambda r: order.index(r[:2])), RUN_RESULT_SCHEMA)

    def step(layer: str, table: str, build) -> None:
        trail.emit("step_start", layer=layer, table_name=table, status="running")
        t0 = time.perf_counter()
        try:
            build()
            n = _table_rows(spark, root, layer, table)
        except Exception as exc:
            trail.emit("step_failed", layer=layer, table_name=table, status="failed",
                       duration_s=round(time.perf_counter() - t0, 3) or None,
                       error_type=type(exc).__name__, error_message=str(exc))
            results.append((layer, table, "failed", None))
            raise StepFailed(f"{layer}.{table}: {exc}") from exc
        trail.emit("step_complete", layer=layer, table_name=table, status="success",
                   duration_s=round(time.perf_counter() - t0, 3) or None, row_count=n)
        results.append((layer, table, "success", n))

    def stats(layer: str) -> None:
        def count(t: str) -> dict:
            try:
                return {"event_type": "table_stats", "status": "success", "row_count": _table_rows(spark, root, layer, t)}
            except Exception as exc:
                return {"event_type": "table_stats_error", "status": "failed", "row_count": -1,
                        "error_type": type(exc).__name__, "error_message": str(exc)}

        for t, found in zip(LAYER_TABLES[layer], layers.build_together(spark, LAYER_TABLES[layer], count)):
            trail.emit(layer=layer, table_name=t, path=f"{layer}/{t}", **found)
        trail.flush()

    def build_layer(layer: str, build) -> None:
        layers.build_together(spark, LAYER_TABLES[layer], lambda t: step(layer, t, lambda: build(t)))
        stats(layer)

    trail.emit("pipeline_start", status="running")
    trail.flush()
    batch_id = _session.new_batch_id()
    try:
        build_layer("bronze", lambda t: layers.ingest_bronze(spark, raw_root, root, [t], fmt, batch_id, run_ts))
        build_layer("silver", lambda t: layers.build_silver(spark, root, as_of, run_ts, [t]))
        build_layer("gold", lambda t: layers.build_gold(spark, root, as_of, run_ts, [t]))
        report = quality.quality_report({n: read_table(spark, root, "silver", n) for n in quality.STANDARD_SUITE},
                                        _session.iso_text(run_ts))
        write_table(report, root, "gold", "quality_report")
        written = read_table(spark, root, "gold", "quality_report")
        existing = _session.read_if_exists(spark, audit_path)
        trail.append_frame(audit.new_events(existing, None, written, run_id, run_ts))
        failed = written.where(F.col("status") == "FAIL").count()
        if failed:
            trail.emit("step_failed", layer="quality", table_name="quality_report", status="failed",
                       error_type="QualityGateFailed", error_message=f"{failed} quality rule(s) failed")
            raise StepFailed(f"quality gate: {failed} rule(s) failed")
        build_layer("features", lambda t: layers.build_features(spark, root, as_of, run_ts, [t]))
    except StepFailed:
        trail.flush()
        if raise_on_failure:
            raise
        return finish()
    trail.emit("pipeline_end", status="success")
    trail.flush()
    return finish()


def known_at(df: DataFrame, stamp: str, day: _dt.date) -> DataFrame:
    """Rows whose parsed ``stamp`` is on or before the end of ``day`` (unparsable stamps excluded)."""
    next_day = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
    return df.where(parse_timestamp(F.col(stamp)) < F.lit(next_day))


def orders_as_known(raw_orders: DataFrame, day: _dt.date) -> DataFrame:
    """Current orders as they stood at the end of ``day``, from versions whose order date and update are no later."""
    dated = raw_orders.where(parse_date("order_date") <= F.lit(day))
    return silver.orders_current(known_at(dated, "updated_at", day), day)


def customer_features_as_known(raw: dict[str, DataFrame], day: _dt.date) -> DataFrame:
    """Churn features for ``day`` from only what was known by the end of that day."""
    customers = silver.customers_clean(known_at(raw["customers"], "updated_at", day), day)
    orders = silver.orders_current(known_at(raw["orders"], "updated_at", day), day)
    orders = orders.where(F.col("order_date") <= F.lit(day))
    payments = silver.payments_validated(known_at(raw["payments"], "updated_at", day))
    events = silver.clickstream_sessions(known_at(raw["clickstream"], "created_at", day))
    return features.customer_features(customers, orders, payments, events, day)


def customer_features_backfill(raw: dict[str, DataFrame], snapshot_dates) -> DataFrame:
    """Point-in-time churn features for each snapshot date, as if built on that date."""
    parts = []
    for d in snapshot_dates:
        day = as_date(d)
        f = customer_features_as_known(raw, day)
        parts.append(f.select(F.lit(day).alias("snapshot_date"), *f.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_backfill(df: DataFrame, path: str) -> None:
    """Write snapshot partitions to a new version folder; they replace only the snapshot dates present in ``df``.

    Nothing stored before is touched, so a stop at any point leaves the table as it was.
    """
    version = f"v{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}"
    df.write.partitionBy("snapshot_date").parquet(f"{path}/version={version}")


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshots, each date as last written."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(F.col("snapshot_date").alias("date")).agg(F.max("version").alias("newest"))
    return rows.join(newest, (F.col("snapshot_date") == F.col("date")) & (F.col("version") == F.col("newest"))).drop("date", "newest", "version")


def backfill_from_extracts(spark: SparkSession, raw_root: str, snapshot_dates, path: str) -> DataFrame:
    """Backfill over a folder of raw extracts, written to ``path``; returns the given dates as written."""
    _session.prepare(spark)
    raw = {t: read_extract(spark, raw_root, t) for t in ("customers", "orders", "payments", "clickstream")}
    write_backfill(customer_features_backfill(raw, snapshot_dates), path)
    written = read_backfill(spark, path).where(F.col("snapshot_date").isin([as_date(d) for d in snapshot_dates]))
    cols = ["snapshot_date"] + [c for c in written.columns if c != "snapshot_date"]
    return written.select(*cols)

