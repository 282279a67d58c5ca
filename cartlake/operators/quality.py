"""Data-quality rules, the standard silver suite, the gate and its summaries.

Every rule yields one row ``table, rule_name, column, status, metric,
threshold, message, checked_at``.  All rules of one table are evaluated by a
single aggregation over that table (one scan, one shuffle for the distinct
key count), then unpacked into rule rows with ``inline``; rules never pull
counts back to the driver.

Rule types:

* ``row_count_check`` - PASS if the table has at least ``min_rows`` rows, else FAIL.
* ``null_check`` - PASS if the NULL share is at most the maximum, else FAIL; percent, 2 places.
* ``duplicate_check`` - PASS if (rows - distinct keys) / rows is at most the maximum, else FAIL; percent, 4 places.
* ``enum_check`` - PASS if strictly under 1% of rows hold a non-NULL value outside the list, else FAIL.
* ``range_check`` - PASS if strictly under 1% of rows hold a non-NULL value outside [lo, hi], else WARN.

Shares divide by all rows and are 0 for an empty table; the status is decided
on the unrounded share.  A missing column silently skips its null, enum or
range rule.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.silver import ORDER_STATUSES, SEGMENTS
from cartlake.schemas import QUALITY_REPORT_SCHEMA

DEFAULT_MIN_ROWS = 100
DEFAULT_MAX_NULL_FRACTION = 0.05
DEFAULT_MAX_DUPLICATE_FRACTION = 0.01
ENUM_MAX_FRACTION = 0.01
RANGE_MAX_FRACTION = 0.01


@dataclass
class TableRules:
    """The rules to run on one table."""

    key: list[str]
    null_columns: list[str] = field(default_factory=list)
    enums: dict[str, list[str]] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    row_count: bool = True
    duplicates: bool = True


# The standard suite over four silver tables: 23 rules.
STANDARD_SUITE: dict[str, TableRules] = {
    "customers_clean": TableRules(
        key=["customer_id"], null_columns=["customer_id", "email", "signup_date"],
        enums={"segment": SEGMENTS + ["unknown"]},
    ),
    "orders_enriched": TableRules(
        key=["order_id"], null_columns=["order_id", "customer_id", "order_date", "total_amount"],
        enums={"status": ORDER_STATUSES + ["unknown"]},
    ),
    "payments_validated": TableRules(key=["payment_id"], null_columns=["payment_id", "order_id", "amount"]),
    "shipments_enriched": TableRules(key=["shipment_id"], null_columns=["shipment_id", "order_id", "carrier"]),
}

# Range cases checked by the standard range run: (table, column, lo, hi).
STANDARD_RANGES = [
    ("customers_clean", "age", 18, 100),
    ("orders_enriched", "total_amount", 0, 20000),
    ("inventory_clean", "quantity_on_hand", 0, 10000),
]


def now_text() -> str:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None).isoformat()


def _share(count: Column, n: Column) -> Column:
    return F.when(n > 0, count.cast("double") / n.cast("double")).otherwise(F.lit(0.0))


def _rule(table: str, rule: str, column: str, status: Column, metric: Column, threshold: float,
          message: Column, checked_at: str) -> Column:
    return F.struct(
        F.lit(table).alias("table"), F.lit(rule).alias("rule_name"), F.lit(column).alias("column"),
        status.alias("status"), metric.cast("double").alias("metric"),
        F.lit(float(threshold)).alias("threshold"), message.alias("message"),
        F.lit(checked_at).alias("checked_at"),
    )


def _int_text(c: Column) -> Column:
    return F.format_number(c.cast("long"), 0)


def table_rule_results(
    df: DataFrame,
    table: str,
    rules: TableRules,
    checked_at: str,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
    max_duplicate_fraction: float = DEFAULT_MAX_DUPLICATE_FRACTION,
) -> DataFrame:
    """Evaluate all rules of one table in one aggregation; one row per rule."""
    cols = set(df.columns)
    null_cols = [c for c in rules.null_columns if c in cols]
    enums = {c: v for c, v in rules.enums.items() if c in cols}
    ranges = {c: v for c, v in rules.ranges.items() if c in cols}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(null_cols)]
    if rules.duplicates:
        aggs.append(F.count_distinct(F.struct(*[F.col(k) for k in rules.key])).alias("distinct_keys"))
    aggs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(allowed)).alias(f"enum_{i}")
             for i, (c, allowed) in enumerate(enums.items())]
    aggs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(f"range_{i}")
             for i, (c, (lo, hi)) in enumerate(ranges.items())]
    stats = df.agg(*aggs)
    n = F.col("n")
    results = []
    if rules.row_count:
        results.append(_rule(
            table, "row_count_check", "*",
            F.when(n >= min_rows, "PASS").otherwise("FAIL"), n, float(min_rows),
            F.format_string("Row count %s (minimum %s)", _int_text(n), F.lit(f"{min_rows:,}")), checked_at,
        ))
    for i, c in enumerate(null_cols):
        nulls = F.col(f"null_{i}")
        share = _share(nulls, n)
        results.append(_rule(
            table, "null_check", c,
            F.when(share <= max_null_fraction, "PASS").otherwise("FAIL"),
            F.round(share * 100.0, 2), max_null_fraction * 100.0,
            F.format_string("%s of %s rows are NULL in %s", _int_text(nulls), _int_text(n), F.lit(c)), checked_at,
        ))
    if rules.duplicates:
        dups = n - F.col("distinct_keys")
        share = _share(dups, n)
        key_text = "[" + ", ".join(f"'{k}'" for k in rules.key) + "]"
        results.append(_rule(
            table, "duplicate_check", key_text,
            F.when(share <= max_duplicate_fraction, "PASS").otherwise("FAIL"),
            F.round(share * 100.0, 4), max_duplicate_fraction * 100.0,
            F.format_string("%s duplicate keys among %s rows", _int_text(dups), _int_text(n)), checked_at,
        ))
    for i, (c, allowed) in enumerate(enums.items()):
        bad = F.col(f"enum_{i}")
        share = _share(bad, n)
        results.append(_rule(
            table, "enum_check", c,
            F.when(share < ENUM_MAX_FRACTION, "PASS").otherwise("FAIL"),
            F.round(share * 100.0, 4), ENUM_MAX_FRACTION * 100.0,
            F.format_string("%s of %s rows hold values outside %s", _int_text(bad), _int_text(n),
                            F.lit(", ".join(allowed))), checked_at,
        ))
    for i, (c, (lo, hi)) in enumerate(ranges.items()):
        bad = F.col(f"range_{i}")
        share = _share(bad, n)
        results.append(_rule(
            table, "range_check", c,
            F.when(share < RANGE_MAX_FRACTION, "PASS").otherwise("WARN"),
            F.round(share * 100.0, 4), RANGE_MAX_FRACTION * 100.0,
            F.format_string("%s of %s rows fall outside [%s, %s]", _int_text(bad), _int_text(n),
                            F.lit(str(lo)), F.lit(str(hi))), checked_at,
        ))
    if not results:
        return df.sparkSession.createDataFrame([], QUALITY_REPORT_SCHEMA)
    return stats.select(F.inline(F.array(*results)))


def quality_report(silver_tables: dict[str, DataFrame], checked_at: str | None = None,
                   suite: dict[str, TableRules] | None = None, **thresholds) -> DataFrame:
    """The standard 23-rule suite over the four silver tables, as one table."""
    checked_at = checked_at or now_text()
    suite = suite or STANDARD_SUITE
    parts = [table_rule_results(silver_tables[t], t, r, checked_at, **thresholds) for t, r in suite.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_range_check(tables: dict[str, DataFrame], cases=STANDARD_RANGES, checked_at: str | None = None) -> DataFrame:
    """Range rules: one row per (table, column, lo, hi) case whose column exists."""
    checked_at = checked_at or now_text()
    parts = []
    for table, column, lo, hi in cases:
        df = tables[table]
        if column not in df.columns:
            continue
        parts.append(table_rule_results(
            df, table, TableRules(key=[], ranges={column: (lo, hi)}, row_count=False, duplicates=False),
            checked_at,
        ))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], QUALITY_REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_summary(report: DataFrame) -> DataFrame:
    """One row: rules, passed, warned, failed and whether the gate passes (no FAIL)."""
    return report.agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARN").alias("warned"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
    ).withColumn("gate_passed", F.col("failed") == 0)


class QualityGateFailed(RuntimeError):
    """Raised after the report and audit trail are published, when a rule failed."""


def quality_summary(report: DataFrame) -> DataFrame:
    """PASS/WARN/FAIL counts, pass rate and latest check: overall, per table and per rule."""
    def summarise(scope: str, name: Column) -> DataFrame:
        return report.groupBy(name.alias("name")).agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("status") == "PASS").alias("passed"),
            F.count_if(F.col("status") == "WARN").alias("warned"),
            F.count_if(F.col("status") == "FAIL").alias("failed"),
            F.max("checked_at").alias("last_checked"),
        ).select(
            F.lit(scope).alias("scope"), "name", "checks", "passed", "warned", "failed",
            (F.col("passed") / F.col("checks") * 100.0).alias("pass_rate_pct"), "last_checked",
        )

    return (
        summarise("overall", F.lit("all"))
        .unionByName(summarise("table", F.col("table")))
        .unionByName(summarise("rule", F.col("rule_name")))
    )


def quality_details(report: DataFrame, statuses=("WARN", "FAIL"), table: str | None = None) -> DataFrame:
    """Report rows with one of ``statuses``, optionally for one table."""
    out = report.where(F.col("status").isin(list(statuses)))
    if table is not None:
        out = out.where(F.col("table") == table)
    return out


def dq_row_count(df: DataFrame, table: str, min_rows: int = DEFAULT_MIN_ROWS, checked_at: str | None = None):
    """``row_count_check``: PASS when the table has at least ``min_rows`` rows."""
    rules = TableRules(key=[], duplicates=False)
    return table_rule_results(df, table, rules, checked_at or now_text(), min_rows=min_rows)


def dq_nulls(df: DataFrame, table: str, columns, max_fraction: float = DEFAULT_MAX_NULL_FRACTION,
             checked_at: str | None = None):
    """``null_check`` per column (missing columns are skipped)."""
    rules = TableRules(key=[], null_columns=list(columns), row_count=False, duplicates=False)
    return table_rule_results(df, table, rules, checked_at or now_text(), max_null_fraction=max_fraction)


def dq_duplicates(df: DataFrame, table: str, key, max_fraction: float = DEFAULT_MAX_DUPLICATE_FRACTION,
                  checked_at: str | None = None):
    """``duplicate_check`` on the key columns; NULL is a key value."""
    rules = TableRules(key=[key] if isinstance(key, str) else list(key), row_count=False)
    return table_rule_results(df, table, rules, checked_at or now_text(), max_duplicate_fraction=max_fraction)


def dq_range(df: DataFrame, table: str, column: str, lo, hi, checked_at: str | None = None):
    """``range_check``: WARN when 1% or more of the rows fall outside [lo, hi]."""
    rules = TableRules(key=[], ranges={column: (lo, hi)}, row_count=False, duplicates=False)
    return table_rule_results(df, table, rules, checked_at or now_text())


def dq_enum(df: DataFrame, table: str, column: str, allowed, checked_at: str | None = None):
    """``enum_check``: FAIL when 1% or more of the rows hold a non-NULL value outside ``allowed``."""
    rules = TableRules(key=[], enums={column: list(allowed)}, row_count=False, duplicates=False)
    return table_rule_results(df, table, rules, checked_at or now_text())
