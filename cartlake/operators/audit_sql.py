"""Reference SQL (DuckDB dialect) for the audit-log and step-log queries, used to test the operators."""

from __future__ import annotations

FAILED_STEPS_SQL = """
SELECT id, run_id, layer, table_name, error_type, error_message, ts
FROM audit_events WHERE event_type = 'step_failed' ORDER BY ts DESC, id DESC
"""

ROW_COUNT_HISTORY_SQL = """
SELECT id, run_id, layer, table_name, row_count, ts
FROM audit_events WHERE event_type = 'table_stats' ORDER BY run_id, layer, ts, id
"""

QUALITY_FAILURES_SQL = """
SELECT id, run_id, table_name, rule_name, column_name, metric, threshold, message, ts
FROM audit_events WHERE event_type = 'quality_result' AND status = 'FAIL' ORDER BY ts DESC, id DESC
"""

RUN_SUMMARY_SQL = """
SELECT run_id,
       COUNT(*) FILTER (WHERE event_type = 'step_complete') AS steps_ok,
       COUNT(*) FILTER (WHERE event_type = 'step_failed') AS steps_failed,
       COUNT(*) FILTER (WHERE event_type = 'table_stats') AS table_stats_collected,
       CAST(COALESCE(SUM(COALESCE(row_count, 0)) FILTER (WHERE event_type = 'table_stats'), 0) AS BIGINT)
         AS total_rows_observed,
       CAST(round(COALESCE(SUM(CAST(COALESCE(duration_s, 0) AS DECIMAL(30,6)))
         FILTER (WHERE event_type IN ('step_complete', 'step_failed')), 0), 2) AS DOUBLE) AS total_step_duration_s,
       COUNT(*) FILTER (WHERE event_type = 'quality_result') AS quality_rules_logged,
       COUNT(*) FILTER (WHERE event_type = 'quality_result' AND status = 'FAIL') AS quality_rules_failed,
       COUNT(*) AS total_events
FROM audit_events GROUP BY run_id
"""

RUN_HISTORY_SQL = """
SELECT id, run_id, event_type, layer, table_name, status, duration_s, ts
FROM audit_events ORDER BY ts DESC, id DESC
"""

RECENT_STEPS_SQL = """
SELECT "timestamp", layer, "table", status, duration_s, error
FROM step_log
ORDER BY CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END DESC NULLS LAST, layer, "table"
LIMIT 20
"""

AUDIT_SQL = {
    "failed_steps": FAILED_STEPS_SQL,
    "row_count_history": ROW_COUNT_HISTORY_SQL,
    "quality_failures": QUALITY_FAILURES_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "run_history": RUN_HISTORY_SQL,
    "recent_steps": RECENT_STEPS_SQL,
}
