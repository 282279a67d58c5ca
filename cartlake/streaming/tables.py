"""Streaming ingestion of web events and of the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake import session as _session
from cartlake.operators import silver
from cartlake.plans.inputs import DEFAULT_AS_OF
from cartlake.schemas import RAW_COLUMNS
from cartlake.streaming.upsert import read_current, run_upsert_stream

ORDER_COLUMNS = RAW_COLUMNS["orders"]


def clickstream_typer(df: DataFrame) -> DataFrame:
    return silver.clickstream_typed(df)


def orders_current_typer(df: DataFrame) -> DataFrame:
    typed = silver.orders_typed(df, DEFAULT_AS_OF)
    return typed.select(*ORDER_COLUMNS, *[c for c in typed.columns if c.startswith("_")])


def ingest_clickstream(spark: SparkSession, input_dir: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream arriving clickstream files into the silver clickstream table (one row per event).

    A late copy replaces the stored event only if its ``created_at`` is later.
    """
    _session.prepare(spark)
    return run_upsert_stream(spark, input_dir, "clickstream", "created_at", clickstream_typer, table_path,
                             checkpoint, max_files_per_trigger, available_now)


def upsert_orders(spark: SparkSession, input_dir: str, table_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the order change feed into the current orders table (latest version per order)."""
    _session.prepare(spark)
    return run_upsert_stream(spark, input_dir, "orders", "updated_at", orders_current_typer, table_path,
                             checkpoint, max_files_per_trigger, available_now)


__all__ = ["ingest_clickstream", "upsert_orders", "read_current"]
