"""Readers and writers for raw extracts and layer tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.schemas import EXTRACT_FILES, RAW_COLUMNS, raw_schema


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw extract (Parquet, all text) by its bronze table name.

    ``root`` is the folder holding ``<extract>.parquet`` files; columns are
    selected by name and cast to text so a reader never depends on inference.
    """
    path = os.path.join(root, f"{EXTRACT_FILES[table]}.parquet")
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def scan_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV extract with its fixed all-text schema.

    No inference; PERMISSIVE mode pads short rows with NULL and drops extra
    fields; columns bind by position.  A missing file raises.
    """
    return (
        spark.read.schema(raw_schema(table))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table folder, partition columns included."""
    return spark.read.parquet(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write Snappy Parquet, optionally folder-partitioned."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_table(df: DataFrame, root: str, layer: str, table: str, partition_by=None) -> str:
    """Replace ``root/<layer>/<table>`` with ``df``; returns the path."""
    path = table_path(root, layer, table)
    sink_parquet(df, path, "overwrite", partition_by)
    return path


def table_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


def read_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, layer, table))
