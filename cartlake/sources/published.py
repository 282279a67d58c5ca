"""Published tables: each has one current version, replaced as a whole.

A new version is written to a folder of its own and becomes the current one when
a marker, written last, names it.  A run that fails before leaves the table as it
was, and readers that have begun keep their version.  Earlier versions stay until
a clean-up of the shared folder takes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import shared_dir


def _folder(spark: SparkSession, layer: str, table: str) -> str:
    return f"{shared_dir(spark)}/published/{layer}/{table}"


def publish(df: DataFrame, layer: str, table: str) -> DataFrame:
    """Make ``df`` the current version of a published table; returns that version as written."""
    spark = df.sparkSession
    folder, version = _folder(spark, layer, table), uuid.uuid4().hex
    df.write.parquet(f"{folder}/versions/{version}")
    marker = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("version"))
    marker.coalesce(1).write.mode("append").parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/versions/{version}")


def read_published(spark: SparkSession, layer: str, table: str) -> DataFrame:
    """The current version of a published table."""
    folder = _folder(spark, layer, table)
    newest = spark.read.parquet(f"{folder}/current").orderBy(F.desc("published_at"), "version").first()
    return spark.read.parquet(f"{folder}/versions/{newest.version}")
