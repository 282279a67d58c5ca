"""Relational serving store: publish gold marts and read them back over JDBC.

Writes run from the executors (Spark's JDBC writer), never through the
driver.  A failed publish is reported in the result row and does not stop the
other marts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
              num_partitions: int | None = None) -> None:
    """Replace the serving table ``table`` with ``df``."""
    out = df.repartition(num_partitions) if num_partitions else df
    out.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a serving table, or the result of a query the database runs."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    return reader.option("dbtable", table).load()


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], url: str,
                  properties: dict | None = None) -> DataFrame:
    """Publish each mart; one row per mart: table_name, rows_published, status."""
    rows = []
    for name, df in marts.items():
        try:
            sink_jdbc(df, url, name, properties)
            n = scan_jdbc(spark, url, name, properties=properties).count()
            rows.append((name, n, "published"))
        except Exception as exc:
            log.warning("publishing %s failed: %s", name, exc)
            rows.append((name, 0, "failed"))
    return spark.createDataFrame(rows, "table_name string, rows_published bigint, status string")
