"""Lazy silver inputs over a folder of raw extracts.

The jobs in ``cartlake.plans`` read the raw extracts of one folder and build
whatever silver tables they need lazily; Spark then plans the whole chain at
once, pruning columns and pushing filters into the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartlake import session as _session
from cartlake.operators import silver
from cartlake.sources.raw import read_extract

# Snapshot date used when a job is run without one: the last business day in
# the extracts, so every lookback window holds data.
DEFAULT_AS_OF = _dt.date(2024, 12, 31)


def as_date(value) -> _dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


class Sources:
    """Raw extracts of ``root`` and the silver tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        self.spark = _session.prepare(spark)
        self.root = root
        self.as_of = as_date(as_of)

    def raw(self, table: str) -> DataFrame:
        return read_extract(self.spark, self.root, table)

    @cached_property
    def customers_clean(self) -> DataFrame:
        return silver.customers_clean(self.raw("customers"), self.as_of)

    @cached_property
    def products_clean(self) -> DataFrame:
        return silver.products_clean(self.raw("products"))

    @cached_property
    def orders_current(self) -> DataFrame:
        return silver.orders_current(self.raw("orders"), self.as_of)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return silver.add_customer_attributes(self.orders_current, self.customers_clean)

    @cached_property
    def payments_validated(self) -> DataFrame:
        return silver.payments_validated(self.raw("payments"))

    @cached_property
    def inventory_clean(self) -> DataFrame:
        return silver.inventory_clean(self.raw("inventory"), self.as_of)

    @cached_property
    def clickstream_sessions(self) -> DataFrame:
        return silver.clickstream_sessions(self.raw("clickstream"))

    @cached_property
    def shipments_enriched(self) -> DataFrame:
        return silver.shipments_enriched(self.raw("shipments"))

    def silver(self, name: str) -> DataFrame:
        return getattr(self, name)
