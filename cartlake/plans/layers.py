"""Layer builds: raw extracts -> bronze -> silver -> gold -> features, as written tables.

Each build reads the previous layer as written under ``root`` (the lake
folder the caller owns), replaces its own tables there and returns one row per
table with its row count.  Writing between layers cuts the lineage, so a lost
executor never forces a recompute from raw extracts.  Tables of a layer that
don't need each other are built at the same time.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake import session as _session
from cartlake.operators import features as feat
from cartlake.operators import gold, silver
from cartlake.schemas import BRONZE_PARTITIONS, LAYER_TABLES, RAW_COLUMNS
from cartlake.sources.raw import read_extract, read_table, scan_csv, table_path, write_table


# Tables that read another table of their own layer as written.
BUILT_FROM = {"orders_enriched": "customers_clean", "order_risk_features": "customer_features"}


def build_together(spark: SparkSession, tables: Iterable[str], build: Callable[[str], object]) -> list:
    """``build(table)`` for every table, all at the same time; returns the results in the order of ``tables``.

    Cores that one table leaves idle then work on another.  A table and the one
    it is built from run one after the other, in the order given.  If a build
    fails, those already running end before the failure is raised.
    """
    def run(table: str, before: Future | None):
        if before is not None:
            before.result()  # raises if that build failed
        return build(table)

    tables = list(tables)
    latest: dict[str, Future] = {}
    started = []
    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        for t in tables:
            chain = BUILT_FROM.get(t, t)
            latest[chain] = pool.submit(inheritable_thread_target(spark)(run), t, latest.get(chain))
            started.append(latest[chain])
    return [f.result() for f in started]


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _written_rows(spark: SparkSession, root: str, layer: str, table: str) -> int:
    # The count of a table just written: a metadata-light scan of one column.
    return read_table(spark, root, layer, table).select(F.lit(1)).count()


def add_lineage(df: DataFrame, table: str, batch_id: str, ingested_at: _dt.datetime) -> DataFrame:
    """Add the five bronze lineage columns (constants of the run)."""
    return df.withColumns({
        "_source_table": F.lit(table),
        "_source_file": F.lit(f"{table}.csv"),
        "_batch_id": F.lit(batch_id),
        "_ingested_at": F.lit(_session.iso_text(ingested_at)),
        "_ingestion_date": F.lit(ingested_at.date().isoformat()),
    })


def ingest_bronze(spark: SparkSession, raw_root: str, root: str, tables=None, fmt: str = "parquet",
                  batch_id: str | None = None, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Land each raw extract unchanged as text, with lineage columns, as a bronze table.

    ``fmt`` is 'parquet' (``<raw_root>/<extract>.parquet``) or 'csv'
    (``<raw_root>/<table>.csv`` with a header).  Customers are partitioned by
    country, products by category and inventory by warehouse; a missing
    extract raises.  Returns ``source_table, source_file, rows_written``.
    """
    _session.prepare(spark)
    batch_id = batch_id or _session.new_batch_id()
    ingested_at = ingested_at or _session.run_timestamp()

    def build(table: str) -> tuple:
        if fmt == "csv":
            raw = scan_csv(spark, os.path.join(raw_root, f"{table}.csv"), table)
        else:
            raw = read_extract(spark, raw_root, table)
        write_table(add_lineage(raw, table, batch_id, ingested_at), root, "bronze", table,
                    BRONZE_PARTITIONS.get(table))
        return table, f"{table}.csv", _written_rows(spark, root, "bronze", table)

    rows = build_together(spark, tables or LAYER_TABLES["bronze"], build)
    return spark.createDataFrame(rows, "source_table string, source_file string, rows_written bigint")


def read_bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A bronze table with its text columns in file order (partition columns moved back in place)."""
    # With a stated schema a partition column stays text: 007 isn't read as 7.
    df = read_table(spark, root, "bronze", table)
    df = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in df.columns])).parquet(
        table_path(root, "bronze", table))
    extra = [c for c in df.columns if c not in RAW_COLUMNS[table]]
    return df.select(*[F.col(c).cast("string") for c in RAW_COLUMNS[table]], *extra)


def build_silver(spark: SparkSession, root: str, as_of, run_ts: _dt.datetime | None = None,
                 tables=None) -> DataFrame:
    """Build the seven silver tables from bronze; ``orders_enriched`` uses the customers just written."""
    _session.prepare(spark)
    run_ts = run_ts or _session.run_timestamp()
    stamp = F.lit(run_ts).cast("timestamp")
    builders = {
        "customers_clean": lambda: silver.customers_clean(read_bronze(spark, root, "customers"), as_of),
        "products_clean": lambda: silver.products_clean(read_bronze(spark, root, "products")),
        "orders_enriched": lambda: silver.orders_enriched(
            read_bronze(spark, root, "orders"), read_table(spark, root, "silver", "customers_clean"), as_of),
        "payments_validated": lambda: silver.payments_validated(read_bronze(spark, root, "payments")),
        "inventory_clean": lambda: silver.inventory_clean(read_bronze(spark, root, "inventory"), as_of),
        "clickstream_sessions": lambda: silver.clickstream_sessions(read_bronze(spark, root, "clickstream")),
        "shipments_enriched": lambda: silver.shipments_enriched(read_bronze(spark, root, "shipments")),
    }

    def build(name: str) -> tuple:
        df = silver.drop_bronze_lineage(builders[name]()).withColumn("_silver_processed_at", stamp)
        write_table(df, root, "silver", name)
        return name, _written_rows(spark, root, "silver", name)

    return _counts(spark, build_together(spark, tables or LAYER_TABLES["silver"], build))


def silver_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, "silver", t) for t in LAYER_TABLES["silver"]}


class BuiltOnUse(Mapping):
    """Named tables of which each is planned when it is first asked for."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders, self._built = builders, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def gold_marts(silver_table: Callable[[str], DataFrame], as_of, orders: str = "orders_enriched") -> BuiltOnUse:
    """The five marts over silver tables, which ``silver_table`` gives by name.

    ``orders`` names the table that feeds the marts that need no customer
    columns; ``orders_current`` has none.
    """
    s = silver_table
    return BuiltOnUse({
        "daily_revenue": lambda: gold.daily_revenue(s("orders_enriched"), s("payments_validated")),
        "customer_ltv": lambda: gold.customer_ltv(s(orders), s("payments_validated"), s("customers_clean"), as_of),
        "product_performance": lambda: gold.product_performance(s(orders), s("products_clean")),
        "inventory_health": lambda: gold.inventory_health(s("inventory_clean"), s("products_clean")),
        "fulfillment_kpis": lambda: gold.fulfillment_kpis(s("shipments_enriched"), s(orders)),
    })


def build_gold(spark: SparkSession, root: str, as_of, run_ts: _dt.datetime | None = None, tables=None) -> DataFrame:
    """Build the five gold marts from the silver tables as written."""
    _session.prepare(spark)
    run_ts = run_ts or _session.run_timestamp()
    marts = gold_marts(lambda t: read_table(spark, root, "silver", t), as_of)

    def build(name: str) -> tuple:
        write_table(marts[name].withColumn("_gold_updated_at", F.lit(run_ts).cast("timestamp")), root, "gold", name)
        return name, _written_rows(spark, root, "gold", name)

    return _counts(spark, build_together(spark, tables or LAYER_TABLES["gold"], build))


def _stamp_features(df: DataFrame, as_of, run_ts: _dt.datetime) -> DataFrame:
    return df.withColumns({
        "_feature_snapshot_date": F.lit(as_of).cast("date"),
        "_feature_created_at": F.lit(run_ts).cast("timestamp"),
    })


def build_features(spark: SparkSession, root: str, as_of, run_ts: _dt.datetime | None = None,
                   tables=None) -> DataFrame:
    """Build the feature tables for one snapshot date; order risk reads customer features as written."""
    _session.prepare(spark)
    run_ts = run_ts or _session.run_timestamp()
    s = silver_inputs(spark, root)
    builders = {
        "customer_features": lambda: feat.customer_features(
            s["customers_clean"], s["orders_enriched"], s["payments_validated"], s["clickstream_sessions"], as_of),
        "product_features": lambda: feat.product_features(
            s["products_clean"], s["orders_enriched"], s["inventory_clean"], as_of),
        "order_risk_features": lambda: feat.order_risk_features(
            s["orders_enriched"], s["payments_validated"],
            read_table(spark, root, "features", "customer_features"), as_of),
        "delivery_features": lambda: feat.delivery_features(s["shipments_enriched"], s["orders_enriched"]),
    }

    def build(name: str) -> tuple:
        write_table(_stamp_features(builders[name](), as_of, run_ts), root, "features", name)
        return name, _written_rows(spark, root, "features", name)

    return _counts(spark, build_together(spark, tables or LAYER_TABLES["features"], build))


def table_counts(spark: SparkSession, root: str, layer: str, tables) -> DataFrame:
    """``layer, table_name, row_count`` of written tables; -1 when a table cannot be read."""
    parts = []
    for t in tables:
        try:
            df = read_table(spark, root, layer, t).agg(F.count(F.lit(1)).alias("row_count"))
        except Exception:
            df = spark.range(1).select(F.lit(-1).cast("long").alias("row_count"))
        parts.append(df.select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_layers(spark: SparkSession, root: str) -> DataFrame:
    """Register every existing layer table as view ``<layer>__<table>`` and list them with row counts.

    The quality report is listed under gold.  Missing tables get no view.
    """
    candidates = [(layer, t) for layer, ts in LAYER_TABLES.items() for t in ts] + [("gold", "quality_report")]
    parts = []
    for layer, t in candidates:
        view = f"{layer}__{t}"
        df = _session.read_if_exists(spark, table_path(root, layer, t))
        if df is None:
            spark.catalog.dropTempView(view)  # one of another lake may still be there
            continue
        df.createOrReplaceTempView(view)
        parts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"))
    if not parts:
        return spark.createDataFrame([], "view_name string, layer string, table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(spark: SparkSession, view: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a registered layer view."""
    return spark.table(view).limit(n)



def materialize_layer(spark: SparkSession, root: str, layer: str, as_of, raw_root: str | None = None) -> DataFrame:
    """Build one layer under ``root`` from the layer below it (bronze needs ``raw_root``)."""
    if layer == "bronze":
        return ingest_bronze(spark, raw_root, root)
    builders = {"silver": build_silver, "gold": build_gold, "features": build_features}
    return builders[layer](spark, root, as_of)
