"""Incremental "latest version wins" upserts for Structured Streaming.

Each micro-batch of raw change rows (all text) is typed and written to a folder
of its own, and nothing that was written before is touched.  The current table
is read as the latest version per key over these folders.  A batch that is
replayed after a crash rewrites only its own folder, so no crash can lose or
double a row, and a batch costs what its own rows cost.

Reading grows with the number of versions kept, so `compact` now and then
merges all batches so far into one folder.  Readers turn to it when a marker,
written last, names it; until then they use the batches.  Older folders stay
for readers that have already begun.

The version kept per key is the one with the greatest ordering struct (parsed
stamp, then the raw columns as text), exactly as the batch silver operators
choose.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.parse import parse_timestamp
from cartlake.schemas import RAW_COLUMNS, raw_schema
from cartlake.session import read_if_exists


def version_order(table: str, stamp: str):
    """The ordering struct of a raw row: parsed stamp first, then the other raw columns as text."""
    cols = RAW_COLUMNS[table]
    return F.struct(parse_timestamp(F.col(stamp)).alias("stamp"), *[F.col(c) for c in cols[1:]])


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per key (the first column): the greatest version."""
    w = Window.partitionBy(versions.columns[0]).orderBy(F.col("_order").desc())
    return versions.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def write_batch(batch: DataFrame, batch_id: int, table: str, stamp: str, typer: Callable[[DataFrame], DataFrame],
                table_path: str) -> None:
    """Add one batch of raw change rows to the table at ``table_path``, replacing an earlier try of the same batch."""
    typed = typer(batch.withColumn("_order", version_order(table, stamp)))
    latest_versions(typed).write.mode("overwrite").parquet(f"{table_path}/batches/batch={batch_id}")


def _versions(spark: SparkSession, table_path: str) -> tuple[DataFrame, int]:
    """The stored versions that matter, with the last compacted batch (-1 before the first compaction)."""
    batches = spark.read.parquet(f"{table_path}/batches")
    markers = read_if_exists(spark, f"{table_path}/compactions")
    last = markers.orderBy(F.desc("upto"), "folder").first() if markers is not None else None
    if last is None:
        return batches.drop("batch"), -1
    newer = batches.where(F.col("batch") > last.upto).drop("batch")
    return spark.read.parquet(f"{table_path}/compacted/{last.folder}").unionByName(newer), last.upto


def stored_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """All stored versions that may be the current one of their key, with their ordering column."""
    return _versions(spark, table_path)[0]


def read_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table with its ordering column."""
    return latest_versions(stored_versions(spark, table_path))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: the latest version of every key."""
    return read_versions(spark, table_path).drop("_order")


def compact(spark: SparkSession, table_path: str) -> None:
    """Merge all batches so far, so that reading starts from one version per key again.

    Not to be run while a batch is being written.
    """
    upto = spark.read.parquet(f"{table_path}/batches").agg(F.max("batch").cast("long")).first()[0]
    folder = uuid.uuid4().hex
    read_versions(spark, table_path).write.parquet(f"{table_path}/compacted/{folder}")
    spark.createDataFrame([(upto, folder)], "upto long, folder string").coalesce(1).write.mode("append").parquet(
        f"{table_path}/compactions")


def run_upsert_stream(spark: SparkSession, input_dir: str, table: str, stamp: str,
                      typer: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      after_batch: Callable[[int], None] | None = None):
    """Start (or resume) the upsert stream over files arriving in ``input_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running until stopped.  ``after_batch`` is called with the
    number of each batch once it is stored, again if the batch is replayed.
    Returns the streaming query.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(input_dir).select(*RAW_COLUMNS[table])

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table, stamp, typer, table_path)
        if after_batch:
            after_batch(batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
