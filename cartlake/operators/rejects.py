"""Raw values that cleaning can't read: the rows that hold them, and how often each value occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.parse import parse_bool, parse_date, parse_double, parse_int, parse_timestamp

PARSERS = {"date": parse_date, "timestamp": parse_timestamp, "double": parse_double, "int": parse_int, "boolean": parse_bool}


def typed_columns(raw: DataFrame, cleaned: StructType) -> dict[str, str]:
    """Raw columns that the cleaned table has with another type than text, and that type."""
    types = {f.name: f.dataType.simpleString() for f in cleaned.fields}
    return {c: types[c] for c in raw.columns if types.get(c) in PARSERS}


def rows_with_rejects(raw: DataFrame, cleaned: StructType) -> DataFrame:
    """Raw rows, unchanged, with at least one value that can't be read; ``rejected_columns`` names the columns concerned.

    NULL, empty text and spaces aren't values.  Nor are values rejected that can
    be read and are only then replaced by a rule.
    """
    unread = [F.when((F.trim(c) != "") & PARSERS[kind](c).isNull(), F.lit(c)) for c, kind in typed_columns(raw, cleaned).items()]
    return raw.withColumn("rejected_columns", F.array_compact(F.array(*unread))).where(F.size("rejected_columns") > 0)


def rejected_values(quarantined: DataFrame, cleaned: StructType, source: str) -> DataFrame:
    """How many rows hold each rejected value, per column."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in typed_columns(quarantined, cleaned)))
    held = F.filter(pairs, lambda p: F.array_contains("rejected_columns", p["column_name"]))
    return quarantined.select(F.lit(source).alias("source_table"), F.inline(held)).groupBy("source_table", "column_name", "value").agg(
        F.count("*").alias("row_count"))
