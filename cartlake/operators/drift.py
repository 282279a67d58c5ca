"""How far the values of a table have moved between two snapshots."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.session import prepare, shared_dir

#: Values are compared after rounding to so many decimal places.
PLACES = 6


def feature_drift(snapshots: DataFrame, before: _dt.date, after: _dt.date) -> DataFrame:
    """Means of every numeric column at two dates of `snapshots` (snapshot_date), and the greatest difference between its distributions.

    drift is the largest difference, over all values, between the shares of rows
    with that value or less: 0 for equal distributions, 1 for ones that don't
    overlap.  NULLs are left out.  A date without values has no mean, and there
    is no drift then.  Rows are counted by value first and the counts ordered in
    ranges of values, so no task holds a whole column.
    """
    spark = prepare(snapshots.sparkSession)
    shared_dir(spark)
    names = [f.name for f in snapshots.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]
    values = snapshots.select("snapshot_date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in names]))).where("value IS NOT NULL")
    dates = {"before": F.col("snapshot_date") == F.lit(before), "after": F.col("snapshot_date") == F.lit(after)}
    sums = [f"{what}_{date}" for date in dates for what in ("n", "total")]
    counts = values.groupBy("feature", F.round("value", PLACES).alias("x")).agg(*[
        c for date, at in dates.items() for c in (F.count_if(at).alias(f"n_{date}"), F.sum(F.when(at, F.col("value")).otherwise(0.0)).alias(f"total_{date}"))])
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.repartitionByRange(ranges, "feature", "x").withColumn("range", F.spark_partition_id()).checkpoint()

    in_order, whole = Window.partitionBy("feature").orderBy("range"), Window.partitionBy("feature")
    starts = counts.groupBy("feature", "range").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "feature", "range", *[(F.sum(f"n_{date}").over(in_order) - F.col(f"n_{date}")).alias(f"start_{date}") for date in dates],
        *[F.sum(c).over(whole).alias(f"all_{c}") for c in sums])
    within = Window.partitionBy("feature", "range").orderBy("x")

    def share(date: str):
        return F.try_divide(F.col(f"start_{date}") + F.sum(f"n_{date}").over(within), F.col(f"all_n_{date}"))

    gaps = counts.join(starts, ["feature", "range"]).withColumn("gap", F.abs(share("before") - share("after")))
    found = gaps.groupBy("feature").agg(
        *[F.max(F.try_divide(f"all_total_{date}", f"all_n_{date}")).alias(f"mean_{date}") for date in dates], F.max("gap").alias("drift"))
    return spark.createDataFrame([(name,) for name in names], "feature string").join(found, "feature", "left")
