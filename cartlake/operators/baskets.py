"""Products that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import split_items
from cartlake.operators.gold import ACTIVE_STATUSES
from cartlake.session import prepare, shared_dir

#: A set counts as frequent in one of so many baskets, and in at least MIN_BASKETS.
ONE_BASKET_IN = 10_000
MIN_BASKETS = 2
#: Products in baskets, repeats counted, from which one task builds its share of the prefix tree.
SHARE = 100_000


def frequent_baskets(orders: DataFrame) -> DataFrame:
    """Sets of two or more products that are often in one order, with support and lift.

    A basket holds the different products of a confirmed, shipped or delivered
    order.  The search shares baskets out by their rarest products, so each task
    only holds the part of the prefix tree that its products need; there are as
    many shares as the baskets' sizes ask for.
    """
    shared_dir(prepare(orders.sparkSession))
    baskets = orders.where(F.col("status").isin(ACTIVE_STATUSES)).select(
        F.array_distinct(F.filter(split_items("product_ids"), lambda item: item != "")).alias("items")).where(F.size("items") > 0).checkpoint()
    n, size = baskets.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("items")), F.lit(0))).first()
    shares = max(orders.sparkSession.sparkContext.defaultParallelism, -(-size // SHARE))
    least = max(MIN_BASKETS, -(-n // ONE_BASKET_IN))
    # Half a basket less, so that rounding can't raise the number of baskets needed.
    search = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)), numPartitions=shares)
    found = search.fit(baskets.repartition(shares)).freqItemsets.checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), "|").alias("products"), "items", F.col("freq").alias("baskets"))
    return sets.select("products", "baskets", F.explode("items").alias("item")).join(single, "item").groupBy("products", "baskets").agg(
        F.product("share").alias("chance")).select("products", "baskets", (F.col("baskets") / n).alias("support"), (F.col("baskets") / n / F.col("chance")).alias("lift"))
