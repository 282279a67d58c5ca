"""Dashboard analytics: the numbers behind each chart, as DataFrames.

Dashboard figures drop NULL group keys and show a sum over only NULL values
as 0.  Everything is computed by Spark; nothing loads a whole table into the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.functions.columns import NUMERIC_TYPES, clip
from cartlake.session import shared_dir
from cartlake.operators.reports import ALERT_STATUSES, HIGH_VALUE_TIERS

# Sort rank of lifetime-value tiers (unlisted tiers get -1).
TIER_RANKS = {"top": 4, "high": 3, "medium": 2, "low": 1, "no_purchase": 0}


def _sum0(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def _money_sum0(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("decimal(30,4)")), F.lit(0)).cast("double")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast: exactly one row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def executive_kpis(daily_revenue: DataFrame, customer_ltv: DataFrame, fulfillment_kpis: DataFrame) -> DataFrame:
    """One row of ten headline KPIs across revenue, customers, churn and delivery."""
    names = ["gross_revenue", "net_revenue", "total_orders", "avg_order_value", "total_discounts",
             "total_customers", "paying_customers", "churn_rate_pct", "on_time_rate_pct"]
    typed = {"total_orders": "long", "total_customers": "long", "paying_customers": "long"}

    def padded(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
        return df.agg(*[cols.get(n, F.lit(None)).cast(typed.get(n, "double")).alias(n) for n in names])

    revenue = padded(daily_revenue, {
        "gross_revenue": _money_sum0("gross_revenue"),
        "net_revenue": _money_sum0("net_revenue"),
        "total_orders": _sum0("total_orders"),
        "avg_order_value": F.avg("avg_order_value"),
        "total_discounts": _money_sum0("total_discounts"),
    })
    customers = padded(customer_ltv, {
        "total_customers": F.count(F.lit(1)),
        "paying_customers": F.count_if(F.col("total_orders") > 0),
        "churn_rate_pct": F.avg(F.col("is_churned").cast("int")) * 100.0,
    })
    delivery = padded(fulfillment_kpis, {"on_time_rate_pct": F.coalesce(F.avg("on_time_rate_pct"), F.lit(0.0))})
    row = _union([revenue, customers, delivery]).agg(*[F.max(n).alias(n) for n in names])
    gross = F.col("gross_revenue")
    return row.select(
        "gross_revenue", "net_revenue", "total_orders", "avg_order_value", "total_discounts",
        F.when(gross > 0, F.col("total_discounts") / gross * 100.0).otherwise(F.lit(0.0)).alias("discount_rate_pct"),
        "total_customers", "paying_customers", "churn_rate_pct", "on_time_rate_pct",
    )


def revenue_trend(daily_revenue: DataFrame) -> DataFrame:
    """Gross, net and discounts per day and per month."""
    dated = daily_revenue.where(F.col("order_date").isNotNull())

    def by(grain: str, fmt: str) -> DataFrame:
        return dated.groupBy(F.date_format("order_date", fmt).alias("period")).agg(
            _money_sum0("gross_revenue").alias("gross_revenue"),
            _money_sum0("net_revenue").alias("net_revenue"),
            _money_sum0("total_discounts").alias("total_discounts"),
        ).select(F.lit(grain).alias("grain"), "period", "gross_revenue", "net_revenue", "total_discounts")

    return by("day", "yyyy-MM-dd").unionByName(by("month", "yyyy-MM"))


def revenue_breakdown(daily_revenue: DataFrame) -> DataFrame:
    """Gross revenue and orders by channel, customer segment and weekend flag."""
    parts = []
    for dim in ["channel", "customer_segment", "is_weekend"]:
        parts.append(
            daily_revenue.where(F.col(dim).isNotNull())
            .groupBy(F.col(dim).cast("string").alias("value"))
            .agg(
                _money_sum0("gross_revenue").alias("gross_revenue"),
                _sum0("total_orders").cast("long").alias("total_orders"),
                (F.avg("discount_rate_pct") if dim == "channel" else F.lit(None).cast("double"))
                .alias("avg_discount_rate_pct"),
            )
            .select(F.lit(dim).alias("dimension"), "value", "gross_revenue", "total_orders", "avg_discount_rate_pct")
        )
    return _union(parts)


def customer_distribution(customer_ltv: DataFrame) -> DataFrame:
    """Customers per segment and per lifetime-value tier (with the tier's sort rank)."""
    rank = F.lit(-1)
    for tier_name, r in TIER_RANKS.items():
        rank = F.when(F.col("value") == tier_name, F.lit(r)).otherwise(rank)
    parts = []
    for dim in ["segment", "ltv_tier"]:
        counts = customer_ltv.where(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("value")).agg(
            F.count(F.lit(1)).alias("customers"))
        parts.append(counts.select(
            F.lit(dim).alias("dimension"), "value", "customers",
            (rank if dim == "ltv_tier" else F.lit(None)).cast("int").alias("tier_rank"),
        ))
    return _union(parts)


def high_value_churn_risk(customer_ltv: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` unchurned top/high-tier customers with no order for over 60 days (no upper bound)."""
    return (
        customer_ltv.where(
            F.col("ltv_tier").isin(HIGH_VALUE_TIERS)
            & (F.col("is_churned") == F.lit(False))
            & (F.coalesce(F.col("days_since_last_order"), F.lit(999)) > 60)
        )
        .select("customer_id", "full_name", "segment", "total_spend", "total_orders", "days_since_last_order",
                "ltv_tier")
        .orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def top_products_all_time(product_performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest attributed revenue over all months."""
    known = product_performance.where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & F.col("category").isNotNull())
    return (
        known.groupBy("product_id", "product_name", "category")
        .agg(_money_sum0("attributed_revenue").alias("attributed_revenue"))
        .orderBy(F.col("attributed_revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )


def product_revenue_breakdown(product_performance: DataFrame) -> DataFrame:
    """Attributed revenue by category, by margin bucket, and by month and category."""
    pp = product_performance

    def by(dim: str, month: Column, value: str) -> DataFrame:
        keyed = pp.where(F.col(value).isNotNull() & month.isNotNull())
        return keyed.groupBy(month.alias("year_month"), F.col(value).alias("value")).agg(
            _money_sum0("attributed_revenue").alias("attributed_revenue")
        ).select(F.lit(dim).alias("dimension"), "year_month", "value", "attributed_revenue")

    no_month = F.lit("").cast("string")
    parts = [
        by("category", no_month, "category"),
        by("margin_bucket", no_month, "margin_bucket"),
        by("month_category", F.col("year_month"), "category"),
    ]
    out = _union(parts)
    return out.withColumn("year_month", F.when(F.col("dimension") == "month_category", F.col("year_month")))


def inventory_breakdown(inventory_health: DataFrame) -> DataFrame:
    """Products per overall stock status and stock value per category."""
    parts = []
    for dim in ["overall_stock_status", "category"]:
        parts.append(
            inventory_health.where(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("value")).agg(
                F.count(F.lit(1)).alias("products"),
                _money_sum0("total_inventory_value").alias("total_inventory_value"),
            ).select(F.lit(dim).alias("dimension"), "value", "products", "total_inventory_value")
        )
    return _union(parts)


def stock_alerts(inventory_health: DataFrame, k: int = 30) -> DataFrame:
    """Count of products needing stock attention, active or not, with the first ``k`` of them."""
    alerts = inventory_health.where(F.col("overall_stock_status").isin(ALERT_STATUSES))
    first = alerts.select(
        "product_id", "product_name", "category", "overall_stock_status", "total_qty_available",
        "total_qty_on_hand", "warehouses_needing_reorder", "total_inventory_value",
    ).orderBy("overall_stock_status", "product_id").limit(k)
    count = alerts.agg(F.count(F.lit(1)).alias("alert_count"))
    return attach_scalars(first, count).select("alert_count", *first.columns)


def carrier_performance(fulfillment_kpis: DataFrame) -> DataFrame:
    """Per carrier: totals and a shipment-weighted on-time rate (1 place, halves to even)."""
    g = fulfillment_kpis.where(F.col("carrier").isNotNull()).groupBy("carrier").agg(
        _sum0("total_shipments").cast("long").alias("total_shipments"),
        _sum0("on_time_shipments").cast("long").alias("on_time_shipments"),
        _sum0("delayed_shipments").cast("long").alias("delayed_shipments"),
        F.avg("avg_transit_days").alias("avg_transit_days"),
    )
    rate = F.bround(F.try_divide(F.col("on_time_shipments") * 100.0, F.col("total_shipments").cast("double")), 1)
    return g.select("carrier", "total_shipments", "on_time_shipments", "delayed_shipments",
                    rate.alias("on_time_rate_pct"), "avg_transit_days")


def weekly_shipments(fulfillment_kpis: DataFrame) -> DataFrame:
    """Total, on-time and delayed shipments per week."""
    return fulfillment_kpis.where(F.col("week").isNotNull()).groupBy("week").agg(
        _sum0("total_shipments").cast("long").alias("total_shipments"),
        _sum0("on_time_shipments").cast("long").alias("on_time_shipments"),
        _sum0("delayed_shipments").cast("long").alias("delayed_shipments"),
    )


def label_rate(customer_features: DataFrame, order_risk_features: DataFrame,
               delivery_features: DataFrame) -> DataFrame:
    """Rows, positives and positive rate of each label, plus churn rate per segment."""
    def rate(df: DataFrame, label: str, by_segment: bool) -> DataFrame:
        positive = F.col(label).cast("int") == 1
        keyed = df.where(F.col("segment").isNotNull()) if by_segment else df
        seg = F.col("segment") if by_segment else F.lit(None).cast("string")
        return keyed.groupBy(seg.alias("segment")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(positive).alias("positives"),
            F.count(F.col(label)).alias("_labelled"),
        ).select(
            F.lit(label).alias("label"), "segment", "rows", "positives",
            F.when(F.col("_labelled") > 0, F.col("positives") / F.col("_labelled") * 100.0).alias("rate_pct"),
        )

    return _union([
        rate(customer_features, "is_churned", False),
        rate(order_risk_features, "is_anomaly", False),
        rate(delivery_features, "is_delayed", False),
        rate(customer_features, "is_churned", True),
    ])


def category_velocity(product_features: DataFrame) -> DataFrame:
    """Thirty-day ordered items per category, descending."""
    return (
        product_features.where(F.col("category").isNotNull()).groupBy("category")
        .agg(_sum0("orders_30d").cast("long").alias("orders_30d"))
        .orderBy(F.col("orders_30d").desc(), F.col("category").asc())
    )


def top_velocity_products(product_features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most ordered items in the last 30 days."""
    return (
        product_features.select("product_id", "product_name", "category", "orders_7d", "orders_30d", "orders_90d",
                                "velocity_trend_30_90", "days_of_supply")
        .orderBy(F.col("orders_30d").desc(), F.col("product_id").asc())
        .limit(k)
    )


def carrier_feature_rate(delivery_features: DataFrame) -> DataFrame:
    """Mean carrier on-time rate per encoded carrier."""
    return delivery_features.groupBy("carrier_encoded").agg(F.avg("carrier_ontime_rate").alias("carrier_ontime_rate"))


def histogram_values(df: DataFrame, preset: str, value: Column, bins: int, group: Column | None = None) -> DataFrame:
    """Rows ``preset, group, bins, x`` for one histogram; NULL values are dropped."""
    g = group.cast("string") if group is not None else F.lit(None).cast("string")
    return df.select(F.lit(preset).alias("preset"), g.alias("group"), F.lit(bins).alias("bins"),
                     value.cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))


def histogram(values: DataFrame) -> DataFrame:
    """Equal-width bins over each preset's [min, max]; bins hold lo <= x < hi, the last also max.

    The per-preset minimum and maximum are one row per preset, joined back by
    broadcast; counting is a plain grouped count.
    """
    stats = values.groupBy("preset").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    j = values.join(F.broadcast(stats), "preset")
    span = F.col("_hi") - F.col("_lo")
    near = F.floor((F.col("x") - F.col("_lo")) / span * F.col("bins")).cast("int") + 1
    # Rounding may put a value beside an edge one bin off: the edges decide.
    edge = lambda n: F.col("_lo") + n * (span / F.col("bins"))
    raw_bin = F.when(F.col("x") < edge(near - 1), near - 1).when(F.col("x") >= edge(near), near + 1).otherwise(near)
    bin_ = F.when(span == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(raw_bin, F.col("bins"))))
    counted = j.groupBy("preset", "group", bin_.alias("bin"), "bins", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / F.col("bins")
    return counted.select(
        "preset", "group", "bin",
        F.when(width == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(width == 0, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
        "count",
    )


def dashboard_histograms(customer_ltv: DataFrame, customer_features: DataFrame, product_features: DataFrame,
                         order_risk_features: DataFrame, delivery_features: DataFrame) -> DataFrame:
    """The dashboard's histogram presets."""
    values = _union([
        histogram_values(customer_ltv.where(F.col("total_orders") > 0), "buyer_spend", F.col("total_spend"), 50),
        histogram_values(customer_features, "spend_by_churn", F.col("total_spend"), 40, F.col("is_churned")),
        histogram_values(product_features, "days_of_supply", F.least(F.col("days_of_supply"), F.lit(200.0)), 40),
        histogram_values(order_risk_features, "amount_by_anomaly", F.col("total_amount"), 60, F.col("is_anomaly")),
        histogram_values(order_risk_features, "z_score", F.col("amount_z_score"), 60),
        histogram_values(order_risk_features, "payment_lag", clip(F.col("payment_lag_minutes"), 0.0, 500.0), 50),
        histogram_values(delivery_features.where(F.col("delay_days") > 0), "delay_days",
                         F.least(F.col("delay_days"), F.lit(30)), 30),
    ])
    return histogram(values)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def long_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every numeric value of every table as rows ``table_name, column_name, x`` (NULLs kept)."""
    parts = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _union(parts)


def _column_list(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, c) for t, df in tables.items() for c in numeric_columns(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def five_number_summary(tables: dict[str, DataFrame], partitions: int | None = None) -> DataFrame:
    """Exact min, quartiles, median and max of every numeric column, distributed.

    Quantiles interpolate linearly between the sorted values at positions
    floor and ceil of (n - 1) * p.  Values are first collapsed to (value,
    count) pairs, range-partitioned, and each partition's starting rank comes
    from a small per-partition total, so no task ever holds a whole column.
    """
    values = long_values(tables).where(F.col("x").isNotNull() & ~F.isnan("x"))
    spark = values.sparkSession
    shared_dir(spark)  # the checkpoint below goes to the cluster's shared folder
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy("table_name", "column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange(parts, "table_name", "column_name", "x").withColumn(
        "pid", F.spark_partition_id()).checkpoint()
    per_part = ranged.groupBy("table_name", "column_name", "pid").agg(F.sum("c").alias("part_total"))
    order_parts = Window.partitionBy("table_name", "column_name").orderBy("pid")
    offsets = per_part.select(
        "table_name", "column_name", "pid",
        (F.sum("part_total").over(order_parts) - F.col("part_total")).alias("offset"),
        F.sum("part_total").over(Window.partitionBy("table_name", "column_name")).alias("n"),
    )
    within = Window.partitionBy("table_name", "column_name", "pid").orderBy("x")
    ranked = ranged.join(F.broadcast(offsets), ["table_name", "column_name", "pid"]).select(
        "table_name", "column_name", "x", "n",
        (F.col("offset") + F.sum("c").over(within) - F.col("c")).alias("first_rank"),
        (F.col("offset") + F.sum("c").over(within)).alias("end_rank"),
    )
    wanted = []
    for name, p in QUANTILES.items():
        pos = (F.col("n") - 1) * p
        wanted += [(name, "lo", F.floor(pos)), (name, "hi", F.ceil(pos))]
    targets = []
    for name, side, rank in wanted:
        hit = (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
        targets.append(F.when(hit, F.struct(F.lit(name).alias("q"), F.lit(side).alias("side"))))
    picks = ranked.select(
        "table_name", "column_name", "x", "n",
        F.explode(F.filter(F.array(*targets), lambda t: t.isNotNull())).alias("t"),
    )
    per_q = picks.groupBy("table_name", "column_name", "n").agg(
        *[F.max(F.when((F.col("t.q") == q) & (F.col("t.side") == s), F.col("x"))).alias(f"{q}_{s}")
          for q in QUANTILES for s in ("lo", "hi")]
    )
    # Count and extremes come from the checkpointed value counts, not another scan of the tables.
    extremes = ranged.groupBy("table_name", "column_name").agg(
        F.sum("c").alias("_n"), F.min("x").alias("min"), F.max("x").alias("max"))
    out = _column_list(tables).join(extremes, ["table_name", "column_name"], "left").join(
        per_q, ["table_name", "column_name"], "left")
    cols = [
        "table_name", "column_name",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
        "min",
    ]
    for q, p in QUANTILES.items():
        pos = (F.col("n") - 1) * p
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{q}_lo"), F.col(f"{q}_hi")
        cols.append((lo + (hi - lo) * frac).alias(q))
    cols.append("max")
    return out.select(*cols)


def approx_five_number_summary(tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (mergeable sketches, rank error about 1/accuracy) with exact n, min and max."""
    values = long_values(tables).where(F.col("x").isNotNull() & ~F.isnan("x"))
    g = values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"), F.max("x").alias("max"),
    )
    out = _column_list(tables).join(g, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    )


SIMPLE_TYPES = {
    T.StringType: "string", T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double",
    T.BooleanType: "boolean", T.DateType: "date", T.TimestampType: "timestamp", T.FloatType: "float",
    T.ShortType: "smallint", T.ByteType: "tinyint", T.TimestampNTZType: "timestamp",
}


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of every table: type, NULL (or NaN) count and share, in column order.

    One aggregation per table counts every column at once.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f.name)
            missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
            aggs.append(F.count_if(missing).alias(f"_n{i}"))
        stats = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(SIMPLE_TYPES.get(type(f.dataType), f.dataType.simpleString())).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            ) for i, f in enumerate(fields)
        ])
        parts.append(stats.select(F.lit(name).alias("table_name"), "_rows", F.inline(rows)))
    out = _union(parts)
    return out.select(
        "table_name", "column_name", "data_type", "null_count",
        F.when(F.col("_rows") > 0, F.col("null_count") / F.col("_rows") * 100.0).otherwise(F.lit(0.0))
        .alias("null_pct"),
    )


def scatter_sample(customer_ltv: DataFrame, customer_features: DataFrame, n: int = 2000) -> DataFrame:
    """First ``n`` complete customer rows by id for the recency-spend and clicks-spend charts."""
    def sample(name: str, df: DataFrame, x: Column, y: Column, label: Column) -> DataFrame:
        return (
            df.select(F.lit(name).alias("sample"), "customer_id", x.cast("double").alias("x"),
                      y.cast("double").alias("y"), label.cast("string").alias("label"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("label").isNotNull())
            .orderBy("customer_id").limit(n)
        )

    return sample(
        "recency_spend", customer_ltv.where(F.col("total_orders") > 0),
        F.col("days_since_last_order"), F.col("total_spend"), F.col("ltv_tier"),
    ).unionByName(sample(
        "clicks_spend", customer_features, F.col("clicks_30d"), F.col("total_spend"), F.col("is_churned"),
    ))
