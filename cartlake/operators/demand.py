"""Forecast how many items of every product are ordered in the next thirty days.

A ridge regression on a product's sales in past periods of thirty days, times a
season that all products share.  Its training rows look back from earlier dates:
each has a product's sales up to then, and the thirty days that followed.  Sales
are whole numbers, so the sums behind the fit are exact and the same sales always
give the same model.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import date_value
from cartlake.operators.gold import ACTIVE_STATUSES, order_items

PERIOD_DAYS = 30
YEAR = 12
#: The model sees the sales of the last 1, 3, 6 and 12 periods.
LOOKBACKS = (1, 3, 6, YEAR)
#: Dates one period apart: the day of the forecast and the earlier ones that the model learns from.
DATES = 9
#: Pull of the weights towards zero, in units of a training row's mean square.
RIDGE = 1e-3


def period_sales(products: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """``product_id, sold``: items sold of every product per period, the one that ends on ``as_of`` first.

    ``orders`` must hold only what was known on that day.
    """
    day = date_value(as_of)
    items = order_items(orders.where(F.col("order_date") <= day), ACTIVE_STATUSES, "order_date")
    period = F.floor(F.datediff(day, "order_date") / PERIOD_DAYS)
    periods = range(DATES + YEAR)
    sold = items.groupBy("product_id").agg(F.array(*[F.count_if(period == p) for p in periods]).alias("sold"))
    never = F.array(*[F.lit(0).cast("long") for _ in periods])
    return products.select("product_id").join(sold, "product_id", "left").select("product_id", F.coalesce("sold", never).alias("sold"))


def _inputs(first: Column) -> list[Column]:
    """What the model sees of a product when ``first`` is the number of the latest known period."""
    return [F.lit(1).cast("long"), *[F.aggregate(F.slice("sold", first + 1, n), F.lit(0).cast("long"), lambda a, b: a + b) for n in LOOKBACKS]]


def seasons(sales: DataFrame) -> list[float]:
    """How the period after each date compares with a usual one, by last year's sales of all products; the latest date first.

    Dates less than a year after the first sale are left out, except the two latest.
    """
    totals = [int(n or 0) for n in sales.agg(*[F.sum(F.get("sold", F.lit(p))) for p in range(DATES + YEAR)]).first()]
    oldest = max((p for p, n in enumerate(totals) if n), default=0)
    dates = range(min(DATES, max(2, oldest - YEAR + 1)))
    return [YEAR * totals[d + YEAR - 1] / sum(totals[d:d + YEAR]) if totals[d + YEAR - 1] else 1.0 for d in dates]


def fit(sales: DataFrame, season: list[float]) -> np.ndarray:
    """Weights of the inputs, learned on all dates but the latest; only sums of their products reach the driver."""
    dates = F.explode(F.sequence(F.lit(1), F.lit(len(season) - 1))).alias("first")
    rows = sales.select("sold", dates).select("first", F.array(*_inputs(F.col("first")), F.get("sold", F.col("first") - 1)).alias("x"))
    n = len(LOOKBACKS) + 2
    pairs = list(combinations_with_replacement(range(n), 2))
    sums = rows.groupBy("first").agg(F.array(*[
        F.sum(F.get("x", F.lit(i)).cast("decimal(15,0)") * F.get("x", F.lit(j))) for i, j in pairs]).alias("sums"))
    moments = np.zeros((n, n))
    for first, values in sorted(map(tuple, sums.collect())):
        factor = [season[first]] * (n - 1) + [1.0]
        for (i, j), value in zip(pairs, values):
            moments[i, j] += float(value) * factor[i] * factor[j]
    a, b = moments[:-1, :-1], moments[:-1, -1]
    a = a + np.triu(a, 1).T
    scale = np.sqrt(np.maximum(a.diagonal(), 1))
    return np.linalg.solve(a / np.outer(scale, scale) + RIDGE * np.eye(n - 1), b / scale) / scale


def forecast_demand(sales: DataFrame) -> DataFrame:
    """``product_id, forecast_30d``: items expected in the thirty days after the sales known, at least 0.

    ``sales`` is what ``period_sales`` returns; it is read three times, so pass
    it as written.  Every product gets a forecast; without any sales it is 0.
    """
    season = seasons(sales)
    weights = [float(w) * season[0] for w in fit(sales, season)]
    expected = sum((w * x for w, x in zip(weights, _inputs(F.lit(0)))), F.lit(0.0))
    return sales.select("product_id", F.greatest(expected, F.lit(0.0)).alias("forecast_30d"))
