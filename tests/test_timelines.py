import datetime as dt
import math
import os
from itertools import combinations

import numpy as np
import pytest

from cartlake.operators import timelines
from cartlake.operators.timelines_sql import TIMELINES_SQL
from cartlake.plans import jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", list(TIMELINES_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    source = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, source), duck(source), TIMELINES_SQL[name], digits=12)


def test_levels_equal_a_search_of_all_cuts():
    rng = np.random.default_rng(2)
    for trial in range(30):
        y = np.repeat(rng.choice([0.0, 1.0, 4.0], 4), rng.integers(4, 10, 4)) + rng.choice([0, 0.5]) * rng.normal(size=1)
        y = y + (rng.normal(size=len(y)) * 0.3 if trial % 2 else 0)
        penalty = float(rng.choice([0.0, 0.2, 3.0]))
        options = []
        for k in range(len(y) // 7):
            for cuts in combinations(range(7, len(y) - 6), k):
                edges = [0, *cuts, len(y)]
                if all(b - a >= 7 for a, b in zip(edges, edges[1:])):
                    cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * k
                    options.append((round(cost, 7), k, list(cuts)))
        assert timelines._levels(y, penalty) == min(options)[2]


def test_revenue_shifts_of_made_up_orders(spark):
    """One channel doubles its revenue in March, one is steady, and one sells too rarely to tell."""
    first = dt.date(2024, 1, 1)
    rows = []
    for day in range(121):
        date = first + dt.timedelta(days=day)
        rows += [("web", date, (100.0 if day < 60 else 900.0) + day % 3), ("app", date, 50.0 + day % 3)] + ([("shop", date, 10.0 ** (day % 4))] if day % 3 == 0 else [])
    orders = spark.createDataFrame([(str(i), "shipped", *r) for i, r in enumerate(rows)],
                                   "order_id string, status string, channel string, order_date date, total_amount double")
    payments = orders.selectExpr("order_id", "'success' AS payment_status")
    (shift,) = timelines.revenue_shifts(orders, payments, first, dt.date(2024, 4, 30)).collect()
    assert (shift.channel, shift.shift_date) == ("web", dt.date(2024, 3, 1))
    assert math.isclose(shift.revenue_before, 101) and math.isclose(shift.revenue_after, 901, rel_tol=1e-3)
    assert timelines.revenue_shifts(orders.limit(0), payments, first, first).count() == 0
