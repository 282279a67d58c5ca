import datetime as dt
import os

import numpy as np
import pytest

from cartlake.operators.drift import feature_drift
from cartlake.plans import jobs

BEFORE, AFTER = dt.date(2024, 6, 30), dt.date(2024, 12, 31)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_comparing_all_shares(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    found = {r.feature: r for r in jobs.feature_drift(spark, source).collect()}
    snapshots = jobs.customer_features_backfill(spark, source, [BEFORE, AFTER])
    assert found.keys() == {name for name, kind in snapshots.dtypes if kind in ("int", "bigint", "double")}
    rows = snapshots.collect()
    for name, r in found.items():
        a, b = (np.array([float(row[name]) for row in rows if row.snapshot_date == day and row[name] is not None]) for day in (BEFORE, AFTER))
        xs = np.unique(np.round(np.concatenate((a, b)), 6))
        shares = [np.searchsorted(np.sort(np.round(v, 6)), xs, side="right") / len(v) for v in (a, b)]
        assert tuple(r)[1:] == pytest.approx((a.mean(), b.mean(), np.abs(shares[0] - shares[1]).max()), rel=1e-9, abs=1e-12), name
    assert max(r.drift for r in found.values()) > 0


def test_a_date_without_rows_has_no_drift(spark):
    rows = spark.createDataFrame([(AFTER, 1, None), (AFTER, 2, None)], "snapshot_date date, x int, y double")
    assert sorted(map(tuple, feature_drift(rows, BEFORE, AFTER).collect())) == [("x", None, 1.5, None), ("y", None, None, None)]
    assert sorted(map(tuple, feature_drift(rows.limit(0), BEFORE, AFTER).collect())) == [("x", None, None, None), ("y", None, None, None)]
