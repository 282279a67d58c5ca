import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlake.operators import analytics
from cartlake.operators.silver_sql import AS_OF
from cartlake.plans import jobs


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return jobs._written_features(spark, sf001, AS_OF)


@pytest.fixture(scope="module")
def feats_pd(feats):
    return {name: df.toPandas() for name, df in feats.items()}


def numeric_values(pdf, col):
    v = pd.to_numeric(pdf[col], errors="coerce").astype(float)
    return np.sort(v[~np.isnan(v)].to_numpy())


def test_exact_five_number_summary_matches_linear_interpolation(feats, feats_pd):
    got = {(r.table_name, r.column_name): r for r in analytics.five_number_summary(feats).collect()}
    assert got
    for (table, col), r in got.items():
        v = numeric_values(feats_pd[table], col)
        assert r.n == len(v)
        if len(v) == 0:
            assert r.median is None
            continue
        want = np.percentile(v, [0, 25, 50, 75, 100])
        for g, w in zip([r.min, r.q1, r.median, r.q3, r.max], want):
            assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (table, col, g, w)


def test_exact_quantiles_with_a_hot_value_and_small_partitions(spark):
    # One value holds a third of the rows; tiny range partitions still give exact ranks.
    values = [7.0] * 300 + [float(i) for i in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = analytics.five_number_summary({"t": df}, partitions=16).collect()[0]
    want = np.percentile(np.array(values), [0, 25, 50, 75, 100])
    assert [r.min, r.q1, r.median, r.q3, r.max] == pytest.approx(list(want))


@pytest.mark.parametrize("n", [1, 3, 7, 1999, 2000, 2003, 50000])
def test_exact_quantiles_at_every_size(spark, n):
    rng = np.random.default_rng(n)
    values = {"spread": rng.normal(size=n), "tied": np.floor(rng.exponential(3, n)), "gaps": rng.integers(0, 3, n) * 1e6 + rng.random(n)}
    df = spark.createDataFrame(list(zip(*(v.tolist() for v in values.values()))), "spread double, tied double, gaps double").repartition(5)
    for r in analytics.five_number_summary({"t": df}).collect():
        want = np.percentile(values[r.column_name], [0, 25, 50, 75, 100])
        assert [r.n, r.min, r.q1, r.median, r.q3, r.max] == pytest.approx([n, *want], rel=1e-12)


def test_approx_quartiles_within_rank_tolerance(feats, feats_pd):
    for r in analytics.approx_five_number_summary(feats).collect():
        v = numeric_values(feats_pd[r.table_name], r.column_name)
        assert r.n == len(v)
        if len(v) == 0:
            continue
        assert (r.min, r.max) == (v[0], v[-1])
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            target = p * len(v)
            assert q in v and (lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v)), (r.column_name, p)


def test_histogram_matches_brute_force(spark):
    xs = [0.0, 1.0, 2.5, 2.5, 10.0, None]
    df = spark.createDataFrame([(x, "true" if i % 2 else "false") for i, x in enumerate(xs)], "x double, g string")
    values = analytics.histogram_values(df, "p", F.col("x"), 4, F.col("g")).unionByName(
        analytics.histogram_values(df.where(F.col("x") == 2.5), "flat", F.col("x"), 3))
    got = {(r.preset, r.group, r.bin): (r.lo, r.hi, r["count"]) for r in analytics.histogram(values).collect()}
    assert got[("p", "false", 1)] == (0.0, 2.5, 1)
    assert got[("p", "true", 1)] == (0.0, 2.5, 1)
    assert got[("p", "false", 2)] == (2.5, 5.0, 1)
    assert got[("p", "true", 2)] == (2.5, 5.0, 1)
    assert got[("p", "false", 4)] == (7.5, 10.0, 1)
    assert got[("flat", None, 1)] == (2.5, 2.5, 2)
    assert sum(c for *_, c in got.values()) == 7


def test_dashboard_histograms_count_every_value(spark, sf001, feats, feats_pd):
    hist = jobs.histogram(spark, sf001, AS_OF)
    totals = {r.preset: r.total for r in hist.groupBy("preset").agg(F.sum("count").alias("total")).collect()}
    assert totals["z_score"] == len(numeric_values(feats_pd["order_risk_features"], "amount_z_score"))
    delays = feats_pd["delivery_features"]["delay_days"]
    assert totals["delay_days"] == int((delays > 0).sum())
    bins = {r.preset: r.top for r in hist.groupBy("preset").agg(F.max("bin").alias("top")).collect()}
    assert bins["buyer_spend"] <= 50 and bins["z_score"] <= 60


def test_column_profile_matches_pandas(feats, feats_pd):
    prof = analytics.column_profile({"customer_features": feats["customer_features"]}).collect()
    pdf = feats_pd["customer_features"]
    assert [r.column_name for r in prof] == list(pdf.columns)
    for r in prof:
        assert r.null_count == int(pdf[r.column_name].isna().sum())
        assert r.null_pct == pytest.approx(r.null_count / len(pdf) * 100)


def test_label_rates(feats, feats_pd):
    got = {(r.label, r.segment): r for r in analytics.label_rate(
        feats["customer_features"], feats["order_risk_features"], feats["delivery_features"]).collect()}
    cf = feats_pd["customer_features"]
    churn = got[("is_churned", None)]
    assert churn.rows == len(cf)
    labelled = cf["is_churned"].dropna()
    assert churn.positives == int(labelled.astype(bool).sum())
    assert churn.rate_pct == pytest.approx(labelled.astype(bool).mean() * 100)
    for seg, grp in cf.dropna(subset=["segment"]).groupby("segment"):
        assert got[("is_churned", seg)].rows == len(grp)
    d = got[("is_delayed", None)]
    assert d.positives == int((feats_pd["delivery_features"]["is_delayed"] == 1).sum())


def test_scatter_samples_are_complete_and_ordered(spark, sf001):
    rows = jobs.scatter_sample(spark, sf001, AS_OF, n=50).collect()
    for name in ("recency_spend", "clicks_spend"):
        ids = [r.customer_id for r in rows if r.sample == name]
        assert ids == sorted(ids) and 0 < len(ids) <= 50
    assert all(r.x is not None and r.y is not None and r.label is not None for r in rows)


def test_customer_distribution_and_kpis(spark, sf001):
    from cartlake.plans.inputs import Sources

    m = jobs.marts(Sources(spark, sf001, AS_OF))
    ltv = m["customer_ltv"].toPandas()
    dist = {(r.dimension, r.value): r for r in analytics.customer_distribution(m["customer_ltv"]).collect()}
    for tier, n in ltv["ltv_tier"].value_counts().items():
        assert dist[("ltv_tier", tier)].customers == n
    assert dist[("ltv_tier", "top")].tier_rank == 4 if ("ltv_tier", "top") in dist else True
    kpi = analytics.executive_kpis(m["daily_revenue"], m["customer_ltv"], m["fulfillment_kpis"]).collect()[0]
    dr = m["daily_revenue"].toPandas()
    assert kpi.gross_revenue == pytest.approx(dr["gross_revenue"].sum())
    assert kpi.total_orders == dr["total_orders"].sum()
    assert kpi.total_customers == len(ltv)
    assert kpi.paying_customers == int((ltv["total_orders"] > 0).sum())
