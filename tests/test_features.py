import pytest

from cartlake.operators.features_sql import FEATURES_SQL
from cartlake.operators.silver_sql import AS_OF
from cartlake.plans import jobs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", list(FEATURES_SQL))
def test_features_match_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001, AS_OF)
    assert_same(df, con, FEATURES_SQL[name])


def test_lookback_counts_never_shrink(spark, sf001):
    from pyspark.sql import functions as F

    df = jobs.customer_features(spark, sf001, AS_OF)
    bad = df.where((F.col("orders_7d") > F.col("orders_30d")) | (F.col("orders_30d") > F.col("orders_90d"))
                   | (F.col("orders_90d") > F.col("orders_180d")) | (F.col("orders_180d") > F.col("total_orders")))
    assert bad.count() == 0
    assert df.count() == df.select("customer_id").distinct().count()
