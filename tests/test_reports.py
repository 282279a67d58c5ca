import pytest

from cartlake.operators.reports_sql import REPORTS_SQL
from cartlake.operators.silver_sql import AS_OF
from cartlake.plans import jobs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


# A mean of per-row means: the engines add the doubles in different orders.
LAST_BIT_TOLERANT = {"carrier_performance": 15}


@pytest.mark.parametrize("name", list(REPORTS_SQL))
def test_report_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001, AS_OF)
    assert_same(df, con, REPORTS_SQL[name], digits=LAST_BIT_TOLERANT.get(name, 17))
