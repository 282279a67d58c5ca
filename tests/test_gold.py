import pytest

from cartlake.operators.gold_sql import GOLD_SQL
from cartlake.operators.silver_sql import AS_OF
from cartlake.plans import jobs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", list(GOLD_SQL))
def test_gold_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001, AS_OF)
    assert_same(df, con, GOLD_SQL[name])
