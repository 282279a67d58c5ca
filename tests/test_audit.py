import datetime as dt

import pytest
from cartlake.operators.audit_sql import AUDIT_SQL
from cartlake.plans import jobs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


MAY_BE_EMPTY = {"failed_steps", "quality_failures"}


@pytest.mark.parametrize("name", list(AUDIT_SQL))
def test_audit_query_matches_reference_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, AUDIT_SQL[name], allow_empty=name in MAY_BE_EMPTY)


@pytest.mark.parametrize("name", list(AUDIT_SQL))
def test_audit_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), AUDIT_SQL[name],
                allow_empty=name in MAY_BE_EMPTY)


@pytest.mark.parametrize("name", ["failed_steps", "quality_failures", "run_summary"])
def test_failure_queries_on_a_log_with_failures(spark, data_root, name):
    folder = f"{data_root}/sf0.1"
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), AUDIT_SQL[name])
