import os

import pytest

from cartlake.operators.rejects_sql import REJECTED_VALUES_SQL
from cartlake.plans import jobs
from cartlake.sources.published import read_published
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql_and_quarantines_rows(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    report = jobs.rejected_values(spark, source)
    assert_same(report, duck(source), REJECTED_VALUES_SQL)
    rows = read_published(spark, "quarantine", "shop_orders")
    raw = spark.read.parquet(f"{source}/shop_orders.parquet")
    kept = rows.drop("rejected_columns").select(*raw.columns)
    assert kept.count() > 0 and kept.exceptAll(raw).isEmpty()
    assert rows.selectExpr("sum(size(rejected_columns)) AS n").first().n == report.where("source_table = 'shop_orders'").groupBy().sum("row_count").first()[0]
