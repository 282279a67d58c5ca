import pytest
from pyspark.sql import functions as F

from cartlake.plans import jobs
from cartlake.sources.published import publish, read_published


def test_a_new_version_replaces_the_last_one_whole(spark):
    assert publish(spark.range(5), "gold", "numbers").count() == 5
    assert publish(spark.range(2), "gold", "numbers").count() == 2
    assert read_published(spark, "gold", "numbers").count() == 2


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    publish(spark.range(3), "gold", "kept")
    with pytest.raises(Exception, match="stops here"):
        publish(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stops here"))).alias("id")), "gold", "kept")
    assert read_published(spark, "gold", "kept").count() == 3


def test_marts_replace_their_published_table(spark, sf0001, sf001):
    jobs.inventory_health(spark, sf001)
    small = jobs.inventory_health(spark, sf0001)
    assert read_published(spark, "gold", "inventory_health").drop("_gold_updated_at").exceptAll(small).isEmpty()
