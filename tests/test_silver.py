import datetime as dt
import re

import pytest

from cartlake.operators.silver_sql import AS_OF, SILVER_SQL
from cartlake.plans.inputs import Sources
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return Sources(spark, sf001, AS_OF)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", list(SILVER_SQL))
def test_silver_matches_reference_sql(sources, con, name):
    assert_same(sources.silver(name), con, SILVER_SQL[name])


@pytest.mark.parametrize("name,key", [
    ("customers_clean", "customer_id"), ("products_clean", "product_id"), ("orders_enriched", "order_id"),
    ("payments_validated", "payment_id"), ("inventory_clean", "inventory_id"),
    ("clickstream_sessions", "event_id"), ("shipments_enriched", "shipment_id"),
])
def test_silver_keys_unique(sources, name, key):
    df = sources.silver(name)
    assert df.count() == df.select(key).distinct().count()


def test_only_texts_of_the_exact_form_are_read(spark):
    from cartlake.functions import parse

    def number(text):
        found = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(" "))
        return int(found[1]) if found and abs(int(found[1])) < 1 << 31 else None

    def moment(text, form, pattern):
        try:
            return str(dt.datetime.strptime(text, pattern)) if re.fullmatch(form, text) else None
        except ValueError:
            return None

    days = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-04-31", "2024-00-10", "2024-1-1", "1582-10-04"]
    texts = [d + end for d in days for end in ("", " ", "\n", "Z", "T00:00:00", "T23:59:59", "T24:00:00", "T12:60:00", "T12:00:00\n", "T12:00:00Z", "T12:00")]
    texts += ["", " 12 ", "12.5", "-3.", "+7", ".5", "1,000", "3000000000", "12a", "1.2.3", "--1"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse.parse_int("t"), parse.parse_date("t").cast("string"), parse.parse_timestamp("t").cast("string")).collect()
    for text, whole, day, time in found:
        expected = moment(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
        assert (whole, day) == (number(text), expected and expected[:10]), text
        assert time == moment(text, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"), text
