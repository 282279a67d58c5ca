"""Operators that keep a table's other columns keep them whatever they are called, and whatever is null."""

import pytest
from pyspark.sql import functions as F

from cartlake.llm import contamination, language, line_runs, mixing, pages, quality, simhash
from tests.llm.corpus import SCHEMA, documents, with_repeats

CLASHING = ("doc line lines n rank size target source_size copies taken fingerprint component_id start end version piece stats label node"
            " root spans words hash i a b item_id found part bucket lang_pred score deleted_runs id position pos gram copy").split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(with_repeats(documents(21, n=30)) + [(None, None, None, None, None, None)], SCHEMA).drop("copy")
    return rows.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])


def _check(found, docs, replaced=()):
    own = [c for c in CLASHING if c not in replaced]
    assert [c for c in docs.columns if c not in replaced and c not in found.columns] == []
    rows = found.select(*own).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(f"own {c}" for c in own)]


@pytest.mark.parametrize("name,apply,replaced", [
    ("line runs", lambda s, d: line_runs.delete_repeated_runs(d, 3), ["deleted_runs"]),
    ("near duplicates", lambda s, d: simhash.keep_one_of_each_group(d), []),
    ("benchmark passages", lambda s, d: contamination.remove_passages(d, s.createDataFrame([(1, "a b c the")], "item_id long, text string"), 4), []),
    ("mixture", lambda s, d: mixing.mix(d), ["copy"]),
    ("language", lambda s, d: language.identify_language(d, language.learn_profiles(d)), ["text", "lang_pred", "score"]),
    ("quality", lambda s, d: quality.score_quality(quality.measure(d), quality.train(quality.measure(d).withColumn("label", F.lit(1)))),
     ["text", "stats", "score"]),
    ("main text", lambda s, d: pages.extract_main_text(d.withColumnRenamed("text", "html")), ["html"]),
])
def test_other_columns_stay(spark, docs, name, apply, replaced):
    _check(apply(spark, docs), docs, replaced)
