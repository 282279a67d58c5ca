"""Prepare a training corpus: from raw documents to a mix of clean, distinct texts.

Each stage is a function of (spark, docs, sf_dir) and works on all documents that
the one before it kept.  The stages are written as Parquet in between, so a lost
executor never costs more than one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import contamination, language, line_runs, mixing, simhash
from cartlake.session import prepare, shared_dir


def _sized(docs: DataFrame) -> DataFrame:
    """n_chars as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those without text or letters, and name the language of those that lack one."""
    profiles = language.learn_profiles(docs)
    rows = docs.select(F.struct("*").alias("doc"), "text")
    told = language.identify_language(rows, profiles).where(F.col("lang_pred") != language.UNDETERMINED)
    return told.select("doc.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and documents of which nothing else is left."""
    left = line_runs.delete_repeated_runs(docs)
    return _sized(left.where(F.col("deleted_runs").isNull() | (F.trim("text") != "")).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one_of_each_group(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop documents that consist mostly of them."""
    return _sized(contamination.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source to its target size; a document taken twice has two rows, told apart by `copy`."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("line dedup", distinct_lines),
    ("near duplicates", distinct_documents),
    ("decontamination", no_benchmark_passages),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents in `sf_dir`; each is written to the shared folder and read again."""
    folder = f"{shared_dir(prepare(spark))}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
