"""The operators applied to a folder of tables (<name>.parquet), with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import contamination, hamming, language, line_runs, markov, mixing, pages, phrases, pii, quality, simhash, substrings
from cartlake.session import prepare

#: Score from which a document counts as good.
GOOD_FROM = 0.7
NEIGHBOURS = 10
#: One row in so many asks for its neighbours.
ASKS = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document: counts and a digest of those that pass their check, and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    checked = F.filter("found", lambda s: s["checked"])
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    count = lambda kind: F.size(F.filter(checked, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), _digest(written(checked)).alias("base_sha256"), F.array_join(written(F.col("found")), ",").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    stats = quality.measure(_table(spark, folder, "documents").select("doc_id", _held_out().alias("held_out"), "text"))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(stats.where(~F.col("held_out")).join(labels, "doc_id"))
    return quality.score_quality(stats, model).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten words of a benchmark item, and in which items."""
    found = contamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = contamination.covered_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _digest(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words and more that occur more than once."""
    found = substrings.remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", _held_out().alias("held_out"), "text", "lang")
    return language.identify_language(docs.drop("lang"), language.learn_profiles(docs.where(~F.col("held_out"))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = pages.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows, by Hamming distance of sign codes, of every embedding whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return hamming.nearest_codes(vectors, vectors.where(F.col("id") % ASKS == 0), NEIGHBOURS)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or an earlier part of it, has too."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    runs = F.coalesce("deleted_runs", F.array().cast("array<struct<first: int, last: int>>"))
    return line_runs.delete_repeated_runs(docs).select("doc_id", "text", runs.alias("deleted_runs"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of the sources by weight takes."""
    sizes = mixing.measure(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixing.systematic_copies(sizes, mixing.mixture_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words of each language that occur far more often than their parts suggest."""
    return phrases.collocations(_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 likelihood of every document under a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return markov.score_texts(_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text"))
