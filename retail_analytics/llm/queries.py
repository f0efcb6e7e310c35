"""The operators of this package over a folder of tables, one result row a document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm import (
    decontamination, extraction, filter_audit, language_model, mixing, neardup, neighbours, quality, secrets, spelling, substrings,
    suffixes, warc,
)
from retail_analytics.llm.tables import load, text_bytes


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's lines and repetition, and whether it is kept."""
    documents = load(spark, tables_dir, "documents").select("doc_id", text_bytes().alias("text_bytes"))
    return quality.judge(documents).drop("clean_text")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that occur in each document, and whether they contaminate it."""
    documents = load(spark, tables_dir, "documents").select("doc_id", text_bytes().alias("text_bytes"))
    found = decontamination.find_passages(documents, load(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mixture of the sources takes from each document."""
    mixed = mixing.mix(load(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.find_secrets(load(spark, tables_dir, "documents").select("doc_id", "text"))
    n_base = len(secrets.BASE_RULES)
    base = F.filter("secret_spans", lambda s: s["rule"] < n_base)
    of_rule = lambda n: F.size(F.filter("secret_spans", lambda s: s["rule"] == n)).cast("long")
    return found.select(
        "doc_id", of_rule(0).alias("n_assign"), of_rule(1).alias("n_access"), of_rule(2).alias("n_hex"),
        F.sha2(secrets.described(base), 256).alias("base_sha256"),
        secrets.described(F.col("secret_spans")).alias("spans"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages' records as read back from archives written for this call."""
    records = warc.archive(load(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each page."""
    return extraction.extract(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of two words."""
    return neardup.find_groups(load(spark, tables_dir, "documents"), length=2, similarity=0.8)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return substrings.passage_digests(load(spark, tables_dir, "documents"), length=20)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return suffixes.remove_repeats(load(spark, tables_dir, "documents"), length=100)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of all documents."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return language_model.score(load(spark, tables_dir, "documents"), fold == 1)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words one edit apart and the common form of each, with slips planted in one of 199 words of a document."""
    words = spelling.count_words(load(spark, tables_dir, "documents"), slip_every=199)
    return spelling.group_variants(words)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each order in which they may run, per source."""
    audited = filter_audit.audit(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    return audited.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
