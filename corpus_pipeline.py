"""From raw documents to a training mixture, in stages.

Each stage takes what the one before it kept and returns documents with the same columns;
the last adds ``copy``, the number of each copy of a document. Texts that a stage alters get
a new ``n_chars``. NULL and empty texts leave in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm import decontamination, mixing, neardup, quality, secrets
from retail_analytics.llm.tables import load, numbered, text_bytes, written


def _packed(docs: DataFrame) -> DataFrame:
    """The text's bytes beside a ``document`` of all other columns, whatever their names."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document"), text_bytes().alias("text_bytes"))


def _documents(rows: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """Documents with ``columns`` again, from ``document`` and a new text."""
    rows = rows.select("document", text.alias("text"))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[made.get(c, F.col("document")[c]).alias(c) for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and the documents that fail or lose too much."""
    judged = quality.judge(_packed(docs), with_text=True).where("kept")
    return _documents(judged, F.col("clean_text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that of the smallest id that no other row has.

    Rows that lack an id or share it are numbered after the largest id, so that each is compared and
    kept or dropped by itself.
    """
    repeated = written(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("of_doc")), "repeated")
    single = docs.where(docs["doc_id"].isNotNull()).join(repeated, docs["doc_id"] == F.col("of_doc"), "left_anti")
    shared = numbered(docs.join(repeated, docs["doc_id"] == F.col("of_doc"), "left").where(docs["doc_id"].isNull() | F.col("of_doc").isNotNull()).select(*[docs[c] for c in docs.columns]))
    largest = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    number = (F.col("row") + 1 + F.lit(largest)).alias("doc_id")
    groups = neardup.find_groups(single.select("doc_id", "text").unionByName(shared.select(number, "document.text")))
    dropped = written(groups.where("not kept").select(F.col("doc_id").alias("number")).distinct(), "dropped")
    left = single.join(dropped, single["doc_id"] == F.col("number"), "left_anti")
    return left.unionByName(shared.withColumn("number", number).join(dropped, "number", "left_anti").select("document.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold too much of the benchmark."""
    found = decontamination.find_passages(_packed(docs), load(spark, sf_dir, "benchmark"))
    clean = found.where(~decontamination.contaminated(F.col("n_words"), F.col("n_hit")))
    return _documents(clean, F.decode("text_bytes", "UTF-8"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of each secret."""
    found = secrets.find_secrets(docs)
    rows = found.select(F.struct(*[found[c] for c in docs.columns if c != "text"]).alias("document"), "text", "secret_spans")
    return _documents(rows, secrets.redacted(F.col("text"), F.col("secret_spans")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words that its weight gives it."""
    return mixing.emit(docs)


STAGES = [
    ("quality", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
