"""Fiscal document lookups by (kind, source order).

``document_lookup`` first lays ``skko_document`` out as a table ordered by kind, then
source_id (folders per kind, files sorted by source_id), and answers the lookup from
that table: the kind prunes folders and the source_id equality is pushed into the
Parquet scan, where row-group statistics skip everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.sources.layout import lookup, read_clustered, write_clustered
from retail_analytics.sources.storage import job_path
from retail_analytics.sources.tables import load_tables, schema

KIND = 1  # document kind of the lookup
SOURCE = 2000000007  # source order of the lookup


def write_document_layout(spark: SparkSession, tables_dir: str) -> str:
    """Lay ``skko_document`` out ordered by (kind, source_id) and return the path."""
    path = job_path(spark, "skko_document_by_kind_source", tables_dir)
    (docs,) = load_tables(spark, tables_dir, "skko_document")
    write_clustered(docs, path, ["kind", "source_id"], tie_breaker="doc_id")
    return path


def lookup_in_layout(spark: SparkSession, path: str, kind: int, source_id: int) -> DataFrame:
    """Answer a lookup from a layout as it was written, for many lookups on one layout."""
    return lookup(read_clustered(spark, path, schema("skko_document")), kind=kind, source_id=source_id)


def document_lookup(spark: SparkSession, tables_dir: str, kind: int = KIND, source_id: int = SOURCE) -> DataFrame:
    """Documents of one kind from one source order: lays the current table out, then looks it up there."""
    return lookup_in_layout(spark, write_document_layout(spark, tables_dir), kind, source_id)


DOCUMENT_LOOKUP_SQL = f"""
SELECT doc_id, kind, source_id, created_at FROM skko_document WHERE kind = {KIND} AND source_id = {SOURCE}
"""
