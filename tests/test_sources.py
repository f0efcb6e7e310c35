"""Sources and sinks: text logs, per-host config files, clustered lookup tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_analytics.operators import logs as lg
from retail_analytics.plans import configs, documents
from retail_analytics.sources.configs import read_config_files, read_exported_files, write_config_files
from retail_analytics.sources.layout import lookup, read_clustered, write_clustered
from retail_analytics.sources.logs import read_log
from retail_analytics.sources.storage import refuse_overlap
from retail_analytics.sources.tables import load_table, schema


def test_text_log_keeps_blank_lines_and_all_line_ends(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up log for the test, with blank, garbage and CR-ended lines.
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write(b'1.1.1.1 - "agent/1" "-"\n\n2.2.2.2 - "agent/2" "-"\r\ngarbage\r3.3.3.3 - "agent/1" "-"')
    log = read_log(spark, folder)
    assert log.count() == 5
    summary = lg.log_summary(log).first()
    assert tuple(summary) == (5, 3, 2)
    assert log.select(F.col("log_file").endswith("a.log")).distinct().collect()[0][0]


def test_config_files_export_and_read_back(spark, tables_dir):
    files = load_table(spark, tables_dir, "config_files").select("host", "content")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_config_files(files, out)
    assert len(glob.glob(os.path.join(out, "host=*", "*.txt"))) == files.count()
    back = {r["host"]: bytes(r["content"]) for r in read_config_files(spark, out, "*.txt").collect()}
    for r in files.collect():
        assert back[r["host"]] == bytes(r["content"])
    # A second export of one host replaces only that host's file.
    one = files.filter(F.col("host") == files.first()["host"])
    write_config_files(one, out)
    assert len(glob.glob(os.path.join(out, "host=*", "*.txt"))) == files.count()


def test_clustered_layout_lookup(spark, tables_dir):
    docs = load_table(spark, tables_dir, "skko_document")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "docs")
    write_clustered(docs, out, ["kind", "source_id"], tie_breaker="doc_id")
    table = read_clustered(spark, out, schema("skko_document"))
    assert table.columns == docs.columns
    key = docs.filter(F.col("source_id").isNotNull()).first()
    got = sorted(r["doc_id"] for r in lookup(table, kind=key["kind"], source_id=key["source_id"]).collect())
    want = sorted(
        r["doc_id"] for r in docs.filter((F.col("kind") == key["kind"]) & (F.col("source_id") == key["source_id"])).collect()
    )
    assert got == want and got
    assert lookup(table, kind=key["kind"], source_id=None).count() == 0


def test_lookup_answers_from_a_table_with_an_older_date(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = load_table(spark, tables_dir, "skko_document")
    key = docs.filter("source_id is not null").first()
    for rows in (docs, docs.union(docs.filter(F.col("doc_id") == key["doc_id"]).withColumn("doc_id", F.lit(-1).cast("long")))):
        rows.write.mode("overwrite").parquet(os.path.join(folder, "skko_document.parquet"))
        for file in glob.glob(os.path.join(folder, "skko_document.parquet", "*")):
            os.utime(file, (0, 0))
        found = documents.document_lookup(spark, folder, key["kind"], key["source_id"])
        ids = {r["doc_id"] for r in found.collect()}
    assert -1 in ids and key["doc_id"] in ids


def test_numeric_host_names_and_exact_bytes(spark):
    # Made-up configuration files for the test.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {"0042": b"A=1", "a/b": b"x", "c": b"K=2\r\n", "d": b"\x98\n"}
    write_config_files(spark.createDataFrame(list(rows.items()), "host string, content binary"), out)
    assert {r["host"]: bytes(r["content"]) for r in read_config_files(spark, out).collect()} == rows
    write_config_files(spark.createDataFrame([("c", b"")], "host string, content binary"), out)
    assert os.path.getsize(os.path.join(out, "host=c", "config.txt")) == 0


@pytest.mark.parametrize("target", ["{0}", "file:{0}", "{0}/x/..", "{0}/exports"])
def test_exports_never_touch_the_input(spark, target):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(ValueError):
        refuse_overlap(spark, folder, target.format(folder))
    refuse_overlap(spark, folder, folder + "-exports")


def test_partial_export_keeps_other_hosts(spark):
    # Made-up configuration files for the test.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame([("a", b"K=1\r\n"), ("b", b"K=2\r\n")], "host string, content binary")
    write_config_files(first, out)
    write_config_files(spark.createDataFrame([("a", b"K=9\r\n")], "host string, content binary"), out)
    back = {r["host"]: bytes(r["content"]) for r in read_config_files(spark, out, "*.txt").collect()}
    assert back == {"a": b"K=9\r\n", "b": b"K=2\r\n"}


def test_exported_files_read_back_with_any_host_name_and_empty_files(spark):
    # Made-up host names and contents.
    files = {"0042": b"A=1", "a/b": b"", "100%": b"\r\n", "касса 1": b"B=2\r\n", "x=y": b"C"}
    table = spark.createDataFrame([(h, bytearray(c)) for h, c in files.items()], "host string, content binary")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_config_files(table, out)
    assert {r["host"]: bytes(r["content"]) for r in read_exported_files(table, out).collect()} == files


def test_config_export_equals_the_rewrite(spark, tables_dir):
    exported = {r["host"]: bytes(r["content"]) for r in configs.config_export_files(spark, tables_dir).collect()}
    assert exported == {r["host"]: bytes(r["content"]) for r in configs.config_rewrite(spark, tables_dir).collect()}
