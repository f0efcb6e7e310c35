"""Streaming jobs: restart from the checkpoint without losing or double counting.

The tables are split into several Parquet files in a fresh folder. The first run sees
only part of them; the rest arrive, and a second run resumes from the checkpoint. The
final result must equal the batch job over the whole table.
"""

from __future__ import annotations

import datetime as dt
import functools
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retail_analytics.plans import configs, inventory, logs
from retail_analytics.sources.configs import read_config_files
from retail_analytics.streaming import configs as config_streams
from retail_analytics.streaming import documents as document_streams
from retail_analytics.streaming import logs as log_streams
from retail_analytics.streaming import orders as order_streams
from tests.compare import assert_same, rows_of


def _split(source: str, folder: str, name: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _hide(paths):
    hidden = []
    for p in paths:
        q = os.path.join(os.path.dirname(p), "_" + os.path.basename(p))
        os.rename(p, q)
        hidden.append((q, p))
    return hidden


def _compacting(job):
    """The streaming job with a snapshot every two micro-batches."""
    return functools.update_wrapper(functools.partial(job, compact_every=2), job)


CASES = [
    ("access_log", _compacting(log_streams.log_summary_stream), logs.log_summary),
    ("access_log", _compacting(log_streams.log_requests_by_browser_stream), logs.log_requests_by_browser),
    ("access_log", log_streams.log_rejects_stream, logs.log_rejects),
    ("order_contents", _compacting(order_streams.reserved_quantity_stream), inventory.reserved_quantity),
    ("config_files", _compacting(config_streams.config_rewrite_stream), configs.config_rewrite),
]


@pytest.mark.parametrize("table, stream_job, batch_job", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_resumes_exactly_once(spark, tables_dir, table, stream_job, batch_job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _split(tables_dir, folder, table, 4)
    if table == "order_contents":
        _split(tables_dir, folder, "pos_orders", 1)
    held_back = _hide(paths[2:])  # files not yet arrived; names starting with _ are ignored
    first = rows_of(stream_job(spark, folder, max_files_per_trigger=1))
    for hidden, visible in held_back:
        os.rename(hidden, visible)
    final = rows_of(stream_job(spark, folder, max_files_per_trigger=1))
    again = rows_of(stream_job(spark, folder))
    expected = rows_of(batch_job(spark, tables_dir))
    assert_same(final, expected)
    assert_same(again, expected)
    assert first != expected or table == "config_files"


def test_hourly_counts_include_late_lines(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(tables_dir, folder, "access_log", 3)
    streamed = rows_of(log_streams.log_requests_per_hour_stream(spark, folder, max_files_per_trigger=1))
    whole = rows_of(log_streams.log_requests_per_hour_stream(spark, tables_dir))
    assert_same(streamed, whole)


def test_snapshots_are_written_and_used(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(tables_dir, folder, "access_log", 5)
    streamed = rows_of(log_streams.log_requests_by_browser_stream(spark, folder, max_files_per_trigger=1, compact_every=2))
    snapshots = glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "**", "_snapshots", "upto=*", "_SUCCESS"),
                          recursive=True)
    assert any("upto=1" in s for s in snapshots) and any("upto=3" in s for s in snapshots)
    assert_same(streamed, rows_of(logs.log_requests_by_browser(spark, tables_dir)))


def test_incomplete_snapshot_is_ignored(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from retail_analytics.streaming.runner import batch_sink, current_rows, latest

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    write = batch_sink(folder, merge=latest(["k"]), compact_every=2)
    for i, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("b", 3)]]):
        write(spark.createDataFrame(rows, schema), i)
    # A snapshot folder left without its _SUCCESS marker, as after a crash mid-write.
    os.makedirs(os.path.join(folder, "_snapshots", "upto=2"))
    with open(os.path.join(folder, "_snapshots", "upto=2", "part-0.parquet"), "wb") as f:
        f.write(b"not parquet")
    got = sorted((r["k"], r["v"]) for r in current_rows(spark, folder, schema, latest(["k"])).collect())
    assert got == [("a", 2), ("b", 3)]


def test_newest_upload_wins_whatever_its_arrival(spark):
    # Made-up configuration files: host 1 uploads twice at once; host 2's older file arrives last.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "config_files.parquet"))

    def upload(name, *rows):
        hosts, contents, days = zip(*rows)
        times = pa.array([dt.datetime(2026, 1, day) for day in days], pa.timestamp("us"))
        pq.write_table(pa.table({"host": hosts, "content": pa.array(contents, pa.binary()), "captured_at": times}),
                       os.path.join(folder, "config_files.parquet", name))
        job = config_streams.config_rewrite_stream(spark, folder, export)
        return {r["host"]: bytes(r["content"]) for r in job.collect()}

    def exported():
        return {r["host"]: bytes(r["content"]) for r in read_config_files(spark, export).collect()}

    newest = {"1": b"A=new\r\n", "2": b"B=new\r\n"}
    assert upload("a.parquet", ("1", b"A=new\r\n", 2), ("1", b"A=old\r\n", 1), ("2", b"B=new\r\n", 5)) == newest
    assert exported() == newest
    assert upload("b.parquet", ("2", b"B=old\r\n", 4)) == newest
    assert exported() == newest


def test_overdue_documents_whatever_the_order_of_arrival(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders, documents = (_split(tables_dir, folder, t, 4) for t in ("pos_orders", "skko_document"))
    held_back = _hide([orders[0], *documents[1:]])  # the first orders come last, after their documents
    job = functools.partial(document_streams.overdue_documents_stream, max_files_per_trigger=1, compact_every=2)
    first = rows_of(job(spark, folder))
    for hidden, visible in held_back:
        os.rename(hidden, visible)
    expected = rows_of(document_streams.overdue_documents_stream(spark, tables_dir))
    assert_same(rows_of(job(spark, folder)), expected)
    assert_same(rows_of(job(spark, folder)), expected)
    assert first != expected
