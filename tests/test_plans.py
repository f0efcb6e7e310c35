"""Plan checks: pushdown reaches the scan, no user functions, no Cartesian products."""

from __future__ import annotations

import inspect
import re

import pytest

from retail_analytics.plans import configs, documents, hosts, inventory, linked, logs, orders, values

MODULES = [inventory, linked, logs, configs, hosts, values, orders]
WRITES = {"price_detail_all", "cheapest_linked_lots_all", "config_rewrite", "config_rewrite_full", "config_decode",
          "log_summary", "log_requests_table", "config_export_files"}
JOBS = [
    (m, name)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_") and name not in WRITES
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
]


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show whole filter lists
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("module, name", JOBS, ids=[f"{m.__name__.rsplit('.', 1)[-1]}.{n}" for m, n in JOBS])
def test_no_python_udf_or_cartesian(spark, tables_dir, module, name):
    plan = _plan(getattr(module, name)(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"
    for line in plan.splitlines():
        if "Window [" in line:
            assert re.search(r"\], \[[^\]]+\], \[", line), f"{name}: unpartitioned window"


def test_point_lookup_pushes_filters(spark, tables_dir):
    plan = _plan(inventory.price_detail(spark, tables_dir))
    assert "EqualTo(loc_warehouse_id,1)" in plan and "EqualTo(tmc_id,1000042)" in plan


def test_projection_is_pruned(spark, tables_dir):
    plan = _plan(logs.log_requests_by_address(spark, tables_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_document_lookup_prunes_and_pushes(spark, tables_dir):
    plan = _plan(documents.document_lookup(spark, tables_dir))
    assert "PartitionFilters: [isnotnull(kind" in plan and "(kind#" in plan
    assert "EqualTo(source_id,2000000007)" in plan


def test_point_lookup_filters_order_lines_too(spark, tables_dir):
    plan = _plan(inventory.price_detail(spark, tables_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "EqualTo(tmc_id,1000042)" in line]
    assert len(scans) == 2, "the item filter should reach both the lot and the order-line scans"


def test_session_settings_enable_adaptive_execution():
    from pyspark.sql import SparkSession

    from retail_analytics.session import ADAPTIVE, configure

    builder = configure(SparkSession.builder, "/shared/checkpoints")
    options = builder._options
    assert all(options[k] == v for k, v in ADAPTIVE.items())
    assert options["spark.checkpoint.dir"] == "/shared/checkpoints"
