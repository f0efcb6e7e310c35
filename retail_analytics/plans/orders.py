"""Jobs over orders: stock allocation, batch recalls and the check against fiscal documents.

The ``*_SQL`` constants restate each result in DuckDB SQL; allocation is one running sum per
lot string there, without the split by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.operators import orders as od
from retail_analytics.plans.inventory import BATCH_SERIES_SQL
from retail_analytics.sources.tables import load_tables


def order_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stock-holding orders cannot be filled from the stock on hand, and by how much."""
    return od.order_allocation(*load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents"))


def batch_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders to call back when a batch of an item is recalled."""
    return od.batch_trace(*load_tables(spark, tables_dir, "pos_orders", "order_contents", "skko_document"))


def order_document_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without a fiscal document, and documents whose order is missing."""
    return od.order_document_check(*load_tables(spark, tables_dir, "pos_orders", "skko_document"))


ORDER_ALLOCATION_SQL = """
WITH need AS (
    SELECT oc.orders_idd, o.created_at, oc.tmc_id, oc.measure_name, CAST(sum(oc.quantity) AS DECIMAL(38,4)) AS needed
    FROM order_contents oc JOIN pos_orders o ON oc.orders_idd = o.idd
    WHERE o.status IN (-6, 6, -7, 7) AND o.kind = 0
    GROUP BY ALL HAVING sum(oc.quantity) > 0),
queue AS (
    SELECT *, sum(needed) OVER (PARTITION BY tmc_id, measure_name ORDER BY created_at, orders_idd
                                ROWS UNBOUNDED PRECEDING) - needed AS earlier,
           coalesce((SELECT sum(rest) FROM price_list p WHERE p.rest > 0 AND p.tmc_id = need.tmc_id
                     AND p.measure_name = need.measure_name), 0) AS stock
    FROM need)
SELECT orders_idd, tmc_id, measure_name, needed, greatest(least(needed, stock - earlier), 0) AS allocated FROM queue
"""

BATCH_TRACE_SQL = f"""
SELECT t.*, o.status, o.created_at, (SELECT count(*) FROM skko_document d WHERE d.source_id = t.orders_idd) AS documents
FROM (SELECT tmc_id, series, orders_idd, coalesce(sum(quantity), 0) AS quantity
      FROM ({BATCH_SERIES_SQL}) GROUP BY ALL) t
LEFT JOIN pos_orders o ON o.idd = t.orders_idd
"""

ORDER_DOCUMENT_CHECK_SQL = """
SELECT k.order_id, o.idd IS NOT NULL AS in_orders, o.status, o.kind AS order_kind, count(d.doc_id) AS documents,
       coalesce(list_sort(list(DISTINCT d.kind) FILTER (d.kind IS NOT NULL)), []) AS document_kinds,
       min(d.created_at) AS first_document, max(d.created_at) AS last_document
FROM (SELECT idd AS order_id FROM pos_orders UNION SELECT source_id FROM skko_document) k
LEFT JOIN pos_orders o ON o.idd = k.order_id
LEFT JOIN skko_document d ON d.source_id IS NOT DISTINCT FROM k.order_id
GROUP BY ALL
"""
