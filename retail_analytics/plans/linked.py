"""Jobs over item links: offered items, in-stock minimum prices, cheapest linked lots.

The ``*_SQL`` constants restate each result in DuckDB SQL; the minimum price is a
correlated subquery there, independent of the Spark aggregate-and-join plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.operators import inventory as inv
from retail_analytics.operators import linked as lk
from retail_analytics.plans.inventory import ITEM, WAREHOUSE
from retail_analytics.sources.storage import job_path, write_table
from retail_analytics.sources.tables import LOT_COLUMNS, load_tables


def eligible_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    (links,) = load_tables(spark, tables_dir, "add_tmc")
    return lk.eligible_links(links)


def in_stock_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return lk.in_stock_lots(lots)


def min_in_stock_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return lk.min_in_stock_price(lots)


def at_min_price_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return lk.at_min_price_lots(lots)


def link_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for new item links, from what customers order together."""
    contents, links = load_tables(spark, tables_dir, "order_contents", "add_tmc")
    return lk.link_suggestions(contents, links)


def linked_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    links, lots = load_tables(spark, tables_dir, "add_tmc", "price_list")
    return lk.linked_lots(links, lots)


def cheapest_linked_lots(
    spark: SparkSession, tables_dir: str, warehouse: int = WAREHOUSE, item: int = ITEM
) -> DataFrame:
    links, lots = load_tables(spark, tables_dir, "add_tmc", "price_list")
    return lk.cheapest_linked_lots(links, lots, warehouse, item)


def cheapest_linked_lots_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest linked lots of every item and warehouse, written as a table."""
    links, lots = load_tables(spark, tables_dir, "add_tmc", "price_list")
    return write_table(lk.cheapest_linked_lots(links, lots), job_path(spark, "cheapest_linked_lots_all", tables_dir))


def linked_lots_with_reserv(spark: SparkSession, tables_dir: str) -> DataFrame:
    links, lots, orders, contents = load_tables(spark, tables_dir, "add_tmc", "price_list", "pos_orders", "order_contents")
    return lk.linked_lots_with_reserv(links, lots, inv.reserved_quantity(orders, contents))


def linked_items_without_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    links, lots = load_tables(spark, tables_dir, "add_tmc", "price_list")
    return lk.linked_items_without_stock(links, lots)


# ------------------------------------------------------------------ reference SQL

_LOT = ", ".join(f"p.{c}" for c in LOT_COLUMNS)
_MIN = (
    "(SELECT min(q.price_p_all) FROM price_list q WHERE q.loc_warehouse_id = p.loc_warehouse_id "
    "AND q.tmc_id = p.tmc_id AND q.rest > 0)"
)

ELIGIBLE_LINKS_SQL = "SELECT tmc_id, stmc_id, quantity FROM add_tmc WHERE quantity = 0"

IN_STOCK_LOTS_SQL = f"SELECT {_LOT} FROM price_list p WHERE p.rest > 0"

MIN_IN_STOCK_PRICE_SQL = """
SELECT loc_warehouse_id, tmc_id, min(price_p_all) AS min_price_p_all FROM price_list
WHERE rest > 0 AND price_p_all IS NOT NULL GROUP BY loc_warehouse_id, tmc_id
"""

AT_MIN_PRICE_LOTS_SQL = f"SELECT {_LOT} FROM price_list p WHERE p.price_p_all = {_MIN}"

LINKED_LOTS_SQL = f"""
SELECT a.tmc_id AS source_tmc_id, {_LOT} FROM add_tmc a, price_list p
WHERE a.quantity = 0 AND p.tmc_id = a.stmc_id
"""

CHEAPEST_LINKED_LOTS_SQL = f"""
SELECT {_LOT} FROM add_tmc a, price_list p
WHERE a.tmc_id = {ITEM} AND a.quantity = 0 AND p.loc_warehouse_id = {WAREHOUSE} AND p.tmc_id = a.stmc_id
  AND p.price_p_all = (SELECT min(q.price_p_all) FROM price_list q
                       WHERE q.loc_warehouse_id = {WAREHOUSE} AND q.tmc_id = a.stmc_id AND q.rest > 0)
"""

CHEAPEST_LINKED_LOTS_ALL_SQL = f"""
SELECT a.tmc_id AS source_tmc_id, {_LOT} FROM add_tmc a, price_list p
WHERE a.quantity = 0 AND p.tmc_id = a.stmc_id AND p.price_p_all = {_MIN}
"""

LINKED_LOTS_WITH_RESERV_SQL = f"""
WITH c AS ({CHEAPEST_LINKED_LOTS_ALL_SQL}),
s1 AS (SELECT *, substring(measure_name, strpos(measure_name, chr(160)) + 1, 30) AS series1 FROM c),
s2 AS (SELECT *, substring(series1, strpos(series1, chr(160)) + 1, 30) AS series2 FROM s1),
r AS (SELECT oc.tmc_id, oc.measure_name, sum(oc.quantity) AS reserv
      FROM order_contents oc JOIN pos_orders o ON oc.orders_idd = o.idd
      WHERE o.status IN (-6, 6, -7, 7) AND o.kind = 0 GROUP BY oc.tmc_id, oc.measure_name)
SELECT s2.source_tmc_id, s2.loc_warehouse_id, s2.idd, s2.tmc_id, s2.measure_name, s2.price_p_all, s2.rest,
  CASE WHEN regexp_full_match(h1, '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}') AND h1 NOT LIKE '%.0000'
       THEN CAST(try_strptime(h1, '%d.%m.%Y') AS TIMESTAMP) END AS date_end,
  CASE WHEN regexp_full_match(h2, '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}') AND h2 NOT LIKE '%.0000'
       THEN CAST(try_strptime(h2, '%d.%m.%Y') AS TIMESTAMP) END AS date_open,
  CASE WHEN strpos(series2, chr(160)) > 0 THEN substring(series2, 1, strpos(series2, chr(160)) - 1) END
    AS cell_number,
  substring(series2, strpos(series2, chr(160)) + 1, 30) AS series,
  CAST(coalesce(r.reserv, 0) AS DECIMAL(19,4)) AS reserv
FROM (SELECT *,
        CASE WHEN strpos(measure_name, chr(160)) > 0
             THEN substring(measure_name, 1, strpos(measure_name, chr(160)) - 1) END AS h1,
        CASE WHEN strpos(series1, chr(160)) > 0 THEN substring(series1, 1, strpos(series1, chr(160)) - 1) END AS h2
      FROM s2) s2
LEFT JOIN r ON r.tmc_id = s2.tmc_id AND r.measure_name = s2.measure_name
"""

LINKED_ITEMS_WITHOUT_STOCK_SQL = """
SELECT DISTINCT p.loc_warehouse_id, a.tmc_id AS source_tmc_id, a.stmc_id
FROM add_tmc a JOIN price_list p ON p.tmc_id = a.stmc_id
WHERE a.quantity = 0
  AND NOT EXISTS (SELECT 1 FROM price_list q WHERE q.loc_warehouse_id = p.loc_warehouse_id
                  AND q.tmc_id = a.stmc_id AND q.rest > 0 AND q.price_p_all IS NOT NULL)
"""

LINK_SUGGESTIONS_SQL = """
SELECT a.tmc_id, b.tmc_id AS stmc_id, count(DISTINCT a.orders_idd) AS orders_together,
       row_number() OVER (PARTITION BY a.tmc_id ORDER BY count(DISTINCT a.orders_idd) DESC, b.tmc_id) AS place
FROM order_contents a JOIN order_contents b ON a.orders_idd = b.orders_idd AND a.tmc_id <> b.tmc_id
WHERE NOT EXISTS (SELECT 1 FROM add_tmc l WHERE l.tmc_id = a.tmc_id AND l.stmc_id = b.tmc_id)
GROUP BY a.tmc_id, b.tmc_id HAVING count(DISTINCT a.orders_idd) >= 2
QUALIFY place <= 5
"""
