"""Jobs over stock lots and reservations: price detail, lot decoding, reservations.

Each ``*_SQL`` constant is an independent statement of the same result in DuckDB SQL
over the tables as views; the tests compare each job with it. The reservation SQL is
written as a correlated subquery per lot, so it shares no shape with the Spark plan
(aggregate, then left join).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.operators import inventory as inv
from retail_analytics.sources.storage import job_path, write_table
from retail_analytics.sources.tables import load_tables

WAREHOUSE = 1  # warehouse of the point lookups
ITEM = 1000042  # item of the point lookups
EXPIRY_CUTOFF = dt.datetime(2026, 7, 1)  # lots expiring before this day leave sale


def price_detail(spark: SparkSession, tables_dir: str, warehouse: int = WAREHOUSE, item: int = ITEM,
                 statuses: Sequence[int] = inv.RESERVING_STATUSES) -> DataFrame:
    """Lots of one item in one warehouse with decoded attributes and reservation.

    ``statuses`` are the order statuses that hold stock.
    """
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.price_detail(lots, orders, contents, warehouse, item, statuses)


def price_detail_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price detail of every lot, written as a table (replacing an earlier run)."""
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return write_table(inv.price_detail(lots, orders, contents), job_path(spark, "price_detail_all", tables_dir))


def lot_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return inv.lot_decode(lots)


def lot_decode_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return inv.lot_decode_legacy(lots)


def lot_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return inv.lot_decode_failures(lots)


def expiring_lots(spark: SparkSession, tables_dir: str, before: dt.datetime = EXPIRY_CUTOFF) -> DataFrame:
    (lots,) = load_tables(spark, tables_dir, "price_list")
    return inv.expiring_lots(lots, before)


def reserving_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    (orders,) = load_tables(spark, tables_dir, "pos_orders")
    return inv.reserving_orders(orders)


def reserving_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, contents = load_tables(spark, tables_dir, "pos_orders", "order_contents")
    return inv.reserving_order_lines(orders, contents)


def reserved_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, contents = load_tables(spark, tables_dir, "pos_orders", "order_contents")
    return inv.reserved_quantity(orders, contents)


def reserved_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, contents = load_tables(spark, tables_dir, "pos_orders", "order_contents")
    return inv.reserved_by_status(orders, contents)


def over_reserved_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.over_reserved_lots(lots, orders, contents)


def shared_lot_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.shared_lot_strings(lots, orders, contents)


def reserved_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.reserved_by_warehouse(lots, orders, contents)


def lot_series_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.lot_series_by_item(lots, orders, contents)


def unmatched_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.unmatched_reservations(lots, orders, contents)


def reservation_rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots that would show another reservation if orders of status 6, 7 and 8 held stock."""
    lots, orders, contents = load_tables(spark, tables_dir, "price_list", "pos_orders", "order_contents")
    return inv.reservation_rule_impact(lots, orders, contents)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, contents = load_tables(spark, tables_dir, "pos_orders", "order_contents")
    return inv.orphan_order_lines(orders, contents)


# ------------------------------------------------------------------ reference SQL

def _head(s: str) -> str:
    return f"CASE WHEN strpos({s}, chr(160)) > 0 THEN substring({s}, 1, strpos({s}, chr(160)) - 1) END"


def _tail(s: str) -> str:
    return f"substring({s}, strpos({s}, chr(160)) + 1, 30)"


def _date(s: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({s}, '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}') AND {s} NOT LIKE '%.0000' "
        f"THEN CAST(try_strptime({s}, '%d.%m.%Y') AS TIMESTAMP) END"
    )


_RESERVING = "o.status IN (-6, 6, -7, 7) AND o.kind = 0"

_RESERV = (
    "CAST((SELECT coalesce(sum(oc.quantity), 0) FROM pos_orders o, order_contents oc "
    f"WHERE {_RESERVING} AND oc.orders_idd = o.idd "
    "AND oc.tmc_id = p.tmc_id AND oc.measure_name = p.measure_name) AS DECIMAL(19,4))"
)

DECODED_LOTS_SQL = f"""
WITH s1 AS (SELECT *, {_tail('measure_name')} AS series1 FROM price_list),
s2 AS (SELECT *, {_tail('series1')} AS series2 FROM s1)
SELECT *, {_date(_head('measure_name'))} AS date_end, {_date(_head('series1'))} AS date_open,
       {_head('series2')} AS cell_number, {_tail('series2')} AS series
FROM s2
"""

_DETAIL_SELECT = (
    "idd, tmc_id, group_id, bar_code, price_p, vat, ware_cost, ware_vat, kind_round, min_quantity, "
    "price_p_all, tfs, type_tmc, measure_name, series1, date_end, date_open, series2, cell_number, series, "
    f"rest, {_RESERV} AS reserv, price_f"
)

PRICE_DETAIL_SQL = f"""
SELECT {_DETAIL_SELECT}
FROM ({DECODED_LOTS_SQL}) p
WHERE p.loc_warehouse_id = {WAREHOUSE} AND p.tmc_id = {ITEM}
"""

PRICE_DETAIL_ALL_SQL = f"SELECT loc_warehouse_id, {_DETAIL_SELECT} FROM ({DECODED_LOTS_SQL}) p"

LOT_DECODE_SQL = f"""
SELECT idd, measure_name, series1, date_end, date_open, series2, cell_number, series
FROM ({DECODED_LOTS_SQL}) p
"""

LOT_DECODE_LEGACY_SQL = f"""
WITH s1 AS (SELECT *, {_tail('measure_name')} AS series1 FROM price_list)
SELECT idd, measure_name, {_date(_head('measure_name'))} AS date_end,
       {_date(_head('series1'))} AS date_open, {_tail('series1')} AS series
FROM s1
"""

LOT_DECODE_FAILURES_SQL = f"""
SELECT idd, loc_warehouse_id, tmc_id, measure_name, date_end IS NOT NULL AS date_end_ok,
       date_open IS NOT NULL AS date_open_ok, cell_number IS NOT NULL AS has_cell
FROM ({DECODED_LOTS_SQL}) p
WHERE measure_name IS NULL OR date_end IS NULL OR date_open IS NULL OR cell_number IS NULL
"""

EXPIRING_LOTS_SQL = f"""
SELECT idd, loc_warehouse_id, tmc_id, measure_name, date_end, rest
FROM ({DECODED_LOTS_SQL}) p
WHERE rest > 0 AND date_end < TIMESTAMP '{EXPIRY_CUTOFF:%Y-%m-%d %H:%M:%S}'
"""

RESERVING_ORDERS_SQL = f"SELECT idd, status, kind FROM pos_orders o WHERE {_RESERVING}"

RESERVING_ORDER_LINES_SQL = f"""
SELECT oc.orders_idd, oc.tmc_id, oc.measure_name, oc.quantity, o.status
FROM order_contents oc JOIN pos_orders o ON oc.orders_idd = o.idd
WHERE {_RESERVING}
"""

RESERVED_QUANTITY_SQL = f"""
SELECT oc.tmc_id, oc.measure_name, CAST(coalesce(sum(oc.quantity), 0) AS DECIMAL(19,4)) AS reserv
FROM order_contents oc JOIN pos_orders o ON oc.orders_idd = o.idd
WHERE {_RESERVING} AND oc.tmc_id IS NOT NULL AND oc.measure_name IS NOT NULL
GROUP BY oc.tmc_id, oc.measure_name
"""

RESERVED_BY_STATUS_SQL = f"""
SELECT o.status, count(DISTINCT oc.orders_idd) AS orders, count(*) AS lines,
       CAST(coalesce(sum(oc.quantity), 0) AS DECIMAL(38,4)) AS quantity
FROM order_contents oc JOIN pos_orders o ON oc.orders_idd = o.idd
WHERE {_RESERVING}
GROUP BY o.status
"""

OVER_RESERVED_LOTS_SQL = f"""
SELECT * FROM (SELECT idd, loc_warehouse_id, tmc_id, measure_name, rest, {_RESERV} AS reserv FROM price_list p)
WHERE rest IS NOT NULL AND reserv > rest
"""

SHARED_LOT_STRINGS_SQL = f"""
SELECT tmc_id, measure_name, warehouses, lots, {_RESERV} AS reserv
FROM (SELECT tmc_id, measure_name, count(DISTINCT loc_warehouse_id) AS warehouses, count(*) AS lots
      FROM price_list WHERE tmc_id IS NOT NULL AND measure_name IS NOT NULL
      GROUP BY tmc_id, measure_name HAVING count(DISTINCT loc_warehouse_id) >= 2) p
"""

RESERVED_BY_WAREHOUSE_SQL = f"""
SELECT loc_warehouse_id, count(*) AS lots, count(*) FILTER (WHERE reserv <> 0) AS lots_reserved,
       CAST(sum(reserv) AS DECIMAL(38,4)) AS reserv_total
FROM (SELECT loc_warehouse_id, {_RESERV} AS reserv FROM price_list p)
GROUP BY loc_warehouse_id
"""

LOT_SERIES_BY_ITEM_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_LOTS_SQL}) WHERE series IS NOT NULL),
h AS (SELECT tmc_id, series, count(DISTINCT loc_warehouse_id) AS warehouses, count(*) AS lots,
             CAST(coalesce(sum(rest), 0) AS DECIMAL(38,4)) AS rest_total
      FROM d GROUP BY tmc_id, series),
s AS (SELECT DISTINCT tmc_id, series, measure_name FROM d),
r AS (SELECT s.tmc_id, s.series, sum(oc.quantity) AS reserv_total
      FROM s JOIN order_contents oc ON oc.tmc_id = s.tmc_id AND oc.measure_name = s.measure_name
             JOIN pos_orders o ON oc.orders_idd = o.idd
      WHERE {_RESERVING}
      GROUP BY s.tmc_id, s.series)
SELECT h.tmc_id, h.series, h.warehouses, h.lots, h.rest_total,
       CAST(coalesce(r.reserv_total, 0) AS DECIMAL(38,4)) AS reserv_total
FROM h LEFT JOIN r ON r.tmc_id = h.tmc_id AND r.series = h.series
"""

UNMATCHED_RESERVATIONS_SQL = f"""
SELECT oc.orders_idd, oc.tmc_id, oc.measure_name, oc.quantity
FROM order_contents oc JOIN pos_orders o ON oc.orders_idd = o.idd
WHERE {_RESERVING}
  AND NOT EXISTS (SELECT 1 FROM price_list p WHERE p.tmc_id = oc.tmc_id AND p.measure_name = oc.measure_name)
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT orders_idd, tmc_id, measure_name, quantity FROM order_contents oc
WHERE NOT EXISTS (SELECT 1 FROM pos_orders o WHERE o.idd = oc.orders_idd)
"""

RESERVATION_RULE_IMPACT_SQL = f"""
SELECT * FROM (
    SELECT idd, loc_warehouse_id, tmc_id, measure_name, rest, {_RESERV} AS reserv,
           {_RESERV.replace("(-6, 6, -7, 7)", "(6, 7, 8)")} AS reserv_alternative
    FROM price_list p)
WHERE reserv <> reserv_alternative
"""

# Order lines with the series of their batch, decoded from the lot string.
BATCH_SERIES_SQL = f"""
SELECT tmc_id, {_tail('series2')} AS series, orders_idd, quantity
FROM (SELECT *, {_tail('series1')} AS series2 FROM (SELECT *, {_tail('measure_name')} AS series1 FROM order_contents))
"""
