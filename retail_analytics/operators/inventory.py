"""Stock lots, the orders that reserve them, and the price detail of a lot.

A lot's reserved quantity is the sum of the order lines that name the same item and
exactly the same packed lot string, over orders that hold stock: a reserving status
and the ordinary order kind. Reservations ignore the warehouse, so a lot string held
in two warehouses shows its full reservation in both; a NULL lot string matches nothing.

Plan shape: order lines are joined to the (filtered, projected) order headers and
summed per item and lot string before they meet the lots, so the lot join sees one row
per lot string instead of one per order line. Partial aggregation runs map-side, which
also absorbs a hot item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.lots import legacy_lot_fields, lot_fields
from retail_analytics.sources.tables import MONEY

RESERVING_STATUSES = (-6, 6, -7, 7)  # order statuses that hold stock
ALTERNATIVE_STATUSES = (6, 7, 8)  # another rule for which statuses hold stock
ORDINARY_KIND = 0  # order kind of an ordinary sale

DETAIL_HEAD = [
    "idd", "tmc_id", "group_id", "bar_code", "price_p", "vat", "ware_cost", "ware_vat",
    "kind_round", "min_quantity", "price_p_all", "tfs", "type_tmc", "measure_name",
]
DECODED = ["series1", "date_end", "date_open", "series2", "cell_number", "series"]
DETAIL_COLUMNS = DETAIL_HEAD + DECODED + ["rest", "reserv", "price_f"]


def reserving_orders(
    orders: DataFrame, statuses: Sequence[int] = RESERVING_STATUSES, kind: int = ORDINARY_KIND
) -> DataFrame:
    """Order headers that hold stock. NULL status or kind never qualifies."""
    return orders.filter(F.col("status").isin(list(statuses)) & (F.col("kind") == kind)).select(
        "idd", "status", "kind"
    )


def reserving_order_lines(
    orders: DataFrame,
    contents: DataFrame,
    statuses: Sequence[int] = RESERVING_STATUSES,
    kind: int = ORDINARY_KIND,
) -> DataFrame:
    """Order lines of stock-holding orders, with the order's status; repeats kept."""
    heads = reserving_orders(orders, statuses, kind).select(F.col("idd").alias("orders_idd"), "status")
    return contents.join(heads, "orders_idd", "inner").select(
        "orders_idd", "tmc_id", "measure_name", "quantity", "status"
    )


def sum_reserved(lines: DataFrame) -> DataFrame:
    """Sum of quantity per (tmc_id, measure_name); NULL keys dropped, NULL quantities
    ignored, an all-NULL group gives 0."""
    return (
        lines.filter(F.col("tmc_id").isNotNull() & F.col("measure_name").isNotNull())
        .groupBy("tmc_id", "measure_name")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast(MONEY).alias("reserv"))
    )


def reserved_by_status(
    orders: DataFrame,
    contents: DataFrame,
    statuses: Sequence[int] = RESERVING_STATUSES,
    kind: int = ORDINARY_KIND,
) -> DataFrame:
    """Per reserving status: orders with lines, order lines and the quantity they
    reserve, so negative and positive statuses can be told apart."""
    return (
        reserving_order_lines(orders, contents, statuses, kind)
        .groupBy("status")
        .agg(
            F.count_distinct("orders_idd").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(38,4)").alias("quantity"),
        )
    )


def reserved_quantity(
    orders: DataFrame,
    contents: DataFrame,
    statuses: Sequence[int] = RESERVING_STATUSES,
    kind: int = ORDINARY_KIND,
) -> DataFrame:
    """Quantity reserved by stock-holding orders per item and exact lot string."""
    return sum_reserved(reserving_order_lines(orders, contents, statuses, kind))


def with_reserved(lots: DataFrame, reserved: DataFrame) -> DataFrame:
    """Every lot with its ``reserv`` (0 when nothing matches); lots are never dropped."""
    return lots.join(reserved, ["tmc_id", "measure_name"], "left").withColumn(
        "reserv", F.coalesce(F.col("reserv"), F.lit(0).cast(MONEY))
    )


def select_lots(lots: DataFrame, warehouse: int | None = None, item: int | None = None) -> DataFrame:
    """Lots of one warehouse and/or item; the equality filters reach the Parquet scan."""
    if warehouse is not None:
        lots = lots.filter(F.col("loc_warehouse_id") == F.lit(warehouse).cast("bigint"))
    if item is not None:
        lots = lots.filter(F.col("tmc_id") == F.lit(item).cast("bigint"))
    return lots


def decode_lots(lots: DataFrame, legacy: bool = False) -> DataFrame:
    """Add the decoded lot fields of ``measure_name`` as columns."""
    fields = legacy_lot_fields if legacy else lot_fields
    return lots.withColumns(fields(F.col("measure_name")))


def price_detail(
    lots: DataFrame,
    orders: DataFrame,
    contents: DataFrame,
    warehouse: int | None = None,
    item: int | None = None,
    statuses: Sequence[int] = RESERVING_STATUSES,
) -> DataFrame:
    """Lots with decoded attributes and reserved quantity.

    With ``warehouse`` and ``item`` it answers one point lookup; without them it is the
    set-wide form, one row per lot, led by ``loc_warehouse_id``. The item filter is
    applied to the order lines too, so a point lookup sums only that item's lines.
    """
    lots = select_lots(lots, warehouse, item)
    if item is not None:
        contents = contents.filter(F.col("tmc_id") == F.lit(item).cast("bigint"))
    detail = decode_lots(with_reserved(lots, reserved_quantity(orders, contents, statuses)))
    lead = [] if warehouse is not None and item is not None else ["loc_warehouse_id"]
    return detail.select(*lead, *DETAIL_COLUMNS)


def lot_decode(lots: DataFrame) -> DataFrame:
    return decode_lots(lots).select("idd", "measure_name", *DECODED)


def lot_decode_legacy(lots: DataFrame) -> DataFrame:
    return decode_lots(lots, legacy=True).select("idd", "measure_name", "date_end", "date_open", "series")


def lot_decode_failures(lots: DataFrame) -> DataFrame:
    """Lots whose record lacks a valid expiry date, opening date or cell, with flags."""
    decoded = decode_lots(lots).select(
        "idd", "loc_warehouse_id", "tmc_id", "measure_name",
        F.col("date_end").isNotNull().alias("date_end_ok"),
        F.col("date_open").isNotNull().alias("date_open_ok"),
        F.col("cell_number").isNotNull().alias("has_cell"),
    )
    return decoded.filter(
        F.col("measure_name").isNull() | ~F.col("date_end_ok") | ~F.col("date_open_ok") | ~F.col("has_cell")
    )


def expiring_lots(lots: DataFrame, before: dt.datetime) -> DataFrame:
    """In-stock lots whose decoded expiry date is earlier than ``before``."""
    fields = lot_fields(F.col("measure_name"))
    return (
        lots.filter(F.col("rest") > 0)
        .select("idd", "loc_warehouse_id", "tmc_id", "measure_name", fields["date_end"].alias("date_end"), "rest")
        .filter(F.col("date_end") < F.lit(before).cast("timestamp_ntz"))
    )


def lots_with_reserved(lots: DataFrame, orders: DataFrame, contents: DataFrame) -> DataFrame:
    return with_reserved(lots, reserved_quantity(orders, contents))


def over_reserved_lots(lots: DataFrame, orders: DataFrame, contents: DataFrame) -> DataFrame:
    """Lots whose reservation exceeds the stock on hand."""
    return (
        lots_with_reserved(lots, orders, contents)
        .filter(F.col("rest").isNotNull() & (F.col("reserv") > F.col("rest")))
        .select("idd", "loc_warehouse_id", "tmc_id", "measure_name", "rest", "reserv")
    )


def reserved_by_warehouse(lots: DataFrame, orders: DataFrame, contents: DataFrame) -> DataFrame:
    """Per warehouse: lots, lots with a reservation and the total reserved."""
    return (
        lots_with_reserved(lots, orders, contents)
        .groupBy("loc_warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.count_if(F.col("reserv") != 0).cast("bigint").alias("lots_reserved"),
            F.sum("reserv").cast("decimal(38,4)").alias("reserv_total"),
        )
    )


def shared_lot_strings(lots: DataFrame, orders: DataFrame, contents: DataFrame) -> DataFrame:
    """Lot strings of an item held in two or more warehouses, with their reservation."""
    shared = (
        lots.filter(F.col("tmc_id").isNotNull() & F.col("measure_name").isNotNull())
        .groupBy("tmc_id", "measure_name")
        .agg(
            F.count_distinct("loc_warehouse_id").alias("warehouses"),
            F.count(F.lit(1)).alias("lots"),
        )
        .filter(F.col("warehouses") >= 2)
    )
    return with_reserved(shared, reserved_quantity(orders, contents)).select(
        "tmc_id", "measure_name", "warehouses", "lots", "reserv"
    )


def lot_series_by_item(lots: DataFrame, orders: DataFrame, contents: DataFrame) -> DataFrame:
    """One batch series of an item traced through the network.

    Per (item, decoded series): the warehouses and lots holding it, their total stock,
    and the quantity reserved for its lot strings. Each lot string's reservation is
    counted once, although the price detail shows it in every warehouse holding it.
    """
    decoded = decode_lots(lots).filter(F.col("series").isNotNull())
    holdings = decoded.groupBy("tmc_id", "series").agg(
        F.count_distinct("loc_warehouse_id").alias("warehouses"),
        F.count(F.lit(1)).alias("lots"),
        F.coalesce(F.sum("rest"), F.lit(0)).cast("decimal(38,4)").alias("rest_total"),
    )
    strings = decoded.select("tmc_id", "series", "measure_name").distinct()
    reserved = (
        strings.join(reserved_quantity(orders, contents), ["tmc_id", "measure_name"], "inner")
        .groupBy("tmc_id", "series")
        .agg(F.sum("reserv").alias("reserv_total"))
    )
    return holdings.join(reserved, ["tmc_id", "series"], "left").select(
        "tmc_id", "series", "warehouses", "lots", "rest_total",
        F.coalesce(F.col("reserv_total"), F.lit(0)).cast("decimal(38,4)").alias("reserv_total"),
    )


def unmatched_reservations(lots: DataFrame, orders: DataFrame, contents: DataFrame) -> DataFrame:
    """Reserving order lines whose item and lot string name no stock lot."""
    keys = lots.select("tmc_id", "measure_name")
    lines = reserving_order_lines(orders, contents)
    return lines.join(keys, ["tmc_id", "measure_name"], "left_anti").select(
        "orders_idd", "tmc_id", "measure_name", "quantity"
    )


def orphan_order_lines(orders: DataFrame, contents: DataFrame) -> DataFrame:
    """Order lines whose order header does not exist; repeats kept."""
    heads = orders.select(F.col("idd").alias("orders_idd"))
    return contents.join(heads, "orders_idd", "left_anti").select(
        "orders_idd", "tmc_id", "measure_name", "quantity"
    )


def reservation_rule_impact(
    lots: DataFrame,
    orders: DataFrame,
    contents: DataFrame,
    statuses: Sequence[int] = RESERVING_STATUSES,
    alternative: Sequence[int] = ALTERNATIVE_STATUSES,
) -> DataFrame:
    """Lots whose reserved quantity would change under another list of reserving statuses.

    Both sums come from one pass over the order lines. Only lot strings whose sums differ
    meet the lots, since all others are 0 or equal under both rules.
    """

    def reserved(by: Sequence[int]):
        return F.coalesce(F.sum(F.when(F.col("status").isin(list(by)), F.col("quantity"))), F.lit(0)).cast(MONEY)

    changed = (
        reserving_order_lines(orders, contents, sorted({*statuses, *alternative}))
        .groupBy("tmc_id", "measure_name")
        .agg(reserved(statuses).alias("reserv"), reserved(alternative).alias("reserv_alternative"))
        .filter(F.col("reserv") != F.col("reserv_alternative"))
    )
    return lots.join(changed, ["tmc_id", "measure_name"]).select(
        "idd", "loc_warehouse_id", "tmc_id", "measure_name", "rest", "reserv", "reserv_alternative"
    )
