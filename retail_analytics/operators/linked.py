"""Linked items and their cheapest lots.

An item link ``tmc_id -> stmc_id`` with quantity 0 offers the linked item. For a
linked item in a warehouse, its lowest in-stock price m(w, i) is the minimum
``price_p_all`` over lots with ``rest > 0``. The stock condition applies only inside
the minimum: every lot priced exactly at m(w, i) is returned, sold out or not, and all
ties. An item without stock has no minimum and returns nothing.

Plan shape: the minimum is a grouped aggregate (partial aggregation map-side) joined
back to the lots on (warehouse, item, price). Keying the join on the price as well
spreads a hot item over many partitions, unlike a window partitioned by item. The
cheapest lots are found before links multiply them.

An item with many links and many lots returns their product. Its links and lots are cut
into blocks, and each pair of blocks is joined on its own, so that the rows of one item
are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions.lots import lot_fields
from retail_analytics.operators.inventory import select_lots, with_reserved
from retail_analytics.sources.tables import LOT_COLUMNS

# Links and lots in a block of a busy item. Lots are the wider rows, so they are copied less often.
LINK_BLOCK = 2000
LOT_BLOCK = 250


def eligible_links(links: DataFrame) -> DataFrame:
    """Links that offer the linked item (quantity exactly 0); repeats kept."""
    return links.filter(F.col("quantity") == 0).select("tmc_id", "stmc_id", "quantity")


def in_stock_lots(lots: DataFrame) -> DataFrame:
    return lots.filter(F.col("rest") > 0).select(*LOT_COLUMNS)


def min_in_stock_price(lots: DataFrame) -> DataFrame:
    """Lowest whole-pack price of in-stock, priced lots per warehouse and item."""
    return (
        lots.filter((F.col("rest") > 0) & F.col("price_p_all").isNotNull())
        .groupBy("loc_warehouse_id", "tmc_id")
        .agg(F.min("price_p_all").alias("min_price_p_all"))
    )


def at_min_price_lots(lots: DataFrame) -> DataFrame:
    """Lots priced at their item's lowest in-stock price in the same warehouse."""
    minimum = min_in_stock_price(lots).withColumnRenamed("min_price_p_all", "price_p_all")
    return lots.join(minimum, ["loc_warehouse_id", "tmc_id", "price_p_all"], "inner").select(*LOT_COLUMNS)


def _offered(links: DataFrame) -> DataFrame:
    return eligible_links(links).select(F.col("tmc_id").alias("source_tmc_id"), F.col("stmc_id").alias("tmc_id"))


def _busy_items(links: DataFrame, lots: DataFrame) -> DataFrame:
    """Items whose links times lots exceed one pair of blocks, with their numbers of blocks.

    Such an item has over 1,400 links and lots together, so the list stays small beside the tables.
    """
    n_links = _offered(links).groupBy("tmc_id").agg(F.count(F.lit(1)).alias("n_links"))
    n_lots = lots.groupBy("tmc_id").agg(F.count(F.lit(1)).alias("n_lots"))
    return (
        n_links.join(n_lots, "tmc_id")
        .filter(F.col("n_links") * F.col("n_lots") > LINK_BLOCK * LOT_BLOCK)
        .select(
            "tmc_id",
            F.ceil(F.col("n_links") / LINK_BLOCK).alias("link_blocks"),
            F.ceil(F.col("n_lots") / LOT_BLOCK).alias("lot_blocks"),
        )
    )


def _lots_by_link(links: DataFrame, lots: DataFrame, busy: DataFrame) -> DataFrame:
    """``source_tmc_id`` and the lot's columns for each offering link and each lot of its item.

    Every link and every lot of a busy item falls into one block and is copied once for each block
    of the other side, so each pair meets exactly once. Copies of a link are numbered, to spread too.
    """
    link_blocks, lot_blocks = (F.coalesce(F.col(c), F.lit(1)) for c in ("link_blocks", "lot_blocks"))
    numbered = (
        _offered(links).groupBy("source_tmc_id", "tmc_id").agg(F.count(F.lit(1)).alias("copies"))
        .select("source_tmc_id", "tmc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )
    link_side = numbered.join(F.broadcast(busy), "tmc_id", "left").select(
        "source_tmc_id", "tmc_id",
        F.pmod(F.xxhash64("source_tmc_id", "copy"), link_blocks).alias("link_block"),
        F.explode(F.sequence(F.lit(0), lot_blocks - 1)).alias("lot_block"),
    )
    lot_side = lots.join(F.broadcast(busy), "tmc_id", "left").select(
        *lots.columns,
        F.pmod(F.xxhash64("idd"), lot_blocks).alias("lot_block"),
        F.explode(F.sequence(F.lit(0), link_blocks - 1)).alias("link_block"),
    )
    # The result can be far larger than both sides, so tasks are not merged by the size of what they read.
    spark = lots.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    keys = ["tmc_id", "link_block", "lot_block"]
    return lot_side.repartition(tasks, *keys).join(link_side.hint("merge"), keys).select("source_tmc_id", *lots.columns)


def linked_lots(links: DataFrame, lots: DataFrame) -> DataFrame:
    """Every lot of every item offered through a zero-quantity link."""
    return _lots_by_link(links, lots.select(*LOT_COLUMNS), _busy_items(links, lots))


def cheapest_linked_lots(
    links: DataFrame, lots: DataFrame, warehouse: int | None = None, item: int | None = None
) -> DataFrame:
    """For each offered linked item, its lots at the item's lowest in-stock price.

    With ``warehouse`` and ``item`` it answers one lookup and returns the lots' own
    columns; without them it covers every item and warehouse, led by ``source_tmc_id``.
    Restricting the lots to one warehouse before the minimum is exact, since the
    minimum is per warehouse.
    """
    if item is not None:
        links = links.filter(F.col("tmc_id") == F.lit(item).cast("bigint"))
    lots = select_lots(lots, warehouse)
    if item is not None:  # only the offered items' lots need a minimum
        lots = lots.join(_offered(links).select("tmc_id").distinct(), "tmc_id", "left_semi").select(*lots.columns)
    cheapest = at_min_price_lots(lots)
    if item is None:
        return _lots_by_link(links, cheapest, _busy_items(links, cheapest))
    result = _offered(links).join(cheapest, "tmc_id", "inner")
    return result.select(*LOT_COLUMNS) if warehouse is not None else result.select("source_tmc_id", *LOT_COLUMNS)


def linked_lots_with_reserv(links: DataFrame, lots: DataFrame, reserved: DataFrame) -> DataFrame:
    """Cheapest linked lots with decoded lot attributes and reserved quantity.

    Both are added to each lot once, before links multiply it.
    """
    cheapest = at_min_price_lots(lots)
    fields = lot_fields(F.col("measure_name"))
    shown = with_reserved(cheapest, reserved).select(
        "loc_warehouse_id", "idd", "tmc_id", "measure_name", "price_p_all", "rest",
        *[fields[c].alias(c) for c in ("date_end", "date_open", "cell_number", "series")],
        "reserv",
    )
    return _lots_by_link(links, shown, _busy_items(links, cheapest))


def linked_items_without_stock(links: DataFrame, lots: DataFrame) -> DataFrame:
    """Offered items that a warehouse carries but cannot show: no in-stock priced lot."""
    sellable = F.coalesce((F.col("rest") > 0) & F.col("price_p_all").isNotNull(), F.lit(False))
    unstocked = (
        lots.groupBy("loc_warehouse_id", "tmc_id")
        .agg(F.bool_or(sellable).alias("stocked"))
        .filter(~F.col("stocked"))
        .select("loc_warehouse_id", F.col("tmc_id").alias("stmc_id"))
    )
    offered = eligible_links(links).select(F.col("tmc_id").alias("source_tmc_id"), "stmc_id").dropDuplicates()
    return offered.join(unstocked, "stmc_id", "inner").select("loc_warehouse_id", "source_tmc_id", "stmc_id")


def link_suggestions(contents: DataFrame, links: DataFrame, places: int = 5, min_orders: int = 2) -> DataFrame:
    """The ``places`` items most often ordered together with each item and not yet linked from it.

    Repeated lines of an item count once per order, so an order adds as many pairs as its
    distinct items allow. Each pair is counted once and then turned both ways, before known links
    leave and anything is ranked.
    """
    items = contents.filter(F.col("tmc_id").isNotNull()).select("orders_idd", "tmc_id").distinct()
    others = items.withColumnRenamed("tmc_id", "stmc_id")
    pairs = (
        items.join(others, "orders_idd")
        .filter(F.col("tmc_id") < F.col("stmc_id"))
        .groupBy("tmc_id", "stmc_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    both_ways = F.array(F.struct("tmc_id", "stmc_id"), F.struct(F.col("stmc_id").alias("tmc_id"), F.col("tmc_id").alias("stmc_id")))
    together = (
        pairs.select(F.inline(both_ways), "orders_together")
        .join(links.select("tmc_id", "stmc_id"), ["tmc_id", "stmc_id"], "left_anti")
    )
    place = F.row_number().over(Window.partitionBy("tmc_id").orderBy(F.desc("orders_together"), "stmc_id"))
    return together.withColumn("place", place).filter(F.col("place") <= places)
