"""Orders seen from three sides: the stock they get, the batches they took, their documents.

Allocation serves orders in time order, which calls for running sums over every order of a
lot string. They are taken in two steps, over the hours of a lot string and then within one
hour, so that a lot string that most orders ask for still spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions.logs import hour_start
from retail_analytics.functions.lots import lot_fields
from retail_analytics.operators.inventory import ORDINARY_KIND, RESERVING_STATUSES, reserving_orders

TOTAL = "decimal(38,4)"
LAST = dt.datetime(9999, 12, 31)  # stands for a missing time, which comes last
PAIR = ["tmc_id", "measure_name"]


def order_allocation(
    lots: DataFrame,
    orders: DataFrame,
    contents: DataFrame,
    statuses: Sequence[int] = RESERVING_STATUSES,
    kind: int = ORDINARY_KIND,
) -> DataFrame:
    """What each stock-holding order needs of a lot string and what it gets, first come first served.

    Stock is that of all warehouses together. Orders of the same moment are served by id, and
    orders without a time after all others. A lot string or item that is NULL has no stock.
    """
    heads = reserving_orders(orders, statuses, kind).select(F.col("idd").alias("orders_idd"))
    times = orders.select(F.col("idd").alias("orders_idd"), F.coalesce("created_at", F.lit(LAST).cast("timestamp_ntz")).alias("created_at"))
    needed = (
        contents.join(heads.join(times, "orders_idd"), "orders_idd")
        .groupBy("orders_idd", "created_at", *PAIR)
        .agg(F.sum("quantity").cast(TOTAL).alias("needed"))
        .filter(F.col("needed") > 0)
        .withColumn("hour", hour_start(F.col("created_at")))
    )
    stock = lots.filter(F.col("rest") > 0).groupBy(*PAIR).agg(F.sum("rest").cast(TOTAL).alias("stock"))

    hours = needed.groupBy(*PAIR, "hour").agg(F.sum("needed").alias("in_hour"))
    so_far = Window.partitionBy(*PAIR).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left = hours.join(stock, PAIR).select(
        *PAIR, "hour", (F.col("stock") - F.coalesce(F.sum("in_hour").over(so_far), F.lit(0))).alias("left")
    )

    earlier = (
        Window.partitionBy(*PAIR, "hour").orderBy("created_at", "orders_idd").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("needed").over(earlier), F.lit(0))
    queued = needed.withColumn("before", before).join(left, [*PAIR, "hour"], "left")
    unclaimed = F.greatest(F.coalesce(F.col("left"), F.lit(0)) - F.col("before"), F.lit(0))
    return queued.select("orders_idd", *PAIR, "needed", F.least("needed", unclaimed).cast(TOTAL).alias("allocated"))


def batch_trace(orders: DataFrame, contents: DataFrame, documents: DataFrame) -> DataFrame:
    """The orders that each batch series of an item went to, with their documents, for recalls.

    Orders of every status count, and so do lines whose order is missing.
    """
    taken = (
        contents.select("tmc_id", lot_fields(F.col("measure_name"))["series"].alias("series"), "orders_idd", "quantity")
        .groupBy("tmc_id", "series", "orders_idd")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast(TOTAL).alias("quantity"))
    )
    heads = orders.select(F.col("idd").alias("orders_idd"), "status", "created_at")
    counts = (
        documents.filter(F.col("source_id").isNotNull())
        .groupBy(F.col("source_id").alias("orders_idd"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    return taken.join(heads, "orders_idd", "left").join(counts, "orders_idd", "left").select(
        "tmc_id", "series", "orders_idd", "quantity", "status", "created_at",
        F.coalesce("documents", F.lit(0)).alias("documents"),
    )


def order_document_check(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Every order and every order that a document names, with whether each side exists.

    Documents without an order share the row whose ``order_id`` is NULL.
    """
    issued = documents.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sort_array(F.collect_set("kind")).alias("document_kinds"),
        F.min("created_at").alias("first_document"),
        F.max("created_at").alias("last_document"),
    )
    heads = orders.select("idd", "status", F.col("kind").alias("order_kind"))
    return heads.join(issued, F.col("idd") == F.col("source_id"), "full").select(
        F.coalesce("idd", "source_id").alias("order_id"),
        F.col("idd").isNotNull().alias("in_orders"),
        "status",
        "order_kind",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("document_kinds", F.array().cast("array<int>")).alias("document_kinds"),
        "first_document",
        "last_document",
    )
