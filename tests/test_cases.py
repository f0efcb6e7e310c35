"""Hand-written cases on small made-up tables, plus empty inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from retail_analytics.operators import inventory as inv
from retail_analytics.operators import linked as lk
from retail_analytics.operators import logs as lg
from retail_analytics.operators.orders import order_allocation
from retail_analytics.sources.tables import schema

D = Decimal


def _lots(spark, rows):
    """Lots from (idd, warehouse, item, price_p_all, rest, measure_name) tuples."""
    full = [
        (idd, item, wh, None, None, None, None, None, None, None, None, None,
         None if price is None else D(price), None, None, lot, None if rest is None else D(rest), None)
        for idd, wh, item, price, rest, lot in rows
    ]
    return spark.createDataFrame(full, schema("price_list"))


def test_reservation_ignores_warehouse_and_status_rules(spark):
    lots = _lots(spark, [(1, 1, 10, 5, 1, "L1"), (2, 2, 10, 5, 1, "L1"), (3, 1, 10, 5, 1, "L2"), (4, 1, 10, 5, 1, None)])
    orders = spark.createDataFrame(
        [(1, 6, 0, None), (2, -7, 0, None), (3, 8, 0, None), (4, 7, 1, None), (5, 6, 0, None)], schema("pos_orders")
    )
    contents = spark.createDataFrame(
        [(1, 10, "L1", D(2)), (2, 10, "L1", D("0.5")), (3, 10, "L1", D(100)), (4, 10, "L1", D(100)),
         (5, 10, None, D(100)), (1, 10, "L1", None)],
        schema("order_contents"),
    )
    got = {r["idd"]: r["reserv"] for r in inv.price_detail(lots, orders, contents).collect()}
    assert got == {1: D("2.5000"), 2: D("2.5000"), 3: D("0.0000"), 4: D("0.0000")}
    point = inv.price_detail(lots, orders, contents, warehouse=2, item=10).collect()
    assert [(r["idd"], r["reserv"]) for r in point] == [(2, D("2.5000"))]


def test_cheapest_linked_lots_keep_ties_and_sold_out(spark):
    lots = _lots(spark, [
        (1, 1, 20, 5, 3, "a"), (2, 1, 20, 5, 0, "b"), (3, 1, 20, 4, 0, "c"), (4, 1, 20, 6, 9, "d"),
        (5, 2, 20, 1, 9, "e"), (6, 1, 30, 2, 0, "f"), (7, 1, 40, 1, 9, "g"), (8, 1, 20, None, 9, "h"),
    ])
    links = spark.createDataFrame(
        [(10, 20, D(0)), (10, 30, D(0)), (10, 40, D(1)), (10, 20, D(0)), (10, 50, None)], schema("add_tmc")
    )
    got = sorted(r["idd"] for r in lk.cheapest_linked_lots(links, lots, warehouse=1, item=10).collect())
    assert got == [1, 1, 2, 2]
    wide = lk.cheapest_linked_lots(links, lots).filter((F.col("source_tmc_id") == 10) & (F.col("loc_warehouse_id") == 2))
    assert [r["idd"] for r in wide.collect()] == [5, 5]
    missing = lk.linked_items_without_stock(links, lots).collect()
    assert [(r["loc_warehouse_id"], r["source_tmc_id"], r["stmc_id"]) for r in missing] == [(1, 10, 30)]


def test_linked_lots_of_busy_items_pair_each_link_and_lot_once(spark, monkeypatch):
    monkeypatch.setattr(lk, "LINK_BLOCK", 3)
    monkeypatch.setattr(lk, "LOT_BLOCK", 2)
    stock = [(idd, 1 + idd % 2, 20, 5, idd % 3, f"L{idd}") for idd in range(1, 10)] + [(50, 1, 30, 5, 1, "a"), (51, 1, 40, 5, 1, "b")]
    pairs = [(source, 20) for source in (1, 2, 3, 4, 5, 6, 7, 20, 7, 7, 7, 7, None)] + [(1, 30), (1, 30), (2, 60)]
    lots = _lots(spark, stock)
    links = spark.createDataFrame([(*pair, D(0)) for pair in pairs] + [(9, 20, D(1)), (9, 20, None)], schema("add_tmc"))
    expected = Counter((source, lot[0]) for source, item in pairs for lot in stock if lot[2] == item)
    assert Counter((r["source_tmc_id"], r["idd"]) for r in lk.linked_lots(links, lots).collect()) == expected
    cheapest = Counter((r["source_tmc_id"], r["idd"]) for r in lk.cheapest_linked_lots(links, lots).collect())
    assert cheapest == expected  # one price, and every item has stock
    reserved = spark.createDataFrame([(20, "L4", D("2.5"))], "tmc_id bigint, measure_name string, reserv decimal(19,4)")
    shown = lk.linked_lots_with_reserv(links, lots, reserved).collect()
    assert Counter((r["source_tmc_id"], r["idd"]) for r in shown) == expected
    assert {(r["idd"], r["reserv"]) for r in shown if r["reserv"]} == {(4, D("2.5000"))}


def test_linked_lots_of_a_busy_item_are_spread_over_tasks(spark):
    lots = _lots(spark, [(idd, 1, 20, 5, 1, "L") for idd in range(2000)]).coalesce(1)
    links = spark.createDataFrame([(source, 20, D(0)) for source in range(5000)], schema("add_tmc")).coalesce(1)
    for result in (lk.linked_lots(links, lots), lk.cheapest_linked_lots(links, lots)):
        sizes = [r["count"] for r in result.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert sum(sizes) == 10_000_000
        assert max(sizes) < 2_500_000


def test_empty_inputs(spark):
    empty_log = spark.createDataFrame([], schema("access_log"))
    assert tuple(lg.log_summary(empty_log).first()) == (0, 0, 0)
    assert tuple(lg.summary_from_parts(lg.summary_parts(empty_log)).first()) == (0, 0, 0)
    assert tuple(lg.distinct_counts_approx(empty_log).first()) == (0, 0, 0)
    assert lg.top_addresses(empty_log).count() == 0
    lots = spark.createDataFrame([], schema("price_list"))
    orders = spark.createDataFrame([], schema("pos_orders"))
    contents = spark.createDataFrame([], schema("order_contents"))
    assert inv.price_detail(lots, orders, contents).count() == 0
    assert inv.reserved_by_warehouse(lots, orders, contents).count() == 0


def test_combined_log_fields_of_odd_lines(spark):
    # Made-up log lines; the last five do not have the format.
    good = [
        '1.1.1.1 - bob [01/Jan/2026:01:02:03 +0300] "GET /a b HTTP/1.1" 200 5 "-" ""',
        'x"y - - [31/Dec/2025:23:59:59 -1400] "-" 499 - "r" "agent 1" "-" more',
        'a b c [29/Feb/2024:00:00:00 +0000] "G  H" 000 0 "" "z" ',
    ]
    bad = [
        None,
        "",
        'a b c [30/Feb/2024:00:00:00 +0000] "G / H" 200 0 "" "z"',
        'a b c [01/Jan/2026:01:02:60 +0000] "G / H" 200 0 "" "z"',
        'a b c [01/Jan/2026:01:02:03 +1401] "G / H" 200 0 "" "z"',
        'a b c [01/Jan/2026:01:02:03 +0000] "G / H" 200 0 "" "z"-',
        'a  c [01/Jan/2026:01:02:03 +0000] "G / H" 200 0 "" "z"',
    ]
    log = spark.createDataFrame([("f", line) for line in good + bad], schema("access_log"))
    rows = lg.combined_requests(log).drop("log_file", "line").collect()
    at = dt.datetime
    assert [tuple(r) for r in rows if r["requested_at"]] == [
        ("1.1.1.1", "bob", at(2025, 12, 31, 22, 2, 3), "GET", "/a b", 200, 5, "-", ""),
        ('x"y', "-", at(2026, 1, 1, 13, 59, 59), None, None, 499, None, "r", "agent 1"),
        ("a", "c", at(2024, 2, 29), "G", "", 0, 0, "", "z"),
    ]


def test_allocation_across_hours_and_ties(spark):
    lots = _lots(spark, [(1, 1, 10, 5, 3, "L1"), (2, 2, 10, 5, 4, "L1"), (3, 1, 10, 5, 9, None), (4, 1, 10, 5, -2, "L1")])
    early, late = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 2, 9)
    orders = spark.createDataFrame([(4, 6, 0, early), (3, 7, 0, late), (2, -6, 0, late), (1, 8, 0, early)], schema("pos_orders"))
    contents = spark.createDataFrame(
        [(4, 10, "L1", D(2)), (4, 10, "L1", D(2)), (3, 10, "L1", D(5)), (2, 10, "L1", D(2)), (1, 10, "L1", D(9)),
         (2, 10, None, D(1)), (3, None, "L1", D(1)), (4, 10, "L2", None)],
        schema("order_contents"),
    )
    got = {(r["orders_idd"], r["tmc_id"], r["measure_name"]): r["allocated"] for r in order_allocation(lots, orders, contents).collect()}
    assert got == {(4, 10, "L1"): 4, (2, 10, "L1"): 2, (3, 10, "L1"): 1, (2, 10, None): 0, (3, None, "L1"): 0}


def test_an_order_without_a_time_is_served_last(spark):
    lots = _lots(spark, [(1, 1, 10, 5, 5, "L1")])
    orders = spark.createDataFrame([(1, 6, 0, None), (2, 6, 0, dt.datetime(2026, 1, 1))], schema("pos_orders"))
    contents = spark.createDataFrame([(1, 10, "L1", D(4)), (2, 10, "L1", D(2))], schema("order_contents"))
    got = {r["orders_idd"]: r["allocated"] for r in order_allocation(lots, orders, contents).collect()}
    assert got == {1: 3, 2: 2}
