"""Properties over generated inputs: random configuration files against the
brute-force rules, and results that must not depend on partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retail_analytics.functions import configs as rules
from retail_analytics.operators import configs as cfg
from retail_analytics.operators import inventory as inv
from retail_analytics.operators import linked as lk
from retail_analytics.sources.tables import load_table
from tests import config_reference as ref
from tests.compare import assert_same, rows_of
from tests.test_configs import _norm

# Pieces of made-up configuration lines, chosen to hit every rule's edge cases.
KEYS = ["PrinterFeedText1", "PrinterFeedText2", "PrinterFeedText10", "PrinteredFeedText", "PassDel",
        "PassDelay", "Footer", ";comment", "[Main]", "K", ""]
VALUES = ["0", "# АКЦИЯ #", "АКЦИЯ", "АКЦИЯ ", "x=АКЦИЯ", "a=b", "№1 «тест»", "", " ", "ЗАКАЗ"]
ENDS = [b"\r\n", b"\r\n", b"\r\n", b"\n", b"\r", b""]


def _random_file(rng: random.Random) -> bytes:
    out = b""
    for _ in range(rng.randint(0, 12)):
        key = rng.choice(KEYS)
        line = key if rng.random() < 0.2 else f"{key}={rng.choice(VALUES)}"
        out += line.encode("cp1251") + rng.choice(ENDS)
    if rng.random() < 0.1:
        out += b"\x98"
    return out


@pytest.fixture(scope="module")
def random_files(spark):
    rng = random.Random(20260110)
    rows = [(f"h{i:04d}", _random_file(rng)) for i in range(400)]
    return rows, spark.createDataFrame(rows, "host string, content binary").repartition(5)


@pytest.mark.parametrize(
    "steps, reference",
    [
        (rules.BLANK_PROMOTIONS, ref.blank),
        (rules.FULL_REWRITE, ref.full),
        ([rules.shift_values], ref.shift),
        ([rules.insert_defaults], ref.insert),
    ],
    ids=["blank", "full", "shift", "insert"],
)
def test_random_files_rewrite_like_the_rules(random_files, steps, reference):
    rows, files = random_files
    expected = [(h, ref.encode(reference(ref.decode(c)))) for h, c in rows if ref.decode(c) is not None]
    assert_same(rows_of(cfg.rewrite_files(files, steps)), _norm(expected))
    staged = cfg.rewrite_or_reject(files, steps)
    assert_same(rows_of(cfg.rewritten_files(staged)), _norm(expected))
    rejected = [(h, len(c), c.count(b"\x98")) for h, c in rows if b"\x98" in c]
    assert_same(rows_of(cfg.rejected_files(staged)), _norm(rejected))


def test_random_files_lines_and_round_trip(random_files):
    rows, files = random_files
    expected = [r for h, c in rows if ref.decode(c) is not None for r in ref.numbered(h, ref.decode(c))]
    assert_same(rows_of(cfg.config_lines(files)), _norm(expected))
    crlf_only = [(h, c) for h, c in rows if ref.decode(c) is not None and c and c.endswith(b"\r\n")
                 and c.count(b"\r") == c.count(b"\n") == c.count(b"\r\n")]
    back = {r["host"]: bytes(r["content"]) for r in cfg.encode_lines(cfg.config_lines(files)).collect()}
    for h, c in crlf_only:
        assert back[h] == c


def test_blanking_twice_changes_nothing(random_files):
    _, files = random_files
    once = cfg.rewrite_files(files, rules.BLANK_PROMOTIONS)
    twice = cfg.rewrite_files(once, rules.BLANK_PROMOTIONS)
    assert_same(rows_of(twice), rows_of(once))


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    lots, orders, contents, links = (
        load_table(spark, tables_dir, n) for n in ("price_list", "pos_orders", "order_contents", "add_tmc")
    )
    base = rows_of(inv.price_detail(lots, orders, contents))
    shuffled = rows_of(inv.price_detail(lots.repartition(7, "idd"), orders.repartition(3), contents.repartition(11)))
    assert_same(shuffled, base)
    base = rows_of(lk.cheapest_linked_lots(links, lots))
    assert_same(rows_of(lk.cheapest_linked_lots(links.repartition(5), lots.repartition(9, F.col("name")))), base)


def test_point_lookup_equals_filtered_set_wide(spark, tables_dir):
    lots, orders, contents = (load_table(spark, tables_dir, n) for n in ("price_list", "pos_orders", "order_contents"))
    point = rows_of(inv.price_detail(lots, orders, contents, 1, 1000042))
    wide = inv.price_detail(lots, orders, contents).filter((F.col("loc_warehouse_id") == 1) & (F.col("tmc_id") == 1000042))
    assert_same(point, rows_of(wide.drop("loc_warehouse_id")))


def test_browser_counts_plus_rejects_are_all_lines(spark, tables_dir):
    from retail_analytics.operators import logs as lg

    log = load_table(spark, tables_dir, "access_log")
    by_browser = lg.requests_by_browser(log).agg(F.sum("requests")).first()[0]
    assert by_browser + lg.log_rejects(log).count() == log.count()


def test_price_detail_keeps_every_lot(spark, tables_dir):
    lots, orders, contents = (load_table(spark, tables_dir, n) for n in ("price_list", "pos_orders", "order_contents"))
    detail = inv.price_detail(lots, orders, contents)
    assert detail.count() == lots.count() == detail.select("idd").distinct().count()


def test_long_file_full_rewrite(spark):
    # A made-up configuration file of 5000 lines with printed lines and anchors spread through it.
    rng = random.Random(7)
    lines = []
    for i in range(5000):
        key = rng.choice(["PrinterFeedText1", "PrinterFeedText3", "PassDel", "Footer", ";c"])
        lines.append(f"{key}=v{i}" if rng.random() < 0.9 else key)
    content = "\r\n".join(lines).encode("cp1251") + b"\r\n"
    files = spark.createDataFrame([("long", content)], "host string, content binary")
    expected = ref.encode(ref.full(ref.decode(content)))
    got = cfg.rewrite_files(files, rules.FULL_REWRITE).first()["content"]
    assert bytes(got) == expected


def test_log_summary_quarantine_holds_every_rejected_line(spark, tables_dir):
    from collections import Counter

    from retail_analytics.operators import logs as lg
    from retail_analytics.plans import logs as log_jobs
    from retail_analytics.sources.storage import job_path

    log_jobs.log_summary(spark, tables_dir).collect()
    quarantine = spark.read.parquet(job_path(spark, "log_summary", tables_dir, "quarantine"))
    held = Counter()
    for r in quarantine.collect():
        held[(r["log_file"], r["line"])] += r["copies"]
    rejects = Counter((r["log_file"], r["line"]) for r in lg.log_rejects(load_table(spark, tables_dir, "access_log")).collect())
    assert held == rejects and rejects
