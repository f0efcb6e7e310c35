"""Hand-written cases for the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_analytics.functions import configs as rules
from retail_analytics.functions.accounts import account_name, number_accounts, split_accounts
from retail_analytics.functions.charset import decode_cp1251, encode_cp1251
from retail_analytics.functions.logs import hour_start, logged_time_text, logged_time_utc
from retail_analytics.functions.lots import legacy_lot_fields, lot_fields
from retail_analytics.functions.values import all_nonzero, first_nonzero, parse_integer
from retail_analytics.operators.logs import parse_requests

S = " "


def test_lot_fields(spark):
    cases = [
        (f"01.02.2026{S}15.03.2020{S}A7{S}XY123", dt.datetime(2026, 2, 1), dt.datetime(2020, 3, 15), "A7", "XY123"),
        (f"01.02.2026{S}15.03.2020{S}A7{S}ABCDEFGHIJKLMNOPQRST", dt.datetime(2026, 2, 1), dt.datetime(2020, 3, 15),
         "A7", "ABCDEFGHIJKLMNOP"),
        (f"01.02.2026{S}15.03.2020{S}{S}XY123", dt.datetime(2026, 2, 1), dt.datetime(2020, 3, 15), "", "XY123"),
        (f"01.02.2026{S}15.03.2020{S}A7{S}X{S}Y", dt.datetime(2026, 2, 1), dt.datetime(2020, 3, 15), "A7", f"X{S}Y"),
        (f"01.05.2019{S}15.01.2018{S}OLD1", dt.datetime(2019, 5, 1), dt.datetime(2018, 1, 15), None, "OLD1"),
        (f"31.02.2026{S}15.03.2020{S}A7{S}XY123", None, dt.datetime(2020, 3, 15), "A7", "XY123"),
        (f"1.2.2026{S}2020-03-15{S}A7{S}XY", dt.datetime(2026, 2, 1), None, "A7", "XY"),
        (f"14.07.25{S}01.02.20260{S}A7{S}XY", None, None, "A7", "XY"),
        (f"01.02.2026 {S}001.02.2026{S}A7{S}XY", None, None, "A7", "XY"),
        ("pack", None, None, None, "pack"),
        ("01.02.2026 15.03.2020 A7 XY", None, None, None, "01.02.2026 15.03.2020 A7 XY"),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "m string")
    f = lot_fields(F.col("m"))
    got = df.select("m", f["date_end"], f["date_open"], f["cell_number"], f["series"]).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in cases]


def test_legacy_layout_keeps_cell_in_series(spark):
    df = spark.createDataFrame([(f"01.02.2026{S}15.03.2020{S}A7{S}XY",)], "m string")
    f = legacy_lot_fields(F.col("m"))
    assert df.select(f["series"]).first()[0] == f"A7{S}XY"


def test_log_lines(spark):
    # Made-up log lines for the test, including malformed ones.
    cases = [
        ('10.0.0.1 - "Mozilla/5.0 Safari/537.36" "-"', "10.0.0.1", "Safari/537.36"),
        ('10.0.0.1 - "Mozilla/5.0 Safari/537.36"', "10.0.0.1", "Safari/53"),
        ('10.0.0.2 - "curl/8.5.0" "-"', "10.0.0.2", '"curl/8.5.0'),
        (f'10.0.0.3 - "My{S}Bot" "-"', "10.0.0.3", "Bot"),
        ("garbage", None, None),
        ("10.0.0.4 abc", None, None),
        ("", None, None),
        ("a b" + "x" * 5, "a", "b"),
        ("ab" + "x" * 5, None, None),
        ("1 2  \t3 \"-\"", "1", "2"),
    ]
    df = spark.createDataFrame([("f", c[0]) for c in cases], "log_file string, line string")
    got = parse_requests(df).select("line", "ip", "user_agent").collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in cases]


def test_logged_time(spark):
    # Made-up log lines for the test.
    lines = [
        "a - - [06/May/2026:14:06:18 +0300] x",
        "a - - [06/May/2026:00:30:00 +0530] x",
        "a - - [31/Dec/2026:23:59:59 -0100] x",
        "a - - [31/Feb/2026:10:00:00 +0300] x",
        "a - - [06/may/2026:14:06:18 +0300] x",
        "a - - [6/May/2026:14:06:18 +0300] x",
        "no time here",
    ]
    expected = [
        dt.datetime(2026, 5, 6, 11, 0), dt.datetime(2026, 5, 5, 19, 0), dt.datetime(2027, 1, 1, 0, 0),
        None, None, None, None,
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(hour_start(logged_time_utc(logged_time_text(F.col("line"))))).collect()
    assert [r[0] for r in got] == expected


def test_integers(spark):
    cases = [
        ("5", 5), (" 7", 7), ("5 ", 5), (f"{S}8", 8), ("+2", 2), ("-0", 0), ("--1", None), ("", None),
        (None, None), ("abc", None), ("1.5", None), ("0x10", None), ("1_000", 1000), ("1__0", None),
        ("_1", None), ("١٢", 12), ("３", 3), ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808), ("9223372036854775808", None),
        ("99999999999999999999", None), ("007", 7),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    assert [r[0] for r in df.select(parse_integer(F.col("v"))).collect()] == [c[1] for c in cases]


def test_first_and_all_nonzero(spark):
    rows = [(0, -1, 5), (0, 0, 3), (0, 0, 0), (1, -1, 5), (1, 0, 5), (None, 1, 1)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint")
    cols = [F.col("a"), F.col("b"), F.col("c")]
    got = df.select(first_nonzero(cols, "ALL ZERO"), all_nonzero(cols, "NO ZERO")).collect()
    assert [tuple(r) for r in got] == [
        ("-1", "0"), ("3", "0"), ("ALL ZERO", "0"), ("1", "NO ZERO"), ("1", "0"), (None, None),
    ]


def test_account_names(spark):
    # Made-up account list for the test.
    content = "root:x:0\r\ncashier:x:1\n\n guest user:x:2\ncashier:x:3\n:x:4\ncblock\nlast"
    df = spark.createDataFrame([(content,)], "content string")
    parts = df.select(split_accounts(F.col("content")).alias("parts"))
    lines = parts.select(F.inline(number_accounts(F.col("parts"))))
    got = lines.select("line_no", account_name(F.col("line"))).collect()
    assert [tuple(r) for r in got] == [
        (1, "root"), (2, "cashier"), (3, None), (4, "guest"), (5, "cashier"), (6, None), (7, "cblock"), (8, "last"),
    ]


def _lines(spark, texts, last_eol=True):
    data = [(i + 1, t, last_eol or i < len(texts) - 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([(data,)], f"lines {rules.LINES_TYPE}")


def _texts(df, col):
    return [(x["line"], x["has_eol"]) for x in df.select(col.alias("x")).first()[0]]


def test_blank_rule(spark):
    df = _lines(spark, ["K=# АКЦИЯ #", "K=x=АКЦИЯ", ";K=АКЦИЯ", "K=АКЦИЯ ", ";АКЦИЯ", "K=АКЦИЯ"], last_eol=False)
    got = _texts(df, rules.blank_values(F.col("lines")))
    assert [t for t, _ in got] == ["K=", "K=", ";K=", "K=АКЦИЯ ", ";АКЦИЯ", "K=АКЦИЯ"]
    again = df.select(rules.blank_values(rules.blank_values(F.col("lines"))).alias("l"))
    assert _texts(again, F.col("l")) == got


def test_shift_rule(spark):
    df = _lines(spark, ["PrinterFeedText1=A", "X=1", "PrinterFeedText2=B", "PrinteredFeedText=2", "PrinterFeedText3=C"])
    got = [t for t, _ in _texts(df, rules.shift_values(F.col("lines")))]
    assert got == ["PrinterFeedText1=A", "X=1", "PrinterFeedText2=A", "PrinteredFeedText=2", "PrinterFeedText3=B"]


@pytest.mark.parametrize(
    "texts, blocks",
    [
        (["[Main]", "PassDel=0"], 1),
        (["PrinterFeedText1=A", "PassDel=0"], 0),
        (["PassDel=0", "PrinterFeedText1=A"], 1),
        (["PassDel=0", "PassDel=1"], 2),
    ],
)
def test_insert_rule(spark, texts, blocks):
    df = _lines(spark, texts)
    got = df.select(rules.insert_defaults(F.col("lines")).alias("l")).first()[0]
    assert len(got) == len(texts) + blocks * len(rules.DEFAULT_BLOCK)
    assert [x["line_no"] for x in got] == list(range(1, len(got) + 1))
    assert df.select(rules.needs_defaults(F.col("lines"))).first()[0] == (blocks > 0)


def test_set_rule_prefix_is_literal(spark):
    df = _lines(spark, ["PrinterFeedText10=x", "PrinterFeedText1", "PrinteredFeedText=0"])
    got = [t for t, _ in _texts(df, rules.set_values(F.col("lines"), rules.RECEIPT_MODE + rules.HEADER_LINE))]
    assert got == ["PrinterFeedText10=ЗАКАЗ ОНЛАЙН", "PrinterFeedText1", "PrinteredFeedText=2"]


def test_cp1251_round_trip_and_guard(spark):
    every = bytes(b for b in range(256) if b != 0x98)
    df = spark.createDataFrame([(every,)], "b binary")
    back = df.select(encode_cp1251(decode_cp1251(F.col("b")))).first()[0]
    assert bytes(back) == every
    assert df.select(decode_cp1251(F.col("b"))).first()[0] == every.decode("cp1251")
    bad = spark.createDataFrame([("café",)], "s string")
    with pytest.raises(Exception, match="Windows-1251"):
        bad.select(encode_cp1251(F.col("s"))).collect()
