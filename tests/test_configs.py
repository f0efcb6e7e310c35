"""Configuration jobs against the brute-force rules, on the sf0.01 and odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from retail_analytics.operators import configs as cfg
from retail_analytics.plans import configs as jobs
from tests import config_reference as ref
from tests.compare import assert_same, rows_of


def _files(folder):
    t = pq.read_table(os.path.join(folder, "config_files.parquet"), columns=["host", "content"]).to_pylist()
    return [(r["host"], r["content"]) for r in t]


def _decoded(folder):
    return [(h, ref.decode(c)) for h, c in _files(folder) if ref.decode(c) is not None]


def _norm(rows):
    return Counter(tuple(("v", v) if not isinstance(v, (bool, int, bytes)) else
                         (("bool", v) if isinstance(v, bool) else ("num", v) if isinstance(v, int) else ("bin", v))
                         for v in r) for r in rows)


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_decode(spark, folder):
    expected = [row for h, lines in _decoded(folder) for row in ref.numbered(h, lines)]
    assert_same(rows_of(jobs.config_decode(spark, folder)), _norm(expected))


def test_encode_round_trip(spark, folder):
    expected = [(h, ref.encode(lines)) for h, lines in _decoded(folder) if lines]
    assert_same(rows_of(jobs.config_encode(spark, folder)), _norm(expected))


def test_rewrite(spark, folder):
    expected = [(h, ref.encode(ref.blank(lines))) for h, lines in _decoded(folder)]
    assert_same(rows_of(jobs.config_rewrite(spark, folder)), _norm(expected))


def test_rewrite_full(spark, folder):
    expected = [(h, ref.encode(ref.full(lines))) for h, lines in _decoded(folder)]
    assert_same(rows_of(jobs.config_rewrite_full(spark, folder)), _norm(expected))


def test_blank_values(spark, folder):
    expected = [
        (h, i + 1, new, e, new != t or ref.blankable(t, e))
        for h, lines in _decoded(folder)
        for i, ((t, e), (new, _)) in enumerate(zip(lines, ref.blank(lines)))
    ]
    assert_same(rows_of(jobs.config_blank_values(spark, folder)), _norm(expected))


def test_diff(spark, folder):
    expected = [
        (h, i + 1, t, new)
        for h, lines in _decoded(folder)
        for i, ((t, _), (new, _)) in enumerate(zip(lines, ref.blank(lines)))
        if new != t
    ]
    assert_same(rows_of(jobs.config_diff(spark, folder)), _norm(expected))


def test_set_shift_insert(spark, folder):
    cases = [
        (jobs.config_set_values, lambda lines: ref.set_values(lines, ref.SET_RULES)),
        (jobs.config_shift_values, ref.shift),
        (jobs.config_insert_defaults, ref.insert),
    ]
    for job, rule in cases:
        expected = [row for h, lines in _decoded(folder) for row in ref.numbered(h, rule(lines))]
        assert_same(rows_of(job(spark, folder)), _norm(expected))


def test_entries_match_inventory(spark, folder):
    entries = [
        (h, i + 1, *t.split("=", 1)) for h, lines in _decoded(folder) for i, (t, _) in enumerate(lines) if "=" in t
    ]
    assert_same(rows_of(jobs.config_entries(spark, folder)), _norm(entries))
    match = []
    for h, lines in _decoded(folder):
        for i, (t, e) in enumerate(lines):
            p = t.startswith(("PrinterFeedText", "PrinteredFeedText", "PassDel"))
            s = e and t.endswith(ref.SUFFIXES)
            if p or s:
                match.append((h, i + 1, t, p, s))
    assert_same(rows_of(jobs.config_match(spark, folder)), _norm(match))
    inv = {}
    for h, _, k, v in entries:
        hosts, n, values = inv.setdefault(k, (set(), [0], set()))
        hosts.add(h)
        n[0] += 1
        values.add(v)
    expected = [(k, len(hs), n[0], len(vs)) for k, (hs, n, vs) in inv.items()]
    assert_same(rows_of(jobs.config_key_inventory(spark, folder)), _norm(expected))


def test_undecodable_and_line_endings(spark, folder):
    files = _files(folder)
    bad = [(h, len(c), c.count(b"\x98")) for h, c in files if b"\x98" in c]
    assert_same(rows_of(jobs.config_undecodable_files(spark, folder)), _norm(bad))
    ends = []
    for h, c in files:
        crlf = c.count(b"\r\n")
        ends.append((h, len(c), crlf, c.count(b"\n") - crlf, c.count(b"\r") - crlf, c[-1:] in (b"\n", b"\r")))
    assert_same(rows_of(jobs.config_line_endings(spark, folder)), _norm(ends))


def _account_names(content: str):
    pieces = content.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    names = []
    for p in pieces:
        p = p[:-1] if p.endswith("\r") else p
        tokens = p.split(":", 1)[0].split()
        names.append(tokens[0] if tokens else None)
    return names


def test_host_fleet_report(spark, folder):
    from retail_analytics.plans import hosts

    accounts = pq.read_table(os.path.join(folder, "account_files.parquet")).to_pylist()
    ksa = {r["host"]: int("cblock" in _account_names(r["content"])) for r in accounts}
    cfg = {}
    for h, c in _files(folder):
        lines = ref.decode(c)
        if lines is None:
            cfg[h] = (True, False, None, None)
        else:
            cfg[h] = (True, True, sum(ref.blankable(t, e) for t, e in lines), ref.needs_defaults(lines))
    expected = [
        (h, ksa.get(h), *cfg.get(h, (False, None, None, None))) for h in set(ksa) | set(cfg)
    ]
    assert_same(rows_of(hosts.host_fleet_report(spark, folder)), _norm(expected))


def test_drift_from_the_usual_values(spark):
    files = {"a": b"k=1\r\nk=2\r\n", "b": b"k=1\nk=2", "c": b"k=1\nk=2\nx=", "d": b"k=2\nk=1", "e": b"", "f": b"k=\x98"}
    rows = spark.createDataFrame([(h, bytearray(c), None) for h, c in files.items()], "host string, content binary, captured_at timestamp")
    found = {(r["host"], r["key"]): (r["found"], r["usual"]) for r in cfg.config_drift(rows).collect()}
    usual = ["1", "2"]
    assert found == {("c", "x"): ([""], []), ("d", "k"): (["2", "1"], usual), ("e", "k"): ([], usual)}
    assert cfg.config_drift(rows.limit(0)).count() == 0
