"""Use of the gateways in time: made-up logs with pauses, silences and gaps, and estimates against exact counts."""

from __future__ import annotations

import datetime as dt

from retail_analytics.operators import activity as ac
from retail_analytics.plans import activity
from retail_analytics.sources.storage import job_path
from retail_analytics.sources.tables import schema
from tests.compare import duck_rows
from tests.test_oracles import con, folder


def log(spark, rows):
    """Made-up log lines from (log file, address, time) tuples; a NULL time gives a line that does not parse."""
    line = lambda ip, at: f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 5 "-" "a" "-"' if at else f"{ip} broken"
    return spark.createDataFrame([(f, line(ip, at)) for f, ip, at in rows], schema("access_log"))


START = dt.datetime(2026, 3, 1, 23, 20)
minutes = lambda n: START + dt.timedelta(minutes=n)


def test_visits_run_past_midnight_and_end_after_half_an_hour(spark):
    times = [0, 0, 30, 60, 90, 121, 600]
    rows = log(spark, [(f"f{n % 2}", "a", minutes(n)) for n in times] + [("f0", "b", None), ("f0", "A", minutes(5))])
    found = {(r["ip"], r["started_at"]): (r["ended_at"], r["requests"]) for r in ac.client_visits(rows).collect()}
    assert found == {("a", START): (minutes(90), 5), ("a", minutes(121)): (minutes(121), 1),
                     ("a", minutes(600)): (minutes(600), 1), ("A", minutes(5)): (minutes(5), 1)}
    assert ac.client_visits(rows.limit(0)).count() == 0


def test_silences_between_and_after_requests(spark):
    rows = [("f", "a", minutes(n)) for n in (0, 0, 60, 121)] + [("g", "a", minutes(61)), ("g", "a", None), ("h", "a", None), ("k", "a", minutes(60))]
    found = sorted(tuple(r) for r in ac.gateway_silences(ac.hours_by_gateway(log(spark, rows))).collect())
    assert found == [("f", minutes(60), minutes(121)), ("k", minutes(60), None)]


def test_summaries_of_several_logs_merge(spark):
    day = dt.timedelta(days=1)
    first = log(spark, [("f", f"a{k}", START) for k in range(50)])
    later = log(spark, [("f", f"a{k}", START + 3 * day) for k in range(40, 60)] + [("f", "late", START), ("f", "a1", START)])
    place = job_path(spark, "active_clients_test", "made up")
    for rows, name in ((first, "1"), (later, "2"), (later, "2")):
        activity.add_log(rows, place, name)
    found = {r["day"]: tuple(r)[1:] for r in ac.active_clients(spark.read.parquet(place)).collect()}
    at = START.date()
    assert found == {at: (52, 51, 51, 51), at + day: (0, 0, 51, 51), at + 2 * day: (0, 0, 51, 51), at + 3 * day: (20, 20, 61, 61)}


def test_estimates_are_close_to_exact_counts(spark, folder, con):
    exact = {r[0][1]: [v[1] for v in r[1:]] for r in duck_rows(con, activity.EXACT_ACTIVE_CLIENTS_SQL)}
    found = {r["day"]: list(r)[1:] for r in activity.active_clients(spark, folder).collect()}
    assert found.keys() == exact.keys() and len(found) > 100
    for day, (requests, *clients) in found.items():
        assert requests == exact[day][0]
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(clients, exact[day][1:]))
