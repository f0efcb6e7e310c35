"""The audit of text filters against a plain statement of it, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from retail_analytics.llm import filter_audit as fa

WORDS = random.Random(3)


def text(n: int, extra: str = "") -> str:
    return " ".join(f"w{WORDS.randrange(10**6)}" for _ in range(n)) + extra


def failed(rows, labels):
    """Documents by part, failed filters, good and toxic."""
    ids = defaultdict(list)
    for doc, body, _ in rows:
        ids[body or ""].append(float("inf") if doc is None else doc)
    out = Counter()
    for doc, body, source in rows:
        body = body or ""
        words = re.findall(r"[^ \t-\r]+", body)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", body)) > 2 * len(body)) + "D" * bool(re.search(r"[#$%&*|]", body))
        fails += "E" * (min(ids[body]) < (float("inf") if doc is None else doc))
        marks = [(q, t) for i, q, t in labels if i == doc and doc is not None]
        out[source or "", fails, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)] += 1
    return out


def audited(rows, labels):
    want = defaultdict(lambda: [0] * 7)
    for (part, fails, good, toxic), n in failed(rows, labels).items():
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                before, row = set(order[:step - 1]) & set(fails), want[part, "".join(order), step]
                here = own in fails and not before
                found = [own not in fails and not before, here, own in fails and before, fails == own, here and good, here and toxic]
                row[:6] = [x + n * bool(f) for x, f in zip(row, found)]
                row[6] += n * 120 // len(fails) if own in fails else 0
    return dict(want)


def result(df):
    return {tuple(r[:3]): list(r[3:]) for r in df.collect()}


def test_audit_matches_a_plain_version(spark, monkeypatch):
    long = text(250)
    bodies = [None, "", long, long + " x", text(210), "SHOUT " * 300, text(205, " #"), "a b c", "é" * 50, text(3000), long[:-1], text(230, " ÀÉ")]
    rows = [(i, WORDS.choice(bodies), WORDS.choice([None, "", "s1", "s2"])) for i in range(150)]
    rows += [(None, long, "s1"), (None, "only without an id", "s1"), (7, "seven", "s2"), (7, "seven", "s2")]
    labels = [(i, WORDS.choice([0, 1, None]), WORDS.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 0), (999, 1, 1)]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, fails string, place int").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    want = audited(rows, labels)
    assert result(fa.audit(documents, marks)) == want
    monkeypatch.setattr(fa, "RANGE_BYTES", 500)  # many ranges, some for one common start
    assert result(fa.audit(documents, marks)) == want
    assert fa.audit(documents.limit(0), marks).count() == 0


def test_tries_keep_the_least_number_of_equal_texts():
    texts = [bytes(WORDS.choice(b"ab") for _ in range(WORDS.randrange(9))) for _ in range(400)]
    root = fa.Node(b"")
    ends = [root.insert(t, i) for i, t in enumerate(texts)]
    assert [e.least for e in ends] == [texts.index(t) for t in texts]


def test_equal_texts_share_a_range_and_common_starts_fill_several():
    starts = sorted([b"same start"] * 60 + [bytes([65 + k]) * 5 for k in range(20)])
    between = fa.borders(starts, 8)
    assert between == sorted(between) and len(between) == 7
    assert len({fa.range_of(b"same start and more", between, k) for k in range(20)}) > 3
    assert fa.range_of(b"", between, 5) == 0 and fa.range_of(b"zzz", between, 5) == 7
    assert fa.borders([], 8) == []
