"""How text filters act on each other, for every order in which they may run.

Five filters reject a document: A, fewer than 200 words; B, under half of its words distinct;
C, over 2 % of its characters in A-Z; D, any of ``#$%&*|``; E, the same text as a document
with a smaller id. Which of them a document fails does not depend on the others, so one pass
over the texts serves all 120 orders.

Copies are found by tries. The texts are dealt into ranges between prefixes, each prefix just
long enough to part its neighbours. A start that very many texts share fills several ranges,
over which its texts are spread. Each range is put into a compressed trie of whole texts, whose
terminals hold the least id; a document whose own id is larger is a copy. Copies that meet in
one batch are settled there by a small trie, so that a text of many copies does not gather
in one range. Per source, documents are then counted by the set of filters that they fail, and
the orders are worked out from those counts.

A NULL text is empty. A NULL source is the empty string. Rows without an id stand after all
others, and rows that share an id are no copies of each other. A document counts as good or
toxic if any of its labels says so.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.tables import text_bytes

FILTERS = "ABCDE"
LEAST_WORDS = 200
SYMBOLS = b"#$%&*|"
RANGE_BYTES = 64 << 20
START_BYTES = 64
MOST_STARTS = 1_000_000  # read to place the ranges; they balance the work and decide nothing
NO_ID = (1 << 63) - 1

_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # bytes that do not begin a character


def failures(text: bytes) -> str:
    """The filters among A to D that a text fails; words end at white space."""
    words = text.split()
    found = "A" if len(words) < LEAST_WORDS else ""
    found += "B" if 2 * len(set(words)) < len(words) else ""
    found += "C" if 100 * len(text.translate(None, _NOT_UPPER)) > 2 * len(text.translate(None, _INSIDE_CHARACTER)) else ""
    return found + ("D" if len(text.translate(None, SYMBOLS)) < len(text) else "")


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class Node:
    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label, self.children, self.least = label, {}, None

    def insert(self, text: bytes, number: int) -> Node:
        """Put a text below this node; the node at its end keeps the least number."""
        node, at = self, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at:at + len(child.label)])
                upper = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        node.least = number if node.least is None else min(node.least, number)
        return node


def borders(starts: Sequence[bytes], ranges: int) -> list[bytes]:
    """Prefixes between ``ranges`` of like size, from the sorted ``starts`` of some texts."""
    found = []
    for k in range(1, ranges if starts else 1):
        at = len(starts) * k // ranges
        start, before = starts[at], starts[at - 1] if at else b""
        found.append(start if start == before else start[:shared_length(start, before) + 1])
    return found


def range_of(text: bytes, between: Sequence[bytes], spread: int) -> int:
    """The range of a text; ``spread`` deals out the texts of a start that fills several."""
    last = bisect_right(between, text)
    if last > 1 and between[last - 1] == between[last - 2] and text.startswith(between[last - 1]):
        first = bisect_left(between, between[last - 1])
        return first + spread % (last - first + 1)
    return last


def failed_filters(documents: DataFrame) -> DataFrame:
    """doc_id, part (the source) and ``fails``, the filters that each document fails."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text_bytes().alias("text"))
    size = texts.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    ranges = max(documents.sparkSession.sparkContext.defaultParallelism, -(-size["bytes"] // RANGE_BYTES))
    share = min(20 * ranges, MOST_STARTS) / max(1, size["texts"])
    some = texts.sample(min(1.0, share), 7).select(F.substring("text", 1, START_BYTES).alias("start"), F.xxhash64("text")).distinct()
    between = borders(sorted(bytes(x) for x in some.toArrow().column("start").to_pylist()), ranges)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root, seen = Node(b""), []
            ids = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            bodies = batch.column("text").to_pylist()
            ends = [root.insert(text, number) for text, number in zip(bodies, ids)]
            for i, (text, number, end, spread) in enumerate(zip(bodies, ids, ends, batch.column("spread").to_pylist())):
                fails = failures(text)
                seen.append((fails + "E", None, i % ranges) if number > end.least else (fails, text, range_of(text, between, spread)))
            fails, left, place = zip(*seen) if seen else ((), (), ())
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.string()), pa.array(left, pa.binary()), pa.array(place, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "fails", "text", "place"])

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, waiting = Node(b""), []
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            ends = [None if text is None else root.insert(text, n) for text, n in zip(batch.column("text").to_pylist(), ids)]
            waiting.append((batch.select(["doc_id", "part", "fails"]), ids, ends))
        for rows, ids, ends in waiting:
            fails = [f + "E" if end and n > end.least else f for f, n, end in zip(rows.column("fails").to_pylist(), ids, ends)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), pa.array(fails, pa.string())], names=["doc_id", "part", "fails"])

    spread = texts.withColumn("spread", F.pmod(F.xxhash64("text"), F.lit(1 << 31)))
    dealt = spread.mapInArrow(sent, "doc_id long, part string, fails string, text binary, place int").repartitionById(ranges, F.col("place"))
    return dealt.drop("place").mapInArrow(flagged, "doc_id long, part string, fails string")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, a row per source, order and step.

    ``kept`` documents are left after the step and ``removed`` ones go in it, ``good_lost`` and
    ``toxic_lost`` of them. ``redundant`` ones fail its filter but went before. ``unique_fails``
    fail no other filter. ``shapley`` sums what the filter removes over all orders.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"),
    )
    counts = failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    steps = counts.withColumn("fails", F.split(F.when(F.col("fails") != "", F.col("fails")), "")).select(
        "*", F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("fails", F.coalesce("fails", F.array().cast("array<string>")))
    own = F.array_contains("fails", F.substring("filter_order", F.col("step"), F.lit(1)))
    before = F.exists("fails", lambda f: F.instr(F.col("filter_order"), f) < F.col("step"))
    total = lambda which, n: F.sum(F.when(which, n).otherwise(0)).alias
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~own & ~before, F.col("n"))("kept"), total(own & ~before, F.col("n"))("removed"),
        total(own & before, F.col("n"))("redundant"), total(own & (F.size("fails") == 1), F.col("n"))("unique_fails"),
        total(own & ~before, F.col("good"))("good_lost"), total(own & ~before, F.col("toxic"))("toxic_lost"),
        total(own, F.expr(f"n * {factorial(len(FILTERS))} div size(fails)"))("shapley"),
    )
