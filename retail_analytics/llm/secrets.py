"""Secret scanning with a trigram index, in DataFrame functions only.

From each rule's pattern comes a query of trigrams that every match must hold: alternatives
of sets that must all occur. The index lists, for each trigram that any rule asks for, the
documents that hold it in either case. Intersecting these lists leaves candidates, on which
the pattern itself then runs. Rules whose pattern requires no trigram run on every text.
Only texts that may be candidates are moved to meet the index; all others stay where they are read.

Spans count code points, end exclusive. NULL and empty texts hold nothing. Rows that repeat
an id are scanned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.tables import with_likely, written


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group whose length counts
    least: int = 1


# Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
# Published token formats of code hosts, chat services and signed web tokens; key files.
TOKEN_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES
SPAN = "array<struct<start:int,rule:int,end:int>>"
RUN = 100  # values added up in one go
PIECE = 1024  # code points


def _close(pattern: str, at: int) -> int:
    """Where the group or class that opens at ``at`` ends."""
    depth, in_class, i = 0, False, at
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            i += 1
        elif in_class:
            in_class = c != "]"
        elif c == "[":
            in_class = True
        elif c in "()":
            depth += 1 if c == "(" else -1
        if not in_class and depth == 0:
            return i
        i += 1
    raise ValueError(f"unbalanced pattern: {pattern}")


def _alternatives(pattern: str) -> list[str]:
    """The pattern cut at its outermost bars."""
    parts, begun, i = [], 0, 0
    while i < len(pattern):
        if pattern[i] in "([":
            i = _close(pattern, i)
        elif pattern[i] == "\\":
            i += 1
        elif pattern[i] == "|":
            parts.append(pattern[begun:i])
            begun = i + 1
        i += 1
    return [*parts, pattern[begun:]]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of at least one set.

    An empty set means that the pattern requires no trigram. Only plain characters, groups
    and bars are looked into; anything else is taken to match any text, which can only make
    more candidates.
    """
    pattern = re.sub(r"^\(\?i\)", "", pattern)
    found: list[frozenset[str]] = []
    for part in _alternatives(pattern):
        sets, run, i = [frozenset()], "", 0

        def ended(run: str, sets: list[frozenset[str]]) -> list[frozenset[str]]:
            grams = frozenset(run[k:k + 3].lower() for k in range(len(run) - 2))
            return [s | grams for s in sets]

        while i < len(part):
            c = part[i]
            after = _close(part, i) + 1 if c in "([" else i + (4 if part.startswith("\\x", i) else 2 if c == "\\" else 1)
            optional = re.match(r"[*?]|\{0?,|\{0\}", part[after:])
            repeat = re.match(r"[*+?]\??|\{[^}]*\}\??", part[after:])
            if c == "(" and not optional:
                inner = part[i + 1:after - 1]
                sets = [a | b for a in ended(run, sets) for b in trigram_query(inner.removeprefix("?:"))]
                run = ""
            elif (c.isalnum() or c in "_-") and not repeat:
                run += c
            else:
                sets, run = ended(run, sets), ""
            i = after + (repeat.end() if repeat else 0)
        found += ended(run, sets)
    return [frozenset()] if frozenset() in found else found


def trigram_index(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The postings: a row (trigram, doc_id) for each of ``trigrams`` that a text holds."""
    lower = documents.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Intersect the postings: of_doc, and for each rule that asks for trigrams ``rule_<n>``."""
    queries = {n: q for n, q in enumerate(trigram_query(r.pattern) for r in rules) if q != [frozenset()]}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    held = index.groupBy(F.col("doc_id").alias("of_doc")).agg(
        *[F.max(F.col("trigram") == t).alias(f"has_{k}") for k, t in enumerate(trigrams)]
    )

    def satisfied(query: list[frozenset[str]]) -> F.Column:
        any_set = F.lit(False)
        for grams in query:
            every = F.lit(True)
            for t in sorted(grams):
                every = every & F.col(f"has_{trigrams.index(t)}")
            any_set = any_set | every
        return any_set

    flags = {f"rule_{n}": satisfied(q) for n, q in queries.items()}
    either = F.lit(False)
    for flag in flags.values():
        either = either | flag
    return held.where(either).select("of_doc", *[c.alias(n) for n, c in flags.items()])


def _bound(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: F.Column, combine: Callable[[F.Column, F.Column], F.Column]) -> F.Column:
    """What the values before each one come to, from 0 on, and at the end what all come to.

    Appending to an array copies it, so the array is cut into runs whose results are short.
    """

    def within(run: F.Column) -> F.Column:
        begun = F.array(F.lit(0))
        return F.aggregate(run, begun, lambda seen, v: F.concat(seen, F.array(combine(F.element_at(seen, -1), v))))

    def joined(runs: F.Column) -> F.Column:
        totals = F.transform(runs, lambda run: F.element_at(run, -1))
        placed = lambda before: F.flatten(F.transform(runs, lambda run, i: F.transform(
            F.slice(run, 1, F.size(run) - 1), lambda v: combine(v, F.get(before, i)))))
        return _bound(within(totals), lambda before: F.concat(placed(before), F.array(F.element_at(before, -1))))

    def cut(values: F.Column) -> F.Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / RUN).cast("int"))
        return _bound(F.transform(numbers, lambda i: within(F.slice(values, i * RUN + 1, RUN))), joined)

    return _bound(values, cut)


def _matches(number: int, rule: Rule) -> F.Column:
    """The spans of a rule's leftmost matches, without those that are too short.

    The lengths of the pieces between the matches, and of the matches, tell where each starts.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s))
    found = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("before"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("all"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"),
    )

    def spans(found: F.Column) -> F.Column:
        steps = F.transform(found, lambda m: m["before"] + F.coalesce(m["all"], F.lit(0)))

        def placed(at: F.Column) -> F.Column:
            span = lambda m, i: F.when(m["value"] >= rule.least, F.struct(
                (F.get(at, i) + m["before"]).alias("start"), F.lit(number).alias("rule"), F.get(at, i + 1).alias("end")))
            return F.array_compact(F.transform(found, span))

        return _bound(_running(steps, lambda a, b: a + b), placed)

    return _bound(found, spans).cast(SPAN)


def _quick(rule: Rule) -> str:
    """A pattern that finds out faster whether a text can have a long enough match."""
    return re.sub(r"\+$", f"{{{rule.least},}}", rule.pattern) if re.fullmatch(r"\[[^]]+\]\+", rule.pattern) else rule.pattern


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``documents`` with ``secret_spans``: (start, rule number, end), by start and rule."""
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries for s in q for t in s})
    names = [c for c in documents.columns if c != "secret_spans"]
    rest = F.struct(F.lit(0).alias("_"), *[documents[c] for c in names if c not in ("doc_id", "text")])
    rows = documents.select("doc_id", "text", rest.alias("others"))
    if trigrams:
        possible = written(candidates(trigram_index(documents, trigrams), rules), "candidates")
        rows = with_likely(rows, "doc_id", possible.select("of_doc"))
        likely = rows.where("likely").join(possible, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
        rows = likely.unionByName(rows.where("not likely"), allowMissingColumns=True)
    spans = []
    for n, (rule, query) in enumerate(zip(rules, queries)):
        run = F.col("text").rlike(_quick(rule))
        if query != [frozenset()]:
            run = F.coalesce(F.col(f"rule_{n}"), F.lit(False)) & run
        spans.append(F.when(run, _matches(n, rule)).otherwise(F.array().cast(SPAN)))
    kept = [F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in names]
    return rows.select(*kept, F.array_sort(F.concat(*spans)).alias("secret_spans"))


def described(spans: F.Column, rules: Sequence[Rule] = RULES) -> F.Column:
    """The spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def _stretch(pieces: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """The code points from ``start`` to ``end`` of a text cut into pieces of ``PIECE``."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    part = lambda piece, at, size: F.coalesce(F.substring(F.get(pieces, piece), at, size), F.lit(""))
    between = F.array_join(F.slice(pieces, first + 2, last - first - 1), "")
    across = F.concat(part(first, start % PIECE + 1, F.lit(PIECE)), between, part(last, F.lit(1), end % PIECE))
    return F.when(first == last, part(first, start % PIECE + 1, end - start)).otherwise(across)


def redacted(text: F.Column, spans: F.Column, mark: str = "[REDACTED]") -> F.Column:
    """The text with ``mark`` in place of each span; spans that overlap share one.

    Finding a place in a text reads it from its start, so the text is first cut into short pieces.
    """

    def marked(pieces: F.Column, reached: F.Column) -> F.Column:
        before = lambda span, i: F.when(
            span["start"] >= F.get(reached, i), F.concat(_stretch(pieces, F.get(reached, i), span["start"]), F.lit(mark)))
        rest = _stretch(pieces, F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    ends = F.transform(spans, lambda span: span["end"])
    done = _bound(pieces, lambda p: _bound(_running(ends, lambda a, b: F.greatest(a, b)), lambda reached: marked(p, reached)))
    return F.when(F.size(spans) > 0, done).otherwise(text)
