"""Terminal configuration files as arrays of numbered lines, and the rules that edit them.

A configuration file is one row. Its lines are an
``array<struct<line_no:int, line:string, has_eol:boolean>>``: CR LF, a lone LF and a
lone CR each end a line, ``has_eol`` tells whether the line was ended, and an empty
piece after the last line end is not a line. Rules are array-to-array expressions, so
a whole rewrite stays inside one row: no explode, no shuffle and no re-grouping by host,
and the size of any one unit of work is one file.

Line-level rules (``blank_line``, ``set_line_values``) are plain ``Column`` functions
of a line; ``map_lines`` applies them to every element. Order-dependent rules
(``shift_values``, ``insert_defaults``) fold over the lines in order.

A rule reads its input more than once (a fold starts from an empty array of the input's
type, and numbering reads the array's size inside its lambda). Apply rules to a
*column* - one projection per step, as ``operators.configs`` does - never to a nested
expression, or every read would recompute the whole chain before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


LINE_TYPE = "struct<line_no:int,line:string,has_eol:boolean>"
LINES_TYPE = f"array<{LINE_TYPE}>"
LINE_BREAK = r"\r\n|\r|\n"
CRLF = "\r\n"

# Promotion texts whose lines are blanked, and the printer rules of the full rewrite.
PROMO_SUFFIXES = ("# АКЦИЯ #", "АКЦИЯ")
FEED_PREFIX = "PrinterFeedText"
ANCHOR_PREFIXES = ("PassDel",)
GUARD_PREFIXES = ("PrinterFeedText", "PrinteredFeedText")
MATCH_PREFIXES = ("PrinterFeedText", "PrinteredFeedText", "PassDel")
DEFAULT_BLOCK = (
    ";feed lines",
    "PrinterFeedCount=6",
    ";receipt mode",
    "PrinteredFeedText=2",
    ";printed lines",
    "PrinterFeedText1=0",
    "PrinterFeedText2=0",
    "PrinterFeedText3=0",
    "PrinterFeedText4=0",
    "PrinterFeedText5=0",
    "PrinterFeedText6=0",
)
RECEIPT_MODE = (("PrinteredFeedText", "2"),)
HEADER_LINE = (("PrinterFeedText1", "ЗАКАЗ ОНЛАЙН"),)
CONTACT_LINES = (
    ("PrinterFeedText2", "тел. 000-00-00"),
    ("PrinterFeedText3", "shop.example"),
    ("PrinterFeedText4", ""),
    ("PrinterFeedText5", ""),
)


# ---------------------------------------------------------------- text <-> lines

def split_text(text: Column) -> Column:
    """The pieces of ``text`` between line ends; number them with ``number_lines``."""
    return F.split(text, LINE_BREAK, -1)


def number_lines(parts: Column) -> Column:
    """Numbered lines from the ``split_text`` pieces held in a column."""
    n = F.size(parts)
    numbered = F.transform(
        parts,
        lambda piece, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            piece.alias("line"),
            (i < n - 1).alias("has_eol"),
        ),
    )
    return F.when(F.element_at(parts, -1) == "", F.slice(numbered, 1, n - 1)).otherwise(numbered)


def join_lines(lines: Column, line_end: str = CRLF) -> Column:
    """Lines back to text, each ended line followed by ``line_end``."""
    return F.array_join(
        F.transform(lines, lambda x: F.concat(x["line"], F.when(x["has_eol"], line_end).otherwise(""))),
        "",
    )


def renumber(lines: Column) -> Column:
    return F.transform(
        lines,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("line_no"), x["line"].alias("line"), x["has_eol"].alias("has_eol")
        ),
    )


# ---------------------------------------------------------------- one line

def has_entry(line: Column) -> Column:
    return F.instr(line, "=") > 0


def entry_key(line: Column) -> Column:
    """Text before the first ``=``."""
    return F.substring_index(line, "=", 1)


def entry_value(line: Column) -> Column:
    """Everything after the first ``=``, further ``=`` included; NULL without one."""
    return F.when(has_entry(line), F.substring(line, F.instr(line, "=") + 1, F.length(line)))


def starts_with_any(line: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | line.startswith(p)
    return cond


def ends_with_any(line: Column, suffixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | line.endswith(s)
    return cond


def is_blankable(line: Column, has_eol: Column, suffixes: Sequence[str] = PROMO_SUFFIXES) -> Column:
    """An entry line, ended, whose text ends exactly with one of ``suffixes``."""
    return has_entry(line) & has_eol & ends_with_any(line, suffixes)


def blank_line(line: Column, has_eol: Column, suffixes: Sequence[str] = PROMO_SUFFIXES) -> Column:
    """``key=`` for a blankable line, the line itself otherwise."""
    return F.when(is_blankable(line, has_eol, suffixes), F.concat(entry_key(line), F.lit("="))).otherwise(line)


def set_line_values(line: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Overwrite the value of an entry line starting with a rule's prefix.

    The first matching prefix wins; prefixes are literal line starts, so
    ``PrinterFeedText1`` also matches ``PrinterFeedText10``.
    """
    result = None
    for prefix, value in rules:
        cond = has_entry(line) & line.startswith(prefix)
        new = F.concat(entry_key(line), F.lit("=" + value))
        result = F.when(cond, new) if result is None else result.when(cond, new)
    return line if result is None else result.otherwise(line)


# ---------------------------------------------------------------- whole files

def map_lines(lines: Column, rule: Callable[[Column, Column], Column]) -> Column:
    """Apply ``rule(line, has_eol) -> line`` to every line, keeping numbers and ends."""
    return F.transform(
        lines,
        lambda x: F.struct(
            x["line_no"].alias("line_no"), rule(x["line"], x["has_eol"]).alias("line"), x["has_eol"].alias("has_eol")
        ),
    )


def blank_values(lines: Column, suffixes: Sequence[str] = PROMO_SUFFIXES) -> Column:
    return map_lines(lines, lambda line, eol: blank_line(line, eol, suffixes))


def set_values(lines: Column, rules: Sequence[tuple[str, str]]) -> Column:
    return map_lines(lines, lambda line, eol: set_line_values(line, rules))


def _empty(element: Column) -> Column:
    """An empty array of ``element``'s type."""
    return F.filter(F.array(element), lambda x: F.lit(False))


def shift_values(lines: Column, prefix: str = FEED_PREFIX) -> Column:
    """Each matching entry line but the first takes the previous match's input value.

    Matching lines contain ``=`` and start with ``prefix``. The first keeps its value,
    every later one keeps its key, and the last value drops out. One pass gathers the
    positions and values of the matches (few per file); a second maps every line, so
    the work is linear in the file's length.
    """

    def hit(x: Column) -> Column:
        return has_entry(x["line"]) & x["line"].startswith(prefix)

    def gather(acc: Column, x: Column) -> Column:
        return F.struct(
            (acc["i"] + 1).alias("i"),
            F.when(hit(x), F.array_append(acc["pos"], acc["i"])).otherwise(acc["pos"]).alias("pos"),
            F.when(hit(x), F.array_append(acc["vals"], entry_value(x["line"]))).otherwise(acc["vals"]).alias("vals"),
        )

    def shift(acc: Column) -> Column:
        def line(x: Column, i: Column) -> Column:
            rank = F.array_position(acc["pos"], i)  # 1-based among the matches, 0 otherwise
            shifted = F.struct(
                x["line_no"].alias("line_no"),
                F.concat(entry_key(x["line"]), F.lit("="), F.element_at(acc["vals"], (rank - 1).cast("int"))).alias("line"),
                x["has_eol"].alias("has_eol"),
            )
            return F.when(rank > 1, shifted).otherwise(x)

        return F.transform(lines, line)

    start = F.struct(F.lit(0).alias("i"), _empty(F.lit(0)).alias("pos"), _empty(F.lit("")).alias("vals"))
    return F.aggregate(lines, start, gather, shift)


def insert_defaults(
    lines: Column,
    block: Sequence[str] = DEFAULT_BLOCK,
    anchors: Sequence[str] = ANCHOR_PREFIXES,
    guards: Sequence[str] = GUARD_PREFIXES,
) -> Column:
    """Insert ``block`` before every anchor line that no guard line precedes.

    Only input lines count as guards, so a file with two unguarded anchors gets two
    blocks. Inserted lines are ended; all lines are renumbered from 1. One pass finds
    the first guard; a second places the blocks, so the work is linear.
    """
    block_lines = F.array(
        *[F.struct(F.lit(0).alias("line_no"), F.lit(t).alias("line"), F.lit(True).alias("has_eol")) for t in block]
    )

    def first_guard(acc: Column, x: Column) -> Column:
        found = F.when(starts_with_any(x["line"], guards), acc["i"])
        return F.struct((acc["i"] + 1).alias("i"), F.coalesce(acc["guard"], found).alias("guard"))

    def place(acc: Column) -> Column:
        def line(x: Column, i: Column) -> Column:
            unguarded = acc["guard"].isNull() | (acc["guard"] > i)
            return F.when(starts_with_any(x["line"], anchors) & unguarded, F.concat(block_lines, F.array(x))).otherwise(
                F.array(x)
            )

        return F.flatten(F.transform(lines, line))

    start = F.struct(F.lit(0).alias("i"), F.lit(None).cast("int").alias("guard"))
    return renumber(F.aggregate(lines, start, first_guard, place))


def needs_defaults(
    lines: Column, anchors: Sequence[str] = ANCHOR_PREFIXES, guards: Sequence[str] = GUARD_PREFIXES
) -> Column:
    """True when some anchor line has no guard line before it."""
    first_anchor = F.array_min(F.transform(lines, lambda x: F.when(starts_with_any(x["line"], anchors), x["line_no"])))
    first_guard = F.array_min(F.transform(lines, lambda x: F.when(starts_with_any(x["line"], guards), x["line_no"])))
    return first_anchor.isNotNull() & (first_guard.isNull() | (first_guard > first_anchor))


# A rewrite is a sequence of rules, each applied to the previous one's result.
Rule = Callable[[Column], Column]

BLANK_PROMOTIONS: tuple[Rule, ...] = (blank_values,)

# The printer-settings rewrite: shift printed lines, set the receipt mode, insert the
# default keys, set the header line, blank promotions, set the contact lines.
FULL_REWRITE: tuple[Rule, ...] = (
    shift_values,
    lambda lines: set_values(lines, RECEIPT_MODE),
    insert_defaults,
    lambda lines: set_values(lines, HEADER_LINE),
    blank_values,
    lambda lines: set_values(lines, CONTACT_LINES),
)
