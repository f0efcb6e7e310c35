"""Brute-force statement of the configuration rules, for tests.

It walks each file's lines one by one with the standard cp1251 codec, so it shares no
code with the Spark expressions under test.
"""

from __future__ import annotations

import re

SUFFIXES = ("# АКЦИЯ #", "АКЦИЯ")
BLOCK = [
    ";feed lines", "PrinterFeedCount=6", ";receipt mode", "PrinteredFeedText=2", ";printed lines",
    "PrinterFeedText1=0", "PrinterFeedText2=0", "PrinterFeedText3=0", "PrinterFeedText4=0",
    "PrinterFeedText5=0", "PrinterFeedText6=0",
]
SET_RULES = [
    ("PrinteredFeedText", "2"), ("PrinterFeedText1", "ЗАКАЗ ОНЛАЙН"), ("PrinterFeedText2", "тел. 000-00-00"),
    ("PrinterFeedText3", "shop.example"), ("PrinterFeedText4", ""), ("PrinterFeedText5", ""),
]


def decode(content: bytes):
    """[(line, has_eol)] or None for an undecodable file."""
    if b"\x98" in content:
        return None
    pieces = re.split(r"\r\n|\r|\n", content.decode("cp1251"))
    lines = [(p, i < len(pieces) - 1) for i, p in enumerate(pieces)]
    if lines and lines[-1][0] == "":
        lines.pop()
    return lines


def encode(lines) -> bytes:
    return "".join(t + ("\r\n" if eol else "") for t, eol in lines).encode("cp1251")


def blankable(text: str, eol: bool) -> bool:
    return "=" in text and eol and any(text.endswith(s) for s in SUFFIXES)


def blank(lines):
    return [((t.split("=", 1)[0] + "=") if blankable(t, e) else t, e) for t, e in lines]


def set_values(lines, rules):
    out = []
    for t, e in lines:
        for prefix, value in rules:
            if "=" in t and t.startswith(prefix):
                t = t.split("=", 1)[0] + "=" + value
                break
        out.append((t, e))
    return out


def shift(lines, prefix="PrinterFeedText"):
    out, prev = [], None
    for t, e in lines:
        if "=" in t and t.startswith(prefix):
            key, value = t.split("=", 1)
            if prev is not None:
                t = key + "=" + prev
            prev = value
        out.append((t, e))
    return out


def insert(lines):
    out, guarded = [], False
    for t, e in lines:
        if t.startswith("PassDel") and not guarded:
            out.extend((b, True) for b in BLOCK)
        out.append((t, e))
        guarded = guarded or t.startswith(("PrinterFeedText", "PrinteredFeedText"))
    return out


def full(lines):
    lines = shift(lines)
    lines = set_values(lines, SET_RULES[:1])
    lines = insert(lines)
    lines = set_values(lines, SET_RULES[1:2])
    lines = blank(lines)
    return set_values(lines, SET_RULES[2:])


def needs_defaults(lines) -> bool:
    guarded = False
    for t, _ in lines:
        if t.startswith("PassDel") and not guarded:
            return True
        guarded = guarded or t.startswith(("PrinterFeedText", "PrinteredFeedText"))
    return False


def numbered(host, lines):
    return [(host, i + 1, t, e) for i, (t, e) in enumerate(lines)]
