"""Quality rules: base measures against plain Python, and lines that must stay or go, all made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retail_analytics.llm import quality
from retail_analytics.llm.tables import text_bytes

GOOD = [
    "Revenue rose 12% to $4.5 billion, and net income rose 8% to $1.1 billion.",
    "You can pay by card / cash / voucher at the counter.",
    "Prices are given in USD / EUR / GBP.",
    "The R&D team of Smith & Sons won.",
    "",
]
BAD = [
    "Home | News | About | Contact", "Startseite » Über uns » Impressum", "### *** $$$ buy now", "Wow !!! great !!! yes !",
    "Wir verwenden Cookies.", "Politique de confidentialité", "Haga clic aquí", "a | b | c.", "% & $ of",
]


@pytest.mark.parametrize("line, fails", [*[(x, False) for x in GOOD], *[(x, True) for x in BAD]])
def test_lines(line, fails):
    assert quality.line_fails(line.encode()) is fails


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_base_measures_match_a_plain_version(spark):
    chance = random.Random(6)
    vocabulary = ["über", "tree", "tree", "$5", "a|b", "\n", "\n", " \n", "ñ", "€", "stone\t", "x\x0b", "\r\n"]
    texts = [" ".join(chance.choice(vocabulary + [str(k) for k in range(n)]) for _ in range(n)) for n in range(0, 400, 7)]
    rows = list(enumerate([*texts, None, "", "\n\n", "word " * 30_000, "no\nno\nno"]))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("text_bytes", text_bytes())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r["doc_id"]: tuple(r[n] for n in names) for r in quality.judge(df).collect()}
    assert found == {i: measures(t) for i, t in rows}
