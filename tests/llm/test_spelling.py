"""Spelling variants against a plain statement of them, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from retail_analytics.llm import spelling


def edits(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def variants(counts: dict[str, int]):
    near = {w: [o for o in counts if edits(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def result(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("hot", [100, 0])
def test_variants_match_a_plain_version(spark, monkeypatch, hot):
    monkeypatch.setattr(spelling, "HOT", hot)
    chance = random.Random(hot)
    counts = {"".join(chance.choice("abé") for _ in range(chance.choice([6, 7, 8, 9]))): 5 ** chance.randrange(1, 7) for _ in range(400)}
    counts |= {"a" * k: 5 ** k for k in range(6, 12)} | {"tiedone": 500, "tiedtwo": 500, "tiedxne": 5, "×÷×÷×÷": 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert result(spelling.group_variants(words)) == variants(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_are_counted_and_slips_planted(spark):
    chance = random.Random(1)
    vocabulary = ["Garden", "GARDENS", "éclairÉ", "window", "short", "winter's", "ÀÉÎÕÜß", "a" * 300]
    rows = [(i, " ".join(chance.choice(vocabulary) for _ in range(40))) for i in range(300)] + [(None, "garden " * 9), (4, None), (5, ""), (6, "9-9")]
    for every in (None, 7):
        want = Counter()
        for doc, text in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
                h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
                if every and h % every == 0:
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                want[word] += 1
        documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(3)
        found = {r["word"]: r["n"] for r in spelling.count_words(documents, every).collect()}
        assert found == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
