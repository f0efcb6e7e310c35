"""Text scores against a plain statement of the model, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_analytics.llm import language_model as lm


def tokens(text):
    return [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_scores(rows):
    """(tokens, known, base score, score) of each text; every fifth is held out."""
    train = [tokens(t) for i, t in rows if i % 5 != 1]
    words, pairs = Counter(t for x in train for t in x), Counter(p for x in train for p in zip([None, *x], x))
    n_all, size = sum(words.values()), len(words)
    alike = defaultdict(lambda: np.zeros(3))
    for (a, b), n in pairs.items():
        kind = int(math.log2(words[a])), int(4 * math.log2(n)), int(2 * math.log2(words[b]))
        alike[kind] += n * np.array([1, (n - 1) / max(words[a] - 1, 1), (words[b] - 1) / (n_all - 1)])
    weights = {}
    for bucket in range(max(k[0] for k in alike) + 1):
        n = np.array([x[0] for k, x in alike.items() if k[0] == bucket])
        found = [[x[1] / x[0], x[2] / x[0], 1 / (size + 1)] for k, x in alike.items() if k[0] == bucket]
        weights[bucket] = lm.learn_weights(n, np.array(found)) if found else weights.get(bucket - 1, (0, 0.5, 0.5))
    out = {}
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((words[t] + 0.5) / (n_all + 0.5 * (size + 1))) for t in own)
        score = 0.0
        for a, b in zip([None, *own], own):
            x, y, z = weights[int(math.log2(max(words[a], 1)))]
            score += math.log10(x * pairs[a, b] / max(words[a], 1) + y * words[b] / n_all + z / (size + 1))
        out[i] = len(own), sum(t in words for t in own), pytest.approx(base), pytest.approx(score)
    return out


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_a_plain_version(spark, monkeypatch, small):
    if small:  # many chunks, and many parts for their keys
        monkeypatch.setattr(lm, "CHUNK_BYTES", 300)
        monkeypatch.setattr(lm, "PART_BYTES", 200)
    chance = random.Random(4)
    vocabulary = [f"w{k}" for k in range(40)] + ["The", "the", "é", "É"]
    rows = [(i, " ".join(chance.choices(vocabulary, range(44, 0, -1), k=chance.randrange(60)))) for i in range(120)]
    rows += [(121, "never seen"), (122, None), (123, ""), (124, "the " * 3000), (126, "the never")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, training int").repartition(4)
    found = {r["doc_id"]: (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in lm.score(df, F.col("doc_id") % 5 == 1).collect()}
    assert found == plain_scores(rows)


def test_repeated_rows_and_a_new_word(spark):
    rows = [(k, "left right") for k in range(0, 400, 2)] + [(None, "left right"), (1, "left new"), (1, "left new")]
    found = lm.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 2 == 1).collect()
    assert len(found) == len(rows) and {r["train_tokens"] for r in found} == {603}
    new = [r["score"] for r in found if r["held_out"]]
    assert len(new) == 2 and new[0] == new[1] > -9  # two unseen pairs cost a bounded amount


def test_packed_numbers_come_back():
    for numbers in ([], [0], [5, 0, 1 << 40, 255, 256]):
        assert lm.unpacked(lm.packed(np.array(numbers, dtype=np.int64))).tolist() == numbers
    hashes = np.array([3, 9, 1 << 63, (1 << 64) - 1], dtype=np.uint64)
    assert lm.from_steps(lm.steps(hashes)).tolist() == hashes.tolist()
