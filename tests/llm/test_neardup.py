"""Groups of near-duplicates against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retail_analytics.llm import neardup


@pytest.fixture(scope="module")
def copies() -> list[str]:
    """Texts that differ from one of six in up to eight of 60 words, so that chains of links form."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for group in range(6):
        base = [draw.choice(vocabulary) for _ in range(60)]
        for _ in range(40 if group else 90):
            words = list(base)
            for _ in range(draw.randrange(9)):
                words[draw.randrange(60)] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    draw.shuffle(texts)
    return texts


def smallest_reachable(texts: list[str]) -> list[int]:
    sets = [frozenset(zip(t.split(), t.split()[1:])) for t in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if 100 * common >= 80 * (len(one) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("block", [1000, 7])
def test_large_buckets_lose_no_link(spark, copies, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in neardup.find_groups(rows, length=2).collect()}
    assert [found[i] for i in range(len(copies))] == smallest_reachable(copies)


def test_pair_below_the_threshold_stays_apart_though_half_hashes_agree():
    shared = np.arange(79, dtype=np.uint64) << np.uint64(32)
    one = np.append(shared, [np.uint64(1 << 60), np.uint64(1 << 61)])
    other = np.append(shared, [np.uint64((1 << 60) + 1), *(np.uint64(1 << k) for k in range(42, 60))])
    assert neardup.joining_links([one, other], 0.8) == []
    assert neardup.joining_links([one, one[:-1]], 0.8) == [(0, 1)]


def test_texts_that_agree_in_many_bands_move_their_sets_once(spark):
    bands = {1: [7, 7, 7], 2: [7, 7, 0], 3: [7, 7, 1], 4: [7, 2, 7], 5: [7, 3, 7], 8: [4, 9, 4], 9: [5, 9, 5], 10: [6, 6, 6]}
    classes = spark.createDataFrame([(m, 100, b) for m, b in bands.items()], "member long, n_shingles long, bands array<long>")
    met = neardup._buckets(classes)
    assert sorted((r.bucket, r.member, r.parts) for r in met.collect()) == [(1, m, 1) for m in range(1, 6)] + [(8, 8, 1), (8, 9, 1)]
    assert neardup._first_blocks(met).count() == 7


def test_only_bands_that_may_be_shared_are_joined(spark, monkeypatch):
    plans, written = {}, neardup.written
    monkeypatch.setattr(neardup, "written", lambda df, purpose: (
        plans.update({purpose: df._jdf.queryExecution().executedPlan().toString()}), written(df, purpose))[1])
    classes = spark.createDataFrame([(m, 9, [m // 2, m]) for m in range(100)], "member long, n_shingles long, bands array<long>")
    assert sorted((r.bucket, r.member) for r in neardup._buckets(classes).collect()) == [(m // 2 * 2, m) for m in range(100)]
    assert "getbit" in plans["members"]
