"""Each stage of the corpus pipeline on small made-up documents, with missing and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from retail_analytics.llm import mixing

CHANCE = random.Random(9)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, document string"


def prose(n: int) -> str:
    return " ".join(f"word{CHANCE.randrange(10**5)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    items = [(1, "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def documents(spark, rows):
    full = [(i, t, None, s, None if t is None else len(t), "c", "d") for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def texts(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_keep_clean_rows_whatever_their_ids(spark, tables_dir, name, stage):
    rows = [(k // 2, prose(80), "s") for k in range(12)] + [(None, prose(80), "s") for _ in range(6)]
    kept = stage(spark, documents(spark, rows), tables_dir)
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") + ["copy_"] * (name == "mixture")
    assert texts(kept) == Counter((i, t) for i, t, _ in rows)
    odd = documents(spark, [(1, None, None), (1, None, None), (None, "", None), (None, None, "s"), (2, "one", None)])
    assert stage(spark, odd, tables_dir).count() <= 5
    assert stage(spark, odd.limit(0), tables_dir).count() == 0


def test_one_row_of_each_group_stays(spark, tables_dir):
    a, b = prose(100), prose(100)
    rows = [(5, a, "s"), (5, b, "s"), (3, a + " more", "s"), (7, b, "s"), (None, b, "s"), (9, a, "s"), (9, a, "s"), (None, "alone", "s")]
    left = texts(pipeline.drop_near_duplicates(spark, documents(spark, rows), tables_dir))
    assert left == Counter([(3, a + " more"), (7, b), (None, "alone")])


def test_emitted_copies_equal_the_plan_without_ids(spark):
    rows = [(None if k % 2 else k // 4, prose(5 + k), "big" if k % 5 else "small") for k in range(60)]
    docs = documents(spark, rows)
    planned = Counter()
    for r in mixing.mix(docs).collect():
        planned[r["source"], r["size"]] += r["copies"]
    emitted = mixing.emit(docs).collect()
    assert Counter((r["source"], len(r["text"].split())) for r in emitted) == +planned and max(r["copy_"] for r in emitted) > 1
