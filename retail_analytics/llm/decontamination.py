"""Removal of benchmark passages from training text.

The benchmark's windows of consecutive words become a broadcast set of hashes. Every window
of every text is looked up in it; a hit is verified word for word. Items shorter than a
window count as one window of their own length. Words are runs of letters, digits and
non-ASCII characters, with A-Z in lower case.

The benchmark is a stated set of queries, but may be of any size: it is broadcast in blocks
of about ``block_bytes`` of text, one pass over the texts for each. NULL and empty texts or
items have no words and no hits; repeated items count once for each distinct id.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from retail_analytics.llm import words as w
from retail_analytics.llm.tables import text_bytes, written

WINDOW = 13
BLOCK_BYTES = 64 << 20
ADDED = ("n_words", "n_hit", "hit_bits", "hit_items")

# A map from a window's hash to the window's words and the ids of the items that hold it,
# for each window length.
Windows = dict[int, dict[int, list[tuple[bytes, set[str]]]]]


def _normal_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, w.Words]:
    lower = w.LOWER_CASE[data]
    return lower, w.split(lower, bounds, w.LETTERS_DIGITS)


def _window_text(data: np.ndarray, words: w.Words, start: int, length: int) -> bytes:
    return b" ".join(data[words.start[i]:words.end[i]].tobytes() for i in range(start, start + length))


def benchmark_windows(items: list[tuple[str, bytes]], length: int) -> Windows:
    """The windows of (item id, text) pairs."""
    found: Windows = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        data, words = _normal_words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
        size = min(length, len(words.hashes))
        if not size:
            continue
        for start, key in zip(*(x.tolist() for x in w.windows(words.hashes, words.first, size))):
            same = _window_text(data, words, start, size)
            for known, ids in found[size][key]:
                if known == same:
                    ids.add(item)
                    break
            else:
                found[size][key].append((same, {item}))
    return {size: dict(by_hash) for size, by_hash in found.items()}


def _find(data: np.ndarray, words: w.Words, size: int, by_hash: dict, keys: np.ndarray, light: np.ndarray) -> Iterator[tuple[int, set[str]]]:
    """Verified hits: the window's first word in the block, and the items that hold it."""
    start, hashes = w.windows(words.hashes, words.first, size)
    near = np.flatnonzero(light[hashes >> np.uint64(44)])
    near = near[keys[np.minimum(np.searchsorted(keys, hashes[near]), len(keys) - 1)] == hashes[near]]
    for i in near:
        text = _window_text(data, words, int(start[i]), size)
        for known, ids in by_hash[int(hashes[i])]:
            if known == text:
                yield int(start[i]), ids


def _scan(df: DataFrame, windows: Windows) -> DataFrame:
    """Add to ``hit_bits`` (one bit a word) and ``hit_items`` what these windows hit."""
    shared = df.sparkSession.sparkContext.broadcast(windows)
    fields = [f for f in df.schema.fields if f.name not in ADDED]
    schema = StructType(fields + [
        StructField("n_words", LongType()), StructField("n_hit", LongType()),
        StructField("hit_bits", BinaryType()), StructField("hit_items", ArrayType(StringType())),
    ])
    again = "hit_bits" in df.columns

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for size, by_hash in shared.value.items():
            keys = np.sort(np.fromiter(by_hash, dtype=np.uint64, count=len(by_hash)))
            light = np.zeros(1 << 20, dtype=bool)  # most windows fail on their first bits already
            light[keys >> np.uint64(44)] = True
            tables.append((size, by_hash, keys, light))
        for batch in batches:
            counts, hits, bits, items = [], [], [], []
            for block in w.blocks(batch.column("text_bytes")):
                data, words = _normal_words(block.data, block.bounds)
                hit = np.zeros(len(words.hashes), dtype=bool)
                held: dict[int, set[str]] = defaultdict(set)
                for size, *table in tables:
                    for start, ids in _find(data, words, size, *table):
                        hit[start:start + size] = True
                        held[int(np.searchsorted(words.first, start, "right")) - 1] |= ids
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    row = block.rows.start + i
                    own, ids = hit[a:b], held.get(i, set())
                    if again:
                        if before := batch.column("hit_bits")[row].as_py():
                            own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=b - a).astype(bool)
                        ids = ids | set(batch.column("hit_items")[row].as_py())
                    counts.append(b - a)
                    hits.append(int(own.sum()))
                    bits.append(np.packbits(own).tobytes() if own.any() else b"")
                    items.append(sorted(ids))
            names = [f.name for f in fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names]
                + [pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(bits, pa.binary()),
                   pa.array(items, pa.list_(pa.string()))],
                names=[*names, *ADDED],
            )

    return df.mapInArrow(scanned, schema)


def find_passages(df: DataFrame, benchmark: DataFrame, length: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``df`` (which has a binary ``text_bytes``) with what the benchmark's windows hit.

    Added are ``n_words``, ``n_hit`` (words hit), ``hit_bits`` (a bit for each word, empty if
    none is hit) and ``hit_items`` (the ids of items with occurring windows, sorted as text). Columns of
    these names are replaced.
    """
    df = df.select(*[df[c] for c in df.columns if c not in ADDED])
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text_bytes().alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k)
        pairs = [(r["item"], bytes(r["text"])) for r in block.collect()]  # about block_bytes
        df = _scan(df if k == 0 else written(df, "passages"), benchmark_windows(pairs, length))
    return df


def without_passages(text: bytes, bits: bytes) -> bytes:
    """The text without the stretches of hit words."""
    data, words = _normal_words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    hit = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(words.hashes)).astype(np.int8)
    edges = np.diff(np.concatenate([[0], hit, [0]]))
    kept, at = [], 0
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        kept.append(text[at:words.start[a]])
        at = int(words.end[b - 1])
    return b"".join([*kept, text[at:]])


def contaminated(n_words: F.Column, n_hit: F.Column) -> F.Column:
    """Whether a twentieth or more of a text's words are benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def remove_passages(df: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``df`` (with a binary ``text_bytes``) whose ``text_bytes`` lacks the words of passages."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, bits: pd.Series) -> pd.Series:
        return pd.Series([without_passages(t, b) if b else t for t, b in zip(texts, bits)])

    found = find_passages(df, benchmark, length)
    return found.withColumn("text_bytes", cut("text_bytes", "hit_bits")).drop(*ADDED)
