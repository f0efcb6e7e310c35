"""Near-duplicate documents by SuperMinHash, banding, verification and grouping.

A document's set holds its distinct shingles (runs of ``length`` words with A-Z in lower
case; a shorter text is one shingle). SuperMinHash gives every shingle a random permutation of the signature's
places; its rank in a place is its step in the permutation plus a fraction, and each place
keeps the lowest. Ranks of one shingle differ from place to place, which lowers the variance
against independent hashes, and steps above every kept rank are never drawn.

Documents with equal sets form a class, of which one member goes on. Classes that agree in
a band of the signature meet in a bucket, where whole sets are compared; only links that
join groups are passed on. The bands with the same smallest member share one bucket, so that
close texts, which agree in many bands, move their sets once and not once a band. A large bucket is dealt
into parts of bounded size, each with the bucket's smallest member, which links most of the others.
The few that are not linked to the bucket's largest group then meet all parts, so every bucket is
compared in full. Linked classes are grouped by passing the smallest id along.

Texts without words have empty sets and stand alone, as do rows without an id. Rows that
share an id count as one document. A link at the threshold is missed with a chance of
about 3 in a million (24 bands of 4 places at a similarity of 0.8).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm import words as w
from retail_analytics.llm.tables import text_bytes, with_likely, written

BANDS, ROWS = 24, 4
BLOCK = 1000  # sets in a part of a bucket
BLOCK_SHINGLES = 1 << 22  # and their shingles, of 8 bytes each
_STEP = 0x9E3779B97F4A7C15


def shingle_sets(words: w.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, end to end, and where each text's begin."""
    n = np.diff(words.first)
    start, hashes = w.windows(words.hashes, words.first, length)
    text = np.searchsorted(words.first, start, "right") - 1
    short = np.flatnonzero((n > 0) & (n < length))
    hashes = np.concatenate([hashes, w.stretches(words.hashes, words.first[short], words.first[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(n) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """The SuperMinHash signature of each set: its lowest rank in each place.

    A rank holds the step in its upper 8 bits and a fraction below. All shingles take step
    0 together, then those of texts where a later step can still lower a rank take the next.
    """
    n_texts = len(first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(first))
    lowest = np.full(n_texts * places, np.uint64(2**64 - 1))
    order = np.empty((0, places), dtype=np.uint8)
    for step in range(places):
        draw = w.mix(shingles + np.uint64((step + 1) * _STEP % 2**64))
        swap = step + ((draw >> np.uint64(32)) % np.uint64(places - step)).astype(np.int64)
        row = np.arange(len(shingles))
        place = order[row, swap].astype(np.int64) if step else swap
        rank = (np.uint64(step) << np.uint64(56)) | (w.mix(draw) >> np.uint64(8))
        np.minimum.at(lowest, text * places + place, rank)
        highest = lowest.reshape(n_texts, places).max(axis=1) >> np.uint64(56)
        live = highest[text] > step
        if not live.any():
            break
        shingles, text, swap, place = shingles[live], text[live], swap[live], place[live]
        order = order[live] if step else np.tile(np.arange(places, dtype=np.uint8), (len(text), 1))
        row = np.arange(len(text))
        order[row, swap] = order[row, step]
        order[row, step] = place
    return lowest.reshape(n_texts, places)


def _sketches(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, NULL for empty ones) and bands."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch.column("text")):
                sets, first = shingle_sets(w.split(w.LOWER_CASE[block.data], block.bounds), length)
                bands = w.stretches(signatures(sets, first, BANDS * ROWS).ravel(), *_band_edges(len(first) - 1))
                bands = bands.reshape(-1, BANDS).view(np.int64)
                filled = np.diff(first) > 0
                keys = [hashlib.md5(sets[a:b]).digest() if b > a else None for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[block.rows], pa.array(np.diff(first)), pa.array(keys, pa.binary()),
                     pa.array([x if f else None for x, f in zip(bands, filled)], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return documents.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _band_edges(n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    start = np.arange(n_texts * BANDS) * ROWS
    return start, start + ROWS


def joining_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect, fewer than there are sets.

    The first set is compared with all. Then every set outside the largest group is; pairs
    inside that group cannot join anything.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    first = np.concatenate([[0], np.cumsum(size)])
    held = np.zeros(codes.max() + 1, dtype=np.int64)
    group, links, done = np.arange(n), [], np.zeros(n, dtype=bool)
    one = 0
    while True:
        own = codes[first[one]:first[one + 1]]
        held[own] = 1
        common = np.add.reduceat(held[codes], first[:-1])
        held[own] = 0
        done[one] = True
        for other in np.flatnonzero(100 * common >= round(100 * similarity) * (size[one] + size - common)):
            if group[other] != group[one]:
                links.append((one, int(other)))
                group[group == group[other]] = group[one]
        outside = np.flatnonzero(~done & (group != np.bincount(group).argmax()))
        if not len(outside):
            return links
        one = int(outside[0])


def _compare(sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the sets that share a ``block``."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        held: list[np.ndarray] = []
        current = None

        def links() -> list[tuple[int, int]]:
            return [(ids[a], ids[b]) for a, b in joining_links(held, similarity)] if len(ids) > 1 else []

        for batch in batches:
            found = []
            for block, doc, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if block != current:
                    found += links()
                    ids, held, current = [], [], block
                ids.append(doc)
                held.append(np.frombuffer(data.as_buffer(), dtype=np.uint64))
            yield _pairs(found)
        yield _pairs(links())

    return sets.mapInArrow(compared, "a long, b long")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _with_sets(documents: DataFrame, length: int) -> DataFrame:
    """(block, doc_id, shingles) for each of a document's ``blocks``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch.column("text")):
                sets, first = shingle_sets(w.split(w.LOWER_CASE[block.data], block.bounds), length)
                data = [sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[block.rows], batch.column("blocks")[block.rows], pa.array(data, pa.binary())],
                    names=["doc_id", "blocks", "shingles"],
                )

    sets = documents.mapInArrow(listed, "doc_id long, blocks array<long>, shingles binary")
    return sets.select(F.explode("blocks").alias("block"), "doc_id", "shingles")


def _parts(count: F.Column, shingles: F.Column) -> F.Column:
    """How many parts keep to the bounds of a block."""
    return F.ceil(F.greatest(count / BLOCK, shingles / BLOCK_SHINGLES))


def _buckets(classes: DataFrame) -> DataFrame:
    """(member, n_shingles, bucket, parts) for each class that shares a band with others.

    ``bucket`` is the smallest member that agrees in the band.
    """
    agreeing = classes.select("member", "n_shingles", F.posexplode("bands").alias("band", "value"))
    agreeing = agreeing.select("member", "n_shingles", F.xxhash64("band", "value").alias("value"))
    shared = agreeing.groupBy(F.col("value").alias("of_value")).agg(F.count("*").alias("n"), F.min("member").alias("bucket")).where("n > 1")
    shared = written(shared.select("of_value", "bucket"), "buckets")
    likely = with_likely(agreeing, "value", shared.select("of_value")).where("likely")  # most bands are of one class only
    met = written(likely.join(shared, F.col("value") == F.col("of_value")).select("member", "n_shingles", "bucket").distinct(), "members")
    parts = met.groupBy(F.col("bucket").alias("of_bucket")).agg(_parts(F.count("*"), F.sum("n_shingles")).alias("parts"))
    large = written(parts.where("parts > 1"), "large")
    return met.join(large, F.col("bucket") == F.col("of_bucket"), "left").select(*met.columns, F.coalesce("parts", F.lit(1).cast("long")).alias("parts"))


def _first_blocks(met: DataFrame) -> DataFrame:
    """(member, block): every member in one part of its bucket, the smallest member in all."""
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("member"), F.col("parts")))
    part = F.explode(F.when(F.col("member") == F.col("bucket"), all_parts).otherwise(own))
    return met.select("member", "bucket", part.alias("part")).select("member", F.xxhash64("bucket", "part").alias("block"))


def _further_blocks(large: DataFrame, linked: DataFrame) -> DataFrame:
    """(member, block) by which members outside their bucket's largest group meet all others."""
    rooted = large.join(linked, F.col("member") == F.col("id"), "left").withColumn("root", F.coalesce("root", "member"))
    order = F.struct("n", "root")
    split = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).groupBy(F.col("bucket").alias("of_bucket")).agg(
        F.max_by("root", order).alias("main"), (F.sum("n") - F.max("n")).alias("n"), (F.sum("size") - F.max_by("size", order)).alias("size"),
    ).where("n > 0").select("of_bucket", "main", _parts(F.col("n"), F.col("size")).alias("outer_parts"))
    rows = rooted.join(split, F.col("bucket") == F.col("of_bucket"))
    spread = lambda parts: F.pmod(F.xxhash64("member"), F.col(parts))
    each = lambda parts, block: F.transform(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1), block)
    inner, outer = spread("parts"), spread("outer_parts")
    pair = lambda kind, a, b: F.xxhash64("bucket", F.lit(kind), a, b)
    as_inner = each("outer_parts", lambda k: pair("inner", inner, k))
    as_outer = F.concat(each("parts", lambda k: pair("inner", k, outer)), each("outer_parts", lambda k: pair("outer", F.least(k, outer), F.greatest(k, outer))))
    return rows.select("member", F.explode(F.when(F.col("root") == F.col("main"), as_inner).otherwise(as_outer)).alias("block"))


def groups(links: DataFrame) -> DataFrame:
    """(id, root): every linked id with the smallest id it reaches.

    Each round points every id and its larger neighbours at the smallest neighbour, then
    does the same for the smaller ones, until nothing changes.
    """

    def toward_least(edges: DataFrame, larger: bool) -> DataFrame:
        least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("of", "least"))
        moved = edges.where("b > a" if larger else "b <= a").join(least, F.col("a") == F.col("of"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.union(least.select("of", "least"))
        return moved.where("a != b").distinct()

    edges, before = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = written(toward_least(toward_least(both, True), False), "links")


def find_groups(documents: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``documents``.

    ``component_id`` is the smallest id reachable over links between sets with a Jaccard
    similarity of at least ``similarity``; ``kept`` marks that document.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    sketches = written(_sketches(rows, length), "sketches")
    classes = written(
        sketches.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("member"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")
        ), "classes",
    )

    def links(blocks: DataFrame) -> DataFrame:
        of_member = written(blocks.groupBy("member").agg(F.collect_set("block").alias("blocks")), "blocks")
        likely = with_likely(rows, "doc_id", of_member.select("member")).where("likely")
        sets = _with_sets(likely.join(of_member, F.col("doc_id") == F.col("member")).select("doc_id", "blocks", "text"), length)
        return written(_compare(sets.repartition("block").sortWithinPartitions("block"), similarity), "links")

    met = _buckets(classes)
    found = links(_first_blocks(met))
    linked, large = groups(found), met.where("parts > 1")
    if not large.isEmpty():
        linked = groups(found.union(links(_further_blocks(large, linked))))

    roots = classes.select(F.col("set_key").alias("of_set"), "member").join(linked, F.col("member") == F.col("id"), "left")
    roots = roots.select("of_set", F.coalesce("root", "member").alias("root"))
    found = sketches.join(roots, (F.col("set_key") == F.col("of_set")) & F.col("doc_id").isNotNull(), "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
