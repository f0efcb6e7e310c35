"""Removal of passages that repeat across documents, by seed and extend.

Every window of ``length`` words has an anchor: of its seeds (runs of ``SEED`` words), the
first one with the least hash. Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so few seeds are kept. Documents meet on seeds that occur more than
once. From there a match is extended to both sides, as far as the windows of that anchor
reach, and each window that also starts earlier is marked. Marked windows that touch make up
the maximal repeats, whose words are removed.

Earlier means a smaller doc_id, or an earlier start in the same document. Copies within one
batch of documents are settled there, so a passage that all documents share sends on one
row a batch; seeds with very many occurrences are split by the windows around them.

NULL and empty texts have no words. Rows without an id keep their words and count for no
other row; rows that share an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm import words as w
from retail_analytics.llm.tables import text_bytes, written

SEED = 5
BATCH_BYTES = 2 << 20
HOT = 20_000  # occurrences from which a seed is split


def _windows(block: w.Block, length: int) -> tuple[w.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, and for each window its start, hash, anchor and the anchor's seed."""
    words = w.split(block.data, block.bounds)
    start, hashes = w.windows(words.hashes, words.first, length)
    at = np.arange(max(0, len(words.hashes) - SEED + 1))
    seeds = w.stretches(words.hashes, at, at + SEED)
    anchors = w.leftmost_least(seeds, length - SEED + 1)[start] if len(start) else start
    return words, start, hashes, anchors, seeds[anchors]


def _seeds(documents: DataFrame, length: int) -> DataFrame:
    """(seed, doc_id, place) of every anchor."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in w.blocks(batch.column("text")):
                words, _, _, anchors, seeds = _windows(block, length)
                fresh = np.diff(anchors, prepend=-1) != 0  # anchors never move back
                anchors, seeds = anchors[fresh], seeds[fresh]
                text = np.searchsorted(words.first, anchors, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(ids[block.rows][text]),
                     pa.array((anchors - words.first[text]).astype(np.int32))], names=["seed", "doc_id", "place"],
                )

    return documents.mapInArrow(found, "seed long, doc_id long, place int")


def later_copies(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows equal one of a smaller document or an earlier start."""
    order = np.lexsort((start, doc, hashes))
    h, d, s = hashes[order], doc[order], start[order]
    opens = np.ones(len(h), dtype=bool)
    opens[1:] = h[1:] != h[:-1]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(h)), 0))
    later = np.empty(len(h), dtype=bool)
    later[order] = (d != d[first]) | (s != s[first])
    return later


def runs(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of successive windows of one document begin, and the end of the last."""
    cut = (np.diff(doc) != 0) | (np.diff(start) != 1)
    for x in same:
        cut |= np.diff(x) != 0
    return np.concatenate([[0], np.flatnonzero(cut) + 1, [len(doc)]]) if len(doc) else np.zeros(1, dtype=np.int64)


_ROWS = ["block", "doc_id", "start", "n", "hashes"]


def _extend(documents: DataFrame, length: int) -> DataFrame:
    """The windows around repeated seeds, a row for each seed; without hashes if settled here."""

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in w.blocks(batch.column("text"), BATCH_BYTES):
                words, start, hashes, anchors, seeds = _windows(block, length)
                repeated, hot = np.zeros((2, len(words.hashes) + 1), dtype=bool)
                for name, flags in (("places", repeated), ("hot_places", hot)):
                    places = batch.column(name)[block.rows]
                    flags[places.flatten().to_numpy() + np.repeat(words.first[:-1], places.value_lengths().to_numpy())] = True
                near = repeated[anchors]
                start, hashes, anchors, seeds = start[near], hashes[near], anchors[near], seeds[near]
                text = np.searchsorted(words.first, start, "right") - 1
                doc, start = ids[block.rows][text], start - words.first[text]
                later = later_copies(hashes, doc, start)
                for known in (True, False):
                    k = later == known
                    h, d, s = hashes[k], doc[k], start[k]
                    split = np.where(hot[anchors[k]], np.arange(len(d)), -1)
                    edges = runs(d, s, split) if known else runs(d, s, anchors[k], split)
                    begin, n = edges[:-1], np.diff(edges)
                    block_key = np.where(split[begin] >= 0, h[begin], seeds[k][begin]) if len(begin) else h
                    if known:  # settled copies meet nothing more, so they may go anywhere
                        block_key = w.mix((d + s)[begin].astype(np.uint64))
                    data = [None if known else h[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block_key.view(np.int64)), pa.array(d[begin]), pa.array(s[begin].astype(np.int32)),
                         pa.array(n.astype(np.int32)), pa.array(data, pa.binary())], names=_ROWS,
                    )

    return documents.mapInArrow(extended, "block long, doc_id long, start int, n int, hashes binary")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches sorted by their first column so that rows with equal values stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _mark(rows: DataFrame) -> DataFrame:
    """(doc_id, start, n): runs of windows that also start earlier."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            _, doc, start, n = (table.column(k).to_numpy() for k in range(4))
            open_rows = np.flatnonzero(table.column("hashes").is_valid().to_numpy())
            settled = np.setdiff1d(np.arange(len(doc)), open_rows)
            size = n[open_rows].astype(np.int64)
            hashes = np.frombuffer(b"".join(table.column("hashes").drop_null().to_pylist()), dtype=np.uint64)
            within = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
            docs, starts = np.repeat(doc[open_rows], size), np.repeat(start[open_rows], size) + within
            later = later_copies(hashes, docs, starts)
            docs, starts = docs[later], starts[later]
            edges = runs(docs, starts)
            columns = [(doc[settled], docs[edges[:-1]]), (start[settled], starts[edges[:-1]]), (n[settled], np.diff(edges))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, (np.int64, np.int32, np.int32))],
                names=["doc_id", "start", "n"],
            )

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(marked, "doc_id long, start int, n int")


def repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, start, n): in words, the windows of ``length`` words that also start earlier.

    A row stands for ``n`` windows, of which the first begins at word ``start``.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).where("doc_id is not null")
    seeds = _seeds(rows, length)
    repeated = written(seeds.groupBy(F.col("seed").alias("of_seed")).agg(F.count("*").alias("n")).where("n > 1"), "seeds")
    met = seeds.join(repeated, F.col("seed") == F.col("of_seed"))
    places = met.groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_list("place").alias("places"), F.collect_list(F.when(F.col("n") > HOT, F.col("place"))).alias("hot_places")
    )
    near = rows.join(places, F.col("doc_id") == F.col("of_doc")).select("doc_id", "text", "places", "hot_places")
    return _mark(_extend(near, length))


def remove_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept_text`` (the kept words, joined by spaces)."""
    return _without(documents, written(repeated_passages(documents, length), "passages"), length, lambda text: text.decode("utf-8", "replace"), "kept_text string")


def passage_digests(documents: DataFrame, length: int = 20) -> DataFrame:
    """Like ``remove_passages``, with the SHA-256 of the kept text as ``kept_sha256``."""
    return _without(documents, written(repeated_passages(documents, length), "passages"), length, lambda text: hashlib.sha256(text).hexdigest(), "kept_sha256 string")


def _without(documents: DataFrame, passages: DataFrame, length: int, result: Callable[[bytes], str], column: str) -> DataFrame:
    spans = passages.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list("start").alias("start"), F.collect_list("n").alias("n"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    rows = rows.join(spans, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "start", "n")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, kept = [], [], []
            for text, start, n in zip(batch.column("text"), batch.column("start"), batch.column("n")):
                words = text.as_py().split()
                counts.append(len(words))
                out = 0
                if start.is_valid:
                    begin = start.values.to_numpy().astype(np.int64)
                    hit = w.covered(begin, n.values.to_numpy() + length - 1, len(words))
                    out = int(hit.sum())
                    words = [word for word, h in zip(words, hit.tolist()) if not h]
                gone.append(out)
                kept.append(result(b" ".join(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", column.split()[0]],
            )

    return rows.mapInArrow(removed, f"doc_id long, n_words long, n_removed long, {column}")
