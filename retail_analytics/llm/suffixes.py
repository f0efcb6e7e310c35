"""Removal of byte strings that repeat, by column-wise suffix sorting of many documents.

The collection's suffixes are sorted by adding one symbol of every string in each round,
from the last column to the first. A round updates the transform (the order of the strings
by what follows this column) and the lengths of the common prefixes of neighbours; both
come from the round before alone. Strings whose common prefix reaches ``length`` hold the
same ``length`` bytes from this column on.

Over whole documents that would take as many rounds as the longest has bytes, each over the
whole collection. So the documents are first cut at content: each stretch of ``length``
bytes has an anchor, the first of its seeds (``SEED`` bytes) with the least hash. Equal
stretches have equal anchors at equal places. Seeds that occur once drop out; the strings
around the others are aligned at the seed and written, sorted by it, to Spark's shuffle
files. Each task reads its file in order and sorts all strings of a seed together, in fewer
than ``2 * length`` rounds. Seeds with very many occurrences are split by what stands around
them, and copies of those within a batch are settled there.

A byte is removed if it lies in a stretch that also starts earlier: in a smaller doc_id, or
earlier in the same document. NULL counts as empty. Rows without an id keep all bytes and
count for no other row; rows that share an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm import words as w
from retail_analytics.llm.substrings import later_copies, runs, whole_blocks
from retail_analytics.llm.tables import text_bytes, written

SEED = 28
BATCH_BYTES = 1 << 20
HOT = 20_000  # occurrences from which a seed is split


def _anchors(block: w.Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where stretches of ``length`` bytes start, their anchors, and the hashes of all seeds."""
    start = np.arange(len(block.data))
    start = start[start + length <= np.repeat(block.bounds[1:], np.diff(block.bounds))]
    seeds = w.byte_windows(block.data, SEED)
    return start, w.leftmost_least(seeds, length - SEED + 1)[start] if len(start) else start, seeds


def _text_of(block: w.Block, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.bounds, at, "right") - 1


def _seeds(documents: DataFrame, length: int) -> DataFrame:
    """(seed, doc_id, place) of every anchor."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in w.blocks(batch.column("text")):
                _, anchors, seeds = _anchors(block, length)
                anchors = anchors[np.diff(anchors, prepend=-1) != 0]
                text = _text_of(block, anchors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[anchors].view(np.int64)), pa.array(ids[block.rows][text]),
                     pa.array((anchors - block.bounds[text]).astype(np.int32))], names=["seed", "doc_id", "place"],
                )

    return documents.mapInArrow(found, "seed long, doc_id long, place int")


_ROWS = "block long, doc_id long, start int, n int, before int, string binary"


def _strings(documents: DataFrame, length: int) -> DataFrame:
    """The strings around repeated seeds.

    A row holds ``n`` stretches, from byte ``start`` of the document on; the first has the
    seed ``before`` bytes after its start. Without a string, they are known to be copies.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in w.blocks(batch.column("text"), BATCH_BYTES):
                start, anchors, seeds = _anchors(block, length)
                repeated, hot = np.zeros((2, len(block.data) + 1), dtype=bool)
                for name, flags in (("places", repeated), ("hot_places", hot)):
                    places = batch.column(name)[block.rows]
                    flags[places.flatten().to_numpy() + np.repeat(block.bounds[:-1], places.value_lengths().to_numpy())] = True
                near = repeated[anchors]
                start, anchors = start[near], anchors[near]
                text = _text_of(block, start)
                doc, within = ids[block.rows][text], start - block.bounds[text]
                split = np.flatnonzero(hot[anchors])
                key, copy = seeds[anchors], np.zeros(len(start), dtype=np.int64)
                if len(split):
                    whole = w.byte_windows(block.data, length)[start[split]]
                    key[split] = whole
                    copy[split] = later_copies(whole, doc[split], within[split])
                edges = runs(doc, within, anchors, key.view(np.int64), copy)
                begin, n = edges[:-1], np.diff(edges)
                settled = copy[begin] > 0  # these meet nothing more, so they may go anywhere
                key[begin[settled]] = w.mix((doc + within)[begin[settled]].astype(np.uint64))
                data = [
                    None if known else block.data[a:a + k + length - 1].tobytes()
                    for a, k, known in zip(start[begin].tolist(), n.tolist(), copy[begin].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[begin].view(np.int64)), pa.array(doc[begin]), pa.array(within[begin].astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array((anchors - start)[begin].astype(np.int32)), pa.array(data, pa.binary())],
                    names=[f.split()[0] for f in _ROWS.split(", ")],
                )

    return documents.mapInArrow(cut, _ROWS)


def column_order(columns: np.ndarray, block: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort strings column by column, from the last to the first.

    ``columns`` holds a row for each column, and ``block`` the ascending number of each
    string's block. Yields for each column the order of the strings by what starts there,
    and the common prefix of each with the one before it (0 where a block begins).
    """
    order = np.arange(len(block))
    common = np.zeros(len(block), dtype=np.int64)
    opens = np.diff(block, prepend=-1) != 0
    for column in range(len(columns) - 1, -1, -1):
        symbol = columns[column][order]
        moved = np.argsort(block * 256 + symbol, kind="stable")  # block numbers are in order already
        same = np.zeros(len(order), dtype=bool)
        same[1:] = (symbol[moved[1:]] == symbol[moved[:-1]]) & ~opens[1:]
        # The common prefix of two strings is the least between them in the last round.
        after = np.flatnonzero(same)
        fresh = np.zeros(len(order), dtype=np.int64)
        if len(after):
            ends = np.column_stack([moved[after - 1] + 1, moved[after] + 1]).ravel()
            least = np.minimum.reduceat(np.append(common, 0), ends)[::2]
            fresh[after] = 1 + least
        order, common = order[moved], fresh
        yield column, order, common


def _mark(strings: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, n): runs of stretches that also start earlier."""
    reach = length - SEED  # a stretch starts at most this far before its seed

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            key, doc, start, n, before = (table.column(k).to_numpy() for k in range(5))
            known = ~table.column("string").is_valid().to_numpy()
            docs, starts, counts = [doc[known]], [start[known]], [n[known]]
            key, doc, start, n, before = (x[~known] for x in (key, doc, start, n, before))
            if len(key):
                columns = np.zeros((reach + length, len(key)), dtype=np.uint8)
                for i, (string, skip) in enumerate(zip(table.column("string").drop_null().to_pylist(), (reach - before).tolist())):
                    columns[skip:skip + len(string), i] = np.frombuffer(string, dtype=np.uint8)
                block = np.cumsum(np.diff(key, prepend=key[0]) != 0)
                first = reach - before  # the column of each string's first stretch
                seed_at = start.astype(np.int64) + before
                place = np.unique(np.rec.fromarrays([doc, seed_at]), return_inverse=True)[1]
                for column, order, common in column_order(columns, block):
                    if column > reach:
                        continue
                    own = (first[order] <= column) & (column < first[order] + n[order])
                    heads = np.flatnonzero(common < length)
                    least = np.minimum.reduceat(np.where(own, place[order], len(place)), heads)
                    later = order[own & (place[order] > np.repeat(least, np.diff(np.append(heads, len(order)))))]
                    docs.append(doc[later])
                    starts.append(start[later] + column - first[later])
                    counts.append(np.ones(len(later), dtype=np.int64))
            all_docs, all_starts, all_counts = (np.concatenate(x).astype(np.int64) for x in (docs, starts, counts))
            k = np.lexsort((all_starts, all_docs))
            all_docs, all_starts, all_counts = all_docs[k], all_starts[k], all_counts[k]
            single = all_counts == 1
            edges = runs(all_docs[single], all_starts[single])
            columns_out = [
                np.concatenate([all_docs[~single], all_docs[single][edges[:-1]]]),
                np.concatenate([all_starts[~single], all_starts[single][edges[:-1]]]).astype(np.int32),
                np.concatenate([all_counts[~single], np.diff(edges)]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns_out], names=["doc_id", "start", "n"])

    return strings.repartition("block").sortWithinPartitions("block").mapInArrow(marked, "doc_id long, start int, n int")


def repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, start, n): the stretches of ``length`` bytes that also start earlier.

    A row stands for ``n`` stretches, of which the first begins at byte ``start``.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).where("doc_id is not null")
    seeds = _seeds(rows, length)
    repeated = written(seeds.groupBy(F.col("seed").alias("of_seed")).agg(F.count("*").alias("n")).where("n > 1"), "seeds")
    met = seeds.join(repeated, F.col("seed") == F.col("of_seed")).select("doc_id", "place", (F.col("n") > HOT).alias("hot"))
    places = written(met.groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_list("place").alias("places"), F.collect_list(F.when(F.col("hot"), F.col("place"))).alias("hot_places")
    ), "places")
    near = rows.join(places, F.col("doc_id") == F.col("of_doc")).select("doc_id", "text", "places", "hot_places")
    return _mark(_strings(near, length), length)


def remove_repeats(documents: DataFrame, length: int = 100, with_text: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256; ``with_text`` also ``kept`` bytes."""
    repeats = written(repeated_bytes(documents, length), "repeats")
    spans = repeats.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list("start").alias("start"), F.collect_list("n").alias("n"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    rows = rows.join(spans, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "start", "n")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, start, n in zip(batch.column("text"), batch.column("start"), batch.column("n")):
                text = text.as_py()
                gone = spans_of = 0
                kept = text
                if start.is_valid:
                    hit = w.covered(start.values.to_numpy().astype(np.int64), n.values.to_numpy() + length - 1, len(text))
                    gone, spans_of = int(hit.sum()), int((np.diff(hit.astype(np.int8), prepend=0) == 1).sum())
                    kept = np.frombuffer(text, dtype=np.uint8)[~hit].tobytes()
                out.append((len(text), gone, spans_of, hashlib.sha256(kept).hexdigest(), kept)[:4 + with_text])
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types[:4 + with_text]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return rows.mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
