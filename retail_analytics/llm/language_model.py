"""Scoring of texts by an interpolated n-gram model.

Tokens are the words of a text, with A-Z in lower case, and one end. Three estimates are
mixed: the word after the word before it, the word alone, and one equal share for every word.
All pairs of words in the training texts are counted. The mixture's weights depend on how
often the word before occurs. Expectation-maximisation learns them on deleted counts: each
training token in turn is held out of the counts that predict it.

Texts are kept in chunks of a few megabytes. Each chunk sends its different words and pairs
with its own counts to the tasks that add them up, and gets the sums back, all as packed
arrays; so no task holds a table of all words or pairs, and a frequent pair travels once a
chunk. NULL and empty texts consist of one end. Rows that share an id are scored one by one.
Without training texts every token has the probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm import words as w
from retail_analytics.llm.tables import text_bytes, written

ROUNDS = 40
END = np.uint64(0x5851F42D4C957F2D)
LEAST_EQUAL = 1e-3  # weight of the equal share, at least
CHUNK_BYTES = 8 << 20  # of text
PART_BYTES = 8 << 20  # of tokens, as packed in chunks; their keys take several times as much
CHUNK = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("training", pa.int64()),
    ("first", pa.binary()), ("words", pa.binary()), ("places", pa.binary()),
])
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens_of(block: w.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's tokens, the token before each (an end before the first), and each text's first."""
    words = w.split(w.LOWER_CASE[block.data], block.bounds)
    tokens = np.insert(words.hashes, words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, before, first


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return w.mix(w.mix(before) + tokens)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed by planes of bytes, as the high planes of small numbers are empty."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def steps(ascending: np.ndarray) -> bytes:
    """Hashes in ascending order, packed by their differences."""
    return packed(np.diff(ascending, prepend=np.uint64(0)))


def from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).view(np.uint64), dtype=np.uint64)


def _chunks(texts: DataFrame) -> DataFrame:
    """Texts by the chunk: the chunk's distinct words, and its tokens as places in them."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in [block.rows for block in w.blocks(batch.column("text"), CHUNK_BYTES)]:
                own = batch.slice(rows.start, rows.stop - rows.start)
                parts = [tokens_of(block) for block in w.blocks(own.column("text"))]
                tokens = np.concatenate([x for x, _, _ in parts])
                first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x) for _, _, x in parts]))])
                words, places = np.unique(tokens, return_inverse=True)
                training = np.diff(first)[~own.column("held_out").to_numpy(zero_copy_only=False)].sum()
                columns = [own.column("row")[0].as_py(), own.column("doc_id").to_pylist(), own.column("held_out").to_pylist(), training, packed(first), steps(words), packed(places)]
                yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, CHUNK)], schema=CHUNK)

    return texts.mapInArrow(listed, "chunk long, doc_ids array<long>, held_out array<boolean>, training long, first binary, words binary, places binary")


class Keys(NamedTuple):
    """What a chunk has to know the counts of: its words, then its pairs of words."""

    first: np.ndarray  # token of each text, and the number of tokens
    training: np.ndarray  # whether each token is of a training text
    places: np.ndarray  # each token's word, among the keys
    before: np.ndarray  # the word before each token, among the keys
    pairs: np.ndarray  # each token's pair, among the pairs
    n_words: int
    hashes: np.ndarray  # of the keys
    order: np.ndarray  # the keys by part, words before pairs
    bounds: np.ndarray  # where each part begins in that order, and their end


def _keys(row: dict, parts: int) -> Keys:
    words, places, first = from_steps(row["words"]), unpacked(row["places"]), unpacked(row["first"])
    end = np.searchsorted(words, END)
    before = np.concatenate([[end], places[:-1]])
    pairs, of_token = np.unique(pair_keys(words[before], words[places]), return_inverse=True)
    hashes = np.concatenate([words, pairs])
    part = ((hashes & np.uint64(0xFFFF)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    training = np.repeat(~np.array(row["held_out"], dtype=bool), np.diff(first))
    return Keys(first, training, places, before, of_token, len(words), hashes, order, np.searchsorted(part[order], np.arange(parts + 1)))


def _counted(chunks: DataFrame, parts: int) -> DataFrame:
    """The chunks with the counts of their words (``n_words``) and of each token's pair (``n_pairs``) in the training texts.

    Every chunk sends its keys and own counts to the parts, and each part sends back the sums in
    the order in which it got the keys. A key travels without its last two bytes,
    which choose the part. ``vocabulary`` adds up to the number of different training words.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                k = _keys(row, parts)
                n = np.bincount(np.concatenate([k.places[k.training], k.n_words + k.pairs[k.training]]), minlength=len(k.hashes))[k.order]
                short = k.hashes[k.order] >> np.uint64(16)
                spans = [(p, a, b) for p, (a, b) in enumerate(zip(k.bounds[:-1], k.bounds[1:])) if a < b]
                columns = [
                    pa.array([row["chunk"]] * len(spans), pa.int64()), pa.array([p for p, _, _ in spans], pa.int32()),
                    pa.array([int((k.order[a:b] < k.n_words).sum()) for _, a, b in spans], pa.int64()),
                    pa.array([steps(short[a:b]) for _, a, b in spans], pa.binary()), pa.array([packed(n[a:b]) for _, a, b in spans], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "part", "words", "keys", "n"])

    def summed(group: pa.Table) -> pa.Table:
        short = [from_steps(x) for x in group.column("keys").to_pylist()]
        sizes = np.array([len(x) for x in short])
        is_word = np.concatenate([np.arange(n) < words for n, words in zip(sizes, group.column("words").to_pylist())])
        keys, at = np.unique(np.concatenate(short), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(x) for x in group.column("n").to_pylist()]), len(keys)).astype(np.int64)
        vocabulary = len(np.unique(at[is_word & (totals[at] > 0)]))
        back = [packed(x) for x in np.split(totals[at], np.cumsum(sizes)[:-1])]
        return pa.table([group.column("chunk"), group.column("part"), pa.array([vocabulary] + [0] * (len(sizes) - 1), pa.int64()), pa.array(back, pa.binary())],
                        names=["chunk", "part", "vocabulary", "totals"])

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["held_out", "first", "words", "places", "totals"]).to_pylist()):
                k = _keys(row, parts)
                totals = np.empty(len(k.hashes), dtype=np.int64)
                totals[k.order] = np.concatenate([unpacked(x) for x in row["totals"]])
                end = int(np.searchsorted(from_steps(row["words"]), END))
                own = [pa.array([x]) for x in (packed(totals[:k.n_words]), packed(totals[k.n_words:][k.pairs]), end)]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(i, 1) for c in kept] + own, names=[*kept, "n_words", "n_pairs", "end"])

    kept = ["doc_ids", "held_out", "first", "places", "vocabulary"]
    keys = chunks.select("chunk", "held_out", "first", "words", "places").mapInArrow(sent, "chunk long, part int, words long, keys binary, n binary")
    sums = keys.groupBy("part").applyInArrow(summed, "chunk long, part int, vocabulary long, totals binary")
    sums = sums.groupBy("chunk").agg(F.sum("vocabulary").alias("vocabulary"), F.sort_array(F.collect_list(F.struct("part", "totals")))["totals"].alias("totals"))
    return chunks.join(sums, "chunk").mapInArrow(
        resolved, "doc_ids array<long>, held_out array<boolean>, first binary, places binary, vocabulary long, n_words binary, n_pairs binary, end long")


def _token_counts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first token, and how often the training texts hold each token's pair, the word before it and its word."""
    n_words, places = unpacked(row["n_words"]), unpacked(row["places"])
    return unpacked(row["first"]), unpacked(row["n_pairs"]), n_words[np.concatenate([[row["end"]], places[:-1]])], n_words[places]


def _bucket(n_before: np.ndarray) -> np.ndarray:
    """Words before are alike if their counts have the same power of two."""
    return np.log2(np.maximum(n_before, 1)).astype(np.int64)


def learn_weights(n: np.ndarray, estimates: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The weights under which ``n`` held-out tokens are likeliest; a row of estimates for each.

    The last estimate, the equal share, keeps a least weight, so that a new word has a bounded cost.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(rounds if n.sum() else 0):
        shares = estimates * weights
        shares *= (n / shares.sum(axis=1))[:, None]
        weights = shares.sum(axis=0) / n.sum()
    return (1 - LEAST_EQUAL) * weights + LEAST_EQUAL * (np.arange(len(weights)) == len(weights) - 1)


def _weights(counted: DataFrame, tokens: int, vocabulary: int) -> np.ndarray:
    """For each bucket the weights of pair, word and equal share.

    Tokens of like counts are put together with their mean estimates, so that few rows are left
    at any size.
    """
    names = ["bucket", "a", "b", "n", "by_pair", "by_word"]

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, *counts = _token_counts(row)
                training = np.repeat(~np.array(row["held_out"], dtype=bool), np.diff(first))
                n, n_before, n_word = (x[training] for x in counts)
                kinds = np.column_stack([_bucket(n_before), 4 * np.log2(n), 2 * np.log2(n_word)]).astype(np.int64)
                kinds, kind = np.unique(kinds, axis=0, return_inverse=True)
                sums = [np.bincount(kind.ravel(), x, len(kinds)) for x in (np.ones(len(n)), (n - 1) / np.maximum(n_before - 1, 1), (n_word - 1) / max(tokens - 1, 1))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, kinds.T), *[pa.array(x, pa.float64()) for x in sums]], names=names)

    found = counted.mapInArrow(alike, "bucket long, a long, b long, n double, by_pair double, by_word double")
    rows = found.groupBy("bucket", "a", "b").agg(*[F.sum(c).alias(c) for c in names[3:]]).toArrow()
    bucket, n, of_pair, of_word = (rows[c].to_numpy() for c in ("bucket", "n", "by_pair", "by_word"))
    estimates = np.column_stack([of_pair / n, of_word / n, np.full(len(n), 1 / (vocabulary + 1))])
    weights = [np.array([0.0, 0.0, 1.0])] if not len(n) else []
    for b in range(int(bucket.max(initial=-1)) + 1):
        own = bucket == b
        # No word before has such a count in training; a word that is new there has bucket 0.
        weights.append(learn_weights(n[own], estimates[own]) if own.any() else weights[-1] if weights else np.array([0.0, 0.5, 0.5]))
    return np.array(weights)


def score(documents: DataFrame, held_out: F.Column) -> DataFrame:
    """Scores of all ``documents`` by a model of those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the words alone,
    with half a count added) and score, both as log10 of the text's probability.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes().alias("text"),
    )
    chunks = written(_chunks(texts), "chunks")
    size = chunks.agg(F.coalesce(F.sum("training"), F.lit(0)).alias("training"), F.coalesce(F.sum(F.octet_length("places")), F.lit(0)).alias("bytes")).first()
    parts = max(documents.sparkSession.sparkContext.defaultParallelism, -(-size["bytes"] // PART_BYTES))
    counted = written(_counted(chunks, parts), "counted")
    tokens, vocabulary = size["training"], counted.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    weights = _weights(counted, tokens, vocabulary)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, n, n_before, n_word = _token_counts(row)
                share = weights[_bucket(n_before)]
                mixed = share[:, 0] * n / np.maximum(n_before, 1) + share[:, 1] * n_word / max(tokens, 1) + share[:, 2] / (vocabulary + 1)
                base = (n_word + 0.5) / (tokens + 0.5 * (vocabulary + 1))
                known, base, mixed = (np.add.reduceat(x, first[:-1]) for x in ((n_word > 0).astype(np.int64), np.log10(base), np.log10(mixed)))
                columns = [pa.array(row["doc_ids"], pa.int64()), row["held_out"], np.diff(first), known, np.full(len(known), tokens), base, mixed]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=SCORES.replace(" long", "").replace(" boolean", "").replace(" double", "").split(", "))

    return counted.mapInArrow(scored, SCORES)
