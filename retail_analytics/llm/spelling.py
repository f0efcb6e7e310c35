"""Spelling variants: words one edit apart, and the common form of each.

Words are found by asymmetric chunks. A word is cut into two halves; a partner that is as
long or one letter shorter gives its grams of that length, with their positions. One edit
leaves one half whole, moved by at most one place, so partners are joined on a half, a gram and
their position, and verified by their edit distance. A gram that very many words share is
joined on more: both sides also give the rest of the word with one letter left out. Two words
at one edit agree in that, and only words that differ in one place share it, so the groups
stay small at any vocabulary, and no pair is lost.

NULL texts have no words. A NULL id counts as the empty text where ids are hashed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.tables import text_bytes, written

LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5  # how much more often a word's form occurs than the word
HOT = 100  # words on one side of a gram, above which it is joined on more
MOST_HELD = 1 << 18  # distinct words that a task counts before it passes them on
RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")


def count_words(documents: DataFrame, slip_every: int | None = None) -> DataFrame:
    """word and n, for the words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times.

    With ``slip_every``, a word loses one letter in one of that many (document, word) pairs,
    picked by a checksum. This plants misspellings whose right form is known.
    """

    def table(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                words = Counter(RUN.findall(text.lower().decode()))  # bytes lower-case A-Z only
                if slip_every:
                    begun = zlib.crc32(f"{doc}:".encode())
                    for word in [w for w in words if zlib.crc32(w.encode(), begun) % slip_every == 0]:
                        at = zlib.crc32(word.encode(), begun) % len(word)
                        counts[word[:at] + word[at + 1:]] += words.pop(word)
                counts.update(words)
            if len(counts) > MOST_HELD:
                yield table(counts)
                counts.clear()
        yield table(counts)

    texts = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), text_bytes().alias("text"))
    counts = texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LENGTH))


def _cut(text: str, start: F.Column | int, length: F.Column | int) -> F.Column:
    return F.substring(text, F.lit(start), F.lit(length))


def _halves(words: DataFrame) -> DataFrame:
    """Both halves of each word, where a partner of the same length or one letter shorter has them."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    first, second = _cut("word", 1, half), _cut("word", half + 1, size)
    kept = [(first, F.lit(1), size, second), (first, F.lit(1), size - 1, second), (second, half + 1, size, first), (second, half, size - 1, first)]
    names = ("gram", "at", "size", "rest")
    return words.select("word", "n", F.inline(F.array(*[F.struct(*[c.alias(name) for c, name in zip(row, names)]) for row in kept])))


def _grams(words: DataFrame) -> DataFrame:
    """The positional grams of each word that may equal a half of a word of its length or one letter longer.

    Within a shift of one, a first half can only stand at the start and a second half at the end.
    """
    size = F.length("word")
    halves = [F.floor((size + k) / 2).cast("int") for k in range(3)]
    reach = F.array_distinct(F.array(
        *[F.struct(F.lit(1).alias("at"), length.alias("length")) for length in halves[:2]],
        *[F.struct((size - length + 1).alias("at"), length.alias("length")) for length in halves[1:]],
    ))
    rows = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), size.alias("size"), F.inline(reach))
    rest = F.concat(_cut("other", 1, F.col("at") - 1), _cut("other", F.col("at") + F.col("length"), F.col("size")))
    return rows.select("other", "other_n", _cut("other", F.col("at"), F.col("length")).alias("gram"), "at", "size", rest.alias("rest"))


def _without(place: F.Column) -> F.Column:
    """``rest`` without the letter at ``place``; whole for place 0."""
    left = F.concat(_cut("rest", 1, place - 1), _cut("rest", place + 1, F.length("rest")))
    return F.when(place == 0, F.col("rest")).otherwise(left)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) at one edit, in both directions: word, n, other, other_n."""
    key = ["gram", "at", "size"]
    halves, grams = written(_halves(words), "halves"), _grams(words)
    hot = written(halves.groupBy(*key).count().where(F.col("count") > HOT).select(*key), "hot-grams")

    few = halves.join(hot, key, "left_anti").join(grams.drop("rest"), key)

    # A partner of the same length lacks the letter at the same place, a shorter one lacks none.
    many = halves.join(hot, key).select("*", F.explode(F.sequence(F.lit(1), F.length("rest"))).alias("place"))
    many = many.withColumn("rest", _without(F.col("place")))
    many = many.withColumn("place", F.when(F.col("size") == F.length("word"), F.col("place")).otherwise(0)).distinct()
    others = grams.join(hot, key).select("*", F.explode(F.sequence(F.lit(0), F.length("rest"))).alias("place"))
    others = others.withColumn("rest", _without(F.col("place")))
    many = many.join(others, [*key, "place", "rest"])

    columns = ["word", "n", "other", "other_n"]
    found = few.select(columns).union(many.select(columns)).where((F.length("word") > F.length("other")) | (F.col("word") < F.col("other")))
    found = found.where(F.levenshtein("word", "other", 1) == 1)
    turned = found.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.union(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word's forms lead in the end. Every round doubles the steps taken.

    A form occurs ``RATIO`` times as often as its word, so there are no circles and few rounds.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Each of ``words`` (word, n) with its common form.

    The form is the most frequent word at one edit (ties: the first in code-point order), if it
    occurs at least ``RATIO`` times as often; ``root`` is where the forms lead in the end. Also
    returns n_near, the number of words at one edit, and form_n.
    """
    words = written(words, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = words.join(near, "word", "left")
    common = -F.col("best.less") >= RATIO * F.col("n")
    rows = written(rows.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), "forms")
    roots = _roots(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
