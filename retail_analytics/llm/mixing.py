"""Mixing sources to target weights by systematic sampling.

Sources share a total number of words by weight, but none gets more than ``most`` times its
own words; what is over goes to the others by weight. Within a source every document then
expects the same number of copies. Running sums of these, plus one offset, are taken
through the source; a document is emitted once for each whole number that its step crosses.
Documents of like size stand together, and of a few evenly spaced offsets the source keeps
the one that comes nearest to its target.

A NULL source is a source of its own, after the others. NULL and empty texts have size 0.
Results depend only on the rows, so reruns agree; equal rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.llm.tables import written

WORD = r"[^ \t-\r]+"
OFFSETS = 16
STRETCH = 2_000


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in order, NULL last, without gathering them in one task."""
    order = F.col("source").asc_nulls_last()
    placed = written(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return placed.join(parts, "part").withColumn("number", within + F.col("before")).drop("part", "before")


def _with_targets(sources: DataFrame, most: float) -> DataFrame:
    """Share the words of all sources by ``weight``; each round fixes the sources over their cap."""
    cap = F.col("source_size") * F.lit(float(most))
    level, over = 0.0, -1
    while True:
        above = cap <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(above, cap)).alias("capped"),
            F.sum(F.when(~above, F.col("weight"))).alias("weights"), F.count(F.when(above, 1)).alias("over"),
        ).first()
        if row["over"] == over or not row["weights"]:
            break
        over, level = row["over"], (row["words"] - (row["capped"] or 0.0)) / row["weights"]
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, carry: Sequence[str] = ()) -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, copies.

    ``weights`` are given to the sources in order and repeat. Columns to ``carry`` follow.
    """
    sized = written(
        documents.select(*carry, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents")))
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = written(_with_targets(written(sources.withColumn("weight", weight), "weights"), most), "targets")
    sources = sources.select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
        F.ceil(F.col("n_documents") / STRETCH).alias("stretches"),
    )
    same_source = F.col("source").eqNullSafe(F.col("of_source"))

    # Each source is a row of stretches, and each stretch is in order of size, so that the
    # running sum of a large source is made by many tasks.
    rows = sized.join(sources, same_source).drop("of_source")
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("doc_id"), F.col("stretches")))
    within = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("size", "doc_id"))
    placed = written(rows.withColumn("place", within).drop("stretches"), "places")
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("source", "stretch").agg(F.count("*").alias("n"))
    stretches = stretches.select(
        F.col("source").alias("of_source"), F.col("stretch").alias("of_stretch"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
    )
    placed = placed.join(written(stretches, "stretches"), same_source & (F.col("stretch") == F.col("of_stretch")))
    placed = placed.withColumn("place", F.col("place") + F.col("before")).drop("of_source", "of_stretch", "before")

    # 2**-10 steps keep sums of whole expected copies exact.
    def copies(offset: F.Column) -> F.Column:
        upto = F.floor(offset + F.col("expected") * F.col("place"))
        return upto - F.floor(offset + F.col("expected") * (F.col("place") - 1))

    first = F.pmod(F.xxhash64("source"), F.lit(1024 // OFFSETS)) / 1024
    offsets = [first + k / OFFSETS for k in range(OFFSETS)]
    missed = placed.groupBy("source", "target").agg(
        *[F.sum(F.col("size") * copies(o)).alias(f"taken_{k}") for k, o in enumerate(offsets)]
    )
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k / OFFSETS).alias("offset")) for k in range(OFFSETS)
    ]))["offset"]
    chosen = written(missed.select(F.col("source").alias("of_source"), nearest.alias("offset")), "offsets")
    taken = placed.join(chosen, same_source).withColumn("copies", copies(first + F.col("offset")))
    return taken.select("doc_id", "source", "size", "source_size", "target", "copies", *carry)


def emit(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed documents: each row once for every copy that ``mix`` gives it.

    Rows are told apart by id, source and text; rows that are equal in all three share their copies
    out. The copies are numbered from 1 in a last column ``copy``; if the documents have a column of
    that name, in ``copy_``.
    """
    alike = F.xxhash64("doc_id", "source", "text").alias("alike")
    taken = mix(documents.select(alike, "doc_id", "text", "source"), weights, most, carry=["alike"])
    taken = taken.groupBy("alike").agg(F.sum("copies").alias("copies"), F.count("*").alias("n")).where("copies > 0")
    nth = F.row_number().over(Window.partitionBy("alike").orderBy("alike"))
    rows = documents.select(alike, F.struct(*[documents[c] for c in documents.columns]).alias("document")).withColumn("nth", nth).join(taken, "alike")
    rows = rows.withColumn("own", F.expr("copies div n + if(nth <= copies % n, 1, 0)").cast("int")).where("own > 0")
    name = "copy"
    while name.lower() in [c.lower() for c in documents.columns]:
        name += "_"
    return rows.select("document.*", F.explode(F.sequence(F.lit(1), "own")).alias(name))
