"""Running streaming jobs and their exactly-once sinks.

Every streaming job keeps its checkpoint and sink under one folder of the results root,
named after the job and its source, so two sources never share offsets or state.

Sinks follow two patterns:

* **append**: the built-in Parquet file sink, whose metadata log makes appends
  exactly-once across restarts;
* **updates**: a stateful aggregation in ``update`` mode whose changed rows are written
  by ``foreachBatch`` to ``<sink>/batch_id=<n>``. A batch replayed after a failure
  overwrites its own folder, so nothing is lost or counted twice; readers take each
  key's row from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from retail_analytics.sources.storage import job_path

BATCH = "batch_id"


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder holding one job's checkpoint and sink for one source."""
    return job_path(spark, f"{job}_stream", source)


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True):
    """Start the stream. With ``once`` it processes everything available, in as many
    micro-batches as the source limits allow, and returns when done; otherwise it
    keeps running and the query handle is returned."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start()


# A merge folds batch rows (with ``batch_id``) into the rows a reader needs, keeping a
# ``batch_id`` so that merged rows can be merged again with later batches.
Merge = Callable[[DataFrame], DataFrame]

SNAPSHOTS = "_snapshots"  # hidden from table reads, since it starts with an underscore
COMPACT_EVERY = 20  # micro-batches between snapshots


def latest(keys: Sequence[str], by: Sequence[str] = ()) -> Merge:
    """Keep each key's row with the highest ``by``, and among those the one of the latest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*by, BATCH)).alias("v"))
        return newest.select(*keys, *[F.col("v")[c].alias(c) for c in values])

    return merge


def summed(keys: Sequence[str], column: str) -> Merge:
    """Add up ``column`` per key."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(column).alias(column), F.max(BATCH).alias(BATCH))

    return merge


def batch_sink(
    path: str,
    transform: Callable[[DataFrame], Sequence[tuple[str, DataFrame]]] | None = None,
    merge: Merge | dict[str, Merge] | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<n>``.

    With ``transform``, a batch is turned into several ``(name, DataFrame)`` outputs,
    each written to ``path/<name>/batch_id=<n>``. With ``merge`` (one, or one per output
    name), every ``compact_every`` batches the output is also merged into a snapshot
    ``<output>/_snapshots/upto=<n>``; readers then read that snapshot and only the later
    batches, so reading stays bounded however long the stream runs. Nothing is deleted,
    and a replayed batch rewrites the same snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = [("", batch)] if transform is None else transform(batch)
        for name, df in outputs:
            target = f"{path}/{name}" if name else path
            df.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")
            fold = merge.get(name) if isinstance(merge, dict) else merge
            if fold is not None and (batch_id + 1) % compact_every == 0:
                current = current_rows(batch.sparkSession, target, df.schema, fold)
                current.write.mode("overwrite").parquet(f"{target}/{SNAPSHOTS}/upto={batch_id}")

    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The newest completed snapshot of a batch sink (one with its ``_SUCCESS``)."""
    fs, hpath = _fs(spark, f"{path}/{SNAPSHOTS}")
    if not fs.exists(hpath):
        return None
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(path_class(status.getPath(), "_SUCCESS")):
            done.append(int(name.removeprefix("upto=")))
    return max(done) if done else None


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a batch sink with their ``batch_id``; empty when nothing was written."""
    full = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def current_rows(spark: SparkSession, path: str, schema: StructType, merge: Merge) -> DataFrame:
    """The merged rows of a batch sink: its newest snapshot plus every later batch."""
    rows = read_batches(spark, path, schema)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snapshot = spark.read.schema(rows.schema).parquet(f"{path}/{SNAPSHOTS}/upto={upto}")
        rows = snapshot.unionByName(rows.filter(F.col(BATCH) > upto))
    return merge(rows)


def latest_per_key(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    return current_rows(spark, path, schema, latest(keys)).drop(BATCH)
