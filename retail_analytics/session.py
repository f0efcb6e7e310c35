"""Session settings the jobs are designed for.

The jobs leave physical choices to adaptive execution: it broadcasts a join side only
when its measured size is under the threshold, splits skewed sort-merge partitions (a
hot item, a hot client address, NULL lot strings), and coalesces small shuffle
partitions. Keyed streams keep their state in RocksDB, on disk, not in the executors' heap.
These settings make that explicit; they are Spark's own options.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}
STREAM_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Apply the adaptive and state settings (and the shared results folder, if given)."""
    for key, value in (ADAPTIVE | STREAM_STATE).items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
