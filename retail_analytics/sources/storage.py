"""Where jobs keep the tables they write.

Jobs write results, quarantines and streaming checkpoints under the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the session; the
library never invents a machine-local location.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def results_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session,
    else its checkpoint directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: configure a shared folder that every "
            "executor can reach, e.g. --conf spark.checkpoint.dir=hdfs:///jobs/retail"
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the results root, e.g. ``output_path(spark, 'price_detail_all')``."""
    return "/".join([results_root(spark), "retail_analytics", *parts])


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A folder for one job's output over one source folder, so runs over different
    sources, and different jobs, never overwrite each other."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, f"{job}-{digest}", *parts)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem, and without ``.`` and ``..``."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = filesystem.makeQualified(hadoop).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def refuse_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if writing to ``target`` could touch ``source``: one is, or holds, the other."""
    a, b = (f"{full_path(spark, p)}/" for p in (source, target))
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"the export folder {target} must lie apart from the input {source}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run, and read it back.

    Reading the written table back cuts the lineage, so later actions start from the
    files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
