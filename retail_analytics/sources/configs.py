"""Terminal configuration files on disk: one folder per host, ``<root>/host=<name>/``.

Reading uses the ``binaryFile`` source, one row per file, so many small files are read
in parallel and keep their exact bytes. Spark has no binary file writer; the export's
tasks write each host's bytes themselves, under a hidden name that they then rename.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NAME = "config.txt"
SCHEMA = "path string, modificationTime timestamp, length long, content binary, host string"


def read_config_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """``(host, content, captured_at)`` for every file under ``path``/host=<name>/.

    Spark's file sources pass over empty files.
    """
    return (
        spark.read.format("binaryFile")
        .schema(SCHEMA)  # else a host named 0042 would be read as a number
        .option("pathGlobFilter", pattern)
        .load(path)
        .select("host", "content", F.col("modificationTime").cast("timestamp_ntz").alias("captured_at"))
    )


def _folder(host: str | None) -> str:
    """The host's folder, named as Spark names partition folders."""
    if host is None:
        return "host=__HIVE_DEFAULT_PARTITION__"
    return "host=" + re.sub(r"[\x00-\x1f\"#%'*/:=?\\{\[\]^\x7f]", lambda m: f"%{ord(m[0]):02X}", host)


def write_config_files(files: DataFrame, path: str) -> None:
    """Write each host's exact bytes to one file under ``path``/host=<name>/.

    Only the hosts present in ``files`` are replaced; other hosts' files stay, and a rerun
    writes the same files. ``path`` must be absolute and reachable by every executor.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(path)
        for batch in batches:
            for host, content in zip(batch.column("host").to_pylist(), batch.column("content").to_pylist()):
                folder = f"{root}/{_folder(host)}"
                filesystem.create_dir(folder, recursive=True)
                hidden = f"{folder}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(hidden, compression=None) as out:
                    out.write(content or b"")
                filesystem.move(hidden, f"{folder}/{FILE_NAME}")
            yield batch.select(["host"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("host", "content").repartition(tasks, "host")
    spread.mapInArrow(written, "host string").write.format("noop").mode("overwrite").save()


def read_exported_files(hosts: DataFrame, path: str) -> DataFrame:
    """``(host, content)`` of the exported file of each row of ``hosts``, empty files too.

    The tasks open the files by name, so a missing one is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(path)
        for batch in batches:
            for host in batch.column("host").to_pylist():
                with filesystem.open_input_stream(f"{root}/{_folder(host)}/{FILE_NAME}", compression=None) as stored:
                    yield pa.record_batch([pa.array([host], pa.string()), pa.array([stored.read()], pa.binary())],
                                          ["host", "content"])

    return hosts.select("host").mapInArrow(read, "host string, content binary")
