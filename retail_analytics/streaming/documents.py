"""Orders that still lack a fiscal document a day after they were made, from two streams.

Orders and documents may arrive in any order and late, so neither stream waits for the other. New
orders are kept as they come. Documents are folded into the first and last time per order and
day: a day after an order covers the rest of its own day and the start of the next, so those two
times tell whether a document lies in it, however many an order has. The report joins both sides
as far as they have arrived. A batch that is repeated after a stop overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from retail_analytics.sources.tables import schema, stream_table
from retail_analytics.streaming.runner import BATCH, COMPACT_EVERY, batch_sink, current_rows, read_batches, run, stream_folder

DAYS = StructType([
    StructField("source_id", LongType(), True), StructField("day", DateType(), True),
    StructField("first", TimestampNTZType(), True), StructField("last", TimestampNTZType(), True),
])


def document_days(documents: DataFrame) -> DataFrame:
    """The first and last document of each order and day."""
    return documents.groupBy("source_id", F.to_date("created_at").alias("day")).agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max(BATCH).alias(BATCH))


def overdue(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Orders over a day older than the latest row of either side, without a document within that day."""
    deadline = F.col("created_at") + F.make_dt_interval(hours=F.lit(24))
    latest = F.greatest(orders.agg(F.max("created_at")).scalar(), days.agg(F.max("last")).scalar())
    same_day = (F.col("day") == F.to_date("created_at")) & (F.col("last") >= F.col("created_at"))
    next_day = (F.col("day") == F.date_add(F.to_date("created_at"), 1)) & (F.col("first") <= deadline)
    return orders.filter(deadline < latest).join(days, (F.col("idd") == F.col("source_id")) & (same_day | next_day), "left_anti")


def overdue_documents_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Bring both streams up to date and report the orders whose document is overdue."""
    folder = stream_folder(spark, "overdue_documents", tables_dir)
    orders = stream_table(spark, tables_dir, "pos_orders", max_files_per_trigger)
    run(orders.writeStream.foreachBatch(batch_sink(f"{folder}/orders")), f"{folder}/orders-checkpoint")
    documents = stream_table(spark, tables_dir, "skko_document", max_files_per_trigger)
    fold = batch_sink(f"{folder}/days", lambda batch: [("", document_days(batch))], {"": _merged}, compact_every)
    run(documents.writeStream.foreachBatch(fold), f"{folder}/days-checkpoint")
    arrived = read_batches(spark, f"{folder}/orders", schema("pos_orders")).drop(BATCH)
    days = current_rows(spark, f"{folder}/days", DAYS, _merged).drop(BATCH)
    return overdue(arrived, days).select("idd", "status", "kind", "created_at")


OVERDUE_DOCUMENTS_SQL = """
SELECT idd, status, kind, created_at FROM pos_orders o
WHERE created_at + INTERVAL 24 HOUR < (SELECT max(created_at) FROM (SELECT created_at FROM pos_orders UNION ALL SELECT created_at FROM skko_document))
  AND NOT EXISTS (SELECT 1 FROM skko_document d WHERE d.source_id = o.idd AND d.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 24 HOUR)
"""
