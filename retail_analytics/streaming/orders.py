"""Reserved quantity kept current as order lines stream in from the tills.

Order lines are a stream; order headers are a table. Each micro-batch joins its lines
to the stock-holding headers (a stream-static join) and the stateful aggregation keeps
one running sum per (item, lot string). Updated sums are written per micro-batch, and
the current reservation of a lot string is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from retail_analytics.operators.inventory import reserving_order_lines
from retail_analytics.sources.tables import MONEY, load_table, stream_table
from retail_analytics.streaming.runner import COMPACT_EVERY, batch_sink, latest, latest_per_key, run, stream_folder


def reserved_quantity_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    folder = stream_folder(spark, "reserved_quantity", tables_dir)
    contents = stream_table(spark, tables_dir, "order_contents", max_files_per_trigger)
    orders = load_table(spark, tables_dir, "pos_orders")
    sums = (
        reserving_order_lines(orders, contents)
        .filter(F.col("tmc_id").isNotNull() & F.col("measure_name").isNotNull())
        .groupBy("tmc_id", "measure_name")
        .agg(F.sum("quantity").alias("reserv"))
    )
    sink = batch_sink(f"{folder}/sink", merge=latest(["tmc_id", "measure_name"]), compact_every=compact_every)
    run(sums.writeStream.outputMode("update").foreachBatch(sink), f"{folder}/checkpoint")
    schema = StructType([
        StructField("tmc_id", LongType(), True),
        StructField("measure_name", StringType(), True),
        StructField("reserv", DecimalType(29, 4), True),
    ])
    current = latest_per_key(spark, f"{folder}/sink", schema, ["tmc_id", "measure_name"])
    return current.select("tmc_id", "measure_name", F.coalesce("reserv", F.lit(0)).cast(MONEY).alias("reserv"))
