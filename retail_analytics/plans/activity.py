"""Jobs over the use of the gateways in time, from the access logs.

The ``*_SQL`` constants restate each result in DuckDB SQL over single requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.operators import activity as ac
from retail_analytics.plans.logs import LOG_REQUESTS_TABLE_SQL
from retail_analytics.sources.storage import job_path, write_table
from retail_analytics.sources.tables import load_table


def client_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how long each client address used the gateways."""
    return ac.client_visits(load_table(spark, tables_dir, "access_log"))


def gateway_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When gateways logged nothing for over an hour. Each gateway's busy hours are written, so the log is read once."""
    hours = ac.hours_by_gateway(load_table(spark, tables_dir, "access_log"))
    return ac.gateway_silences(write_table(hours, job_path(spark, "gateway_silences", tables_dir, "hours")))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer requests than usual. Requests per hour are written, so the log is read once."""
    hours = ac.hours_by_gateway(load_table(spark, tables_dir, "access_log")).groupBy("hour").agg(F.sum("requests").alias("requests"))
    return ac.unusual_hours(write_table(hours, job_path(spark, "unusual_hours", tables_dir, "hours")))


def add_log(log: DataFrame, folder: str, name: str) -> None:
    """Add the daily summaries of one log to those in ``folder``; a rerun with the same name replaces them."""
    write_table(ac.daily_clients(log), f"{folder}/load={name}")


def active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per day, week and month, counted from stored daily summaries."""
    folder = job_path(spark, "active_clients", tables_dir)
    add_log(load_table(spark, tables_dir, "access_log"), folder, "all")
    return ac.active_clients(spark.read.parquet(folder))


CLIENT_VISITS_SQL = f"""
WITH marked AS (
    SELECT ip, requested_at, coalesce(requested_at > lag(requested_at) OVER w + INTERVAL 30 MINUTE, TRUE) AS begins
    FROM ({LOG_REQUESTS_TABLE_SQL}) WINDOW w AS (PARTITION BY ip ORDER BY requested_at)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ip ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT ip, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests FROM numbered GROUP BY ip, visit
"""

GATEWAY_SILENCES_SQL = f"""
WITH r AS (SELECT log_file, requested_at FROM ({LOG_REQUESTS_TABLE_SQL})),
n AS (SELECT log_file, requested_at AS silent_from, lead(requested_at) OVER (PARTITION BY log_file ORDER BY requested_at) AS silent_until FROM r)
SELECT * FROM n WHERE coalesce(silent_until, (SELECT max(requested_at) FROM r)) > silent_from + INTERVAL 60 MINUTE
"""

UNUSUAL_HOURS_SQL = f"""
WITH r AS (SELECT date_trunc('hour', requested_at) AS h, count(*) AS n FROM ({LOG_REQUESTS_TABLE_SQL}) GROUP BY h),
hours AS (SELECT h, coalesce(n, 0) AS n FROM (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM r) LEFT JOIN r USING (h)),
u AS (SELECT h AS hour_start, n AS requests, (SELECT sum(n) / 4 FROM hours b
          WHERE b.h IN (a.h - INTERVAL 7 DAY, a.h - INTERVAL 14 DAY, a.h - INTERVAL 21 DAY, a.h - INTERVAL 28 DAY)) AS usual
      FROM hours a WHERE h >= (SELECT min(h) FROM r) + INTERVAL 28 DAY)
SELECT * FROM u WHERE requests > 2 * usual OR requests < usual / 2
"""

EXACT_ACTIVE_CLIENTS_SQL = f"""
WITH r AS (SELECT requested_at::DATE AS day, ip, count(*) AS n FROM ({LOG_REQUESTS_TABLE_SQL}) GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r)
SELECT d.day, coalesce(sum(n) FILTER (r.day = d.day), 0)::BIGINT, count(DISTINCT ip) FILTER (r.day = d.day),
       count(DISTINCT ip) FILTER (r.day > d.day - 7), count(DISTINCT ip)
FROM days d LEFT JOIN r ON r.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""
