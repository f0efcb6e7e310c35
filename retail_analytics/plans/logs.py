"""Jobs over the gateway access logs.

``log_summary`` also writes the lines that do not parse to a quarantine table, so they
can be inspected without re-scanning the log. The ``*_SQL`` constants restate each
result in DuckDB SQL, with Unicode whitespace spelled out for its regex engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.operators import logs as lg
from retail_analytics.sources.storage import job_path, write_table
from retail_analytics.sources.tables import load_tables

TOP_K = 10  # addresses in the busiest-clients report


def log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct addresses and browsers; rejected lines go to quarantine.

    The log is scanned once: it is folded into a small table of per-file counts,
    distinct addresses, distinct browsers and rejected lines, from which both the
    quarantine (each rejected line with its number of copies) and the summary are read.
    """
    (log,) = load_tables(spark, tables_dir, "access_log")
    parts = write_table(lg.summary_parts(log), job_path(spark, "log_summary", tables_dir, "parts"))
    write_table(lg.rejects_from_parts(parts), job_path(spark, "log_summary", tables_dir, "quarantine"))
    return lg.summary_from_parts(parts)


def log_requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log loaded into a table of requests in one folder per UTC day, for queries by day.

    Lines that do not have the combined format go to a quarantine table beside it. One write makes
    both, in folders of their own, so the log is parsed once and a rerun replaces both. Requests of
    a day are brought together first, so that a day has few files and a large one is still split.
    """
    (log,) = load_tables(spark, tables_dir, "access_log")
    parsed = lg.combined_requests(log).withColumns({
        "line": F.when(F.col("requested_at").isNull(), F.col("line")),
        "kept_as": F.when(F.col("requested_at").isNull(), "quarantine").otherwise("requests"),
        "day": F.to_date("requested_at"),
    }).hint("rebalance", "kept_as", "day")
    tables = write_table(parsed, job_path(spark, "log_requests_table", tables_dir, "tables"), ["kept_as", "day"])
    return tables.filter(F.col("kept_as") == "requests").drop("line", "kept_as", "day")


def log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.parse_requests(log).select("log_file", "line", "ip", "user_agent", "valid")


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.log_rejects(log)


def log_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.log_browsers(log)


def log_requests_by_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.requests_by_browser(log)


def log_requests_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.requests_by_address(log)


def log_top_addresses(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.top_addresses(log, k)


def log_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.rejects_by_file(log)


def log_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.log_summary_by_file(log)


def log_requests_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per UTC hour of their logged time, over the whole log."""
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.requests_per_hour(log)


def log_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = load_tables(spark, tables_dir, "access_log")
    return lg.distinct_counts_approx(log)


# ------------------------------------------------------------------ reference SQL

_WS = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"  # Unicode whitespace, U+00A0 included
_NS = "[^\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
_CUT = "substring(line, 1, greatest(length(line) - 5, 0))"

PARSED_LOG_SQL = f"""
SELECT log_file, line,
       CASE WHEN valid THEN substring(line, 1, strpos(line, ' ') - 1) END AS ip,
       CASE WHEN valid THEN ua END AS user_agent, valid
FROM (SELECT *, strpos(line, ' ') > 0 AND ua <> '' AS valid
      FROM (SELECT *, regexp_extract({_CUT}, '{_NS}{_WS}+({_NS}+){_WS}*\\z', 1) AS ua FROM access_log))
"""

LOG_PARSE_SQL = PARSED_LOG_SQL

LOG_SUMMARY_SQL = f"""
SELECT count(*) AS requests, count(DISTINCT ip) AS distinct_addresses, count(DISTINCT user_agent) AS distinct_browsers
FROM ({PARSED_LOG_SQL})
"""

LOG_REJECTS_SQL = f"SELECT log_file, line FROM ({PARSED_LOG_SQL}) WHERE NOT valid"

LOG_BROWSERS_SQL = f"SELECT DISTINCT user_agent FROM ({PARSED_LOG_SQL}) WHERE valid"

LOG_REQUESTS_BY_BROWSER_SQL = (
    f"SELECT user_agent, count(*) AS requests FROM ({PARSED_LOG_SQL}) WHERE valid GROUP BY user_agent"
)

LOG_REQUESTS_BY_ADDRESS_SQL = f"SELECT ip, count(*) AS requests FROM ({PARSED_LOG_SQL}) WHERE valid GROUP BY ip"

LOG_TOP_ADDRESSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests
FROM ({LOG_REQUESTS_BY_ADDRESS_SQL}) ORDER BY requests DESC, ip LIMIT {TOP_K}
"""

LOG_REJECTS_BY_FILE_SQL = f"""
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS rejects
FROM ({PARSED_LOG_SQL}) GROUP BY log_file
"""

LOG_SUMMARY_BY_FILE_SQL = f"""
SELECT log_file, count(*) AS requests, count(DISTINCT ip) AS distinct_addresses,
       count(DISTINCT user_agent) AS distinct_browsers
FROM ({PARSED_LOG_SQL}) GROUP BY log_file
"""

_TIME_SHAPE = (
    "\\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\\d{4}:\\d{2}:\\d{2}:\\d{2} [+-]\\d{4}"
)

LOG_REQUESTS_PER_HOUR_SQL = f"""
SELECT hour_start, count(*) AS requests
FROM (SELECT date_trunc('hour', timezone('UTC', try_strptime(inside, '%d/%b/%Y:%H:%M:%S %z'))) AS hour_start
      FROM (SELECT regexp_extract(line, '\\[([^\\]]*)\\]', 1) AS inside FROM ({PARSED_LOG_SQL}) WHERE valid)
      WHERE regexp_full_match(inside, '{_TIME_SHAPE}'))
WHERE hour_start IS NOT NULL
GROUP BY hour_start
"""

_COMBINED = (
    r'(?s)^([^ ]+) [^ ]+ ([^ ]+) \[([^ ]{18}[0-5][0-9] [+-](?:(?:0[0-9]|1[0-3])[0-5][0-9]|1400))\] '
    r'"([^"]*)" ([0-9]{3}) (-|[0-9]{1,18}) "([^"]*)" "([^"]*)"(?: .*)?$'
)

LOG_REQUESTS_TABLE_SQL = f"""
SELECT log_file, f.ip, f.user_name, requested_at,
       CASE WHEN f.request LIKE '% % %' THEN split_part(f.request, ' ', 1) END AS method,
       CASE WHEN f.request LIKE '% % %' THEN array_to_string(string_split(f.request, ' ')[2:-2], ' ') END AS path,
       CAST(f.status AS INT) AS status, TRY_CAST(f.bytes AS BIGINT) AS bytes, f.referer, f.user_agent
FROM (SELECT *, CASE WHEN regexp_full_match(f.t, '{_TIME_SHAPE}')
                THEN timezone('UTC', try_strptime(f.t, '%d/%b/%Y:%H:%M:%S %z')) END AS requested_at
      FROM (SELECT log_file, regexp_extract(line, '{_COMBINED}', ['ip', 'user_name', 't', 'request', 'status',
                                            'bytes', 'referer', 'user_agent']) AS f FROM access_log))
WHERE requested_at IS NOT NULL
"""
