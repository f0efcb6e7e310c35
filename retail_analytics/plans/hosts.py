"""Jobs over the terminals' account lists: account names, terminal type, fleet report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.operators import hosts as hs
from retail_analytics.plans.configs import CONFIG_LINES_SQL, FILE_BYTES_SQL
from retail_analytics.sources.tables import load_tables


def host_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (accounts,) = load_tables(spark, tables_dir, "account_files")
    return hs.host_accounts(accounts)


def host_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal type of every host's account list."""
    (accounts,) = load_tables(spark, tables_dir, "account_files")
    return hs.host_type(accounts)


def host_fleet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, accounts = load_tables(spark, tables_dir, "config_files", "account_files")
    return hs.host_fleet_report(files, accounts)


# ------------------------------------------------------------------ reference SQL

_WS = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
_NS = "[^\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"

ACCOUNT_NAMES_SQL = f"""
WITH parts AS (SELECT host, string_split(content, chr(10)) AS p FROM account_files),
numbered AS (SELECT host, p, unnest(range(1, len(p) + 1)) AS i FROM parts),
lines AS (SELECT host, CAST(i AS INTEGER) AS line_no,
                 CASE WHEN suffix(p[i], chr(13)) THEN substring(p[i], 1, length(p[i]) - 1) ELSE p[i] END AS line
          FROM numbered WHERE NOT (i = len(p) AND p[i] = ''))
SELECT host, line_no, nullif(regexp_extract(split_part(line, ':', 1), '{_NS}+', 0), '') AS name FROM lines
"""

HOST_ACCOUNTS_SQL = f"""
SELECT host, name, CAST(min(line_no) AS INTEGER) AS first_line
FROM ({ACCOUNT_NAMES_SQL}) WHERE name IS NOT NULL GROUP BY host, name
"""

HOST_TYPE_SQL = f"""
SELECT a.host, CAST(coalesce(max(CASE WHEN n.name = 'cblock' THEN 1 ELSE 0 END), 0) AS INTEGER) AS ksa_type
FROM account_files a LEFT JOIN ({ACCOUNT_NAMES_SQL}) n ON n.host = a.host
GROUP BY a.host
"""

HOST_FLEET_REPORT_SQL = f"""
WITH per_file AS (
  SELECT host,
         count(*) FILTER (WHERE strpos(line, '=') > 0 AND has_eol
                          AND (suffix(line, '# АКЦИЯ #') OR suffix(line, 'АКЦИЯ'))) AS blanked,
         min(line_no) FILTER (WHERE starts_with(line, 'PassDel')) AS first_anchor,
         min(line_no) FILTER (WHERE starts_with(line, 'PrinterFeedText')
                              OR starts_with(line, 'PrinteredFeedText')) AS first_guard
  FROM ({CONFIG_LINES_SQL}) GROUP BY host),
cfg AS (
  SELECT f.host, NOT list_contains(f.b, '98') AS decodable, p.blanked, p.first_anchor, p.first_guard
  FROM ({FILE_BYTES_SQL}) f LEFT JOIN per_file p ON p.host = f.host)
SELECT coalesce(a.host, c.host) AS host, a.ksa_type, c.host IS NOT NULL AS has_config, c.decodable,
       CAST(CASE WHEN c.decodable THEN coalesce(c.blanked, 0) END AS INTEGER) AS lines_blanked,
       CASE WHEN c.decodable
            THEN c.first_anchor IS NOT NULL AND (c.first_guard IS NULL OR c.first_guard > c.first_anchor) END
         AS needs_defaults
FROM ({HOST_TYPE_SQL}) a FULL OUTER JOIN cfg c ON a.host = c.host
"""
