"""Jobs over the fleet's terminal configuration files.

Rewrites never touch their input: the rewritten ``(host, content)`` table and the
undecodable-file quarantine are written under the session's results folder, and the
per-host files are exported to a separate folder, replacing only the hosts rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.functions import configs as rules
from retail_analytics.operators import configs as cfg
from retail_analytics.sources.configs import read_config_files, read_exported_files, write_config_files
from retail_analytics.sources.storage import job_path, refuse_overlap, write_table
from retail_analytics.sources.tables import load_tables

# The value rules of the set-values job, in the order they are tried.
SET_RULES = rules.RECEIPT_MODE + rules.HEADER_LINE + rules.CONTACT_LINES


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    (files,) = load_tables(spark, tables_dir, "config_files")
    return files


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.config_lines(_files(spark, tables_dir))


def quarantine_undecodable(files: DataFrame, path: str) -> DataFrame:
    """Write the undecodable files, with their host, to the quarantine table at ``path``."""
    return write_table(cfg.undecodable_files(files), path)


def _rewrite_and_export(
    spark: SparkSession, files: DataFrame, source: str, steps: Sequence[rules.Rule], name: str, export_dir: str | None
) -> DataFrame:
    """Rewrite every file in one scan of the input, then quarantine and export from
    the written result: the input is read once however many outputs follow."""
    export_dir = export_dir or job_path(spark, name, source, "files")
    refuse_overlap(spark, source, export_dir)
    staged = write_table(cfg.rewrite_or_reject(files, steps), job_path(spark, name, source, "table"))
    write_table(cfg.rejected_files(staged), job_path(spark, name, source, "quarantine"))
    result = cfg.rewritten_files(staged)
    write_config_files(result, export_dir)
    return result


def config_rewrite(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Blank promotion lines in every decodable file and export the files per host."""
    return _rewrite_and_export(
        spark, _files(spark, tables_dir), tables_dir, rules.BLANK_PROMOTIONS, "config_rewrite", export_dir
    )


def config_export_files(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the rewritten files and return them as they then lie on disk, to check an export.

    Without ``export_dir`` every run exports to a new folder, so that it holds this run's files alone.
    """
    export_dir = export_dir or job_path(spark, "config_export", tables_dir, f"files-{uuid.uuid4().hex}")
    files = _files(spark, tables_dir)
    rewritten = _rewrite_and_export(spark, files, tables_dir, rules.BLANK_PROMOTIONS, "config_export", export_dir)
    return read_exported_files(rewritten, export_dir)


def config_rewrite_full(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """The full printer-settings rewrite of every decodable file, exported per host."""
    return _rewrite_and_export(
        spark, _files(spark, tables_dir), tables_dir, rules.FULL_REWRITE, "config_rewrite_full", export_dir
    )


def rewrite_config_folder(
    spark: SparkSession,
    files_dir: str,
    export_dir: str | None = None,
    steps: Sequence[rules.Rule] = rules.BLANK_PROMOTIONS,
    pattern: str = "*",
) -> DataFrame:
    """Rewrite configuration files stored on disk, one file per host folder
    (``<files_dir>/host=<name>/``), and export the results per host to ``export_dir``.

    Files are read as bytes with the ``binaryFile`` source; undecodable ones are
    quarantined; the input folder is never written.
    """
    files = read_config_files(spark, files_dir, pattern).select("host", "content")
    return _rewrite_and_export(spark, files, files_dir, steps, "config_folder_rewrite", export_dir)


def config_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every decodable file; undecodable files go to quarantine."""
    files = _files(spark, tables_dir)
    quarantine_undecodable(files, job_path(spark, "config_decode", tables_dir, "quarantine"))
    return cfg.config_lines(files)


def config_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.encode_lines(_lines(spark, tables_dir))


def config_undecodable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.undecodable_files(_files(spark, tables_dir))


def config_line_endings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.line_endings(_files(spark, tables_dir))


def config_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.match_lines(_lines(spark, tables_dir))


def config_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.config_entries(_lines(spark, tables_dir))


def config_blank_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.blank_values(_lines(spark, tables_dir))


def config_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.config_diff(_lines(spark, tables_dir))


def config_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.key_inventory(_lines(spark, tables_dir))


def config_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals whose configuration differs from what most of the fleet has."""
    return cfg.config_drift(_files(spark, tables_dir))


def config_set_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.rewritten_lines(_files(spark, tables_dir), [lambda lines: rules.set_values(lines, SET_RULES)])


def config_shift_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.rewritten_lines(_files(spark, tables_dir), [rules.shift_values])


def config_insert_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.rewritten_lines(_files(spark, tables_dir), [rules.insert_defaults])


# ------------------------------------------------------------------ reference SQL
#
# DuckDB has no Windows-1251 decoder, so the SQL decodes byte by byte: the content's
# hex digits are cut into bytes and each byte is looked up in the code points below.

# Code point of each byte value 0-255 in Windows-1251 (0 for the undefined 0x98),
# from the standard cp1251 codec.
_CP1251_CODE_POINTS = "[" + ",".join(
    str(ord(bytes([b]).decode("cp1251"))) if b != 0x98 else "0" for b in range(256)
) + "]"

FILE_BYTES_SQL = "SELECT host, content, regexp_extract_all(hex(content), '..') AS b FROM config_files"

CONFIG_LINES_SQL = f"""
WITH files AS ({FILE_BYTES_SQL}),
texts AS (SELECT host, array_to_string(list_transform(b, lambda x: chr({_CP1251_CODE_POINTS}[('0x' || x)::INTEGER + 1])), '')
                 AS text
          FROM files WHERE NOT list_contains(b, '98')),
parts AS (SELECT host, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS p FROM texts),
numbered AS (SELECT host, p, unnest(range(1, len(p) + 1)) AS i FROM parts)
SELECT host, CAST(i AS INTEGER) AS line_no, p[i] AS line, i < len(p) AS has_eol
FROM numbered WHERE NOT (i = len(p) AND p[i] = '')
"""

CONFIG_DECODE_SQL = CONFIG_LINES_SQL

_BLANKABLE = "(strpos(line, '=') > 0 AND has_eol AND (suffix(line, '# АКЦИЯ #') OR suffix(line, 'АКЦИЯ')))"
_KEY = "substring(line, 1, strpos(line, '=') - 1)"

CONFIG_ENTRIES_SQL = f"""
SELECT host, line_no, {_KEY} AS key, substring(line, strpos(line, '=') + 1) AS value
FROM ({CONFIG_LINES_SQL}) WHERE strpos(line, '=') > 0
"""

CONFIG_MATCH_SQL = f"""
SELECT * FROM (
  SELECT host, line_no, line,
         starts_with(line, 'PrinterFeedText') OR starts_with(line, 'PrinteredFeedText')
           OR starts_with(line, 'PassDel') AS by_prefix,
         has_eol AND (suffix(line, '# АКЦИЯ #') OR suffix(line, 'АКЦИЯ')) AS by_suffix
  FROM ({CONFIG_LINES_SQL}))
WHERE by_prefix OR by_suffix
"""

CONFIG_BLANK_VALUES_SQL = f"""
SELECT host, line_no, CASE WHEN {_BLANKABLE} THEN {_KEY} || '=' ELSE line END AS line, has_eol,
       {_BLANKABLE} AS changed
FROM ({CONFIG_LINES_SQL})
"""

CONFIG_DIFF_SQL = f"""
SELECT host, line_no, line AS old_line, {_KEY} || '=' AS new_line
FROM ({CONFIG_LINES_SQL}) WHERE {_BLANKABLE} AND line <> {_KEY} || '='
"""

CONFIG_KEY_INVENTORY_SQL = f"""
SELECT key, count(DISTINCT host) AS hosts, count(*) AS lines, count(DISTINCT value) AS distinct_values
FROM ({CONFIG_ENTRIES_SQL}) GROUP BY key
"""

CONFIG_DRIFT_SQL = f"""
WITH e AS MATERIALIZED ({CONFIG_ENTRIES_SQL}), hosts AS (SELECT host FROM config_files EXCEPT SELECT host FROM ({FILE_BYTES_SQL}) WHERE list_contains(b, '98')),
lists AS (SELECT h.host, k.key, coalesce(list(value ORDER BY line_no) FILTER (line_no IS NOT NULL), []) AS found
          FROM hosts h CROSS JOIN (SELECT DISTINCT key FROM e) k LEFT JOIN e ON e.host = h.host AND e.key = k.key GROUP BY ALL),
usual AS (SELECT key, found AS usual FROM lists GROUP BY ALL HAVING 2 * count(*) > (SELECT count(*) FROM hosts))
SELECT host, key, found, usual FROM lists JOIN usual USING (key) WHERE found <> usual
"""

CONFIG_SET_VALUES_SQL = f"""
SELECT host, line_no,
       CASE WHEN strpos(line, '=') = 0 THEN line
            WHEN starts_with(line, 'PrinteredFeedText') THEN {_KEY} || '=2'
            WHEN starts_with(line, 'PrinterFeedText1') THEN {_KEY} || '=ЗАКАЗ ОНЛАЙН'
            WHEN starts_with(line, 'PrinterFeedText2') THEN {_KEY} || '=тел. 000-00-00'
            WHEN starts_with(line, 'PrinterFeedText3') THEN {_KEY} || '=shop.example'
            WHEN starts_with(line, 'PrinterFeedText4') THEN {_KEY} || '='
            WHEN starts_with(line, 'PrinterFeedText5') THEN {_KEY} || '='
            ELSE line END AS line,
       has_eol
FROM ({CONFIG_LINES_SQL})
"""

CONFIG_SHIFT_VALUES_SQL = f"""
WITH l AS ({CONFIG_LINES_SQL}),
m AS (SELECT host, line_no, {_KEY} AS key,
             lag(substring(line, strpos(line, '=') + 1)) OVER (PARTITION BY host ORDER BY line_no) AS prev
      FROM l WHERE strpos(line, '=') > 0 AND starts_with(line, 'PrinterFeedText'))
SELECT l.host, l.line_no, CASE WHEN m.prev IS NOT NULL THEN m.key || '=' || m.prev ELSE l.line END AS line, l.has_eol
FROM l LEFT JOIN m ON m.host = l.host AND m.line_no = l.line_no
"""

CONFIG_UNDECODABLE_FILES_SQL = f"""
SELECT host, CAST(octet_length(content) AS BIGINT) AS content_bytes,
       CAST(len(list_filter(b, lambda x: x = '98')) AS BIGINT) AS bad_bytes
FROM ({FILE_BYTES_SQL}) WHERE list_contains(b, '98')
"""

CONFIG_LINE_ENDINGS_SQL = f"""
SELECT host, content_bytes, crlf, lf - crlf AS lf_only, cr - crlf AS cr_only, ends_with_eol
FROM (SELECT host, CAST(octet_length(content) AS BIGINT) AS content_bytes,
             CAST(len(list_filter(range(1, len(b)), lambda i: b[i] = '0D' AND b[i + 1] = '0A')) AS BIGINT) AS crlf,
             CAST(len(list_filter(b, lambda x: x = '0A')) AS BIGINT) AS lf,
             CAST(len(list_filter(b, lambda x: x = '0D')) AS BIGINT) AS cr,
             coalesce(b[-1] IN ('0A', '0D'), false) AS ends_with_eol
      FROM ({FILE_BYTES_SQL}))
"""
