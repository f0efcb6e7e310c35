"""Fleet-wide operators over terminal configuration files.

Input is a DataFrame of files, ``(host, content binary)``, one row per host. Files are
decoded into line arrays inside their own row (see ``functions.configs``), so decoding,
rule chains and re-encoding need no grouping. Before decoding, files are hash-spread by
host over the cluster's task slots (``spread``), one shuffle of a small table; the other
shuffles are the fleet-wide aggregates (key inventory) and re-assembling free-standing
line rows by host.

Files holding byte 0x98 are not Windows-1251; they yield no lines and are listed by
``undecodable_files`` for quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions import configs as rules
from retail_analytics.functions.charset import decode_cp1251, encode_cp1251, has_undefined_byte, undefined_byte_count


def undecodable_files(files: DataFrame) -> DataFrame:
    """Files that are not valid Windows-1251, with their size and bad-byte count."""
    return files.filter(has_undefined_byte(F.col("content"))).select(
        "host",
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        undefined_byte_count(F.col("content")).cast("bigint").alias("bad_bytes"),
    )


def decodable_files(files: DataFrame) -> DataFrame:
    return files.filter(~has_undefined_byte(F.col("content")))


def spread(files: DataFrame) -> DataFrame:
    """Files hash-spread by host over ``spark.sql.shuffle.partitions`` tasks.

    Per-file array work is CPU-heavy while the table is small, and a fleet's files may
    sit in a handful of Parquet row groups; the explicit count keeps adaptive execution
    from merging the partitions back into a few tasks.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "host")


def with_lines(files: DataFrame, *keep: str | Column) -> DataFrame:
    """Decode and split each file in one projection, number its lines in the next, so
    numbering reads the pieces as a column. Undecodable files get NULL lines."""
    decodable = ~has_undefined_byte(F.col("content"))
    pieces = spread(files).select(
        "host", *keep, F.when(decodable, rules.split_text(decode_cp1251(F.col("content")))).alias("parts")
    )
    names = [c for c in pieces.columns if c != "parts"]
    return pieces.select(*names, rules.number_lines(F.col("parts")).alias("lines"))


def apply_rules(df: DataFrame, steps: Sequence[rules.Rule]) -> DataFrame:
    """Apply each rule to the ``lines`` column in its own projection. A rule that reads
    its input twice then reads a column, not a copy of every earlier step."""
    others = [c for c in df.columns if c != "lines"]
    for step in steps:
        df = df.select(*others, step(F.col("lines")).alias("lines"))
    return df


def file_lines(files: DataFrame) -> DataFrame:
    """``(host, lines)``: each decodable file as an array of numbered lines."""
    return with_lines(decodable_files(files))


def explode_lines(file_lines_df: DataFrame) -> DataFrame:
    """``(host, lines)`` to one row per line: ``(host, line_no, line, has_eol)``."""
    return file_lines_df.select("host", F.inline("lines"))


def config_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of every decodable file, one row per line.

    The same split as ``functions.configs.number_lines``, exploded with ``posexplode``
    so that no per-line struct has to be built first.
    """
    parts = decodable_files(files).select(
        "host", F.split(decode_cp1251(F.col("content")), rules.LINE_BREAK, -1).alias("parts")
    )
    pieces = parts.select("host", F.posexplode("parts").alias("pos", "line"), F.size("parts").alias("n"))
    return pieces.filter((F.col("pos") < F.col("n") - 1) | (F.col("line") != "")).select(
        "host",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        (F.col("pos") < F.col("n") - 1).alias("has_eol"),
    )


def line_endings(files: DataFrame) -> DataFrame:
    """Per file, over the raw bytes: CR LF pairs, lone LF, lone CR, final line end."""
    raw = F.decode("content", "ISO-8859-1")

    def count(s: str) -> Column:
        return (F.length(raw) - F.length(F.replace(raw, F.lit(s), F.lit("")))) / len(s)

    crlf = count("\r\n")
    return files.select(
        "host",
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        crlf.cast("bigint").alias("crlf"),
        (count("\n") - crlf).cast("bigint").alias("lf_only"),
        (count("\r") - crlf).cast("bigint").alias("cr_only"),
        F.coalesce(F.substring(raw, -1, 1).isin("\n", "\r"), F.lit(False)).alias("ends_with_eol"),
    )


def _encoded(df: DataFrame, *keep: str) -> DataFrame:
    """Encode the ``text`` column as Windows-1251 ``content``.

    The text is its own projection: the encoder reads it twice (check, then encode),
    and the rule chain that produced it must not run twice.
    """
    return df.select(*keep, encode_cp1251(F.col("text"), F.col("host")).alias("content"))


def rewrite_files(files: DataFrame, steps: Sequence[rules.Rule]) -> DataFrame:
    """``(host, content)`` of every decodable file after the rules ``steps``,
    re-encoded as Windows-1251 with CR LF line ends."""
    texts = apply_rules(file_lines(files), steps).select("host", rules.join_lines(F.col("lines")).alias("text"))
    return _encoded(texts, "host")


def rewrite_or_reject(files: DataFrame, steps: Sequence[rules.Rule], keep: Sequence[str] = ()) -> DataFrame:
    """Every file once: ``(host, content, content_bytes, bad_bytes)``, where ``content``
    is the rewritten file for a decodable one and NULL for one holding byte 0x98. The
    columns ``keep`` of ``files`` follow.
    ``rewritten_files`` and ``rejected_files`` split it."""
    sized = with_lines(
        files,
        *keep,
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        undefined_byte_count(F.col("content")).cast("bigint").alias("bad_bytes"),
    )
    texts = apply_rules(sized, steps).select(
        "host", *keep, "content_bytes", "bad_bytes", rules.join_lines(F.col("lines")).alias("text")
    )
    encoded = _encoded(texts, "host", *keep, "content_bytes", "bad_bytes")
    return encoded.select("host", "content", "content_bytes", "bad_bytes", *keep)


def rewritten_files(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("bad_bytes") == 0).select("host", "content")


def rejected_files(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("bad_bytes") > 0).select("host", "content_bytes", "bad_bytes")


def blank_promotions(files: DataFrame, suffixes: Sequence[str] = rules.PROMO_SUFFIXES) -> DataFrame:
    """The promotion-blanking rewrite of every decodable file."""
    return rewrite_files(files, [lambda lines: rules.blank_values(lines, suffixes)])


def full_rewrite(files: DataFrame) -> DataFrame:
    """The full printer-settings rewrite of every decodable file."""
    return rewrite_files(files, rules.FULL_REWRITE)


def rewritten_lines(files: DataFrame, steps: Sequence[rules.Rule]) -> DataFrame:
    """One row per line after the rules ``steps``."""
    return explode_lines(apply_rules(file_lines(files), steps))


def encode_lines(lines: DataFrame) -> DataFrame:
    """Free-standing line rows ``(host, line_no, line, has_eol)`` back to one file per
    host. Lines are grouped by host (one file's worth per group) and ordered by number."""
    files = lines.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("line_no", "line", "has_eol"))).alias("lines"))
    return _encoded(files.select("host", rules.join_lines(F.col("lines")).alias("text")), "host")


def config_entries(lines: DataFrame) -> DataFrame:
    """Entry lines split at the first ``=`` into key and value."""
    return lines.filter(rules.has_entry(F.col("line"))).select(
        "host", "line_no",
        rules.entry_key(F.col("line")).alias("key"),
        rules.entry_value(F.col("line")).alias("value"),
    )


def match_lines(
    lines: DataFrame,
    prefixes: Sequence[str] = rules.MATCH_PREFIXES,
    suffixes: Sequence[str] = rules.PROMO_SUFFIXES,
) -> DataFrame:
    """Lines starting with a prefix, or ended and ending with a suffix."""
    by_prefix = rules.starts_with_any(F.col("line"), prefixes)
    by_suffix = rules.ends_with_any(F.col("line"), suffixes) & F.col("has_eol")
    return (
        lines.select("host", "line_no", "line", by_prefix.alias("by_prefix"), by_suffix.alias("by_suffix"))
        .filter(F.col("by_prefix") | F.col("by_suffix"))
    )


def blank_values(lines: DataFrame, suffixes: Sequence[str] = rules.PROMO_SUFFIXES) -> DataFrame:
    """Every line after promotion blanking, with ``changed`` marking blanked lines."""
    blankable = rules.is_blankable(F.col("line"), F.col("has_eol"), suffixes)
    return lines.select(
        "host", "line_no",
        rules.blank_line(F.col("line"), F.col("has_eol"), suffixes).alias("line"),
        "has_eol",
        blankable.alias("changed"),
    )


def config_diff(lines: DataFrame, suffixes: Sequence[str] = rules.PROMO_SUFFIXES) -> DataFrame:
    """Lines whose text the promotion blanking changes, old and new."""
    new_line = rules.blank_line(F.col("line"), F.col("has_eol"), suffixes)
    return (
        lines.select("host", "line_no", F.col("line").alias("old_line"), new_line.alias("new_line"))
        .filter(F.col("old_line") != F.col("new_line"))
    )


def key_inventory(lines: DataFrame) -> DataFrame:
    """Per key: hosts setting it, lines, and distinct values (empty included)."""
    return (
        config_entries(lines)
        .groupBy("key")
        .agg(
            F.count_distinct("host").alias("hosts"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )


def config_drift(files: DataFrame) -> DataFrame:
    """Keys whose values in a host's file are not those that over half of all decodable files have.

    A key's values are a list in line order, empty where the key is missing. ``found`` is the host's
    list, ``usual`` that of most files; keys without such a list yield nothing.
    """
    hosts = decodable_files(files).select("host")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    held = config_entries(config_lines(files)).groupBy("host", "key").agg(in_order["value"].alias("found"))
    most = lambda count: 2 * count > hosts.agg(F.count(F.lit(1))).scalar()
    lists = held.groupBy("key", "found").agg(F.count(F.lit(1)).alias("files"))
    common = lists.filter(most(F.col("files"))).select("key", F.col("found").alias("usual"))
    rare = lists.groupBy("key").agg(F.sum("files").alias("files")).filter(
        most(hosts.agg(F.count(F.lit(1))).scalar() - F.col("files"))).select("key", F.array().cast("array<string>").alias("usual"))
    different = held.join(common.unionByName(rare), "key").filter(F.col("found") != F.col("usual"))

    # Over half of the files hold each common key, so there are at most twice as many as keys in a file.
    expected = common.agg(F.collect_list("key")).scalar()
    keys = hosts.join(held.groupBy("host").agg(F.collect_list("key").alias("keys")), "host", "left")
    lacking = F.array_except(expected, F.coalesce("keys", F.array().cast("array<string>")))
    missing = keys.select("host", F.explode(lacking).alias("key")).join(common, "key")
    return different.select("host", "key", "found", "usual").unionByName(
        missing.select("host", "key", F.array().cast("array<string>").alias("found"), "usual"))
