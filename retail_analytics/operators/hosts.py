"""Terminal classification from account lists, and the per-terminal fleet report.

An account list is one row per host, ``(host, content)``. Classification looks at the
host's own row only (``exists`` over its lines), so it needs no shuffle; the distinct
account names are a grouped aggregate on (host, name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions import configs as rules
from retail_analytics.functions.accounts import CONTROL_BLOCK_ACCOUNT, account_name, number_accounts, split_accounts
from retail_analytics.functions.charset import has_undefined_byte
from retail_analytics.operators.configs import with_lines


def _numbered_accounts(accounts: DataFrame) -> DataFrame:
    """``(host, lines)``; the pieces are a column before they are numbered."""
    pieces = accounts.select("host", split_accounts(F.col("content")).alias("parts"))
    return pieces.select("host", number_accounts(F.col("parts")).alias("lines"))


def account_lines(accounts: DataFrame) -> DataFrame:
    """``(host, line_no, line)`` for every line of every account list."""
    return _numbered_accounts(accounts).select("host", F.inline("lines"))


def host_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct account names per host with the line that first gives each."""
    return (
        account_lines(accounts)
        .select("host", account_name(F.col("line")).alias("name"), "line_no")
        .filter(F.col("name").isNotNull())
        .groupBy("host", "name")
        .agg(F.min("line_no").cast("int").alias("first_line"))
    )


def host_type(accounts: DataFrame, marker: str = CONTROL_BLOCK_ACCOUNT) -> DataFrame:
    """1 when the host has an account named exactly ``marker``, else 0."""
    has_marker = F.exists(F.col("lines"), lambda x: account_name(x["line"]) == marker)
    return _numbered_accounts(accounts).select("host", F.coalesce(has_marker, F.lit(False)).cast("int").alias("ksa_type"))


def host_fleet_report(
    files: DataFrame,
    accounts: DataFrame,
    suffixes: Sequence[str] = rules.PROMO_SUFFIXES,
) -> DataFrame:
    """One status row per host found in either input.

    ``ksa_type`` comes from the account list (NULL without one); ``decodable``,
    ``lines_blanked`` and ``needs_defaults`` from the config file (NULL without one, and
    the last two NULL for an undecodable file). One shuffle: the outer join by host.
    """
    decodable = F.col("decodable")
    lines = F.col("lines")
    blanked = F.size(F.filter(lines, lambda x: rules.is_blankable(x["line"], x["has_eol"], suffixes)))
    config_side = with_lines(files, (~has_undefined_byte(F.col("content"))).alias("decodable")).select(
        "host",
        F.lit(True).alias("has_config"),
        "decodable",
        F.when(decodable, blanked).cast("int").alias("lines_blanked"),
        F.when(decodable, rules.needs_defaults(lines)).alias("needs_defaults"),
    )
    return (
        host_type(accounts)
        .join(config_side, "host", "full")
        .select(
            "host",
            "ksa_type",
            F.coalesce(F.col("has_config"), F.lit(False)).alias("has_config"),
            "decodable",
            "lines_blanked",
            "needs_defaults",
        )
    )
