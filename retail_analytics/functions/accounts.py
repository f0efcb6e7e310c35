"""Account lists in passwd format (``name:x:uid:gid:gecos:home:shell``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_BLOCK_ACCOUNT = "cblock"  # the account that marks a control-block terminal


def split_accounts(content: Column) -> Column:
    """The LF-separated pieces of an account list; number them with ``number_accounts``."""
    return F.split(content, "\n", -1)


def number_accounts(parts: Column) -> Column:
    """Numbered lines from ``split_accounts`` pieces held in a column: blank lines
    count, a CR before the LF is dropped, and an empty piece after the final LF is not
    a line. The pieces must be a column, since the lambda reads their size."""
    n = F.size(parts)
    numbered = F.transform(
        parts,
        lambda piece, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            F.when(piece.endswith("\r"), F.substring(piece, F.lit(1), F.length(piece) - 1))
            .otherwise(piece)
            .alias("line"),
        ),
    )
    return F.when(F.element_at(parts, -1) == "", F.slice(numbered, 1, n - 1)).otherwise(numbered)


def account_name(line: Column) -> Column:
    """First token (Unicode whitespace) of the text before the first ``:``; NULL when
    that text is empty or blank. ``'guest user:x'`` gives ``guest``."""
    token = F.regexp_extract(F.substring_index(line, ":", 1), r"(?U)\S+", 0)
    return F.when(token != "", token)
