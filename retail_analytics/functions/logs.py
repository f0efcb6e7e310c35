"""Parsing of gateway access log lines.

A parsed request has two fields:

* ``ip``: the text before the first U+0020 space, unvalidated;
* ``user_agent``: the last whitespace-separated token once the line's last five
  characters are cut off. With the usual trailing ``"-"`` field after the agent this is
  the agent's last word; without it the cut eats into the agent.

A line is valid when it contains a space and at least two tokens survive the cut.
Whitespace is Unicode whitespace (U+00A0 included), hence the ``(?U)`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIM = 5  # characters cut from the end of each line before taking the last token
# Matched against the reversed cut text: optional trailing whitespace, the last token,
# whitespace and one more non-space. Anchored at the start, so only the end of the line
# is ever examined, however long its path is.
_LAST_TOKEN_REVERSED = r"(?U)^\s*(\S+)\s+\S"
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"  # English month abbreviations
_LOG_TIME = r"^\d{2}/(?:" + MONTHS.replace(" ", "|") + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z"


def cut_line(line: Column, trim: int = TRIM) -> Column:
    return F.substring(line, F.lit(1), F.greatest(F.length(line) - trim, F.lit(0)))


def last_token(line: Column, trim: int = TRIM) -> Column:
    """The user agent token, or the empty string when fewer than two tokens survive the
    cut. (Empty rather than NULL: a NULL-if-empty wrapper would repeat the pattern in
    every expression that tests it.)"""
    return F.reverse(F.regexp_extract(F.reverse(cut_line(line, trim)), _LAST_TOKEN_REVERSED, 1))


def request_fields(line: Column, token: Column) -> dict[str, Column]:
    """``ip``, ``user_agent`` and ``valid`` of a log line given its ``last_token``;
    NULL fields when invalid. Pass the token as a computed column so the regular
    expression runs once per line."""
    valid = F.coalesce((F.instr(line, " ") > 0) & (token != ""), F.lit(False))
    return {
        "ip": F.when(valid, F.substring_index(line, " ", 1)),
        "user_agent": F.when(valid, token),
        "valid": valid,
    }


def logged_time_text(line: Column) -> Column:
    """The text between the first ``[`` and the next ``]``."""
    return F.regexp_extract(line, r"\[([^\]]*)\]", 1)


def logged_time_utc(text: Column) -> Column:
    """A ``logged_time_text`` converted to UTC, or NULL when malformed.

    The text must be exactly ``dd/Mon/yyyy:HH:MM:SS +hhmm``, a fixed-width form, so
    after one shape test the fields are read by position. The wall time is built
    without a zone and the offset subtracted, so the result does not depend on the
    session time zone.
    """

    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    month = (F.instr(F.lit(MONTHS), F.substring(text, 4, 3)) + 3) / 4
    wall = F.try_make_timestamp_ntz(
        num(8, 4), month.cast("int"), num(1, 2), num(13, 2), num(16, 2), num(19, 2).cast("decimal(8,6)")
    )
    offset = F.when(F.substring(text, 22, 1) == "-", -1).otherwise(1) * (num(23, 2) * 60 + num(25, 2))
    return F.when(text.rlike(_LOG_TIME), F.timestamp_add("MINUTE", -offset, wall))


def hour_start(ts: Column) -> Column:
    """The start of the hour of a ``timestamp_ntz``, without passing through a zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


# A whole line of the combined log format; anything may follow after a space.
COMBINED_LINE = (
    r"(?s)^[^ ]+ [^ ]+ [^ ]+ "
    r"\[[^ ]{18}[0-5][0-9] [+-](?:(?:0[0-9]|1[0-3])[0-5][0-9]|1400)\] "
    r'"[^"]*" [0-9]{3} (?:-|[0-9]{1,18}) "[^"]*" "[^"]*"(?: .*)?\z'
)


def combined_parts(line: Column) -> Column:
    """The line cut at its first five spaces: address, ident, user, the two halves of the
    time, and the rest. NULL unless the line has the combined format."""
    return F.when(line.rlike(COMBINED_LINE), F.split(line, " ", 6))


def combined_time(head: Column) -> Column:
    """The logged time of ``combined_parts``, as ``logged_time_utc`` takes it."""
    return F.concat(F.substring(head[3], 2, 20), F.lit(" "), F.substring(head[4], 1, 5))


def combined_fields(head: Column, time: Column, tail: Column) -> dict[str, Column]:
    """The fields of a request from its ``combined_parts``, ``combined_time`` and their rest cut at the quotes."""
    request = tail[1]
    spaced = F.length(request) - F.length(F.replace(request, F.lit(" "), F.lit(""))) >= 2
    numbers = F.split(tail[2], " ")
    return {
        "ip": head[0],
        "user_name": head[2],
        "requested_at": logged_time_utc(time),
        "method": F.when(spaced, F.substring_index(request, " ", 1)),
        "path": F.when(spaced, F.regexp_extract(request, r"(?s)^[^ ]* (.*) [^ ]*\z", 1)),
        "status": numbers[1].cast("int"),
        "bytes": F.when(numbers[2] != "-", numbers[2]).cast("bigint"),
        "referer": tail[3],
        "user_agent": tail[5],
    }
