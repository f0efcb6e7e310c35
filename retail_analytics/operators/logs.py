"""Access log analysis: requests, distinct clients and browsers, rejects, top clients.

Every operator takes a DataFrame with a ``line`` column (and ``log_file`` where the
result is per file) and counts every row as a request, blank, garbage and repeated
lines included. Lines that do not parse go to the rejects, not into the address or
browser figures. All aggregates are built-in and partially aggregated map-side, so a
hot client address or a hot log file does not funnel into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.logs import (
    combined_fields, combined_parts, combined_time, hour_start, last_token, logged_time_text, logged_time_utc,
    request_fields,
)

_TOKEN = "_last_token"


def parse_requests(log: DataFrame) -> DataFrame:
    """Each line with its ``ip``, ``user_agent`` and ``valid`` flag; NULLs when invalid.

    The token is its own projection so its regular expression runs once per line;
    the optimizer keeps a non-trivial expression that is used several times in a
    separate projection rather than copying it.
    """
    tokens = log.withColumn(_TOKEN, last_token(F.col("line")))
    return tokens.withColumns(request_fields(F.col("line"), F.col(_TOKEN))).drop(_TOKEN)


def valid_requests(log: DataFrame) -> DataFrame:
    return parse_requests(log).filter("valid")


def log_rejects(log: DataFrame) -> DataFrame:
    """Lines that cannot be parsed into an address and a browser token."""
    return parse_requests(log).filter(~F.col("valid")).select("log_file", "line")


def _summary_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("distinct_addresses"),
        F.count_distinct("user_agent").alias("distinct_browsers"),
    ]


def log_summary(log: DataFrame) -> DataFrame:
    """One row: all requests, distinct addresses and distinct browsers of valid lines.
    An empty log gives one row of zeros."""
    return parse_requests(log).agg(*_summary_aggs())


def summary_parts(log: DataFrame, with_rejects: bool = True) -> DataFrame:
    """The log folded into ``(part, log_file, value, n)`` rows in one pass.

    Every line adds to the ``requests`` count of its file; a valid line adds its
    address (``addresses``) and browser token (``browsers``); an invalid line adds its
    text (``rejects``). Rows are grouped, so repeats collapse map-side into counts and
    the result holds each distinct address, browser and rejected line once per file.
    ``summary_from_parts`` and ``rejects_from_parts`` read the figures back.
    """
    parsed = parse_requests(log)
    entries = [
        F.struct(F.lit("requests").alias("part"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("addresses").alias("part"), F.col("ip").alias("value")),
        F.struct(F.lit("browsers").alias("part"), F.col("user_agent").alias("value")),
    ]
    if with_rejects:
        entries.append(
            F.struct(F.lit("rejects").alias("part"), F.when(~F.col("valid"), F.col("line")).alias("value"))
        )
    kept = F.filter(F.array(*entries), lambda x: (x["part"] == "requests") | x["value"].isNotNull())
    rows = parsed.select("log_file", F.inline(kept))
    return rows.groupBy("part", "log_file", "value").agg(F.count(F.lit(1)).alias("n"))


def summary_from_parts(parts: DataFrame) -> DataFrame:
    """The one-row log summary from ``summary_parts`` rows (of one or many batches)."""
    return parts.agg(
        F.coalesce(F.sum(F.when(F.col("part") == "requests", F.col("n"))), F.lit(0)).cast("bigint").alias("requests"),
        F.count_distinct(F.when(F.col("part") == "addresses", F.col("value"))).alias("distinct_addresses"),
        F.count_distinct(F.when(F.col("part") == "browsers", F.col("value"))).alias("distinct_browsers"),
    )


def rejects_from_parts(parts: DataFrame) -> DataFrame:
    """Rejected lines with the number of times each occurs in its file."""
    return parts.filter(F.col("part") == "rejects").select(
        "log_file", F.col("value").alias("line"), F.col("n").alias("copies")
    )


def log_summary_by_file(log: DataFrame) -> DataFrame:
    return parse_requests(log).groupBy("log_file").agg(*_summary_aggs())


def _valid_counts(log: DataFrame, key: str) -> DataFrame:
    """Valid lines per ``key``. Invalid lines fall into the NULL group, whose count of
    non-NULL keys is 0; dropping it after the aggregate, on that count, keeps the
    filter from being pushed below the parse, where it would run the pattern again."""
    counts = parse_requests(log).groupBy(key).agg(F.count(key).alias("requests"))
    return counts.filter(F.col("requests") > 0)


def log_browsers(log: DataFrame) -> DataFrame:
    return _valid_counts(log, "user_agent").select("user_agent")


def requests_by_browser(log: DataFrame) -> DataFrame:
    return _valid_counts(log, "user_agent")


def requests_by_address(log: DataFrame) -> DataFrame:
    return _valid_counts(log, "ip")


def top_addresses(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses, ties by address, ranked 1..k.

    The ordered limit runs as a per-partition top-k followed by one merge of at most
    k rows per partition, so only those rows ever meet in one task.
    """
    top = requests_by_address(log).orderBy(F.col("requests").desc(), F.col("ip").asc()).limit(k)
    # At most k rows remain; number them in the same order from one sorted array.
    ordered = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("requests")).alias("order"), "ip", "requests"))).alias("top")
    )
    ranked = ordered.select(F.posexplode("top").alias("pos", "row"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "row.ip", "row.requests")


def rejects_by_file(log: DataFrame) -> DataFrame:
    return (
        parse_requests(log)
        .groupBy("log_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).cast("bigint").alias("rejects"))
    )


def distinct_counts_approx(log: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Exact request count with HyperLogLog++ estimates of distinct addresses and
    browsers; ``rsd`` is the relative standard deviation of the estimates."""
    return parse_requests(log).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).alias("approx_addresses"),
        F.approx_count_distinct("user_agent", rsd).alias("approx_browsers"),
    )


def logged_hours(log: DataFrame) -> DataFrame:
    """``hour_start`` (UTC) of every valid line; NULL when its logged time is malformed.

    One projection per step, so each parsed value is computed once. Callers drop the
    NULL hour after aggregating: a filter here would be pushed below the projections
    and repeat the parsing inside it.
    """
    texts = valid_requests(log).select(logged_time_text(F.col("line")).alias("logged"))
    times = texts.select(logged_time_utc(F.col("logged")).alias("logged_utc"))
    return times.select(hour_start(F.col("logged_utc")).alias("hour_start"))


def requests_per_hour(log: DataFrame) -> DataFrame:
    """Valid requests per UTC hour of their logged time."""
    counts = logged_hours(log).groupBy("hour_start").agg(F.count("hour_start").alias("requests"))
    # The NULL hour counts 0 requests; filtering on the count is not pushed down.
    return counts.filter(F.col("requests") > 0)


def combined_requests(log: DataFrame) -> DataFrame:
    """Every line with the fields of the combined log format in their own columns.

    ``requested_at`` (UTC) is NULL exactly for the lines that do not have the format or
    name a time that does not exist.
    """
    heads = log.withColumn("_head", combined_parts(F.col("line")))
    cut = heads.withColumns({"_time": combined_time(F.col("_head")), "_tail": F.split(F.col("_head")[5], '"', 7)})
    fields = combined_fields(F.col("_head"), F.col("_time"), F.col("_tail"))
    return cut.withColumns(fields).drop("_head", "_time", "_tail")
