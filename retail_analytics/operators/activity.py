"""How clients use the gateways over time: visits, silences, unusual hours, distinct clients.

All of these fold the log into one row per key and short stretch of time before anything is put
in order. So a busy address or gateway leaves at most a few rows an hour, however many
requests it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions.logs import hour_start
from retail_analytics.operators.logs import combined_requests

PAUSE_MINUTES = 30  # the longest pause within a visit
WEEKS = 4  # that make up the usual number of requests
SPANS = (1, 7, 30)  # days
SKETCH_BITS = 13  # of a daily sketch of addresses; standard error about 1 %


def _folded(log: DataFrame, *keys: F.Column | str) -> DataFrame:
    """First and last request, and their number, per key. Lines that do not parse leave after folding, so that each is parsed once."""
    folded = combined_requests(log).groupBy(*keys).agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count("requested_at").alias("requests"),
    )
    return folded.filter(F.col("requests") > 0)


def client_visits(log: DataFrame) -> DataFrame:
    """The requests of each address, cut into visits at pauses of more than half an hour."""
    at = F.col("requested_at")
    # Requests of one half-hour always belong to one visit.
    parts = _folded(log, "ip", hour_start(at).alias("hour"), (F.minute(at) >= PAUSE_MINUTES).alias("half"))
    in_order = Window.partitionBy("ip").orderBy("first")
    begins = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    visits = parts.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return visits.groupBy("ip", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("requests").alias("requests"),
    ).drop("visit")


def hours_by_gateway(log: DataFrame) -> DataFrame:
    """The first and last request of every log file in every hour that has one."""
    return _folded(log, "log_file", hour_start(F.col("requested_at")).alias("hour"))


def gateway_silences(hours: DataFrame) -> DataFrame:
    """Stretches of over an hour without a request, from ``hours_by_gateway``.

    A log file that ends over an hour before the latest request of all is still silent.
    """
    hour = F.make_dt_interval(hours=F.lit(1))
    until = F.lead("first").over(Window.partitionBy("log_file").orderBy("hour"))
    stretches = hours.select("log_file", F.col("last").alias("silent_from"), until.alias("silent_until"))
    latest = hours.agg(F.max("last")).scalar()
    return stretches.filter(F.coalesce("silent_until", latest) > F.col("silent_from") + hour)


def unusual_hours(hours: DataFrame) -> DataFrame:
    """Hours with over twice or under half their usual requests, from ``requests`` per ``hour``.

    Usual is the mean of the same hour in the four weeks before. Each hour is counted towards its
    own row and those of the weeks after, so hours without requests need no rows of their own.
    """
    bounds = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    later = hours.select("hour", "requests", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("weeks"))
    later = later.withColumn("hour_start", F.col("hour") + F.make_dt_interval(days=7 * F.col("weeks")))
    compared = later.groupBy("hour_start").agg(
        F.sum(F.when(F.col("weeks") == 0, F.col("requests")).otherwise(0)).alias("requests"),
        (F.sum(F.when(F.col("weeks") > 0, F.col("requests")).otherwise(0)) / WEEKS).alias("usual"),
    )
    known = F.col("hour_start") >= bounds.select(F.col("first") + F.make_dt_interval(days=F.lit(7 * WEEKS))).scalar()
    ended = F.col("hour_start") > bounds.select("last").scalar()
    odd = (F.col("requests") > 2 * F.col("usual")) | (2 * F.col("requests") < F.col("usual"))
    return compared.filter(known & ~ended & odd)


def daily_clients(log: DataFrame) -> DataFrame:
    """Per UTC day the number of requests and a sketch of their addresses. Sketches can be merged."""
    requests = combined_requests(log).groupBy(F.to_date("requested_at").alias("day"))
    found = requests.agg(F.count("requested_at").alias("requests"), F.hll_sketch_agg("ip", F.lit(SKETCH_BITS)).alias("clients"))
    return found.filter(F.col("requests") > 0)


def active_clients(summaries: DataFrame) -> DataFrame:
    """Requests of each day, and about how many addresses the day and the weeks up to it had.

    ``summaries`` holds rows of ``daily_clients``, several a day if its lines came in several logs.
    """
    days = summaries.groupBy("day").agg(F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"))
    every = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
    every = every.select(F.explode(F.sequence("first", "last")).alias("day"))
    ahead = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1))).alias("ahead"))
    counts = ahead.groupBy(F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("requests"))).alias("requests"),
        *[F.hll_union_agg(F.when(F.col("ahead") < n, F.col("clients"))).alias(f"last_{n}") for n in SPANS],
    )
    names = [f"clients_{n}_day" if n == 1 else f"clients_{n}_days" for n in SPANS]
    return every.join(counts, "day", "left").select(
        "day", F.coalesce("requests", F.lit(0)).alias("requests"),
        *[F.coalesce(F.hll_sketch_estimate(f"last_{n}"), F.lit(0)).alias(name) for n, name in zip(SPANS, names)],
    )
