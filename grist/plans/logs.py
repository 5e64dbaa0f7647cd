"""Web-server access logs: parsing with a quarantine, per-host totals, hourly traffic and
the correlation between a host's request count and its bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grist.operators.aggregates import pearson
from grist.sources.tables import read_table

# host - - [time zone] "METHOD path HTTP/d.d" status bytes, and nothing before or after, not even a line end.
LOG_LINE = r'^(\S+) - - \[(\S+) ([+-][0-9]+)\] "[A-Z]+ \S+ HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)\z'


def _matches() -> F.Column:
    return F.coalesce(F.col("value").rlike(LOG_LINE), F.lit(False))


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """(hostname, number_of_bytes) of every line that follows the log grammar."""
    ok = lines.where(_matches())
    return ok.select(F.regexp_extract("value", LOG_LINE, 1).alias("hostname"),
                     F.regexp_extract("value", LOG_LINE, 4).try_cast("bigint").alias("number_of_bytes"))


def parse_access_logs_from(spark: SparkSession, tables: str) -> DataFrame:
    return parse_access_logs(read_table(spark, tables, "access_log"))


LOG_GRAMMAR_SQL = r"""'^(\S+) - - \[(\S+) ([+-][0-9]+)\] "[A-Z]+ \S+ HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)\z'"""

PARSED_LOG_LINES_SQL = f"""
SELECT regexp_extract(value, {LOG_GRAMMAR_SQL}, 1) AS hostname,
       CAST(regexp_extract(value, {LOG_GRAMMAR_SQL}, 4) AS BIGINT) AS number_of_bytes
FROM access_log WHERE regexp_matches(value, {LOG_GRAMMAR_SQL})
"""


def unparsed_log_lines(lines: DataFrame) -> DataFrame:
    """Every line the parser drops, unchanged, blank lines included."""
    return lines.where(~_matches()).select("value")


def unparsed_log_lines_from(spark: SparkSession, tables: str) -> DataFrame:
    return unparsed_log_lines(read_table(spark, tables, "access_log"))


UNPARSED_LOG_LINES_SQL = f"SELECT value FROM access_log WHERE NOT regexp_matches(value, {LOG_GRAMMAR_SQL})"


def write_parsed_logs(lines: DataFrame, output: str, quarantine: str) -> None:
    parse_access_logs(lines).write.mode("overwrite").parquet(output)
    unparsed_log_lines(lines).write.mode("overwrite").text(quarantine)


def host_request_totals(lines: DataFrame) -> DataFrame:
    parsed = parse_access_logs(lines)
    return parsed.groupBy("hostname").agg(F.count(F.lit(1)).alias("requests"),
                                          F.sum("number_of_bytes").alias("bytes"))


def host_request_totals_from(spark: SparkSession, tables: str) -> DataFrame:
    return host_request_totals(read_table(spark, tables, "access_log"))


HOST_REQUEST_TOTALS_SQL = f"""
SELECT hostname, count(*) AS requests, CAST(sum(number_of_bytes) AS BIGINT) AS bytes
FROM ({PARSED_LOG_LINES_SQL}) GROUP BY hostname
"""


def log_correlation(lines: DataFrame) -> DataFrame:
    """One row: r and r² between hosts' request counts and byte totals.

    Per-host totals are one grouped aggregate; the correlation is a global aggregate of
    centred sums, safe from overflow and cancellation.
    """
    totals = host_request_totals(lines)
    r = totals.agg(pearson(F.col("requests"), F.col("bytes")).alias("r"))
    return r.select("r", (F.col("r") * F.col("r")).alias("r2"))


def log_correlation_from(spark: SparkSession, tables: str) -> DataFrame:
    return log_correlation(read_table(spark, tables, "access_log"))


LOG_CORRELATION_SQL = f"""
SELECT CASE WHEN count(*) >= 2 AND var_pop(requests) > 0 AND var_pop(bytes) > 0 THEN corr(requests, bytes) END AS r,
       CASE WHEN count(*) >= 2 AND var_pop(requests) > 0 AND var_pop(bytes) > 0 THEN corr(requests, bytes) ^ 2 END AS r2
FROM ({HOST_REQUEST_TOTALS_SQL})
"""


def _timed_requests(lines: DataFrame) -> DataFrame:
    """(host, time, bytes) of every line that follows the log grammar, the time in UTC."""
    local = F.try_to_timestamp(F.regexp_extract("value", LOG_LINE, 2), F.lit("dd/MMM/yyyy:HH:mm:ss"))
    zone = F.regexp_extract("value", LOG_LINE, 3)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_s = sign * (F.substring(zone, 2, 2).try_cast("int") * 3600 + F.substring(zone, 4, 2).try_cast("int") * 60)
    return lines.where(_matches()).select(
        F.regexp_extract("value", LOG_LINE, 1).alias("host"), F.timestamp_seconds(F.unix_seconds(local) - offset_s).alias("time"),
        F.regexp_extract("value", LOG_LINE, 4).try_cast("bigint").alias("bytes"))


def host_visits(lines: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits per host: runs of requests with no pause of more than ``pause_minutes``.

    Requests within one time slot as long as the pause always belong together. So they are summed per slot
    first, and a busy host comes to the window with one row per slot, however many lines it has.
    """
    pause = 60 * pause_minutes
    slots = (_timed_requests(lines).where("time is not null").groupBy("host", F.floor(F.unix_seconds("time") / pause).alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")))
    order = Window.partitionBy("host").orderBy("slot")
    gap = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(order))
    return (slots.withColumn("gap", gap).withColumn("visit", F.sum((F.coalesce("gap", F.lit(0)) > pause).cast("int")).over(order))
            .groupBy("host", "visit").agg(F.min("first").alias("started"), F.max("last").alias("ended"),
                                          F.sum("n").alias("requests"), F.sum("b").alias("bytes")).drop("visit"))


def host_visits_from(spark: SparkSession, tables: str) -> DataFrame:
    return host_visits(read_table(spark, tables, "access_log"))


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Requests, bytes and distinct hosts per UTC hour.

    Per (hour, host) partial totals first, then per hour: the distinct-host count comes out
    of the second aggregate without holding any hour's host set in one task.
    """
    rows = _timed_requests(lines).select(F.date_trunc("hour", "time").alias("hour"), "host", "bytes")
    per_host = rows.where(F.col("hour").isNotNull()).groupBy("hour", "host") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"))
    return per_host.groupBy("hour").agg(F.sum("n").alias("requests"), F.sum("b").alias("bytes"),
                                        F.count(F.lit(1)).alias("hosts"))


def hourly_traffic_from(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_traffic(read_table(spark, tables, "access_log"))


HOURLY_TRAFFIC_SQL = f"""
WITH p AS (
  SELECT regexp_extract(value, {LOG_GRAMMAR_SQL}, 1) AS host,
         CAST(regexp_extract(value, {LOG_GRAMMAR_SQL}, 4) AS BIGINT) AS bytes,
         strptime(regexp_extract(value, {LOG_GRAMMAR_SQL}, 2) || ' ' || regexp_extract(value, {LOG_GRAMMAR_SQL}, 3),
                  '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM access_log WHERE regexp_matches(value, {LOG_GRAMMAR_SQL}))
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(DISTINCT host) AS hosts
FROM p GROUP BY 1
"""

HOST_VISITS_SQL = f"""
WITH p AS (
  SELECT regexp_extract(value, {LOG_GRAMMAR_SQL}, 1) AS host, CAST(regexp_extract(value, {LOG_GRAMMAR_SQL}, 4) AS BIGINT) AS bytes,
         strptime(regexp_extract(value, {LOG_GRAMMAR_SQL}, 2) || ' ' || regexp_extract(value, {LOG_GRAMMAR_SQL}, 3),
                  '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS ts
  FROM access_log WHERE regexp_matches(value, {LOG_GRAMMAR_SQL})),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTE AS fresh FROM p),
v AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY host ORDER BY ts) AS visit FROM g)
SELECT host, min(ts) AS started, max(ts) AS ended, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""
