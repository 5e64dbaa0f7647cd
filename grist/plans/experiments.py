"""A/B test of a search feature: arms, usage tables, test p-values, binned summaries and
deterministic hold-out splits of the users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators.stats import chi_square_2x2, mann_whitney
from grist.sources.tables import read_table

SEGMENTS = ("all", "instructors")
ARMS = ("control", "treatment")


def arm(uid: Column) -> Column:
    """Odd ids saw the new search; parity by non-negative remainder, so -3 is odd."""
    return F.when(F.pmod(uid, F.lit(2)) == 1, F.lit("treatment")).otherwise(F.lit("control"))


def with_segments(users: DataFrame) -> DataFrame:
    """One row per (user, segment): every user is in `all`, instructors also in `instructors`."""
    seg = F.array(F.lit("all"), F.when(F.col("is_instructor"), F.lit("instructors")))
    return (users.withColumn("segment", F.explode(seg)).where(F.col("segment").isNotNull())
            .withColumn("arm", arm(F.col("uid"))))


def search_usage_table(users: DataFrame) -> DataFrame:
    """(segment, arm, users, used, not_used), four rows always, empty arms as zeros.

    All twelve counts come from one pass of conditional counts and are then unpivoted.
    """
    cells = []
    for seg in SEGMENTS:
        in_seg = F.lit(True) if seg == "all" else F.coalesce(F.col("is_instructor"), F.lit(False))
        for a in ARMS:
            here = in_seg & (arm(F.col("uid")) == a)
            cells += [F.count_if(here).alias(f"{seg}|{a}|users"),
                      F.count_if(here & (F.col("search_count") > 0)).alias(f"{seg}|{a}|used"),
                      F.count_if(here & (F.col("search_count") < 1)).alias(f"{seg}|{a}|not_used")]
    wide = users.agg(*cells)
    stack = ", ".join(f"'{s}', '{a}', `{s}|{a}|users`, `{s}|{a}|used`, `{s}|{a}|not_used`"
                      for s in SEGMENTS for a in ARMS)
    return wide.selectExpr(f"stack({len(SEGMENTS) * len(ARMS)}, {stack}) AS (segment, arm, users, used, not_used)")


def search_usage_table_from(spark: SparkSession, tables: str) -> DataFrame:
    return search_usage_table(read_table(spark, tables, "search_users"))


SEARCH_USAGE_SQL = """
WITH s AS (SELECT 'all' AS segment UNION ALL SELECT 'instructors'),
a AS (SELECT 'control' AS arm UNION ALL SELECT 'treatment'),
u AS (SELECT *, CASE WHEN ((uid % 2) + 2) % 2 = 1 THEN 'treatment' ELSE 'control' END AS arm FROM search_users)
SELECT s.segment, a.arm,
  count(u.uid) AS users, count(u.uid) FILTER (WHERE u.search_count > 0) AS used,
  count(u.uid) FILTER (WHERE u.search_count < 1) AS not_used
FROM s CROSS JOIN a LEFT JOIN u ON u.arm = a.arm AND (s.segment = 'all' OR u.is_instructor)
GROUP BY 1, 2
"""


def ab_report(users: DataFrame) -> DataFrame:
    """Per segment: adoption_p (chi-square with Yates' correction on arm × used) and
    volume_p (two-sided Mann-Whitney on search counts between the arms)."""
    table = search_usage_table(users)
    wide = table.groupBy("segment").agg(
        *[F.sum(F.when(F.col("arm") == a, F.col(c))).alias(f"{a}_{c}") for a in ARMS for c in ("used", "not_used")])
    _, adoption_p = chi_square_2x2(F.col("control_used"), F.col("control_not_used"),
                                   F.col("treatment_used"), F.col("treatment_not_used"))
    adoption = wide.select("segment", adoption_p.alias("adoption_p"))
    rows = with_segments(users).withColumn("__treat", F.col("arm") == "treatment")
    volume = mann_whitney(rows, "__treat", "search_count", by=["segment"]).select("segment", F.col("p_value").alias("volume_p"))
    return adoption.join(volume, "segment", "left")


def ab_report_from(spark: SparkSession, tables: str) -> DataFrame:
    return ab_report(read_table(spark, tables, "search_users"))


def binned_report(users: DataFrame, bins: int = 10) -> DataFrame:
    """Per ``uid % bins`` (the remainder keeps the sign of uid): summed logins, mean
    searches and user count, ordered by bin."""
    return (users.groupBy((F.col("uid") % bins).alias("bin"))
            .agg(F.sum("login_count").alias("sum_x"), F.avg("search_count").alias("avg_y"),
                 F.count(F.lit(1)).alias("n"))
            .orderBy("bin"))


def binned_report_from(spark: SparkSession, tables: str) -> DataFrame:
    return binned_report(read_table(spark, tables, "search_users"))


BINNED_REPORT_SQL = """
SELECT uid % 10 AS bin, CAST(sum(login_count) AS BIGINT) AS sum_x, avg(search_count) AS avg_y, count(*) AS n
FROM search_users GROUP BY 1 ORDER BY 1
"""


def write_binned_report(users: DataFrame, output: str) -> None:
    """The sorted report as one CSV file (at most 2·bins - 1 rows)."""
    binned_report(users).coalesce(1).write.mode("overwrite").option("header", True).csv(output)


def holdout_fraction(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from the MD5 of key and seed: the same key and seed always
    give the same number, whatever the partitioning or the other rows."""
    digest = F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed))))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(float(16 ** 13))


def holdout_split(df: DataFrame, key: str, seed: int = 0, valid_share: float = 0.25) -> DataFrame:
    """Adds ``part``: `valid` for about ``valid_share`` of the keys, `train` for the rest."""
    return df.withColumn("part", F.when(holdout_fraction(F.col(key), seed) < valid_share, F.lit("valid"))
                         .otherwise(F.lit("train")))


def holdout_split_from(spark: SparkSession, tables: str) -> DataFrame:
    return holdout_split(read_table(spark, tables, "search_users", "uid"), "uid")


HOLDOUT_SPLIT_SQL = """
SELECT uid, CASE WHEN CAST(('0x' || substr(md5(CAST(uid AS VARCHAR) || ':0'), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.25
  THEN 'valid' ELSE 'train' END AS part FROM search_users
"""
