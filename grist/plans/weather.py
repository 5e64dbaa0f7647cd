"""Weather-station observations: loading, cleaning, precipitation reports and city climate.

Observation values are integers in tenths (of °C or of mm). Dates arrive as ``YYYYMMDD`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.dates import month_key_of_text, parse_yyyymmdd
from grist.functions.numeric import ratio, rescale
from grist.operators.aggregates import smallest_total
from grist.operators.positions import with_global_position
from grist.operators.reshape import melt
from grist.operators.spatial import nearest_site
from grist.session import scratch_path
from grist.sources.tables import read_table

OBS_COLUMNS = ["station", "date", "observation", "value", "mflag", "qflag", "sflag", "obstime"]


# -------------------------------------------------------------------------------- load

def _is_valid(obs: DataFrame):
    return F.col("value").isNotNull() & parse_yyyymmdd(F.col("date")).isNotNull()


def load_observations(obs: DataFrame) -> DataFrame:
    """Typed observations, one row per (station, date, element): invalid rows out, repeats once.

    Rows repeated in (station, date, observation) are copies, so dropping duplicates on that
    key is one shuffle on the key with a map-side pre-dedup.
    """
    valid = obs.where(_is_valid(obs)).withColumn("date", parse_yyyymmdd(F.col("date")))
    return valid.dropDuplicates(["station", "date", "observation"]).select(*OBS_COLUMNS)


def quarantined_observations(obs: DataFrame) -> DataFrame:
    """The raw rows the load rejects (NULL value or no real date), unchanged, repeats included."""
    return obs.where(~F.coalesce(_is_valid(obs), F.lit(False))).select(*OBS_COLUMNS)


def weather_obs_load_from(spark: SparkSession, tables: str) -> DataFrame:
    return load_observations(read_table(spark, tables, "weather_obs"))


def weather_obs_quarantine_from(spark: SparkSession, tables: str) -> DataFrame:
    return quarantined_observations(read_table(spark, tables, "weather_obs"))


VALID_OBSERVATIONS_SQL = """
SELECT DISTINCT station, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, observation, value, mflag, qflag, sflag, obstime
FROM weather_obs
WHERE value IS NOT NULL AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
"""

REJECTED_OBSERVATIONS_SQL = """
SELECT * FROM weather_obs
WHERE value IS NULL OR NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL
"""


def _has_files(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and len(fs.listStatus(folder)) > 0


def _staged(df: DataFrame) -> DataFrame:
    """``df`` written to the scratch folder and read back, so that its sources may be replaced."""
    path = scratch_path(df.sparkSession, "observation_load")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_observation_load(obs: DataFrame, table: str, quarantine: str) -> None:
    """Merges a delivery into ``table``, partitioned by element and year; rejects join ``quarantine``.

    Rows loaded earlier stay, and the first delivery of a (station, date, element) wins, so loading
    the same input again leaves both tables unchanged. Only the partitions that the delivery touches
    are rewritten, from a merged copy that is complete before any of them is replaced.
    """
    spark = obs.sparkSession
    loaded = load_observations(obs).withColumn("year", F.year("date"))
    rejects = quarantined_observations(obs)
    if _has_files(spark, table):
        touched = loaded.select("observation", "year").distinct()
        held = spark.read.schema(loaded.schema).parquet(table).join(touched, ["observation", "year"], "left_semi")
        fresh = loaded.join(held, ["station", "date", "observation"], "left_anti")
        loaded = _staged(held.select(*loaded.columns).union(fresh.select(*loaded.columns)))
    if _has_files(spark, quarantine):
        held = spark.read.schema(rejects.schema).parquet(quarantine)
        rejects = _staged(held.union(rejects.exceptAll(held)))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        loaded.repartition("observation", "year", "station") \
            .write.mode("overwrite").partitionBy("observation", "year").parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    rejects.write.mode("overwrite").parquet(quarantine)


# --------------------------------------------------------------------------------- ETL

def clean_tmax(obs: DataFrame, station_prefix: str = "CA") -> DataFrame:
    """Daily maxima of stations with the given id prefix and no quality flag, in °C.

    All three predicates are plain column comparisons, so the scan receives them as
    pushed filters (``IsNull(qflag)``, ``StringStartsWith(station)``, ``EqualTo(observation)``).
    """
    kept = obs.where(F.col("qflag").isNull() & F.col("station").startswith(station_prefix)
                     & (F.col("observation") == "TMAX"))
    return kept.select("station", "date", rescale(F.col("value"), 10).alias("tmax"))


def observation_etl_from(spark: SparkSession, tables: str) -> DataFrame:
    return clean_tmax(read_table(spark, tables, "weather_obs"))


CLEAN_CANADIAN_TMAX_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""


def write_observation_etl(obs: DataFrame, output: str) -> None:
    clean_tmax(obs).write.mode("overwrite").option("compression", "gzip").json(output)


# ------------------------------------------------------------------------ precipitation

def _precip(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("observation") == "PRCP")


def station_monthly_precip(obs: DataFrame) -> DataFrame:
    """(station, month, total, n): the long table behind the monthly pivots."""
    return (_precip(obs).withColumn("month", month_key_of_text(F.col("date")))
            .groupBy("station", "month")
            .agg(F.sum("value").alias("total"), F.count("value").alias("n")))


def station_monthly_precip_from(spark: SparkSession, tables: str) -> DataFrame:
    return station_monthly_precip(read_table(spark, tables, "weather_obs", "station", "date", "observation", "value"))


MONTHLY_PRECIP_PER_STATION_SQL = """
SELECT station, substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month,
       CAST(sum(value) AS BIGINT) AS total, count(value) AS n
FROM weather_obs WHERE observation = 'PRCP' GROUP BY 1, 2
"""


def monthly_precip_pivot(obs: DataFrame) -> DataFrame:
    """Two rows per station and year, totals and report counts, with the calendar months as columns m01 to m12."""
    long = station_monthly_precip(obs).select(
        "station", F.substring("month", 1, 4).cast("int").alias("year"), F.concat(F.lit("m"), F.substring("month", 6, 2)).alias("m"),
        "total", F.col("n").alias("count"))
    long = melt(long, ["station", "year", "m"], ["total", "count"], "figure", "v")
    return long.groupBy("station", "year", "figure").pivot("m", [f"m{i:02d}" for i in range(1, 13)]).agg(F.first("v"))


def monthly_precip_pivot_from(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_precip_pivot(read_table(spark, tables, "weather_obs", "station", "date", "observation", "value"))


MONTHLY_PRECIP_AS_COLUMNS_SQL = f"""
WITH s AS ({MONTHLY_PRECIP_PER_STATION_SQL}),
f AS (SELECT station, month, 'total' AS figure, total AS v FROM s UNION ALL SELECT station, month, 'count', n FROM s)
SELECT station, CAST(substr(month, 1, 4) AS INTEGER) AS year, figure, {", ".join(
    f"max(v) FILTER (substr(month, 6) = '{i:02d}') AS m{i:02d}" for i in range(1, 13))}
FROM f GROUP BY 1, 2, 3
"""


def monthly_pivot(long: DataFrame, measure: str, months: list[str] | None = None) -> DataFrame:
    """Stations as rows and months as columns; an empty cell stays NULL.

    Passing the month labels avoids the extra job Spark runs to discover them.
    """
    grouped = long.groupBy("station")
    pivoted = grouped.pivot("month", months) if months else grouped.pivot("month")
    return pivoted.agg(F.first(measure)).orderBy("station")


def write_monthly_reports(obs: DataFrame, output: str) -> None:
    """Monthly totals and counts as CSV with a header: the long table and the two pivots."""
    long = station_monthly_precip(obs).persist()
    try:
        long.orderBy("station", "month").write.mode("overwrite").option("header", True).csv(f"{output}/long")
        months = [r[0] for r in long.select("month").distinct().orderBy("month").collect()]
        monthly_pivot(long, "total", months).write.mode("overwrite").option("header", True).csv(f"{output}/totals")
        monthly_pivot(long, "n", months).write.mode("overwrite").option("header", True).csv(f"{output}/counts")
    finally:
        long.unpersist()


def driest_station(obs: DataFrame) -> DataFrame:
    """The station with the smallest precipitation total; ties to the smallest station id."""
    return smallest_total(_precip(obs), "station", "value")


def driest_station_from(spark: SparkSession, tables: str) -> DataFrame:
    return driest_station(read_table(spark, tables, "weather_obs", "station", "observation", "value"))


DRIEST_STATION_SQL = """
SELECT station, CAST(sum(value) AS BIGINT) AS total FROM weather_obs
WHERE observation = 'PRCP' AND value IS NOT NULL GROUP BY station ORDER BY total, station LIMIT 1
"""


def pooled_monthly_precip(obs: DataFrame) -> DataFrame:
    """Average daily precipitation per month over all stations: summed totals over summed counts."""
    rows = _precip(obs).where(F.col("value").isNotNull()).withColumn("month", month_key_of_text(F.col("date")))
    return rows.groupBy("month").agg(F.avg("value").alias("avg_precip"), F.count(F.lit(1)).alias("n"))


def pooled_monthly_precip_from(spark: SparkSession, tables: str) -> DataFrame:
    return pooled_monthly_precip(read_table(spark, tables, "weather_obs", "date", "observation", "value"))


POOLED_PRECIP_PER_MONTH_SQL = """
SELECT substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month, avg(value) AS avg_precip, count(*) AS n
FROM weather_obs WHERE observation = 'PRCP' AND value IS NOT NULL GROUP BY 1
"""


def pooled_station_precip(obs: DataFrame) -> DataFrame:
    rows = _precip(obs).where(F.col("value").isNotNull())
    return rows.groupBy("station").agg(F.avg("value").alias("avg_precip"), F.count(F.lit(1)).alias("n"))


def pooled_station_precip_from(spark: SparkSession, tables: str) -> DataFrame:
    return pooled_station_precip(read_table(spark, tables, "weather_obs", "station", "observation", "value"))


POOLED_PRECIP_PER_STATION_SQL = """
SELECT station, avg(value) AS avg_precip, count(*) AS n
FROM weather_obs WHERE observation = 'PRCP' AND value IS NOT NULL GROUP BY 1
"""


def quarterly_precip(obs: DataFrame) -> DataFrame:
    """Totals per station, year and calendar quarter, quarters taken from the dates.

    Four conditional sums in one aggregate: the same single shuffle as a pivot, with the
    quarter labels fixed.
    """
    rows = _precip(obs).withColumns({
        "year": F.substring("date", 1, 4).try_cast("int"),
        "quarter": F.floor((F.substring("date", 5, 2).try_cast("int") - 1) / 3).cast("int") + 1,
    })
    sums = [F.sum(F.when(F.col("quarter") == q, F.col("value"))).alias(f"q{q}") for q in (1, 2, 3, 4)]
    return rows.groupBy("station", "year").agg(*sums)


def quarterly_precip_from(spark: SparkSession, tables: str) -> DataFrame:
    return quarterly_precip(read_table(spark, tables, "weather_obs", "station", "date", "observation", "value"))


QUARTERLY_PRECIP_SQL = """
SELECT station, CAST(substr(date, 1, 4) AS INTEGER) AS year,
  CAST(sum(value) FILTER (WHERE CAST(substr(date, 5, 2) AS INTEGER) BETWEEN 1 AND 3) AS BIGINT) AS q1,
  CAST(sum(value) FILTER (WHERE CAST(substr(date, 5, 2) AS INTEGER) BETWEEN 4 AND 6) AS BIGINT) AS q2,
  CAST(sum(value) FILTER (WHERE CAST(substr(date, 5, 2) AS INTEGER) BETWEEN 7 AND 9) AS BIGINT) AS q3,
  CAST(sum(value) FILTER (WHERE CAST(substr(date, 5, 2) AS INTEGER) BETWEEN 10 AND 12) AS BIGINT) AS q4
FROM weather_obs WHERE observation = 'PRCP' GROUP BY 1, 2
"""


def report_axes(obs: DataFrame) -> DataFrame:
    """Sorted distinct months and stations of the precipitation reports, with positions from 0."""
    rows = _precip(obs)
    months = rows.select(F.lit("month").alias("axis"), month_key_of_text(F.col("date")).alias("value")).distinct()
    stations = rows.select(F.lit("station").alias("axis"), F.col("station").alias("value")).distinct()
    out = []
    for axis in (months, stations):
        out.append(with_global_position(axis, [F.col("value")]).withColumn("position", F.col("position").cast("int")))
    return out[0].unionByName(out[1])


def report_axes_from(spark: SparkSession, tables: str) -> DataFrame:
    return report_axes(read_table(spark, tables, "weather_obs", "station", "date", "observation"))


REPORT_AXES_SQL = """
WITH m AS (SELECT DISTINCT substr(date, 1, 4) || '-' || substr(date, 5, 2) AS value FROM weather_obs WHERE observation = 'PRCP'),
     s AS (SELECT DISTINCT station AS value FROM weather_obs WHERE observation = 'PRCP')
SELECT 'month' AS axis, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS position FROM m
UNION ALL
SELECT 'station', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) FROM s
"""


# --------------------------------------------------------------------- station climate

def station_tmax_summary(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean daily-maximum count and mean (°C) per station, with the station's coordinates."""
    clean = obs.where((F.col("observation") == "TMAX") & F.col("qflag").isNull() & F.col("value").isNotNull())
    per_station = clean.groupBy("station").agg(F.count(F.lit(1)).alias("observations"),
                                                F.avg(rescale(F.col("value"), 10)).alias("avg_tmax"))
    return per_station.join(stations.select("station", "latitude", "longitude", "elevation"), "station")


def station_tmax_summary_from(spark: SparkSession, tables: str) -> DataFrame:
    return station_tmax_summary(read_table(spark, tables, "weather_obs", "station", "observation", "value", "qflag"),
                                read_table(spark, tables, "stations"))


STATION_TMAX_SUMMARY_SQL = """
SELECT o.station, count(*) AS observations, avg(o.value / 10.0) AS avg_tmax, s.latitude, s.longitude, s.elevation
FROM weather_obs o JOIN stations s USING (station)
WHERE o.observation = 'TMAX' AND o.qflag IS NULL AND o.value IS NOT NULL
GROUP BY o.station, s.latitude, s.longitude, s.elevation
"""


def approx_station_tmax_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of clean daily maxima per station (rank error ≤ n/accuracy)."""
    clean = obs.where((F.col("observation") == "TMAX") & F.col("qflag").isNull() & F.col("value").isNotNull())
    q = F.percentile_approx(rescale(F.col("value"), 10), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (clean.groupBy("station").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("station", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_station_tmax_quantiles_from(spark: SparkSession, tables: str) -> DataFrame:
    return approx_station_tmax_quantiles(read_table(spark, tables, "weather_obs", "station", "observation", "value", "qflag"))


def nearest_station(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Each city with coordinates, its nearest station and the great-circle distance in km."""
    near = nearest_site(cities.select("name", "latitude", "longitude"), stations, "station")
    return near.select("name", "latitude", "longitude", "station", "distance_km")


def nearest_station_from(spark: SparkSession, tables: str) -> DataFrame:
    return nearest_station(read_table(spark, tables, "cities"), read_table(spark, tables, "stations"))


HAVERSINE_SQL = """
2 * 6372.8 * asin(sqrt(least(1.0, pow(sin((radians(s.latitude) - radians(c.latitude)) / 2), 2)
  + cos(radians(c.latitude)) * cos(radians(s.latitude)) * pow(sin((radians(s.longitude) - radians(c.longitude)) / 2), 2))))
"""

NEAREST_STATION_SQL = f"""
SELECT name, latitude, longitude, station, distance_km FROM (
  SELECT c.name, c.latitude, c.longitude, s.station, {HAVERSINE_SQL} AS distance_km,
         row_number() OVER (PARTITION BY c.rowid ORDER BY {HAVERSINE_SQL}, s.station) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid FROM cities WHERE latitude IS NOT NULL AND longitude IS NOT NULL) c
  CROSS JOIN stations s) WHERE rn = 1
"""


def city_climate(cities: DataFrame, stations: DataFrame, obs: DataFrame, max_area_km2: float = 10_000.0) -> DataFrame:
    """Density of complete cities up to ``max_area_km2``, with the mean daily maximum at the
    nearest station that has clean readings."""
    complete = cities.na.drop("any").withColumn("area_km2", rescale(F.col("area"), 1_000_000))
    kept = complete.where(F.col("area_km2") <= max_area_km2) \
        .withColumn("density", ratio(F.col("population"), F.col("area_km2")))
    candidates = station_tmax_summary(obs, stations)
    near = nearest_site(kept, candidates.select("station", "latitude", "longitude"), "station")
    return (near.join(candidates.select("station", "avg_tmax"), "station")
            .select("name", "latitude", "longitude", "population", "area_km2", "density", "station", "avg_tmax"))


def city_climate_from(spark: SparkSession, tables: str) -> DataFrame:
    return city_climate(read_table(spark, tables, "cities"), read_table(spark, tables, "stations"),
                        read_table(spark, tables, "weather_obs", "station", "observation", "value", "qflag"))


CITY_CLIMATE_SQL = f"""
WITH t AS ({STATION_TMAX_SUMMARY_SQL}),
c AS (SELECT *, area / 1000000.0 AS area_km2, row_number() OVER () AS rowid FROM cities
      WHERE name IS NOT NULL AND population IS NOT NULL AND area IS NOT NULL AND latitude IS NOT NULL
        AND longitude IS NOT NULL AND area / 1000000.0 <= 10000)
SELECT name, latitude, longitude, population, area_km2,
       CASE WHEN area_km2 = 0 THEN NULL ELSE population / area_km2 END AS density, station, avg_tmax FROM (
  SELECT c.*, s.station, s.avg_tmax,
         row_number() OVER (PARTITION BY c.rowid ORDER BY {HAVERSINE_SQL}, s.station) AS rn
  FROM c CROSS JOIN t s) WHERE rn = 1
"""
