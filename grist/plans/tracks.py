"""GPS tracks from GPX files: flattened points, path lengths, Kalman-smoothed tracks and
GPX output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.geo import haversine_km
from grist.functions.numeric import fixed_point
from grist.operators.kalman import KalmanModel, kalman_smooth
from grist.operators.series import with_next
from grist.sources.tables import read_table

# Fixed noise settings of the track smoother: 1e-4 degrees of observation and process
# noise on each coordinate, identity transition and identity initial covariance.
TRACK_NOISE_SD = 1e-4
TRACK_MODEL = KalmanModel(transition=[[1.0, 0.0], [0.0, 1.0]],
                          process_cov=[[TRACK_NOISE_SD ** 2, 0.0], [0.0, TRACK_NOISE_SD ** 2]],
                          initial_cov=[[1.0, 0.0], [0.0, 1.0]])


def _nonnull(arr):
    return F.filter(arr, lambda e: e.isNotNull())


def _points() -> Column:
    """All points of a file as one array, through tracks, then segments, then points."""
    segments = F.flatten(F.transform(_nonnull(F.col("trk")), lambda t: F.coalesce(_nonnull(t["trkseg"]), F.array())))
    return F.flatten(F.transform(segments, lambda s: F.coalesce(_nonnull(s["trkpt"]), F.array())))


def track_points(gpx: DataFrame) -> DataFrame:
    """One row per track point with ``seq``, its 0-based position in the file."""
    flat = gpx.select("track_file", F.posexplode(_points()).alias("seq", "pt"))
    return flat.select("track_file", F.col("seq").cast("int"), F.col("pt.lat").alias("lat"), F.col("pt.lon").alias("lon"),
                       F.col("pt.ele").alias("ele"), F.col("pt.time").alias("time"))


def track_points_from(spark: SparkSession, tables: str) -> DataFrame:
    return track_points(read_table(spark, tables, "gpx_tracks"))


TRACK_POINTS_SQL = """
WITH t AS (SELECT track_file, unnest(trk) AS t, generate_subscripts(trk, 1) AS ti FROM gpx_tracks),
s AS (SELECT track_file, ti, unnest(t.trkseg) AS s, generate_subscripts(t.trkseg, 1) AS si FROM t),
p AS (SELECT track_file, ti, si, unnest(s.trkpt) AS p, generate_subscripts(s.trkpt, 1) AS pi FROM s)
SELECT track_file, CAST(row_number() OVER (PARTITION BY track_file ORDER BY ti, si, pi) - 1 AS INTEGER) AS seq,
       p.lat AS lat, p.lon AS lon, p.ele AS ele, p.time AS time FROM p
"""


def path_length(points: DataFrame, key: str = "track_file", pos: str = "seq") -> DataFrame:
    """(key, points, length_m): summed haversine legs between consecutive points, 0 for one point."""
    legs = with_next(points.select(key, pos, "lat", "lon"), key, pos, ["lat", "lon"])
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_next"), F.col("lon_next"))
    return legs.groupBy(key).agg(F.count(F.lit(1)).alias("points"),
                                 (F.coalesce(F.sum(km), F.lit(0.0)) * 1000).alias("length_m"))


def track_length(gpx: DataFrame) -> DataFrame:
    """The same for whole files, whose points lie in one row: the legs are summed there, without a shuffle."""
    files = gpx.select("track_file", F.transform(_points(), lambda p: F.struct(p["lat"], p["lon"])).alias("at"))
    legs = F.greatest(F.size("at") - 1, F.lit(0))
    km = F.zip_with(F.slice("at", 1, legs), F.slice("at", 2, legs),
                    lambda a, b: F.coalesce(haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]), F.lit(0.0)))
    return files.where(F.size("at") > 0).select("track_file", F.size("at").cast("long").alias("points"),
                                                (F.aggregate(km, F.lit(0.0), lambda a, b: a + b) * 1000).alias("length_m"))


def track_length_from(spark: SparkSession, tables: str) -> DataFrame:
    return track_length(read_table(spark, tables, "gpx_tracks"))


TRACK_LENGTH_SQL = f"""
WITH pts AS ({TRACK_POINTS_SQL}),
legs AS (SELECT a.track_file, CASE WHEN b.lat IS NOT NULL THEN 2 * 6372.8 * asin(sqrt(least(1.0,
            pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) END AS km
         FROM pts a LEFT JOIN pts b ON a.track_file = b.track_file AND b.seq = a.seq + 1)
SELECT track_file, count(*) AS points, coalesce(sum(km), 0) * 1000 AS length_m FROM legs GROUP BY track_file
"""


def track_smooth(gpx: DataFrame) -> DataFrame:
    """Kalman-smoothed (lat, lon) of every point, each file one series in seq order."""
    pts = track_points(gpx).select("track_file", F.col("seq").cast("bigint").alias("seq"), "lat", "lon")
    var = TRACK_NOISE_SD ** 2
    smooth = kalman_smooth(pts, "track_file", "seq", ["lat", "lon"], TRACK_MODEL, [var, var])
    return smooth.select("track_file", F.col("seq").cast("int"), "lat", "lon")


def track_smooth_from(spark: SparkSession, tables: str) -> DataFrame:
    return track_smooth(read_table(spark, tables, "gpx_tracks"))


def clean_tracks(gpx: DataFrame, smoothed: DataFrame | None = None) -> DataFrame:
    """Per file: path length before and after smoothing; ``smoothed`` is the result of ``track_smooth``, if at hand."""
    raw = track_length(gpx).select("track_file", F.col("length_m").alias("raw_length_m"))
    smooth = path_length(smoothed or track_smooth(gpx)).select("track_file", F.col("length_m").alias("smoothed_length_m"))
    return raw.join(smooth, "track_file")


def clean_tracks_from(spark: SparkSession, tables: str) -> DataFrame:
    return clean_tracks(read_table(spark, tables, "gpx_tracks"))


GPX_HEADER = '<?xml version="1.0" encoding="utf-8"?><gpx version="1.0" creator="grist" xmlns="http://www.topografix.com/GPX/1/0"><trk><trkseg>'
GPX_FOOTER = "</trkseg></trk></gpx>"


def write_tracks(points: DataFrame, output: str, key: str = "track_file", pos: str = "seq") -> None:
    """One GPX document per file under ``output/<key>=<file>/``, coordinates to 8 decimals.

    Each point is one line; a header and a footer line bracket the points. A track came from
    one row, so one task writes it, and its folder holds a single, valid document.
    """
    body = points.select(key, F.col(pos).cast("bigint").alias("__o"),
                         F.format_string('<trkpt lat="%s" lon="%s"></trkpt>', fixed_point(F.col("lat"), 8),
                                         fixed_point(F.col("lon"), 8)).alias("value"))
    bounds = points.groupBy(key).agg(F.max(pos).cast("bigint").alias("__last"))
    head = bounds.select(key, F.lit(-1).cast("bigint").alias("__o"), F.lit(GPX_HEADER).alias("value"))
    foot = bounds.select(key, (F.col("__last") + 1).alias("__o"), F.lit(GPX_FOOTER).alias("value"))
    lines = body.unionByName(head).unionByName(foot)
    (lines.repartition(key).sortWithinPartitions(key, "__o").drop("__o")
     .write.mode("overwrite").partitionBy(key).text(output))


def write_clean_tracks(gpx: DataFrame, output: str) -> DataFrame:
    """Writes the smoothed tracks as GPX and returns the per-file lengths."""
    smoothed = track_smooth(gpx).checkpoint()
    write_tracks(smoothed, output)
    return clean_tracks(gpx, smoothed)
