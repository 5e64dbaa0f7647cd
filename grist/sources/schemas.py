"""Declared schemas for every input the jobs read.

Declaring the schema skips the inference pass over the data (the largest single saving
for JSON and CSV inputs) and fixes the column types, so that a re-delivered file with an
odd first row cannot change them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS, F = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                        T.BooleanType(), T.TimestampType(), T.FloatType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Forum comments, as crawled (21 fields, `id` first).
COMMENTS = _struct(
    ("id", S), ("archived", B), ("author", S), ("author_flair_css_class", S),
    ("author_flair_text", S), ("body", S), ("controversiality", L), ("created_utc", S),
    ("distinguished", S), ("downs", L), ("edited", S), ("gilded", L), ("link_id", S),
    ("name", S), ("parent_id", S), ("retrieved_on", L), ("score", L), ("score_hidden", B),
    ("subreddit", S), ("subreddit_id", S), ("ups", L),
)

# Hourly page-view lines; `file_name` carries the hour.
PAGECOUNTS = _struct(("file_name", S), ("language", S), ("title", S), ("requests", L), ("size", L))
# One raw page-count file line: space separated, no header, the hour lives in the file name.
PAGECOUNT_LINE = _struct(("language", S), ("title", S), ("requests", L), ("size", L))

# Daily station observations: eight headerless CSV columns, value in tenths.
WEATHER_OBS = _struct(
    ("station", S), ("date", S), ("observation", S), ("value", I),
    ("mflag", S), ("qflag", S), ("sflag", S), ("obstime", S),
)

STATIONS = _struct(("station", S), ("name", S), ("latitude", D), ("longitude", D), ("elevation", D))
CITIES = _struct(("name", S), ("population", D), ("area", D), ("latitude", D), ("longitude", D))
ACCESS_LOG = _struct(("value", S))

_TRKPT = _struct(("lat", D), ("lon", D), ("ele", D), ("time", TS), ("course", D),
                 ("speed", D), ("sat", I), ("hdop", D))
_TRKSEG = _struct(("trkpt", T.ArrayType(_TRKPT)))
_TRK = _struct(("name", S), ("trkseg", T.ArrayType(_TRKSEG)))
GPX_TRACKS = _struct(("track_file", S), ("creator", S), ("trk", T.ArrayType(_TRK)))

SENSOR_READINGS = _struct(("host", S), ("timestamp", TS), ("temperature", D), ("cpu_percent", D),
                          ("sys_load_1", D), ("cpu_freq", D), ("fan_rpm", D))
RATED_POSTS = _struct(("post_id", L), ("created_at", TS), ("text", S))
MOVIE_TITLES = _struct(("title", S))
MOVIE_RATINGS = _struct(("title", S), ("rating", I))
SEARCH_USERS = _struct(("uid", L), ("is_instructor", B), ("login_count", L), ("search_count", L))
EMBEDDINGS = _struct(("vec_id", L), ("embedding", T.ArrayType(F)), ("label", I))
PART = _struct(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
               ("p_retailprice", D))
ORDERS = _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
                 ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", S))

LINEITEM = _struct(("l_returnflag", S), ("l_quantity", D), ("l_extendedprice", D))
NAMED_COLOURS = _struct(("colour_id", L), ("R", I), ("G", I), ("B", I), ("Label", S))
# One year of a site: the mean of each measure in each month.
CLIMATE_YEARS = _struct(("row_id", L), ("city", S), ("year", I),
                        *((f"{m}_{month:02d}", D) for m in ("tmax", "tmin", "prcp", "snow", "snwd") for month in range(1, 13)))

TABLES: dict[str, T.StructType] = {
    "comments": COMMENTS,
    "pagecounts": PAGECOUNTS,
    "weather_obs": WEATHER_OBS,
    "stations": STATIONS,
    "cities": CITIES,
    "access_log": ACCESS_LOG,
    "gpx_tracks": GPX_TRACKS,
    "sensor_readings": SENSOR_READINGS,
    "rated_posts": RATED_POSTS,
    "movie_titles": MOVIE_TITLES,
    "movie_ratings": MOVIE_RATINGS,
    "search_users": SEARCH_USERS,
    "embeddings": EMBEDDINGS,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "named_colours": NAMED_COLOURS,
    "climate_years": CLIMATE_YEARS,
}


def columns(schema: T.StructType, *names: str) -> T.StructType:
    """A narrower declared schema: only the named fields, in the given order."""
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in names])
