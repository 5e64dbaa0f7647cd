"""Nearest-site join on the sphere.

Points and sites become unit vectors, so the poles and the date line need no special case, and the straight distance
between two vectors grows with the great-circle distance. That makes the join a search for the nearest vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz
from grist.operators.neighbours import near_rows

#: sites whose straight distances differ by less, about a centimetre, are compared by their great-circle distance
_TIE = 1e-9


def nearest_site(points: DataFrame, sites: DataFrame, site_id: str,
                 lat: str = "latitude", lon: str = "longitude",
                 site_lat: str = "latitude", site_lon: str = "longitude",
                 distance: str = "distance_km", radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Each point row with the id of its nearest site and the great-circle distance to it.

    Exact ties in distance go to the smallest site id. Points with NULL coordinates are
    dropped. Every point row is kept, including repeated rows.
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumn("__pid", F.monotonically_increasing_id()).checkpoint()
    places = pts.select(F.col("__pid").alias("id"), F.array(*unit_xyz(F.col(lat), F.col(lon))).alias("x"))
    held = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull()).select(
        F.col(site_id).alias("id"), F.array(*unit_xyz(F.col(site_lat), F.col(site_lon))).alias("x"), F.col(site_lat).alias("slat"), F.col(site_lon).alias("slon"))
    near = near_rows(places, held, 1, ("slat", "slon"), slack=_TIE).withColumnRenamed("query_id", "__pid")
    km = haversine_km(F.col(lat), F.col(lon), F.col("slat"), F.col("slon"), radius_km)
    best = (near.join(pts.select("__pid", lat, lon), "__pid").select("__pid", F.struct(km.alias("km"), F.col("neighbour_id").alias("site")).alias("found"))
            .groupBy("__pid").agg(F.min("found").alias("found")).select("__pid", F.col("found.site").alias(site_id), F.col("found.km").alias(distance)))
    return pts.join(best, "__pid").drop("__pid")
