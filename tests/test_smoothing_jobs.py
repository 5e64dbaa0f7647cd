"""The smoothing analyses over whole tables against plain sequential smoothers, series by series."""

from __future__ import annotations

import numpy as np

from grist.plans import tracks
from sequential_smoothers import kalman_rts


def test_smoothed_tracks_equal_sequential_smoother(spark, tables_tiny):
    points = tracks.track_points_from(spark, tables_tiny).toPandas().sort_values(["track_file", "seq"])
    smooth = tracks.track_smooth_from(spark, tables_tiny).toPandas().sort_values(["track_file", "seq"])
    lengths = {r.track_file: r for r in tracks.clean_tracks_from(spark, tables_tiny).collect()}
    noise = np.eye(2) * tracks.TRACK_NOISE_SD ** 2
    for name, rows in points.groupby("track_file"):
        want = kalman_rts(rows[["lat", "lon"]].to_numpy(), np.eye(2), noise, noise, np.eye(2))
        mine = smooth.loc[smooth["track_file"] == name, ["lat", "lon"]].to_numpy()
        np.testing.assert_allclose(mine, want, rtol=1e-10)
        for way, column in ((rows[["lat", "lon"]].to_numpy(), "raw_length_m"), (mine, "smoothed_length_m")):
            lat, lon = np.radians(way).T
            a = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[1:]) * np.cos(lat[:-1]) * np.sin(np.diff(lon) / 2) ** 2
            np.testing.assert_allclose(lengths[name][column], (2 * 6372.8 * np.arcsin(np.sqrt(a))).sum() * 1000, rtol=1e-7, atol=1e-6)
