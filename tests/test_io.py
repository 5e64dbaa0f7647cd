"""Readers and writers: raw formats in, files out, and re-runs that change nothing."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F
from grist.plans.experiments import write_binned_report
from grist.plans.logs import parse_access_logs, unparsed_log_lines
from grist.plans.pagecounts import top_page_per_hour
from grist.plans.tracks import track_points, write_tracks
from grist.plans.weather import write_observation_load
from grist.sources.readers import read_lines, read_pagecount_files
from table_checks import rows_of


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="grist-io-")


def test_pagecount_files_with_and_without_gz(spark, work):
    # made-up page-count lines for the test
    lines_a = "en Main_Page 500 1\nen Cat 20 1\nen Dog 20 1\nde Hund 90 1\nen Special:Random 99 1\n"
    lines_b = "en Cat 3 1\nen Main%20Page 1 1\nen Fish 7 1\nen Fish 1 1\n"
    os.makedirs(f"{work}/raw")
    with open(f"{work}/raw/pagecounts-20160801-120000", "w") as fh:
        fh.write(lines_a)
    with gzip.open(f"{work}/raw/pagecounts-20160801-130012.gz", "wt") as fh:
        fh.write(lines_b)
    counts = read_pagecount_files(spark, f"{work}/raw")
    got = [(r["hour"], r["title"], r["views"]) for r in top_page_per_hour(counts).collect()]
    assert got == [("20160801-12", "Cat", 20), ("20160801-12", "Dog", 20), ("20160801-13", "Fish", 8)]


def test_log_parse_and_quarantine_cover_every_line(spark, work):
    # made-up log lines for the test
    lines = [
        'a.example - - [01/Mar/2019:00:00:01 -0700] "GET /x HTTP/1.0" 200 123',
        'a.example - - [01/Mar/2019:00:00:02 -0700] "GET /y HTTP/1.1" 304 0',
        'b.example - - [01/Mar/2019:00:00:03 +0000] "GET /big HTTP/1.0" 200 3000000000',
        'c.example - - [01/Mar/2019:00:00:04 +0000] "GET /z HTTP/1.0" 200 -',
        'd.example - alice [01/Mar/2019:00:00:05 +0000] "GET /z HTTP/1.0" 200 10',
        '',
        'e.example - - [01/Mar/2019:00:00:06 +0000] "GET /with space HTTP/1.0" 200 10',
        'f.example - - [01/Mar/2019:00:00:07 +0000] "GET /trunc',
    ]
    with open(f"{work}/log.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_lines(spark, f"{work}/log.txt")
    parsed = sorted(tuple(r) for r in parse_access_logs(raw).collect())
    assert parsed == [("a.example", 0), ("a.example", 123), ("b.example", 3000000000)]
    assert unparsed_log_lines(raw).count() + len(parsed) == raw.count()


def test_observation_load_rerun_is_unchanged(spark, tables_odd, work):
    obs = spark.read.parquet(f"{tables_odd}/weather_obs.parquet")
    write_observation_load(obs, f"{work}/table", f"{work}/quarantine")
    first = rows_of(spark.read.parquet(f"{work}/table"))
    write_observation_load(obs, f"{work}/table", f"{work}/quarantine")
    assert rows_of(spark.read.parquet(f"{work}/table")) == first
    assert spark.read.parquet(f"{work}/quarantine").count() == obs.where(
        F.col("value").isNull() | F.try_to_date("date", "yyyyMMdd").isNull()).count()


def test_observation_load_keeps_earlier_deliveries(spark, work):
    schema = "station string, date string, observation string, value int, mflag string, qflag string, sflag string, obstime string"
    row = lambda date, value: ("CA1", date, "TMAX", value, None, None, None, None)
    for delivery in ([row("20120101", 5), row("x", 1)], [row("20120102", 6), row("20120101", 9), row("y", 2)]):
        write_observation_load(spark.createDataFrame(delivery, schema), f"{work}/t", f"{work}/q")
    assert sorted((str(r["date"]), r["value"]) for r in spark.read.parquet(f"{work}/t").collect()) == [("2012-01-01", 5), ("2012-01-02", 6)]
    assert sorted(r["date"] for r in spark.read.parquet(f"{work}/q").collect()) == ["x", "y"]


def test_log_lines_with_other_white_space_are_rejected(spark):
    good = 'a - - [01/Mar/2019:00:00:00 +0000] "GET /x HTTP/1.1" 200 7'
    lines = spark.createDataFrame([(good,), (good + "\r",), (good + "\n",), (good.replace("/x", "/\tx"),)], "value string")
    assert [tuple(r) for r in parse_access_logs(lines).collect()] == [("a", 7)]
    assert unparsed_log_lines(lines).count() == 3


def test_gpx_output_has_every_point_in_order(spark, tables_tiny, work):
    points = track_points(spark.read.parquet(f"{tables_tiny}/gpx_tracks.parquet"))
    write_tracks(points, f"{work}/gpx")
    want = {}
    for r in points.collect():
        want.setdefault(r["track_file"], []).append((r["seq"], r["lat"], r["lon"]))
    for track, pts in want.items():
        files = sorted(glob.glob(f"{work}/gpx/track_file={track}/part-*"))
        assert len(files) == 1
        root = ET.parse(files[0]).getroot()
        got = [(float(p.get("lat")), float(p.get("lon"))) for p in root.iter("{http://www.topografix.com/GPX/1/0}trkpt")]
        assert got == [(round(a, 8), round(b, 8)) for _, a, b in sorted(pts)]
        assert all(len(p.get("lat").split(".")[1]) == 8 for p in root.iter("{http://www.topografix.com/GPX/1/0}trkpt"))


def test_binned_report_single_sorted_file(spark, tables_tiny, work):
    users = spark.read.parquet(f"{tables_tiny}/search_users.parquet")
    write_binned_report(users, f"{work}/bins")
    files = glob.glob(f"{work}/bins/part-*.csv")
    assert len(files) == 1
    bins = [int(line.split(",")[0]) for line in open(files[0]).read().splitlines()[1:]]
    assert bins == sorted(bins)


def test_gpx_files_read_as_tracks(spark, work):
    from grist.plans.tracks import track_length
    from grist.sources.readers import read_gpx_files
    # a made-up two-segment track for the test
    doc = """<?xml version="1.0" encoding="UTF-8"?>
<gpx version="1.0" creator="test">
<trk><name>t</name><trkseg>
<trkpt lat="49.28" lon="-123.12"><ele>10.5</ele><time>2017-04-01T10:00:00Z</time></trkpt>
<trkpt lat="49.281" lon="-123.121"><time>2017-04-01T10:00:05Z</time></trkpt>
</trkseg><trkseg><trkpt lat="49.282" lon="-123.122"><ele>11</ele></trkpt></trkseg></trk>
</gpx>
"""
    os.makedirs(f"{work}/gpx")
    with open(f"{work}/gpx/walk.gpx", "w") as fh:
        fh.write(doc)
    tracks = read_gpx_files(spark, f"{work}/gpx")
    pts = [(r["seq"], r["lat"], r["lon"], r["ele"]) for r in track_points(tracks).orderBy("seq").collect()]
    assert pts == [(0, 49.28, -123.12, 10.5), (1, 49.281, -123.121, None), (2, 49.282, -123.122, 11.0)]
    row = track_length(tracks).first()
    assert row["track_file"] == "walk.gpx" and row["points"] == 3 and 200 < row["length_m"] < 300
