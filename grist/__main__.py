"""Command-line entry points: ``python -m grist <job> <input> <output> [options]``.

Each job reads its input with a declared schema (Parquet by default; ``--format`` selects
JSON lines, CSV or text where the raw files come in that shape) and writes its output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from grist.session import build_session
from grist.sources import schemas
from grist.sources.readers import read_input, read_pagecount_files

JOBS = {}


def job(name):
    def register(fn):
        JOBS[name] = fn
        return fn
    return register


@job("group_averages")
def _group_averages(spark, a):
    from grist.plans.comments import write_group_averages
    comments = read_input(spark, a.input, schemas.columns(schemas.COMMENTS, "subreddit", "score"), a.format)
    write_group_averages(comments, a.output)


@job("best_relative_author")
def _best_relative_author(spark, a):
    from grist.plans.comments import write_best_relative_author
    comments = read_input(spark, a.input, schemas.columns(schemas.COMMENTS, "subreddit", "author", "score"), a.format)
    write_best_relative_author(comments, a.output)


@job("word_count")
def _word_count(spark, a):
    from grist.plans.comments import write_word_count
    if a.format == "text":
        bodies = spark.read.text(a.input).select(F.col("value").alias("body"))
    else:
        bodies = read_input(spark, a.input, schemas.columns(schemas.COMMENTS, "body"), a.format)
    write_word_count(bodies, a.output, a.mode)


@job("merge_comments")
def _merge_comments(spark, a):
    """Merges a batch (``input``) into the keyed table at ``output``, as a new version."""
    from grist.plans.comments import merge_latest
    from grist.streaming.sinks import KeyedTableSink, complete_versions, read_latest
    batch = read_input(spark, a.input, schemas.COMMENTS, a.format)
    versions = complete_versions(spark, a.output)
    current = read_latest(spark, a.output, schemas.COMMENTS) if versions else None
    merged = merge_latest(current, batch)
    KeyedTableSink(a.output, ["id"], schemas.COMMENTS)(merged, (versions[-1] + 1) if versions else 0)


@job("observation_etl")
def _observation_etl(spark, a):
    from grist.plans.weather import write_observation_etl
    write_observation_etl(read_input(spark, a.input, schemas.WEATHER_OBS, a.format), a.output)


@job("observation_load")
def _observation_load(spark, a):
    from grist.plans.weather import write_observation_load
    write_observation_load(read_input(spark, a.input, schemas.WEATHER_OBS, a.format), a.output, a.quarantine)


@job("monthly_precip")
def _monthly_precip(spark, a):
    from grist.plans.weather import write_monthly_reports
    write_monthly_reports(read_input(spark, a.input, schemas.WEATHER_OBS, a.format), a.output)


def _pagecounts(spark, a):
    if a.format == "text":
        return read_pagecount_files(spark, a.input)
    return read_input(spark, a.input, schemas.PAGECOUNTS, a.format)


@job("top_page_per_hour")
def _top_page_per_hour(spark, a):
    from grist.plans.pagecounts import write_top_page_per_hour
    write_top_page_per_hour(_pagecounts(spark, a), a.output)


@job("pagecounts_hourly")
def _pagecounts_hourly(spark, a):
    from grist.plans.pagecounts import write_hourly_table
    write_hourly_table(_pagecounts(spark, a), a.output)


@job("parse_logs")
def _parse_logs(spark, a):
    from grist.plans.logs import write_parsed_logs
    write_parsed_logs(read_input(spark, a.input, schemas.ACCESS_LOG, a.format), a.output, a.quarantine)


@job("log_correlation")
def _log_correlation(spark, a):
    from grist.plans.logs import log_correlation
    row = log_correlation(read_input(spark, a.input, schemas.ACCESS_LOG, a.format)).first()
    print(f"r = {row['r']}\nr^2 = {row['r2']}")


@job("binned_report")
def _binned_report(spark, a):
    from grist.plans.experiments import write_binned_report
    write_binned_report(read_input(spark, a.input, schemas.SEARCH_USERS, a.format), a.output)


@job("reconciled_ratings")
def _reconciled_ratings(spark, a):
    """``input`` holds the typed ratings; ``--titles`` the canonical titles (UTF-8 text)."""
    from grist.plans.movies import read_titles, write_reconciled_ratings
    ratings = read_input(spark, a.input, schemas.MOVIE_RATINGS, a.format)
    titles = read_titles(spark, a.titles)
    write_reconciled_ratings(ratings, titles, a.output)


@job("classify_site")
def _classify_site(spark, a):
    from grist.plans.sites import write_classify_site
    acc = write_classify_site(read_input(spark, a.input, schemas.CLIMATE_YEARS, a.format), a.output)
    print(f"validation accuracy = {acc}")


@job("clean_tracks")
def _clean_tracks(spark, a):
    from grist.plans.tracks import write_clean_tracks
    lengths = write_clean_tracks(read_input(spark, a.input, schemas.GPX_TRACKS, a.format), a.output)
    lengths.orderBy("track_file").show(truncate=False)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m grist")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "text", "gpx"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "errorifexists"])
    parser.add_argument("--quarantine", help="folder for rejected rows")
    parser.add_argument("--titles", help="canonical titles, one per line")
    parser.add_argument("--master")
    a = parser.parse_args(argv)
    spark = build_session(f"grist-{a.job}", a.master)
    JOBS[a.job](spark, a)
    return 0


if __name__ == "__main__":
    sys.exit(main())
