"""Similarity and nearest-neighbour joins against brute force over all pairs."""

from __future__ import annotations

import difflib
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from grist.functions.geo import EARTH_RADIUS_KM
from grist.operators.fuzzy import match_block, similarity_join
from grist.operators.spatial import nearest_site
from grist.plans.movies import reconciled_ratings


def brute_matches(dirty, canonical, cutoff):
    out = set()
    for a in set(dirty):
        for b in set(canonical):
            r = difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()
            if r >= cutoff:
                out.add((a, b, r))
    return out


def test_similarity_join_equals_brute_force(spark):
    rng = random.Random(5)
    alphabet = "abcde fghé"
    canonical = list({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))) for _ in range(120)})
    dirty = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(300)]
    # awkward cases: asymmetric pair, exact 0.6, non-ASCII, very long string
    canonical += ["diet", "abcde", "Amélie", "x" * 80]
    dirty += ["tide", "abcxy", "Amelie", "x" * 79, ""]
    got = similarity_join(spark.createDataFrame([(d,) for d in dirty], "t string"), "t",
                          spark.createDataFrame([(c,) for c in canonical], "t string"), "t", 0.6,
                          dirty_block=64, canonical_block=32)
    assert {(r["a"], r["b"], r["score"]) for r in got.collect()} == brute_matches(dirty, canonical, 0.6)
    assert ("abcxy", "abcde", 0.6) in brute_matches(["abcxy"], ["abcde"], 0.6)


def test_reconciled_mean_rounds_half_to_even(spark):
    titles = spark.createDataFrame([("Blade Runner",), ("Heat",), ("Unwatched",)], "title string")
    typed = [("Blade Runner", 8), ("blade runner", 9), ("Blade Runer ", 8), ("Blade Runner", 8), ("Blade Runner", 8),
             ("Blade Runner", 8), ("Blade Runner", 8), ("Blade Runner", 8), ("Heat", None), ("Heat", 7), ("zzz", 3)]
    ratings = spark.createDataFrame(typed, "title string, rating int")
    out = {r["title"]: r["average_rating"] for r in reconciled_ratings(ratings, titles).collect()}
    # 'blade runner' scores 0.83 against the title and counts; mean of 8,9,8,8,8,8,8,8 is 8.125
    assert out == {"Blade Runner": 8.12, "Heat": 7.0}


def brute_nearest(points, sites):
    out = []
    for lat, lon in points:
        best = None
        for sid, slat, slon in sites:
            p1, p2 = math.radians(lat), math.radians(slat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(slon) - math.radians(lon)) / 2) ** 2
            d = 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))
            if best is None or (d, sid) < best:
                best = (d, sid)
        out.append((lat, lon, best[1], best[0]))
    return out


def test_nearest_site_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    sites = [(f"s{i:03d}", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(300)]
    sites += [("pole", 89.99, 10.0), ("east", 0.0, 179.99), ("tie_b", 10.0, 11.0), ("tie_a", 10.0, 9.0)]
    points = [(float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for _ in range(200)]
    points += [(90.0, 0.0), (0.0, -179.99), (10.0, 10.0), (-89.9, 45.0)]
    got = nearest_site(spark.createDataFrame(points, "latitude double, longitude double"),
                       spark.createDataFrame(sites, "station string, latitude double, longitude double"), "station")
    got = sorted((r["latitude"], r["longitude"], r["station"], r["distance_km"]) for r in got.collect())
    want = sorted(brute_nearest(points, sites))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], rel=1e-9)
    assert ("tie_a" in [g[2] for g in got if (g[0], g[1]) == (10.0, 10.0)])


@pytest.mark.parametrize("alphabet, longest, cutoff", [("ab", 64, 0.6), ("abcdé \U0001f600", 90, 0.3), ("abc", 120, 0.8), ("ab", 9, 1.0)])
def test_blocks_score_as_difflib(alphabet, longest, cutoff):
    rng = random.Random(longest)
    a, b = ([*{"".join(rng.choice(alphabet) for _ in range(rng.choice([rng.randint(0, 8), rng.randint(0, longest)]))) for _ in range(70)}] for _ in range(2))
    assert set(match_block(a, b, cutoff).itertuples(index=False, name=None)) == brute_matches(a, b, cutoff)
