"""The nearest alternatives against all pairs, at the poles, the date line and in crowds."""

import math
import random

import pytest

from staylens.operators.alternatives import (EARTH_RADIUS_KM, RADII_KM, nearby_alternatives,
                                             uncrowded_radii)

SCHEMA = "id bigint, latitude double, longitude double, room_type string, accommodates int"


def distance(a, b):
    half = (math.sin(math.radians(b[1] - a[1]) / 2) ** 2 + math.cos(math.radians(a[1]))
            * math.cos(math.radians(b[1])) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, half)))


def made_up_listings():
    rng = random.Random(5)
    rows = []
    for centre in ((90, 0), (-90, 10), (89.97, 50), (12.5, 180), (12.5, -180), (45, 7), (0, 0.03)):
        for spread in (0.0002, 0.003, 0.03):
            for _ in range(18):
                latitude = max(-90.0, min(90.0, centre[0] + rng.gauss(0, spread)))
                scale = max(0.01, math.cos(math.radians(latitude)))
                longitude = (centre[1] + rng.gauss(0, spread / scale) + 180) % 360 - 180
                rows.append((latitude, longitude, rng.choice("AB"), rng.choice([1, 2, 3, 4, 9])))
    rows += [(45.0, 7.0, "A", 2)] * 40 + [(45.0, 7.0, "A", 3)] * 3  # one tower
    rows = [(k, *row) for k, row in enumerate(rows)]
    return rows + rows[:30] + [(9001, 0.0, 0.0, "A", 2), (9002, None, 7.0, "A", 2), (9003, 91.0, 7.0, "A", 2),
                               (9004, 45.0, 7.0, None, 2), (9005, 45.0, 7.0, "A", None)]


@pytest.mark.parametrize("radii", [(0.04, 0.2, 1.0, 5.0), (5.0,)])
def test_alternatives_match_all_pairs(spark, radii):
    rows = made_up_listings()
    got = nearby_alternatives(spark.createDataFrame(rows, SCHEMA), radii=radii).collect()
    usable = [r for r in set(rows) if r[0] < 9000]
    expected = {}
    for a in usable:
        near = sorted((distance(a, b), b[0]) for b in usable
                      if a[0] != b[0] and a[3] == b[3] and b[4] >= a[4] and distance(a, b) <= 5)
        expected |= {(a[0], k + 1): found for k, found in enumerate(near[:3])}
    assert {(r["id"], r["rank"]) for r in got} == set(expected)
    for row in got:
        far, other = expected[row["id"], row["rank"]]
        assert row["distance_km"] == pytest.approx(far, abs=1e-7)
        assert row["alternative_id"] == other


def test_search_starts_smaller_where_listings_are_dense(spark):
    for step, first in ((1e-6, 0.00032), (1e-4, 0.008), (1e-2, 1.0)):
        rows = [(k, 45 + k // 40 * step, 7 + k % 40 * step, "A", 2) for k in range(1600)]
        listings = spark.createDataFrame(rows, SCHEMA)
        radii = uncrowded_radii(listings, RADII_KM)
        assert radii[0] == first and radii[-1] == 5
    got = nearby_alternatives(listings).where("id = 0").orderBy("rank").collect()
    assert [r["alternative_id"] for r in got] == [1, 40, 41]


def test_no_listings(spark):
    assert nearby_alternatives(spark.createDataFrame([], SCHEMA)).collect() == []
