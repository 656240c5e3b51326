"""The comparison of nearby prices against all pairs, where cells meet, near the poles and in a crowd."""

import math
import random
import re
from statistics import median

import pytest

from hostlens.plans.nearby import nearby_price_comparison


def _distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("listings_per_task", [2000, 3])
def test_nearby_prices_match_all_pairs(spark, listings_per_task):
    rng = random.Random(1)
    centres = [(43.65, -79.38), (0.0, 180.0), (0.0, -180.0), (89.99, 10.0), (-89.995, -100.0), (69.6, 18.9)]
    rows = [(k, "X", round(rng.uniform(20, 90) * 2) / 2.0, rng.choice(["Private room", "Entire home/apt"]),
             max(-90.0, min(90.0, lat + rng.uniform(-0.03, 0.03))), lon + rng.uniform(-0.05, 0.05))
            for k, (lat, lon) in enumerate(centres * 25)]
    rows += [(900, "X", 0.0, "Private room", *centres[0]), (901, "X", 5.0, "Shared room", *centres[0])]
    found = nearby_price_comparison(spark.createDataFrame(
        rows, "id long, city string, price double, room_type string, latitude double, longitude double").selectExpr(
            "id", "city", "CAST(price AS DECIMAL(12, 2)) AS price", "room_type", "latitude", "longitude"), 2.0, listings_per_task)
    expected = {}
    for a in rows:
        others = [b[2] for b in rows if b[0] != a[0] and b[3] == a[3] and b[2] > 0 and _distance(a[4:], b[4:]) <= 2]
        if a[2] > 0:
            expected[a[0]] = (len(others), median(others) if others else None)
    assert {r.id: (r.comparables, r.median_price) for r in found.collect()} == expected
    assert sum(n for n, _ in expected.values()) % 2 == 0 and max(n for n, _ in expected.values()) > 5


def test_a_radius_has_to_be_positive(spark):
    with pytest.raises(ValueError):
        nearby_price_comparison(spark.range(1), 0)


def test_places_are_not_gathered_in_one_process(spark, capsys):
    places = spark.range(50).selectExpr("id", "'X' AS city", "CAST(9 AS DECIMAL(12, 2)) AS price", "'Private room' AS room_type",
                                        "43.0D AS latitude", "id / 100 AS longitude")
    nearby_price_comparison(places).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[cube#", plan) and not re.search(r"BroadcastHashJoin \[cube#\d+, __salt", plan)
