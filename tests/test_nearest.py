"""Tests for the nearest-site lookup, checked against a brute-force search."""

import math
import random

import pytest

from strata.operators.nearest import nearest_site
from tests.support import assert_rows, create_df

# (lat, lon, lat_spread, lon_spread) in degrees for a city, both sides of the antimeridian, and the North Pole.
REGIONS = [
    (41.9, -87.6, 0.012, 0.016),
    (-16.5, 180.0, 0.006, 0.006),
    (89.995, 0.0, 0.005, 180.0),
]


def haversine_meters(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def generate_random_points(rng, points_per_region):
    return [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for lat, lon, lat_spread, lon_spread in REGIONS
        for _ in range(points_per_region)
    ]


@pytest.mark.parametrize("max_listed", [256, 6], ids=["listed", "crowded"])
def test_nearest_site_matches_brute_force(spark, max_listed):
    rng = random.Random(11)
    dense_cluster = [
        (41.9 + rng.uniform(0, 1e-3), -87.6 + rng.uniform(0, 1e-3)) for _ in range(80)
    ]
    locations = generate_random_points(rng, 8) + dense_cluster
    # Some locations have two sites; the tie must resolve to the smaller ID.
    sites = [
        (f"s{999 - i}", *coords) for i, coords in enumerate(locations + locations[::5])
    ]
    points = [
        (i, *coords)
        for i, coords in enumerate(
            generate_random_points(rng, 80) + locations[:3] * 2 + [(-41.9, 92.4)]
        )
    ]

    def find_nearest_brute_force(point):
        distance, site = min(
            (haversine_meters(*point[1:], lat, lon), site) for site, lat, lon in sites
        )
        return (*point, site, distance) if distance <= 500 else (*point, None, None)

    result_df = nearest_site(
        create_df(spark, "id int, lat double, lon double", points),
        create_df(spark, "site string, lat double, lon double", sites),
        "site",
        500,
        max_listed,
    )
    assert_rows(result_df, map(find_nearest_brute_force, points))
