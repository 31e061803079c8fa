"""Tests for the recent nearest-neighbour search against a brute-force all-pairs reference."""

import math
import random
import re

import pyarrow as pa
import pytest

from homefeed.operators import crowds, neighbours
from homefeed.operators.neighbours import RecentNeighbourSearch
from tests.support import get_query_plan, collect_sorted_rows, override_settings, values

COLUMNS = ("town", "id", "latitude", "longitude", "day", "payload")
LOW_LIMITS = {"maxGroupRows": 60, "maxBroadcastBytes": 0}


def haversine_metres(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    delta_lon = math.radians(b["longitude"] - a["longitude"])
    h = math.sin((lat_b - lat_a) / 2) ** 2
    h += math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(max(h, 0), 1))))


def brute_force_neighbours(points, k, lookback_days):
    for point in points:
        candidates = sorted(
            (haversine_metres(point, other), other["id"], other["payload"])
            for other in points
            if other["town"] == point["town"]
            and 1 <= point["day"] - other["day"] <= lookback_days
        )
        for rank, (distance, neighbour_id, payload) in enumerate(
            candidates[:k], start=1
        ):
            yield point["id"], rank, neighbour_id, payload, distance


@pytest.fixture(scope="module")
def points():
    rng = random.Random(11)

    def make_cluster(town, size, latitude, longitude, stddev, days):
        for _ in range(size):
            coordinates = rng.gauss(latitude, stddev), rng.gauss(longitude, stddev)
            yield dict(
                zip(
                    COLUMNS,
                    (town, f"{rng.random()}", *coordinates, rng.choice(days), 1.0),
                )
            )

    return [
        *make_cluster("city", 400, 34, -118, 0.03, range(500)),
        *make_cluster("city", 100, 34.001, -118.001, 0, range(100, 110)),
        *make_cluster("city", 100, 34.02, -118, 0.00001, range(500)),
        *make_cluster("city", 5, 10, -60, 20, range(500)),
        *make_cluster("rush", 3, 37, -122, 1, range(-170, -160)),
        *make_cluster("rush", 300, 37, -122, 0.01, range(-3, -1)),
        *make_cluster("pole", 80, 90, -90, 0.01, range(100)),
        *make_cluster("date line", 40, 0, -180, 0.01, range(100)),
        *make_cluster("date line", 40, 0, 180, 0.01, range(100)),
        *make_cluster("edges", 12, 34, -118, 0.01, (0, 1, 180, 181)),
        *make_cluster("alone", 1, 34, -118, 0, [0]),
    ]


@pytest.mark.parametrize(
    ("pairs_per_site", "limits"),
    [(10**6, {}), (1, {}), (5, LOW_LIMITS)],
    ids=["one pass", "growing radius", "hot groups"],
)
def test_neighbours_match_brute_force(spark, points, pairs_per_site, limits):
    search = RecentNeighbourSearch(["town"], 5, 180, pairs_per_site)
    with override_settings(spark, **limits):
        actual = collect_sorted_rows(
            search.find(spark.createDataFrame(pa.Table.from_pylist(points)))
        )
    assert actual == sorted(brute_force_neighbours(points, 5, 180))


def test_many_query_points_and_dense_cells_match_brute_force(
    spark, points, monkeypatch
):
    monkeypatch.setattr(neighbours, "_FEW_SEEKERS", 0)
    df = spark.createDataFrame(pa.Table.from_pylist(points))
    search = RecentNeighbourSearch(
        ["town"], 5, 180, pairs_per_site=10**6, max_cell_pairs=1_000
    )
    assert collect_sorted_rows(search.find(df)) == sorted(
        brute_force_neighbours(points, 5, 180)
    )


def make_dense_cluster(size):
    """Yield distinct points within about a metre of each other, plus a few outlying points."""
    rng = random.Random(size)
    for i in range(size):
        spread = 1e-5 if i > 10 else 3e-4
        coordinates = 34 + spread * rng.random(), -118 + spread * rng.random()
        yield dict(
            zip(
                COLUMNS,
                ("tower", f"{rng.random()}", *coordinates, rng.randrange(200), 1.0),
            )
        )


def test_dense_cluster_matches_brute_force_with_linear_pair_count(spark, monkeypatch):
    original_as_candidates = crowds.as_candidates
    pair_counts = []

    def spy_as_candidates(pairs):
        pair_counts[-1] += pairs.count()
        return original_as_candidates(pairs)

    def run_search(size):
        pair_counts.append(0)
        df = spark.createDataFrame(pa.Table.from_pylist(list(make_dense_cluster(size))))
        return collect_sorted_rows(
            RecentNeighbourSearch(["town"], 5, 180, max_cell_pairs=80_000).find(df)
        )

    for module in (crowds, neighbours):
        monkeypatch.setattr(module, "as_candidates", spy_as_candidates)
    assert run_search(1_500) == sorted(
        brute_force_neighbours(list(make_dense_cluster(1_500)), 5, 180)
    )
    run_search(6_000)
    assert pair_counts[1] < 5 * pair_counts[0] and pair_counts[1] < 200 * 6_000


def test_dense_cell_passes_process_only_unresolved_query_points(
    spark, points, monkeypatch
):
    original_nearest = crowds.DenseCellSearch._nearest
    ids_per_pass = []

    def spy_nearest(search, candidates):
        ids_per_pass.append(set(values(candidates, "id")))
        return original_nearest(search, candidates)

    monkeypatch.setattr(crowds.DenseCellSearch, "_nearest", spy_nearest)
    dense_points = list(make_dense_cluster(200))
    input_points = dense_points + [point for point in points if point["town"] == "pole"]
    df = spark.createDataFrame(pa.Table.from_pylist(input_points))
    search = RecentNeighbourSearch(
        ["town"], 5, 180, pairs_per_site=10**6, max_cell_pairs=10_000
    )
    assert collect_sorted_rows(search.find(df)) == sorted(
        brute_force_neighbours(input_points, 5, 180)
    )
    assert ids_per_pass[0] <= {point["id"] for point in dense_points}
    assert ids_per_pass[-1] < ids_per_pass[0]


def test_shuffle_scales_partitions_with_pair_count_and_prunes_xyz_columns(
    spark, points, monkeypatch
):
    plans = []

    def spy_as_candidates(pairs):
        plans.append(get_query_plan(pairs, "formatted"))
        return crowds.as_candidates(pairs)

    monkeypatch.setattr(neighbours, "as_candidates", spy_as_candidates)
    monkeypatch.setattr(neighbours, "_PAIRS_PER_TASK", 50)
    null_key_points = [
        point | {"town": None} for point in points if point["town"] == "pole"
    ]
    input_points = null_key_points + [
        point for point in points if point["town"] == "edges"
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(input_points))
    with override_settings(spark, **LOW_LIMITS):
        actual = collect_sorted_rows(
            RecentNeighbourSearch(["town"], 5, 180, pairs_per_site=10**6).find(df)
        )
    assert actual == sorted(brute_force_neighbours(input_points, 5, 180))
    cell_shuffle_pattern = (
        r"Exchange\nInput.*: (.*)\nArguments: hashpartitioning\(cell.*, (\d+)\)"
    )
    shuffles = re.findall(cell_shuffle_pattern, plans[0])
    assert len(shuffles) == 2
    for columns, num_partitions in shuffles:
        assert not re.search(r"(\b|_)[xyz]#", columns)
        assert int(num_partitions) > 100


def test_excludes_points_with_non_finite_coordinates(spark, points):
    pair = [points[0] | {"day": 1}, points[1] | {"day": 2, "latitude": math.inf}]
    df = spark.createDataFrame(pa.Table.from_pylist(pair))
    assert RecentNeighbourSearch(["town"], 5, 180).find(df).isEmpty()
