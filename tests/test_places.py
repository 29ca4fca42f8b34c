"""Test geospatial queries against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from hailstat.operators import hotspots, nearest, zones
from hailstat.plans import trips, trips_sql
from hailstat.sources.dataset import read_table
from tests.compare import assert_rows, assert_tables_equal, run_sql
from tests.rows import report, read_rows, zone


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


def read_positioned_events(data_dir: str, status: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "raw_telemetry")
        if row["status"] == status
        and None not in (row["lat"], row["lon"])
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
        and (row["lat"], row["lon"]) != (0, 0)
    ]


def get_grid_cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["lat"] * cells_per_degree), math.floor(
        row["lon"] * cells_per_degree
    )


def flood_filled_hotspots(data_dir: str) -> list[tuple]:
    counts = Counter(
        get_grid_cell(row, 1000) for row in read_positioned_events(data_dir, "idle")
    )
    mean = fmean(counts.values())
    unvisited = {cell for cell, count in counts.items() if count >= mean}
    rows = []
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            component.extend(neighbours)
        totals = (
            *min(component),
            len(component),
            sum(counts[cell] for cell in component),
        )
        rows += [(*cell, counts[cell], *totals) for cell in component]
    return rows


def make_idle_reports(cells) -> list[dict]:
    return [report(0, lat=(y + 0.5) / 1000, lon=(x + 0.5) / 1000) for y, x in cells]


def test_hotspots(spark, data_dir):
    assert_rows(trips.idle_hotspots(spark, data_dir), flood_filled_hotspots(data_dir))


def test_hotspots_merge_across_tiles_of_every_size(spark, dataset):
    rng = random.Random(3)
    random_cells = {
        (y, x) for y in range(-20, 20) for x in range(-20, 20) if rng.random() < 0.4
    }
    cell_chain = {(100 + step % 2, step) for step in range(-700, 700)}
    data_dir = dataset(
        raw_telemetry=make_idle_reports(
            random_cells | cell_chain | {(5, -180_000), (5, 179_999)}
        )
    )
    actual_df = hotspots.find_idle_hotspots(
        read_table(spark, data_dir, "raw_telemetry"), (2, 4, 20)
    )
    assert_rows(actual_df, flood_filled_hotspots(data_dir))


def test_steady_state(spark, data_dir):
    points_by_trip = defaultdict(list)
    for row in read_positioned_events(data_dir, "on_trip"):
        if row["trip_id"] is not None and math.isfinite(row["timestamp"] or math.nan):
            points_by_trip[row["trip_id"]].append(
                (row["timestamp"], row["id"], get_grid_cell(row, 100))
            )
    transitions = [
        (min(points)[2], max(points)[2]) for points in points_by_trip.values()
    ]
    pickups = Counter(start for start, _ in transitions)

    mass = initial_mass = {
        cell: pickups[cell] / len(transitions) for pair in transitions for cell in pair
    }
    for _ in range(20):
        next_mass = {cell: 0.0 if pickups[cell] else mass[cell] for cell in mass}
        for start, end in transitions:
            next_mass[end] += mass[start] / pickups[start]
        mass = next_mass

    expected = [(*cell, initial_mass[cell], mass[cell]) for cell in mass]
    assert_rows(trips.cell_steady_state(spark, data_dir), expected)


def test_zone_recentering(spark, data_dir):
    points = [
        (row["lat"], row["lon"]) for row in read_positioned_events(data_dir, "on_trip")
    ]
    zone_rows = read_rows(data_dir, "service_zones")
    centres = {row["zone"]: (row["centre_lat"], row["centre_lon"]) for row in zone_rows}
    for _ in range(10):
        clusters = defaultdict(list)
        for point in points:
            clusters[
                min(centres, key=lambda name: (math.dist(point, centres[name]), name))
            ].append(point)
        centres |= {
            name: tuple(map(fmean, zip(*members))) for name, members in clusters.items()
        }

    expected = [
        (name, *centre, len(clusters[name])) for name, centre in centres.items()
    ]
    assert_rows(trips.zone_recentering(spark, data_dir), expected)


def test_zone_recentering_breaks_distance_ties_by_zone_name(spark, dataset):
    data_dir = dataset(
        raw_telemetry=[report(0, "on_trip", lat=2.0, lon=1.0)],
        service_zones=[zone("b", 1.0, 1.0), zone("a", 3.0, 1.0)],
    )
    assert_rows(
        trips.zone_recentering(spark, data_dir),
        [("a", 2.0, 1.0, 1), ("b", 1.0, 1.0, 0)],
    )


def test_zone_recentering_handles_many_centres_in_multiple_passes(table):
    zones_df = table(
        "service_zones", [zone(f"z{n}", n / 1000, 1.0) for n in range(12_000)]
    )
    trip_reports = [report(0, "on_trip", lat=lat, lon=1.0) for lat in (0.0051, 11.9)]
    telemetry_df = table("raw_telemetry", trip_reports)
    recentred_df = zones.recentre_zones(
        telemetry_df, zones_df, iterations=2, centres_per_pass=5000
    )
    assert recentred_df.count() == 12_000
    assert_rows(
        recentred_df.filter("points > 0"),
        [("z5", 0.0051, 1.0, 1), ("z11900", 11.9, 1.0, 1)],
    )


def test_nearest_vehicle_matches_sql_when_every_cell_is_subdivided(spark, data_dir):
    telemetry_df = read_table(spark, data_dir, "raw_telemetry")
    actual_df = nearest.find_nearest_idle_vehicles(telemetry_df, reports_per_cell=0)
    assert_tables_equal(actual_df, run_sql(trips_sql.NEAREST_IDLE_VEHICLE, data_dir))


@pytest.mark.parametrize(
    "patch_degrees", [0.0009, 0], ids=["in a patch", "on one spot"]
)
def test_comparisons_scale_near_linearly_for_clustered_vehicles(
    spark, dataset, logged, patch_degrees
):
    rng = random.Random(0)

    def make_random_report(status: str, lat: float, name: str) -> dict:
        lat, lon = (coord + patch_degrees * rng.random() for coord in (lat, -41.62))
        return report(
            120 * rng.random(), status, vehicle_id=name, trip_id=name, lat=lat, lon=lon
        )

    for size in (1000, 4000):
        idle_reports = [
            make_random_report("idle", 31.24, f"waiting {n}") for n in range(size)
        ]
        pickups = [
            make_random_report("on_trip", 31.244, f"leaving {n}") for n in range(size)
        ]
        data_dir = dataset(raw_telemetry=idle_reports + pickups)
        actual_df = trips.nearest_idle_vehicle(spark, data_dir)
        assert_tables_equal(
            actual_df, run_sql(trips_sql.NEAREST_IDLE_VEHICLE, data_dir)
        )
    comparisons_small, comparisons_large = (
        record["comparisons"] for record in logged("search finished")
    )
    assert (
        comparisons_large < 6.5 * comparisons_small and comparisons_large < 200 * size
    )


def test_nearest_vehicle_with_many_vehicles_at_same_position(spark, dataset):
    idle_reports = [report(0, vehicle_id=f"veh_{n}", id=n) for n in range(500)]
    pickups = [
        report(
            seconds, "on_trip", trip_id=trip, vehicle_id=vehicle, lat=lat, id=-seconds
        )
        for seconds, trip, vehicle, lat in [
            (1, "by the first", "veh_0", 31.24),
            (120, "down the road", "veh_7", 31.25),
            (121, "too long after", "veh_7", 31.24),
        ]
    ]
    actual_df = trips.nearest_idle_vehicle(
        spark, dataset(raw_telemetry=idle_reports + pickups)
    )
    assert_rows(
        actual_df.drop("vehicle_id"),
        [
            ("by the first", "veh_1", 0),
            ("down the road", "veh_0", 1112),
            ("too long after", None, None),
        ],
    )


def generate_scattered_fleet(
    size: int, lat: float = 31.24, lon: float = -41.62
) -> list[dict]:
    """Generate ten minutes of reports near a point: 25% pickups, 75% idle, skewed on vehicle ID."""
    rng = random.Random(size)
    return [
        report(
            rng.randrange(600),
            "idle" if n % 4 else "on_trip",
            trip_id=f"trip {n} at {lat}",
            vehicle_id=rng.choice(["veh_0000", f"veh_{n}"]),
            lat=min(round(lat + rng.uniform(-0.03, 0.03), 3), 90.0),
            lon=round((lon + rng.uniform(-0.03, 0.03) + 180) % 360 - 180, 3),
        )
        for n in range(size)
    ]


def test_nearest_vehicle_matches_sql_when_tiles_are_split_into_blocks(spark, dataset):
    centres = [(31.24, -41.62), (0.0, 180.0), (89.99, 10.0)]
    data_dir = dataset(
        raw_telemetry=[
            row for centre in centres for row in generate_scattered_fleet(1200, *centre)
        ]
    )
    telemetry_df = read_table(spark, data_dir, "raw_telemetry")
    actual_df = nearest.find_nearest_idle_vehicles(
        telemetry_df, reports_per_cell=4, rows_per_block=25
    )
    assert_tables_equal(actual_df, run_sql(trips_sql.NEAREST_IDLE_VEHICLE, data_dir))


def test_passes_over_pickups_stay_bounded_as_fleet_density_grows(table, monkeypatch):
    row_counts = []
    original_checkpointed = nearest.checkpointed

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpointed(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(nearest, "checkpointed", checkpoint_and_count)
    for size in (400, 8000):
        row_counts.clear()
        pickup_count = nearest.find_nearest_idle_vehicles(
            table("raw_telemetry", generate_scattered_fleet(size))
        ).count()
        assert pickup_count == size // 4 and sum(row_counts) < 3 * pickup_count
