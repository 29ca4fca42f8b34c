"""Find the nearest other idle vehicle for each pickup, as a measure of dispatch quality.

Joining each pickup to every idle report in range is quadratic in fleet size, so candidate pairs are
never shuffled. Instead, space and time are partitioned into tiles. Each report is assigned to one
tile, and each pickup is replicated to the few tiles its search range overlaps. The nearest match is
found per tile and then reduced across tiles. The result is exact.

Tiles are cubes in 3D space, so the poles and the antimeridian need no special handling. Small tiles
are searched in batches, and tiles too large for one task are split into blocks.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    when,
    xxhash64,
)

from hailstat import runlog
from hailstat.functions.events import has_valid_timestamp, is_idle, is_on_known_trip
from hailstat.functions.geo import has_valid_position
from hailstat.operators.cell_search import EARTH_RADIUS_METRES, find_closest_reports
from hailstat.operators.ordered import get_first_per_key
from hailstat.schemas import EVENT_ORDER
from hailstat.session import checkpointed

MAX_DISTANCE_METRES = 2000
MAX_AGE_SECONDS = 120
REPORTS_PER_CELL = 32
ROWS_PER_BLOCK = 250_000

_PLACE = ("vehicle_id", "lat", "lon", "timestamp")
_FOUND = "trip_id string, vehicle_id string, metres int, id bigint, other string, compared bigint"
# Tile edge length in search radii. Larger tiles mean fewer searches cross a tile boundary.
_RADII_PER_TILE = 8
_BUNDLES_PER_TASK = 16


def find_nearest_idle_vehicles(
    telemetry: DataFrame,
    max_metres: int = MAX_DISTANCE_METRES,
    max_age_seconds: float = MAX_AGE_SECONDS,
    reports_per_cell: int = REPORTS_PER_CELL,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return one row per trip with the nearest other vehicle that reported idle just before pickup.

    Distances are in whole metres, and ties are broken by lowest report ID. The nearest vehicle and
    distance are null if no vehicle was in range. Tiles with more than `rows_per_block` reports or
    pickups are split across tasks, and within a task, cells larger than `reports_per_cell` are
    subdivided. Neither setting affects the result. The number of comparisons is logged.
    """
    positions = telemetry.filter(has_valid_timestamp() & has_valid_position())
    trip_positions = positions.filter(is_on_known_trip()).select(
        "trip_id", *_PLACE, "id"
    )
    idle_positions = positions.filter(is_idle() & isnotnull("vehicle_id"))
    radius = max_metres + 1
    seconds = max(max_age_seconds, 1)

    report_tile = _tile_hash(
        [
            floor(axis)
            for axis in (*_ecef_coordinates(radius), col("timestamp") / seconds)
        ]
    )
    reports = idle_positions.select(*_PLACE, col("id").cast("bigint"), report_tile)
    pickups = checkpointed(
        get_first_per_key(trip_positions, ["trip_id"], EVENT_ORDER).drop("id")
    )
    tiled_pickups = _explode_to_search_tiles(pickups, radius, seconds)
    rows = tiled_pickups.unionByName(reports, allowMissingColumns=True)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        trip_ids = bucket["trip_id"]
        pickups_and_reports = bucket.filter(trip_ids.is_valid()), bucket.filter(
            trip_ids.is_null()
        )
        return find_closest_reports(
            *pickups_and_reports, max_metres, max_age_seconds, reports_per_cell
        )

    candidates = (
        _assign_buckets(rows, rows_per_block)
        .groupBy("bundle")
        .applyInArrow(search_bucket, _FOUND)
    )
    match = when(isnotnull("metres"), struct("metres", "id", "other"))
    nearest = checkpointed(
        candidates.groupBy("trip_id", "vehicle_id").agg(
            F.min(match).alias("best"), F.sum("compared").alias("compared")
        )
    )
    comparisons = nearest.agg(F.sum("compared")).first()[0] or 0
    runlog.record("nearest", "search finished", comparisons=comparisons)
    return nearest.select(
        "trip_id",
        "vehicle_id",
        col("best.other").alias("nearest_vehicle_id"),
        col("best.metres").alias("distance_m"),
    )


def _ecef_coordinates(radius: float) -> list[Column]:
    """Return Earth-centred (ECEF) coordinates in tile edge lengths for the given search `radius`."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [
        axis * (EARTH_RADIUS_METRES / radius / _RADII_PER_TILE) for axis in unit_vector
    ]


def _tile_hash(indices: list[Column]) -> Column:
    """Hash tile indices into a key. Collisions are harmless: those tiles are searched together."""
    return xxhash64(*indices).alias("tile")


def _explode_to_search_tiles(
    pickups: DataFrame, radius: float, seconds: float
) -> DataFrame:
    """Replicate each pickup to every tile its search range overlaps, about four on average."""
    margin = 1 / _RADII_PER_TILE
    time = col("timestamp")
    axis_bounds = [(axis - margin, axis + margin) for axis in _ecef_coordinates(radius)]
    # Pad by one millisecond to allow for rounding errors.
    axis_bounds.append(((time - (seconds + 0.001)) / seconds, time / seconds))
    for name, bounds in zip("xyzt", axis_bounds):
        pickups = pickups.withColumn(name, explode(sequence(*map(floor, bounds))))
    return pickups.select(
        "trip_id", *_PLACE, _tile_hash([col(name) for name in "xyzt"])
    )


def _assign_buckets(rows: DataFrame, rows_per_block: int) -> DataFrame:
    """Hash-partition tiles into buckets whose size doesn't grow with the table.

    A hot tile's reports and pickups are both salted into blocks, and each pair of pickup and report
    blocks becomes a separate tile. Every hot tile has more than `rows_per_block` rows, so the list
    of hot tiles is small enough to broadcast.
    """
    spark = rows.sparkSession
    is_pickup = isnotnull("trip_id")
    counts = count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("reports")
    tile_sizes = checkpointed(rows.groupBy("tile").agg(*counts))
    hot_tiles = tile_sizes.filter(greatest("pickups", "reports") > rows_per_block)
    pickup_blocks, report_blocks = (
        greatest(ceil(col(name) / rows_per_block), lit(1))
        for name in ("pickups", "reports")
    )
    replicated_count = col("pickups") * report_blocks + col("reports") * pickup_blocks
    total_rows = tile_sizes.agg(F.sum(replicated_count)).first()[0] or 0
    num_partitions = max(
        math.ceil(total_rows / rows_per_block), spark.sparkContext.defaultParallelism
    )

    num_salts = when(is_pickup, pickup_blocks).otherwise(report_blocks)
    num_replicas = when(is_pickup, report_blocks).otherwise(pickup_blocks)
    salt = pmod(xxhash64("trip_id", "id", *_PLACE), num_salts)
    block_pair = when(is_pickup, array(salt, "other")).otherwise(array("other", salt))
    return (
        rows.join(broadcast(hot_tiles), "tile", "left")
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .select("trip_id", "id", *_PLACE, _tile_hash([col("tile"), block_pair]))
        .withColumn("bundle", pmod("tile", lit(num_partitions * _BUNDLES_PER_TASK)))
        .repartition(num_partitions, "bundle")
    )
