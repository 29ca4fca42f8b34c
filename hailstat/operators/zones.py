"""K-means clustering to recompute service zone centres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    pmod,
    struct,
    transform,
)

from hailstat.functions.events import is_on_trip
from hailstat.functions.geo import has_valid_position
from hailstat.schemas import SERVICE_ZONE_SCHEMA
from hailstat.session import cached, checkpointed

# Approximate number of centres sent to tasks per pass. More centres need extra passes over the points.
CENTRES_PER_PASS = 50_000


def recentre_zones(
    telemetry: DataFrame,
    zones: DataFrame,
    iterations: int = 10,
    centres_per_pass: int = CENTRES_PER_PASS,
) -> DataFrame:
    """Move each zone's centre to the centroid of its nearest on-trip positions (k-means).

    Positions are never shuffled: each iteration scans the cached partitions and shuffles only
    three aggregates per zone. A centre with no assigned points is left unchanged.
    """
    centres = zones.select(*SERVICE_ZONE_SCHEMA, lit(0).cast("bigint").alias("points"))
    num_passes = -(-zones.count() // centres_per_pass)
    with cached(
        telemetry.filter(is_on_trip() & has_valid_position()).select("lat", "lon")
    ) as points:
        for _ in range(iterations if num_passes else 0):
            assigned = _with_nearest_centre(points, centres, num_passes).select(
                "nearest.zone", "lat", "lon"
            )
            by_zone = assigned.unionByName(centres, allowMissingColumns=True).groupBy(
                "zone"
            )
            updated_coords = (
                coalesce(avg(axis), F.max(f"centre_{axis}")).alias(f"centre_{axis}")
                for axis in ("lat", "lon")
            )
            centres = checkpointed(
                by_zone.agg(*updated_coords, count("lat").alias("points"))
            )
    return centres


def _with_nearest_centre(
    points: DataFrame, centres: DataFrame, num_passes: int
) -> DataFrame:
    """Add the `nearest` centre's squared distance and zone, breaking ties by ascending zone name."""

    def build_candidate(centre: Column) -> Column:
        squared_distance = (col("lat") - centre.centre_lat) ** 2 + (
            col("lon") - centre.centre_lon
        ) ** 2
        return struct(squared_distance.alias("far"), centre.zone.alias("zone"))

    candidates = transform("centres", build_candidate)
    points = points.withColumn(
        "nearest", lit(None).cast("struct<far: double, zone: string>")
    )
    for pass_index in range(num_passes):
        centre_batch = centres.filter(
            pmod(F.hash("zone"), lit(num_passes)) == pass_index
        )
        centre_array = centre_batch.agg(
            collect_list(struct(*SERVICE_ZONE_SCHEMA))
        ).scalar()
        points = (checkpointed(points) if pass_index else points).withColumn(
            "centres", centre_array
        )
        points = points.withColumn("nearest", least("nearest", array_min(candidates)))
        points = points.drop("centres")
    return points
