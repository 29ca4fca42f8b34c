"""Origin-destination flows between grid cells and the fleet's steady-state distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
)

from hailstat.functions.events import has_valid_timestamp, is_on_known_trip
from hailstat.functions.geo import (
    DISTRICT_CELLS_PER_DEGREE,
    grid_index,
    has_valid_position,
)
from hailstat.functions.numbers import coalesce_zero
from hailstat.operators.skew import fits_broadcast
from hailstat.schemas import EVENT_ORDER
from hailstat.session import checkpointed

_CELL_KEY = ["cell_y", "cell_x"]
_STEPS_PER_CHECKPOINT = 5


def aggregate_cell_flows(
    telemetry: DataFrame, cells_per_degree: int = DISTRICT_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate trip count, total fare and mean duration per pair of pickup and drop-off cells."""
    trip_point = struct(
        *EVENT_ORDER,
        grid_index("lat", cells_per_degree).alias("y"),
        grid_index("lon", cells_per_degree).alias("x"),
    )
    trips = (
        telemetry.filter(
            has_valid_timestamp() & has_valid_position() & is_on_known_trip()
        )
        .groupBy("trip_id")
        .agg(
            F.min(trip_point).alias("pickup"),
            F.max(trip_point).alias("dropoff"),
            F.sum("fare").alias("fare"),
        )
    )
    return trips.groupBy(
        col("pickup.y").alias("from_y"),
        col("pickup.x").alias("from_x"),
        col("dropoff.y").alias("to_y"),
        col("dropoff.x").alias("to_x"),
    ).agg(
        count("*").alias("trips"),
        F.sum("fare").alias("total_fare"),
        avg(col("dropoff.timestamp") - col("pickup.timestamp")).alias("mean_seconds"),
    )


def estimate_steady_state(flows: DataFrame, steps: int = 20) -> DataFrame:
    """Estimate the fleet's steady-state share per cell by power iteration.

    Starts from the observed pickup distribution and applies `steps` Markov transitions based on
    the output of `aggregate_cell_flows`. Each step is a sparse matrix-vector product implemented
    as a join and a sum. Cells with no outgoing trips are absorbing, so shares always sum to one.
    """
    flows = checkpointed(
        flows.withColumnsRenamed({"from_y": "cell_y", "from_x": "cell_x"})
    )
    destination = [col("to_y").alias("cell_y"), col("to_x").alias("cell_x")]
    cells = checkpointed(
        flows.select(*_CELL_KEY, "trips")
        .unionByName(flows.select(*destination, lit(0).alias("trips")))
        .groupBy(*_CELL_KEY)
        .agg(F.sum("trips").alias("pickups"))
        .withColumn("pickup_share", col("pickups") / flows.agg(F.sum("trips")).scalar())
    )
    transitions = checkpointed(
        cells.join(flows, _CELL_KEY, "left").select(
            *_CELL_KEY,
            coalesce("to_y", "cell_y").alias("to_y"),
            coalesce("to_x", "cell_x").alias("to_x"),
            coalesce(try_divide("trips", "pickups"), lit(1.0)).alias("chance"),
        )
    )
    if fits_broadcast(transitions):
        transitions = broadcast(transitions)

    shares = cells.select(*_CELL_KEY, col("pickup_share").alias("share"))
    for step in range(1, steps + 1):
        by_destination = shares.join(transitions, _CELL_KEY).groupBy(*destination)
        shares = by_destination.agg(F.sum(col("share") * col("chance")).alias("share"))
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            shares = checkpointed(shares)
    return cells.join(shares, _CELL_KEY, "left").select(
        *_CELL_KEY, "pickup_share", coalesce_zero("share").alias("settled_share")
    )
