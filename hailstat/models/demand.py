"""Trip demand forecasting by zone and hour of day."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, isnotnull, lit

from hailstat.functions.clock import hour_of_day
from hailstat.functions.events import has_valid_timestamp, is_on_known_trip
from hailstat.functions.numbers import coalesce_zero
from hailstat.models.holdout import HELD_OUT_DAYS, latest_days
from hailstat.session import checkpointed

# Prior strength: at this trip count, a zone's hourly profile has the same weight as the fleet's.
EVIDENCE_TRIPS = 2000

_SLOT_KEY = ["zone", "hour_of_day"]


def hourly_demand(telemetry: DataFrame, zones: DataFrame) -> DataFrame:
    """Count distinct trips per business day, zone and hour of day for the given `zones`."""
    return (
        telemetry.filter(
            is_on_known_trip() & has_valid_timestamp() & isnotnull("sim_day")
        )
        .groupBy("sim_day", "zone", hour_of_day("timestamp").alias("hour_of_day"))
        .agg(count_distinct("trip_id").alias("trips"))
        .join(zones, "zone", "left_semi")
    )


def forecast(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Forecast one day's trips per zone and hour from the `hourly_demand` output in `history`.

    A zone's mean daily volume is distributed by its hourly profile, shrunk toward the fleet's to
    avoid overfitting small zones. `baseline_trips` distributes the volume uniformly.
    """
    slots = zones.select("zone", explode(lit(list(range(24)))).alias("hour_of_day"))
    slot_totals = history.groupBy(*_SLOT_KEY).agg(F.sum("trips").alias("trips"))
    n_days, fleet_trips = history.agg(count_distinct("sim_day"), F.sum("trips")).first()

    trips = coalesce_zero("trips")
    zone_trips = F.sum(trips).over(Window.partitionBy("zone"))
    fleet_hourly_share = F.sum(trips).over(Window.partitionBy("hour_of_day")) / (
        fleet_trips or 1
    )
    hourly_share = (trips + fleet_hourly_share * EVIDENCE_TRIPS) / (
        zone_trips + EVIDENCE_TRIPS
    )
    volume = zone_trips / (n_days or 1)
    return slots.join(slot_totals, _SLOT_KEY, "left").select(
        *_SLOT_KEY,
        (volume * hourly_share).alias("predicted_trips"),
        (volume / 24).alias("baseline_trips"),
    )


def backtest(
    telemetry: DataFrame, zones: DataFrame, n_test_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Forecast the latest days from earlier days and return predictions alongside actuals."""
    demand = checkpointed(hourly_demand(telemetry, zones))
    test_days = latest_days(demand, n_test_days)
    predictions = forecast(demand.filter(~col("sim_day").isin(test_days)), zones)
    return (
        predictions.withColumn("sim_day", explode(lit(test_days).cast("array<int>")))
        .join(demand, ["sim_day", *_SLOT_KEY], "left")
        .select(
            "sim_day",
            *_SLOT_KEY,
            coalesce_zero("trips").alias("actual_trips"),
            "predicted_trips",
            "baseline_trips",
        )
    )


def backtest_errors(results: DataFrame) -> Row:
    """Sum the actual trips and the absolute forecast and baseline errors of a `backtest`."""
    actual = col("actual_trips")
    return results.agg(
        F.sum(actual).alias("trips"),
        F.sum(F.abs(actual - col("predicted_trips"))).alias("forecast_error"),
        F.sum(F.abs(actual - col("baseline_trips"))).alias("baseline_error"),
    ).first()
