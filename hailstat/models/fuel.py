"""Estimate fuel cost from distance and flag unusually high bills."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_pop, var_pop

from hailstat.functions.numbers import is_finite
from hailstat.schemas import VEHICLE_DAY_KEY

# A bill is suspicious if its residual exceeds both thresholds.
TOLERANCE_DEVIATIONS = 3.0
ABSOLUTE_TOLERANCE = 0.01


@dataclass(frozen=True)
class FuelModel:
    """A linear regression of fuel cost on distance, with its RMSE stored in `scatter`."""

    intercept: float
    cost_per_km: float
    scatter: float

    @classmethod
    def fit(cls, bills: DataFrame) -> "FuelModel":
        """Fit by least squares in one pass. The slope is zero if all distances are equal."""
        km, cost = "distance_covered", "fuel_cost"
        moments = bills.agg(
            avg(km), avg(cost), var_pop(km), var_pop(cost), covar_pop(km, cost)
        )
        mean_km, mean_cost, km_variance, cost_variance, covariance = moments.fillna(
            0.0
        ).first()
        slope = covariance / km_variance if km_variance else 0.0
        residual_variance = max(0.0, cost_variance - slope * covariance)
        return cls(mean_cost - slope * mean_km, slope, math.sqrt(residual_variance))

    def judge(self, bills: DataFrame) -> DataFrame:
        """Add the `expected_cost` and a `suspicious` flag to each bill."""
        expected = col("distance_covered") * self.cost_per_km + self.intercept
        tolerance = max(ABSOLUTE_TOLERANCE, TOLERANCE_DEVIATIONS * self.scatter)
        return bills.withColumns(
            {
                "expected_cost": expected,
                "suspicious": col("fuel_cost") - expected > tolerance,
            }
        )


def fuel_bills(costs: DataFrame) -> DataFrame:
    """Filter the current cost records to those with a finite, positive distance and fuel cost."""
    km = col("distance_covered")
    cost = col("fuel_cost")
    is_valid = is_finite(km) & (km > 0) & is_finite(cost) & (cost > 0)
    return costs.filter(is_valid).select(*VEHICLE_DAY_KEY, km, cost)
