"""Time-based holdout selection for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

HELD_OUT_DAYS = 3


def latest_days(df: DataFrame, n_days: int = HELD_OUT_DAYS) -> list[int]:
    """Return the latest `n_days` distinct `sim_day` values in ascending order."""
    latest_rows = df.select("sim_day").distinct().orderBy(desc("sim_day")).take(n_days)
    return sorted(day for (day,) in latest_rows)
