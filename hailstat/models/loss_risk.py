"""Predict the probability that a vehicle-day is unprofitable from that vehicle's prior days only."""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    signum,
    try_divide,
    when,
)

from hailstat import runlog
from hailstat.functions.numbers import is_finite
from hailstat.models.holdout import HELD_OUT_DAYS, latest_days
from hailstat.operators.ordered import with_ordered_window, running_sum
from hailstat.schemas import VEHICLE_DAY_KEY
from hailstat.session import cached, checkpointed, create_single_row_df
from hailstat.warehouse import AppendTable, Warehouse

FEATURES = ("loss_odds", "typical_net", "recent_margin")
RECENT_DAYS = 3
REGULARIZATION = 0.01
# Round weights to this many decimals so that they don't depend on task completion order.
WEIGHT_DECIMALS = 6

SAVED_MODEL = AppendTable(
    "models/loss_risk", dict.fromkeys(("intercept", *FEATURES), "double")
)


@dataclass(frozen=True)
class LossRiskModel:
    """A logistic regression on `FEATURES`, small enough to store as one table row."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame) -> "LossRiskModel":
        """Fit on `history_features` output, using the smoothed base rate if a class is missing."""
        n_examples, n_losses = examples.agg(
            count("*"), count_if("unprofitable")
        ).first()
        if n_losses in (0, n_examples):
            return cls(
                math.log((n_losses + 1) / (n_examples - n_losses + 1)),
                (0.0,) * len(FEATURES),
            )
        training = examples.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("unprofitable").cast("double").alias("label"),
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION, tol=1e-4
        )
        with cached(training):
            model = estimator.fit(training)
        weights = tuple(
            round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients
        )
        return cls(round(model.intercept, WEIGHT_DECIMALS), weights)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "LossRiskModel | None":
        """Load the last model saved to `warehouse`, or return None if there is none."""
        row = SAVED_MODEL.read(warehouse).first()
        return None if row is None else cls(row[0], tuple(row[1:]))

    def save(self, warehouse: Warehouse) -> None:
        """Save the model for later scoring, overwriting the previous one."""
        weights = dict(zip(FEATURES, self.weights))
        model_df = create_single_row_df(
            warehouse.spark, intercept=self.intercept, **weights
        )
        SAVED_MODEL.write_batch(warehouse, model_df)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a `loss_probability` column and drop the feature columns."""
        terms = (col(name) * weight for name, weight in zip(FEATURES, self.weights))
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return examples.withColumn("loss_probability", probability).drop(*FEATURES)


def history_features(profitability: DataFrame) -> DataFrame:
    """Compute vehicle-day features from the vehicle's prior days, dropping its first day."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("sim_day")
    prior_days = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    n_days = count("*").over(prior_days)
    n_losses = count_if("unprofitable").over(prior_days)
    margin = _signed_log(col("total_fare") - col("fuel_cost"))
    features = profitability.select(
        *VEHICLE_DAY_KEY,
        "unprofitable",
        log((n_losses + 1) / (n_days - n_losses + 1)).alias("loss_odds"),
        avg(_signed_log(col("net_profit"))).over(prior_days).alias("typical_net"),
        avg(margin)
        .over(vehicle_window.rowsBetween(-RECENT_DAYS, -1))
        .alias("recent_margin"),
    )
    return features.filter(isnotnull("typical_net"))


def next_day_features(profitability: DataFrame) -> DataFrame:
    """Compute `history_features` for scoring the day after each vehicle's latest day."""
    next_days = profitability.groupBy("vehicle_id").agg(
        (F.max("sim_day").cast("bigint") + 1).alias("sim_day")
    )
    features = history_features(
        profitability.unionByName(next_days, allowMissingColumns=True)
    )
    return features.filter(isnull("unprofitable")).drop("unprofitable")


def train_and_evaluate(
    warehouse: Warehouse, profitability: DataFrame, n_test_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Fit and save a model with the latest days held out, then score them and log the ROC AUC."""
    profitability = checkpointed(profitability)
    is_held_out = col("sim_day").isin(latest_days(profitability, n_test_days))
    examples = checkpointed(history_features(profitability))
    model = LossRiskModel.fit(examples.filter(~is_held_out))
    model.save(warehouse)
    scored = model.score(examples.filter(is_held_out))
    runlog.record("loss_risk", "model tested", area_under_roc=area_under_roc(scored))
    return scored


def score_next_day(warehouse: Warehouse, profitability: DataFrame) -> DataFrame:
    """Score each vehicle's next day, fitting and saving a model on all days if none exists."""
    profitability = checkpointed(profitability)
    model = LossRiskModel.load(warehouse)
    if model is None:
        model = LossRiskModel.fit(history_features(profitability))
        model.save(warehouse)
    return model.score(next_day_features(profitability))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC with unprofitable days as positives, or None if a class is missing."""
    positives = col("losing")
    negatives = col("paying")
    counts_by_score = scored.groupBy("loss_probability").agg(
        count_if("unprofitable").alias("losing"),
        count_if(~col("unprofitable")).alias("paying"),
    )
    ranked = with_ordered_window(
        counts_by_score, [], ["loss_probability"], paying_so_far=running_sum(negatives)
    )
    u_statistic = F.sum(positives * (col("paying_so_far") - negatives / 2))
    return ranked.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives).cast("double"))
    ).first()[0]


def _signed_log(amount: Column) -> Column:
    """Apply a signed log transform so outliers, such as a repair or a shared ID, don't dominate."""
    return when(is_finite(amount), signum(amount) * log1p(F.abs(amount))).otherwise(0.0)
