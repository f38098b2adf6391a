"""Forecast a symbol's retail order volume one day ahead."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    log1p,
    when,
)

from buzztape.operators.order_flow import daily_orders
from buzztape.operators.rollup import daily_counts
from buzztape.operators.signals import day_range_window

L2_PENALTY = 0.001

# Trailing windows used as baselines for the previous day's order and post volumes.
LOOKBACK_DAYS = (3, 7, 28)
SIGNALS = ("level", "chatter")


def build_order_examples(
    order_flow: DataFrame, rollup: DataFrame, test_start: date
) -> DataFrame:
    """Build one example per symbol and day with an order level on both that day and the day before.

    The level is ln(1 + mean orders). `inputs` holds the deviations of the previous day's `level`
    and `chatter` from their trailing means. Features use only earlier days, and are 0 if missing.
    """
    is_valid = (col("buy_order_quantity") >= 0) & (col("sell_order_quantity") >= 0)
    levels = daily_orders(order_flow.filter(is_valid)).select(
        "symbol", "day", log1p("orders").alias("level")
    )
    post_volume = daily_counts(rollup).select(
        col("ticker").alias("symbol"), "day", log1p("post_count").alias("chatter")
    )

    def trailing_mean(signal: str, days: int) -> Column:
        return avg(signal).over(day_range_window("symbol", -days, -1))

    features = [
        coalesce(trailing_mean(signal, 1) - trailing_mean(signal, days), lit(0.0))
        for signal in SIGNALS
        for days in LOOKBACK_DAYS
    ]
    examples = levels.join(post_volume, ["symbol", "day"], "full").select(
        "day",
        "symbol",
        when(col("day") < test_start, "train").otherwise("test").alias("data_split"),
        col("level").alias("actual_level"),
        trailing_mean("level", 1).alias("previous_level"),
        array(*features).alias("inputs"),
    )
    return examples.filter(isnotnull("actual_level") & isnotnull("previous_level"))


def train(examples: DataFrame) -> LinearRegressionModel:
    """Fit a single-pass ridge regression of the daily change in level on the 'train' split.

    Regularization shrinks predictions towards the naive no-change forecast. Two synthetic rows with
    zero features and opposite labels leave the fit unchanged, and make the model fall back to that
    forecast when there is no usable training data.
    """
    train_df = examples.filter(col("data_split") == "train").select(
        "inputs", (col("actual_level") - col("previous_level")).alias("label")
    )
    synthetic_df = examples.sparkSession.range(-1, 2, 2, numPartitions=1).select(
        array_repeat(lit(0.0), len(SIGNALS) * len(LOOKBACK_DAYS)).alias("inputs"),
        col("id").cast("double").alias("label"),
    )
    regression = LinearRegression(
        regParam=L2_PENALTY, fitIntercept=False, solver="normal"
    )
    return regression.fit(_with_features(train_df.unionByName(synthetic_df)))


def predict(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Score the examples, replacing `inputs` with `predicted_level`."""
    predicted_level = (col("previous_level") + col("prediction")).alias(
        "predicted_level"
    )
    scored = model.transform(_with_features(examples))
    return scored.select(*examples.drop("inputs").columns, predicted_level)


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("inputs")))
