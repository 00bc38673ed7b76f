"""Compute outlier limits for purchase amounts, and impute missing or invalid amounts."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, lit, ln, sqrt, when

from clicksieve.functions.events import currency_code, is_event
from clicksieve.functions.numbers import total
from clicksieve.functions.times import to_timestamp_column
from clicksieve.operators.checks import get_standard_check
from clicksieve.schemas import CURRENCIES
from clicksieve.sources.storage import materialize

# Keeps an amount that lies exactly on a limit from being removed by a rounding error.
_EPSILON = 1e-12


def _filter_valid_currency_purchases(events: DataFrame) -> DataFrame:
    """Return purchases in an accepted currency, with the currency code normalized."""
    return (
        events.filter(is_event("purchase"))
        .withColumn("currency", currency_code())
        .dropna(subset="currency")
    )


def purchase_value_limits(events: DataFrame, n_stddevs: float = 3) -> DataFrame:
    """Compute limits per currency by sigma-clipping the log amounts until no outliers remain."""
    positive_purchases = _filter_valid_currency_purchases(events).filter("value > 0")
    # Amounts repeat, so pre-aggregating lets each iteration scan far fewer rows.
    amounts = materialize(
        positive_purchases.groupBy("currency", ln("value").alias("log_value")).count(),
        "amounts",
    )
    bounds = dict.fromkeys(CURRENCIES, (-math.inf, math.inf))
    while True:
        stats = _fit_within_bounds(amounts, bounds, n_stddevs)
        narrowed_bounds = {}
        # Safe to collect: one row per accepted currency.
        for row in stats.collect():
            low = row.mean - row.reach - _EPSILON
            high = row.mean + row.reach + _EPSILON
            if row.lowest < row.highest and (row.lowest < low or row.highest > high):
                narrowed_bounds[row.currency] = max(low, row.lowest), min(
                    high, row.highest
                )
        if not narrowed_bounds:
            break
        bounds |= narrowed_bounds
    return stats.selectExpr(
        "currency",
        "purchases",
        "outliers",
        "exp(mean - reach) AS lower_limit",
        "exp(mean) AS typical_value",
        "exp(mean + reach) AS upper_limit",
    )


def _fit_within_bounds(
    amounts: DataFrame, bounds: dict[str, tuple[float, float]], n_stddevs: float
) -> DataFrame:
    """Compute each currency's mean and spread within its bounds, in two passes to avoid catastrophic cancellation."""
    log_value = col("log_value")
    count = col("count")
    in_bounds = coalesce(
        *(
            when(col("currency") == code, log_value.between(*bound))
            for code, bound in bounds.items()
        )
    )

    def weighted_mean(value: Column) -> Column:
        return total(value * count, in_bounds) / total(count, in_bounds)

    means = amounts.groupBy("currency").agg(weighted_mean(log_value).alias("mean"))
    return (
        amounts.join(broadcast(means), "currency")
        .groupBy("currency", "mean")
        .agg(
            F.sum(count).alias("purchases"),
            total(count, ~in_bounds).alias("outliers"),
            (n_stddevs * sqrt(weighted_mean((log_value - col("mean")) ** 2))).alias(
                "reach"
            ),
            F.min(when(in_bounds, log_value)).alias("lowest"),
            F.max(when(in_bounds, log_value)).alias("highest"),
        )
    )


def estimate_purchase_values(
    events: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Estimate amounts from currency and item count, for held-out purchases and all with an invalid amount.

    A regression on the log amount is trained on valid purchases ingested before ``train_before``. The
    model is saved to a new path and reloaded for scoring. Estimates are null if there are no training rows.
    """
    has_items = ~get_standard_check("PURCHASE_bad_items").offends(train_before)
    features = {
        "log_items": when(has_items, ln("items")).otherwise(0.0),
        "items_unknown": ~has_items,
        **{f"in_{code}": col("currency") == code for code in CURRENCIES},
    }
    has_valid_value = ~get_standard_check("PURCHASE_bad_value").offends(train_before)
    purchases = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        _filter_valid_currency_purchases(events).withColumns(
            {**features, "value_usable": has_valid_value}
        )
    )
    is_training = col("value_usable") & (
        col("ingested_at") < to_timestamp_column(train_before)
    )
    training_df = purchases.filter(is_training).select(
        "features", ln("value").alias("label")
    )
    inference_df = purchases.filter(~is_training)
    if training_df.isEmpty():
        scored_df = inference_df.withColumn("prediction", lit(None))
    else:
        # Light regularization keeps the coefficient well defined for a currency absent from the training data.
        LinearRegression(solver="normal", regParam=1e-3).fit(training_df).save(
            model_path
        )
        scored_df = LinearRegressionModel.load(model_path).transform(inference_df)
    return scored_df.select(
        "id",
        "currency",
        "value",
        "value_usable",
        exp("prediction").alias("estimated_value"),
    )
