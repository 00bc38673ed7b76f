"""Forecast daily volume per channel, to detect tracking outages and spikes that row-level checks miss.

The forecast is the site's expected volume for the weekday times the channel's recent share of it.
Pooling weekly seasonality across channels keeps forecasts stable for low-volume channels.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_diff,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    zeroifnull,
)

from clicksieve.functions.events import channel_key, ingest_date
from clicksieve.functions.numbers import global_aggregates
from clicksieve.operators.conversion import join_channel_names
from clicksieve.sources.storage import materialize

# The full history is used, with weights decaying exponentially at these half-lives.
_SEASONALITY_HALF_LIFE_DAYS = 42
_LEVEL_HALF_LIFE_DAYS = 4
_SHARE_HALF_LIFE_DAYS = 21

# Events cluster in sessions, so counts are overdispersed: at least this many times the Poisson variance.
_MIN_DISPERSION = 4.0
# Expected relative error of the site-level forecast.
_LEVEL_ERROR = 0.07


def forecast_channel_volume(
    events: DataFrame, start_date: date, days: int = 7, n_stddevs: float = 3
) -> DataFrame:
    """Forecast each channel's daily ingested events from ``start_date``, and flag the days outside the limits."""
    raw_counts = materialize(
        events.groupBy("source_medium", ingest_date()).count(), "daily-volume"
    )
    daily_counts = raw_counts.groupBy(channel_key(), "ingest_date").agg(
        F.sum("count").alias("records")
    )
    history = daily_counts.filter(col("ingest_date") < start_date)
    site_history = history.groupBy("ingest_date").agg(
        F.sum("records").cast("double").alias("site_records")
    )

    # Safe to collect: one row per calendar day.
    weekday_volumes = _forecast_site_volume(dict(site_history.collect()))
    horizon = sequence(lit(start_date), lit(start_date + timedelta(days=days - 1)))
    expected = col("share") * get(lit(weekday_volumes), F.weekday("ingest_date"))
    margin = n_stddevs * sqrt(
        col("dispersion") * expected + (_LEVEL_ERROR * expected) ** 2
    )
    forecast = (
        _estimate_channel_shares(history, site_history)
        .withColumn("ingest_date", explode(horizon))
        .join(daily_counts, ["channel_key", "ingest_date"], "left")
        .select(
            "channel_key",
            "ingest_date",
            zeroifnull("records").alias("records"),
            expected.alias("expected_records"),
            greatest(expected - margin, lit(0.0)).alias("lower_limit"),
            (expected + margin).alias("upper_limit"),
        )
    )
    is_unusual = ~col("records").between(col("lower_limit"), col("upper_limit"))
    return join_channel_names(forecast, raw_counts).withColumn("is_unusual", is_unusual)


def _forecast_site_volume(volumes: Mapping[date, float]) -> list[float]:
    """Forecast site volume for Monday to Sunday, using medians for robustness to outliers."""
    if not volumes:
        return [0.0] * 7
    by_weekday = [
        {day: volume for day, volume in volumes.items() if day.weekday() == weekday}
        for weekday in range(7)
    ]
    seasonality = [
        (
            _recency_weighted_median(days, _SEASONALITY_HALF_LIFE_DAYS)
            if days
            else mean(volumes.values())
        )
        for days in by_weekday
    ]
    deseasonalized = {
        day: volume / seasonality[day.weekday()] for day, volume in volumes.items()
    }
    return [
        _recency_weighted_median(deseasonalized, _LEVEL_HALF_LIFE_DAYS) * volume
        for volume in seasonality
    ]


def _recency_weighted_median(
    values: Mapping[date, float], half_life_days: float
) -> float:
    """Return the weighted median of daily values, with weights decaying exponentially by age."""
    days = sorted(values, key=values.get)
    latest_day = max(values)
    cumulative_weights = list(
        accumulate(0.5 ** ((latest_day - day).days / half_life_days) for day in days)
    )
    return next(
        values[day]
        for day, weight in zip(days, cumulative_weights)
        if weight >= cumulative_weights[-1] / 2
    )


def _estimate_channel_shares(history: DataFrame, site_history: DataFrame) -> DataFrame:
    """Estimate each channel's recency-weighted share of site volume, and the dispersion of its counts."""
    age_days = date_diff(site_history.agg(F.max("ingest_date")).scalar(), "ingest_date")
    weighted_days = site_history.withColumn(
        "weight", 0.5 ** (age_days / _SHARE_HALF_LIFE_DAYS)
    )
    weight = col("weight")
    records = col("records")
    site_records = col("site_records")
    # Site totals span all days, which accounts for days on which a channel had no events and so has no row.
    site_totals = global_aggregates(
        weighted_days,
        F.sum(weight * site_records).alias("volume"),
        F.sum(weight * site_records**2).alias("squares"),
    )
    channel_totals = (
        history.join(broadcast(weighted_days), "ingest_date")
        .groupBy("channel_key")
        .agg(
            F.sum(weight * records).alias("volume"),
            F.sum(weight * records**2).alias("squares"),
            F.sum(weight * records * site_records).alias("products"),
        )
        .withColumn("site", site_totals)
        .withColumn("share", col("volume") / col("site.volume"))
    )
    sum_squared_residuals = expr(
        "squares - 2 * share * products + share * share * site.squares"
    )
    dispersion = greatest(
        try_divide(sum_squared_residuals, "volume"), lit(_MIN_DISPERSION)
    )
    return channel_totals.select("channel_key", "share", dispersion.alias("dispersion"))
