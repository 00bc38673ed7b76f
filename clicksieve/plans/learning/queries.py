"""Queries that fit models to the events. Predictive models are evaluated on the last two weeks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clicksieve.models import (
    anomalies,
    channel_paths,
    propensity,
    purchase_values,
    rule_suggestions,
)
from clicksieve.models.channel_prediction import predict_missing_channels
from clicksieve.models.volume_forecast import forecast_channel_volume
from clicksieve.plans.inputs import AS_OF, check_rules, web_events
from clicksieve.sources.storage import create_scratch_folder

TRAIN_BEFORE = AS_OF - timedelta(days=14)
FORECAST_FROM = AS_OF.date() - timedelta(days=7)


def _new_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'learning')}/model"


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much conversion would remain if each channel were removed."""
    return channel_paths.channel_removal_effects(web_events(spark, data_dir), AS_OF)


def purchase_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plausible bounds for purchase amounts in each currency."""
    return purchase_values.purchase_value_limits(web_events(spark, data_dir))


def purchase_value_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of recent purchases and of purchases without a valid amount."""
    return purchase_values.estimate_purchase_values(
        web_events(spark, data_dir), TRAIN_BEFORE, _new_model_path(spark)
    )


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent session's purchase probability from its initial activity."""
    return propensity.session_purchase_propensity(
        web_events(spark, data_dir), TRAIN_BEFORE, _new_model_path(spark)
    )


def missing_channel_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the channel of recent sessions and of all sessions with a missing channel."""
    return predict_missing_channels(
        web_events(spark, data_dir), TRAIN_BEFORE, _new_model_path(spark)
    )


def channel_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's actual and forecast volume for the last week."""
    return forecast_channel_volume(web_events(spark, data_dir), FORECAST_FROM)


def anomalous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot-like and mis-tagged sessions that pass the quality gate."""
    return anomalies.anomalous_sessions(
        web_events(spark, data_dir), AS_OF, _new_model_path(spark)
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules for the rule table and validate them against recent events."""
    events = web_events(spark, data_dir)
    rules = check_rules(spark, data_dir)
    return rule_suggestions.suggest_quality_rules(events, rules, TRAIN_BEFORE)
