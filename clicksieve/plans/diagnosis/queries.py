"""Queries for diagnosing the root causes of bad events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import diagnosis, duplicates, impact, profiling, sketches
from clicksieve.plans.inputs import AS_OF, web_events


def gate_audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the quality gate and the audit per channel."""
    return impact.gate_audit_reconciliation(web_events(spark, data_dir), AS_OF)


def check_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks that fail on the same events."""
    return diagnosis.check_cooccurrence(web_events(spark, data_dir), AS_OF)


def invalid_value_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid event names and currencies with suggested corrections."""
    return diagnosis.invalid_value_suggestions(web_events(spark, data_dir))


def defect_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days, devices and browsers where each check's failures are concentrated."""
    return diagnosis.defect_segments(web_events(spark, data_dir), AS_OF)


def violation_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a check's violation rate spikes relative to the preceding week."""
    return diagnosis.violation_rate_spikes(web_events(spark, data_dir), AS_OF)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event column's missing values, cardinality and most frequent value."""
    return profiling.column_profile(web_events(spark, data_dir))


def weekly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly distribution drift in event names, channels, currencies, pages and browsers."""
    return profiling.weekly_distribution_drift(web_events(spark, data_dir))


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag per day, covering both late and early arrivals."""
    return profiling.ingestion_lag_profile(web_events(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that double-count a transaction."""
    return duplicates.repeated_transactions(web_events(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as stuck or placeholder identifiers, using approximate counts."""
    return sketches.approx_frequent_keys(web_events(spark, data_dir))


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how bad data shifts purchase amount percentiles."""
    return sketches.approx_purchase_quantiles(web_events(spark, data_dir), AS_OF)


def channel_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled channel names that split the metrics of a higher-traffic channel."""
    return diagnosis.channel_alias_suggestions(web_events(spark, data_dir))
