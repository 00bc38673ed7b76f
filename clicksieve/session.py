"""SparkSession creation and configuration for the clicksieve jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketches are aggregated per channel or day; the default of 128 groups would trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

LOCAL_SETTINGS = {
    # In local mode, listing partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    These settings only affect performance; the library returns the same results on any session.
    """
    builder = SparkSession.builder.appName("clicksieve").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Those already at the requested value are neither set nor restored."""
    originals = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name)) != value
    }
    try:
        for name in originals:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in originals.items():
            spark.conf.set(name, value)
