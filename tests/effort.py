"""Measure the resource usage of a code block from Spark's stage metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    # Maximum across stages of the mean peak execution memory per task.
    task_memory: float = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield a ResourceUsage that is populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    usage = ResourceUsage()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    yield usage
    for stage_id in {
        sid
        for job_id in get_job_ids() - prior_job_ids
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = context.statusStore().lastStageAttempt(stage_id)
            usage.shuffled_rows += stage.shuffleWriteRecords()
            usage.shuffled_bytes += stage.shuffleWriteBytes()
            usage.task_memory = max(
                usage.task_memory, stage.peakExecutionMemory() / info.numCompletedTasks
            )
