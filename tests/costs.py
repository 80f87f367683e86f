"""Aggregate shuffle and input metrics for the Spark jobs run inside a `with` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class CostMetrics:
    shuffled_rows: int = 0
    shuffles: int = 0
    rows_read: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[CostMetrics]:
    """Yield a `CostMetrics` that is populated from Spark's stage metrics when the block exits."""
    metrics = CostMetrics()
    job_tag = uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffles += stage.shuffleWriteRecords() > 0
            metrics.rows_read += stage.inputRecords()
