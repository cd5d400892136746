"""Collect input and shuffle metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a JobMetrics that is populated on exit with the totals for all jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {}
    for job_id in sc.statusTracker().getJobIdsForGroup(job_group):
        stages |= _get_job_stages(sc, job_id)
    for stage in stages.values():
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def _get_job_stages(sc: SparkContext, job_id: int) -> dict:
    """Return a job's stages by ID. Only skipped stages, which Spark evicts first in long sessions, may be missing."""
    store = sc._jsc.sc().statusStore()
    stage_ids = sc.statusTracker().getJobInfo(job_id).stageIds
    stages = {}
    for stage_id in stage_ids:
        try:
            stages[stage_id] = store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    if len(stages) < len(stage_ids):
        num_executed = sum(
            stage.status().name() != "SKIPPED" for stage in stages.values()
        )
        job = store.job(job_id)
        assert (
            num_executed >= job.numCompletedStages() + job.numFailedStages()
        ), "a stage that ran is off the record"
    return stages
