"""Helpers for collecting Spark stage metrics and counting Python function calls."""

from __future__ import annotations

import gc
import sys
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Metrics summed over all tasks in a stage."""

    tasks: int
    bytes_read: int
    memory: int
    rows_read: int


def collect_stage_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``job`` and return the metrics for each Spark stage it triggered."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for info in job_infos for stage_id in info.stageIds},
    )
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.inputBytes(),
            stage.peakExecutionMemory(),
            stage.inputRecords(),
        )
        for stage in stages
    ]


def count_python_calls(job: Callable[[], object]) -> int:
    """Run ``job`` and count its Python function calls, excluding other threads and finalizers of earlier garbage."""
    events, previous_profiler = [], sys.getprofile()
    gc.collect()
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        job()
    finally:
        sys.setprofile(previous_profiler)
    return events.count("call")
