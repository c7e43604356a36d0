"""Capture execution metrics for the Spark jobs run by a block of code."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Shuffle write bytes and executed physical plans."""

    shuffled_bytes: int = 0
    plans: str = ""

    def widest(self, operator: str) -> int:
        """Return the maximum input column count for a physical operator, such as ``Sort`` or ``Exchange``."""
        return max(
            map(int, re.findall(rf"\) {operator}\b.*\nInput \[(\d+)]", self.plans)),
            default=0,
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield a metrics object that is populated when the context exits."""
    sc = spark.sparkContext
    metrics = ExecutionMetrics()
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_attempts = (
        status_store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    )
    metrics.shuffled_bytes = sum(
        attempt.shuffleWriteBytes() for attempt in stage_attempts
    )
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    while executions.hasNext():
        if (execution := executions.next()).description() == job_group:
            metrics.plans += execution.physicalPlanDescription()
