"""Test helpers for collecting Spark job metrics and injecting failures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.store import Store


@dataclass
class JobMetrics:
    """Counts of Spark jobs run and shuffle records written."""

    jobs: int = 0
    shuffled_rows: int = 0


class FailingAfterCommit(Store):
    """Simulate a crash after the store commits a batch but before Spark records the commit."""

    @contextmanager
    def transaction(self):
        is_outermost = not self._in_transaction
        writes_before = self.writes
        with super().transaction():
            yield
        if is_outermost and self.writes > writes_before:
            raise ConnectionError("gone")


@contextmanager
def work_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs run in the ``with`` block. The values are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group)
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics.jobs = len(jobs)
    metrics.shuffled_rows = sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def corrupt_input_files(df: DataFrame) -> None:
    """Overwrite the input files of ``df`` with invalid bytes so that reading them fails."""
    for path in df.inputFiles():
        Path(path.removeprefix("file://")).write_bytes(b"not Parquet")
