"""Collect Spark task metrics: rows read from and written to files, and shuffle bytes written."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit with the block's rows ``read``, rows ``written`` and bytes ``shuffled``."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()

    def run_marker_stage() -> int:
        job_group_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        spark.range(1, numPartitions=1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group_id))).stageIds
        )

    first_stage_id = run_marker_stage() + 1
    yield metrics
    # Ignore stages with no info: in a long session, Spark quickly evicts skipped stages from the status store.
    for stage_id in filter(
        tracker.getStageInfo, range(first_stage_id, run_marker_stage())
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled=stage.shuffleWriteBytes(),
        )
