"""Collect stage and task metrics from the Spark driver's status store."""

import uuid
from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of every stage run during the block, on any thread."""
    sc, stages = spark.sparkContext, []

    def probe_stage_id():
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(0, 1, 1, 1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = tracker.getJobIdsForGroup(job_group)
        return tracker.getJobInfo(job_id).stageIds[0]

    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    first_stage_id = probe_stage_id()
    yield stages
    stages += [
        store.lastStageAttempt(i)
        for i in range(first_stage_id, probe_stage_id())
        if tracker.getStageInfo(i)
    ]


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def max_mean_rows_per_task(stages):
    """Return the highest mean input rows per task among stages that aggregate, sort or join in memory."""
    in_memory_stages = (stage for stage in stages if stage.peakExecutionMemory())
    return max(
        (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
        for stage in in_memory_stages
    )
