"""Helpers for measuring the cost of a workload from its Spark stage metrics."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class StageMetrics(NamedTuple):
    n_tasks: int
    rows_fetched: int
    bytes_shuffled: int


def collect_stage_metrics(spark, action: Callable) -> list[StageMetrics]:
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job_group = f"marker-{jvm_context.newRddId()}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(0, 1, 1, 1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    start_marker_id = run_marker_stage()
    action()
    stages = map(
        jvm_context.statusStore().lastStageAttempt,
        range(start_marker_id + 1, run_marker_stage()),
    )
    return [
        StageMetrics(
            stage.numTasks(), stage.shuffleReadRecords(), stage.shuffleWriteBytes()
        )
        for stage in stages
    ]


def bytes_shuffled(spark, action: Callable) -> int:
    return sum(stage.bytes_shuffled for stage in collect_stage_metrics(spark, action))


def max_rows_per_task(spark, action: Callable) -> float:
    return max(
        stage.rows_fetched / max(1, stage.n_tasks)
        for stage in collect_stage_metrics(spark, action)
    )


def make_clustered_friend_lists(
    n_communities: int, community_size: int = 30, n_friends: int = 8
) -> list[str]:
    """Generate friend lists in which all friends belong to the owner's community."""
    rng = np.random.default_rng(3)
    return [
        " ".join(
            f"p{member}-{community}"
            for member in [owner, *rng.integers(community_size, size=n_friends)]
        )
        for community in range(n_communities)
        for owner in range(community_size)
    ]


def make_long_friend_list(owner: str, n_friends: int) -> str:
    return " ".join([owner, *(f"friend-{index * 7919}" for index in range(n_friends))])
