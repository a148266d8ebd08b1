"""Intermediate results are checkpointed to shared storage so that jobs survive executor loss."""

from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import corpus, friends, weather
from tallyloom.workspace import checkpoint_and_measure, scratch_path, shared_folder
from tests.support import assert_same_rows, get_query_plan


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    spark_context = Mock(
        master="yarn", applicationId="app-1", **{"getCheckpointDir.return_value": None}
    )
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": checkpoint_dir})


def simulate_executor_loss(spark) -> None:
    """Simulate losing an executor by removing its shuffle output and cached partitions."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = mock_cluster_session("hdfs:///shared/")
    assert scratch_path(spark, "table").startswith("hdfs:///shared/app-1/table-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


@pytest.mark.parametrize(("n_rows", "highest"), [(0, None), (100, 99)])
def test_checkpoint_truncates_lineage_and_collects_metrics(spark, n_rows, highest):
    checkpointed_df, *metrics = checkpoint_and_measure(
        spark.range(n_rows).distinct(), F.count("*"), F.max("id")
    )
    assert metrics == [n_rows, highest]
    assert checkpointed_df.count() == n_rows
    assert "Range" not in get_query_plan(checkpointed_df)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [corpus.frequent_word_pairs, weather.secondary_sort, friends.friend_communities],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, awkward_tables, query
):
    baseline_df = query(spark, awkward_tables)
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_then_lose_executor(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with patch.object(
        type(baseline_df),
        "checkpoint",
        autospec=True,
        side_effect=checkpoint_then_lose_executor,
    ) as spy:
        assert_same_rows(query(spark, awkward_tables).collect(), baseline_df.collect())
    assert spy.call_count >= 2
