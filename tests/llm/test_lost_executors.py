"""Test that multi-step operators return the same result when the executor is lost after each step."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.llm import queries
from tests.support import assert_same_rows
from tests.test_workspace import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
        queries.repeated_passages,
    ],
)
def test_result_is_unchanged_by_executor_loss_after_each_write(
    spark, sample_tables, query
):
    expected = query(spark, sample_tables).collect()
    original_write = DataFrameWriter.parquet

    def write_then_lose_executor(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        simulate_executor_loss(spark)

    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write_then_lose_executor
    ) as spy:
        assert_same_rows(query(spark, sample_tables).collect(), expected)
    assert spy.called
