"""Tests that the number of tasks building the inverted index scales with corpus size."""

import pytest

from tallyloom.corpus.index import inverted_index
from tallyloom.settings import HOT_KEY_ROWS
from tests.costs import max_rows_per_task
from tests.support import settings, create_table_df


@pytest.mark.parametrize("hot_key_rows", [10, 50_000])
def test_entries_sorted_per_task_are_bounded(spark, hot_key_rows):
    rows = [
        (
            n,
            "folder",
            f"file{n // 20}",
            None,
            " ".join(f"w{n:04}{k}" for k in range(10)),
        )
        for n in range(300)
    ]
    lines = create_table_df(spark, "text_lines", rows)
    actual = []
    with settings(
        spark, {"spark.tallyloom.taskRows": 150, HOT_KEY_ROWS.key: hot_key_rows}
    ):
        assert (
            max_rows_per_task(
                spark, lambda: actual.extend(inverted_index(lines).collect())
            )
            <= 150
        )
    assert [(row.word, row.positions) for row in actual] == [
        (f"w{n:05}", [n % 200 + 1]) for n in range(3000)
    ]
