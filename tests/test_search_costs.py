"""Tests that phrase search distributes position lists across more tasks as the input grows."""

from tallyloom.corpus.search import phrase_search
from tests.costs import max_rows_per_task
from tests.support import settings, create_table_df


def test_phrase_search_limits_position_lists_per_task(spark):
    index_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS word",
        "string(id DIV 1000) AS folder",
        "string(id DIV 2) AS file_name",
        "array(id % 2 + 1) AS positions",
    )
    phrases_df = create_table_df(spark, "search_phrases", [(1, "a b")])
    matches = []
    with settings(spark, {"spark.tallyloom.taskRows": 100}):
        assert (
            max_rows_per_task(
                spark,
                lambda: matches.extend(phrase_search(index_df, phrases_df).collect()),
            )
            <= 100
        )
    assert [row.position for row in matches] == [1] * 1500
