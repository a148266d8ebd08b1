"""Tests that compaction writes sorted files larger than the per-task row limit."""

import pyarrow.parquet as pq

from tallyloom.sources.folder_table import FolderTable
from tests.costs import max_rows_per_task
from tests.support import settings


def test_compaction_distributes_sort_and_writes_single_sorted_file(spark, tmp_path):
    table = FolderTable(
        spark, str(tmp_path), "id bigint, day int, year int", "year", ["day"]
    )
    table.append(
        spark.range(0, 6000, 1, 4).selectExpr(
            "id", "int(id * 37 % 101) AS day", "2020 AS year"
        )
    )
    with settings(spark, {"spark.tallyloom.taskRows": 500}):
        assert max_rows_per_task(spark, table.compact) <= 500
    (part_file,) = tmp_path.glob("year=2020/generation=1/part-*")
    columns = pq.ParquetFile(part_file).read().to_pydict()
    assert columns["day"] == sorted(columns["day"])
    assert sorted(zip(columns["id"], columns["day"])) == [
        (n, n * 37 % 101) for n in range(6000)
    ]
