"""Tests for loading text files into raw-line tables with stable IDs. All input lines are synthetic."""

import gzip

import pytest

from tallyloom import cli
from tests.support import collect_sorted_rows, write_files


def test_file_failing_strict_validation_can_be_loaded_and_quarantined(spark, tmp_path):
    write_files(
        tmp_path,
        {"in/north/day1": "2024-1-1\t1\t5\n2024-1-1\t1\twarm\n", "cities": "1 Alder"},
    )
    cli.main(["load-files", "readings", str(tmp_path / "in"), str(tmp_path / "table")])
    cli.main(
        ["quarantine", *(str(tmp_path / name) for name in ("table", "cities", "out"))]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out")).select(
        "line_id", "feed", "file_name", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [(2, "north", "day1", "bad_temperature")]
