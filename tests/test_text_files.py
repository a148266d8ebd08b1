"""Reading, profiling and writing text files."""

import bz2
import gzip

import pytest
from tallyloom.weather.cities import read_dictionary
from tests.support import collect_sorted_rows, settings, write_files


def test_read_dictionary_preserves_line_order_across_input_splits(spark, tmp_path):
    write_files(
        tmp_path, {"cities.txt": "".join(f"{n % 2} name{n}\n" for n in range(500))}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert collect_sorted_rows(read_dictionary(spark, str(tmp_path))) == [
            ("0", "name498"),
            ("1", "name499"),
        ]
