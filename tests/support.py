"""Helpers shared by the tests."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import parse_adjacency
from tallyloom.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    LONG_LIST_ITEMS,
    TILE_ITEMS,
)
from tallyloom.sources.tables import SCHEMAS, table_path

# These settings force small tables through the large-scale code paths.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 4,
    TILE_ITEMS.key: 2,
    LONG_LIST_ITEMS.key: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(tables: str, sql: str):
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(tables, table_name)).create_view(
                table_name
            )
        result = connection.sql(sql)
        types = [_to_spark_type(str(column_type)) for column_type in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_sql_rows(tables: str, sql: str) -> list[tuple]:
    return run_sql(tables, sql)[1]


def assert_matches_sql(df: DataFrame, tables: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(tables, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_table_df(spark, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        _create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_lines_df(spark, lines) -> DataFrame:
    return spark.createDataFrame([(line,) for line in lines], "line string")


def create_adjacency_df(spark, lines) -> DataFrame:
    return parse_adjacency(create_lines_df(spark, lines))


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows of the named input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(table_name, rows), path)


def write_files(folder: Path, contents: dict[str, str | bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in a text output folder, in file name order."""
    text = "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
    return text.split("\n")[:-1]


def _create_arrow_table(table_name: str, rows) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[spark_type]) for column, spark_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple):
    return [(value is not None, 0 if value is None else value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
