"""Shared test data and helpers for the training-data operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.tables import table_path
from tests.support import assert_same_rows

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block component count digest head host id ids kept lines n path rank row rule score segment shard size slot "
    "spans start tie token verdict words"
).split()


def make_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic sentences that share no long passage with text from another seed."""
    rng = random.Random(seed)
    words = (make_word(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        word + "." * (pos % 9 == 8 or pos == n_words - 1)
        for pos, word in enumerate(words)
    )


def make_word(number: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(number)
    )


# Null, empty and very long texts, duplicate rows, one id with two texts, and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n \x0b\x0c"),
    (4, "one"),
    (5, make_text(5, 60)),
    (5, make_text(5, 60)),
    (6, make_text(6, 40)),
    (6, make_text(7, 40)),
    (None, make_text(8, 30)),
    (None, None),
    (-7, "ÉCOLE İstanbul ß e\u0301 漢字 😀\u00a0x\u3000y\u0085z \x00 \x1c it's 'll ٣٤"),
    (8, make_text(9, 60_000)),
    (9, "x" * 100_000),
    (2**63 - 1, "la " * 500),
]


def make_docs_df(spark, rows, n_partitions: int = 3) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
