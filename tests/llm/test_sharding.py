"""Tests that shards are balanced by byte size, have contiguous slots and are range-partitioned on metadata columns."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def assert_shards_balanced(assignments, rows, n_shards):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(i, len(data) + 8, zlib.crc32(data)) for i, data in encoded_docs],
    )
    shards = defaultdict(list)
    for row in assignments:
        shards[row["shard"]].append(row)
    assert set(shards) <= set(range(n_shards))
    sizes = [row["size"] for row in assignments]
    for shard in range(n_shards):
        assert sorted(row["slot"] for row in shards[shard]) == list(
            range(len(shards[shard]))
        )
        assert abs(
            sum(row["size"] for row in shards[shard]) - sum(sizes) / n_shards
        ) <= max(sizes)


def test_sample_shards_are_balanced(spark, sample_tables):
    assignments = queries.document_shards(spark, sample_tables).collect()
    assert_shards_balanced(
        assignments, read_sample_rows(sample_tables, "documents", "doc_id", "text"), 24
    )
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {
        ("bytes", None)
    }


def test_splits_alternate_columns_until_shards_reach_target_size(spark):
    grid = spark.range(64).selectExpr(
        "id AS doc_id", "'ab' AS text", "id % 8 AS x", "string(id DIV 8) AS y"
    )
    assignments = assign_shards(grid, ["x", "y"], target_bytes=160)
    assert collect_sorted_rows(assignments.select("doc_id", "shard")) == [
        (i, 2 * (i % 8 // 4) + i // 32) for i in range(64)
    ]


def test_duplicate_rows_are_distributed_evenly(spark, as_if_huge):
    rows = [(1, "same")] * 90
    assert_shards_balanced(
        assign_shards(make_docs_df(spark, rows), ["doc_id"], n_shards=3).collect(),
        rows,
        3,
    )


@pytest.mark.parametrize("n_shards", [1, 20])
def test_handles_edge_case_rows(spark, n_shards):
    docs = with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert_shards_balanced(
        assign_shards(docs, ["lang", "size", "doc_id"], n_shards).collect(),
        EDGE_CASE_ROWS,
        n_shards,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(make_docs_df(spark, []), ["doc_id"], n_shards=3).collect() == []
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)),
        str(tmp_path / "shards"),
        ["doc_id"],
        n_shards=2,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards"))["doc_id", "text"].collect(),
        EDGE_CASE_ROWS,
    )
    for shard in range(2):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist()
        assert slots == list(range(len(slots)))
