"""Test that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def ranks():
    return queries.default_ranks()


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_matches_tiktoken_and_round_trips(spark, sample_tables, library_ids):
    expected = []
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        ids = library_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_tables).collect(), expected)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_edge_cases_round_trip_regardless_of_block_size(
    spark, ranks, library_ids, block_bytes
):
    rows = [*EDGE_CASE_ROWS, (10, "<|endoftext|>  two  spaces \n\n")]
    encoded = bpe.encode(
        with_conflicting_columns(make_docs_df(spark, rows)),
        ranks,
        block_bytes=block_bytes,
    )
    decoded = bpe.decode(encoded.withColumn("copy", encoded["ids"]), ranks)
    assert_same_rows(
        decoded.collect(),
        [(i, library_ids(text or ""), (text or "").encode()) for i, text in rows],
    )


def test_merge_bytes_matches_tiktoken_for_any_word(ranks):
    unsplit_encoding = tiktoken.Encoding(
        "whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )

    @settings(max_examples=300, deadline=None)
    @given(st.text("aaet hé=-😀", min_size=1, max_size=60) | st.text(min_size=1))
    def assert_matches_tiktoken(word):
        assert bpe.merge_bytes(
            word.encode(), ranks
        ) == unsplit_encoding.encode_ordinary(word)

    assert_matches_tiktoken()


def test_each_distinct_word_is_merged_once_across_blocks(spark, ranks, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_merge = bpe.merge_bytes

    def merge_spy(word, merge_ranks):
        call_count.add(1)
        return original_merge(word, merge_ranks)

    monkeypatch.setattr(bpe, "merge_bytes", merge_spy)
    rows = [(index, " " + make_text(index, 200, vocabulary=30)) for index in range(40)]
    bpe.encode(make_docs_df(spark, rows, 5), ranks, block_bytes=2000).collect()
    assert call_count.value == 30 + len(["."])


def test_decode_preserves_other_columns_without_shuffle(spark, ranks):
    df = spark.createDataFrame(
        [([15496, 995], "old"), (None, None), ([], "x")],
        "ids array<int>, decoded string",
    )
    decoded = bpe.decode(df.selectExpr("*", "'clash' AS id", "'clash' AS token"), ranks)
    assert [(row["decoded"], row["id"], row["token"]) for row in decoded.collect()] == [
        (data, "clash", "clash") for data in (b"Hello world", b"", b"")
    ]
    assert "Exchange" not in get_query_plan(decoded)


def test_rejects_unknown_token_id_and_incomplete_vocabulary(spark, ranks):
    with pytest.raises(Exception, match="No token has the id 99999"):
        bpe.decode(spark.sql("SELECT array(1, 99999) AS ids"), ranks).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_docs_df(spark, []), {b"a": 0})


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(make_docs_df(spark, []), ranks), ranks).collect() == []
