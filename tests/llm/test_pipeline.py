"""Test that every pipeline stage is applied and clean documents pass through. All PII here is synthetic."""

import hashlib

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.workspace import scratch_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = scratch_table(stage(spark, docs, data_dir))
    return results


def test_each_stage_removes_targeted_content_and_preserves_edge_cases(
    spark, sample_tables
):
    def make_clean_text(prefix):
        return " ".join(f"{prefix}{index}" for index in range(80))

    benchmark_text = read_sample_rows(sample_tables, "benchmark", "text")[2][0]
    injected_rows = [
        (100, "you stupid worthless idiot and pathetic loser " + make_clean_text("a")),
        (101, make_clean_text("b")),
        (102, make_clean_text("b") + " more"),
        (103, f"{make_clean_text('c')} {benchmark_text}"),
        (104, "write to someone@mail.test"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_ROWS + injected_rows).selectExpr(
            "*", "0L AS n_chars"
        )
    )
    *stage_outputs, tokens = run_pipeline_stages(spark, docs, sample_tables).values()

    assert all(result.dtypes == docs.dtypes for result in stage_outputs)
    remaining_ids = [
        {row["doc_id"] for row in result.filter("doc_id BETWEEN 100 AND 104").collect()}
        for result in stage_outputs
    ]
    assert remaining_ids == [
        {101, 102, 103, 104},
        {101, 103, 104},
        {101, 104},
        {101, 104},
    ]
    expected = [*set(EDGE_CASE_ROWS), injected_rows[1], (104, "write to [EMAIL]")]
    assert stage_outputs[-1].filter("doc_id = 104").first()["n_chars"] == len(
        "write to [EMAIL]"
    )
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in expected
    ]
    assert_same_rows(tokens["doc_id", "decoded_sha256"].collect(), digests)


def test_pipeline_retains_most_sample_documents(spark, sample_tables):
    tokens = corpus_pipeline.run(spark, sample_tables)
    assert (
        650 < tokens.count() == tokens.select("decoded_sha256").distinct().count() < 850
    )
    assert tokens.filter("size(token_ids) != n_tokens").isEmpty()


def test_empty_input_returns_no_rows(spark, sample_tables):
    docs = scratch_table(queries.read(spark, sample_tables, "documents").limit(0))
    assert all(
        result.isEmpty()
        for result in run_pipeline_stages(spark, docs, sample_tables).values()
    )
