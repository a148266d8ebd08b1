"""Test positional index search and contamination detection against a brute-force scan."""

import random
import re

import pytest

from tallyloom.llm import queries, queries_sql
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.positional_index import PositionalIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_docs_df,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokenize_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_benchmark_df(spark, rows):
    return make_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        lookahead = iter(
            enumerate(words[start : start + len(phrase) + slop], start + 1)
        )
        ends = [
            next((end for end, word in lookahead if word == term), None)
            for term in phrase
        ]
        if ends[-1]:
            yield start, ends[-1]


def test_sample_matches_reference_sql(spark, sample_tables):
    result = queries.benchmark_contamination(spark, sample_tables)
    assert_matches_sql(result, sample_tables, queries_sql.BENCHMARK_CONTAMINATION)
    assert 0 < result.filter("contaminated").count() < 200


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_phrase_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    rows = [
        (index, " ".join(rng.choices("aaabbcd", k=rng.randrange(30))))
        for index in range(60)
    ]
    phrases = [" ".join(rng.choices("aAbcde", k=rng.randrange(6))) for _ in range(50)]
    PositionalIndex.build(
        make_docs_df(spark, rows), str(tmp_path / "index"), segment_bytes=600
    )
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in [*phrases, None]], "phrase string"
    )
    matches = PositionalIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slop, query_bytes=1200
    )
    expected = [
        (doc_id, phrase, *span)
        for doc_id, text in rows
        for phrase in set(phrases)
        for span in brute_force_matches(
            tokenize_text(text), tokenize_text(phrase), slop
        )
    ]
    assert_same_rows(
        matches.select("doc_id", "phrase", "start", "end").collect(), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, as_if_huge):
    tail = " ".join(make_text(9, 60_000).split()[-14:])
    items = [
        (1, tail.upper()),
        (2, "ONE!"),
        (3, None),
        (4, "..."),
        (5, "la la"),
        (5, "la la"),
        (6, "la, la"),
    ]
    items += [
        (None, make_text(6, 40)),
        (7, make_text(5, 60)[:150]),
        (8, "ÉCOLE İstanbul"),
        (9, "école"),
    ]
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        words, matched_positions, matched_ids = tokenize_text(text), set(), set()
        for item_id, item in (
            (item_id, tokenize_text(item))
            for item_id, item in items
            if tokenize_text(item)
        ):
            n = min(10, len(item))
            ngrams = {tuple(item[pos : pos + n]) for pos in range(len(item) - n + 1)}
            for pos in (
                pos
                for pos in range(len(words))
                if tuple(words[pos : pos + n]) in ngrams
            ):
                matched_positions.update(range(pos, pos + n))
                matched_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    docs = with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items))
    assert_same_rows(find_contamination(docs, benchmark).collect(), expected)


def test_slop_allows_insertions_without_crossing_document_boundaries(spark):
    docs = make_docs_df(
        spark, [(1, "red green"), (2, "blue"), (3, "red and green, so blue")], 1
    )
    benchmark = make_benchmark_df(spark, [(7, "red green blue")])
    assert (
        collect_sorted_rows(
            find_contamination(docs, benchmark, slop=1).filter("contaminated")
        )
        == []
    )
    assert collect_sorted_rows(
        find_contamination(docs, benchmark, slop=2).filter("contaminated")
    ) == [(3, 5, 5, [7], True)]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "some words")]
    assert (
        collect_sorted_rows(
            find_contamination(make_docs_df(spark, []), make_benchmark_df(spark, rows))
        )
        == []
    )
    assert collect_sorted_rows(
        find_contamination(make_docs_df(spark, rows), make_benchmark_df(spark, []))
    ) == [(1, 2, 0, [], False)]
