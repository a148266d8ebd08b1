"""Tests that deduplication keeps the first occurrence of a unit and removes the rest at their original offsets."""

import textwrap

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.repeated_units import remove_repeated_units
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def deduplicate_texts(spark, texts, **options):
    result = remove_repeated_units(make_docs_df(spark, enumerate(texts)), **options)
    return [text for _, text in collect_sorted_rows(result.select("doc_id", "text"))]


def test_line_deduplication_matches_sequential_reference(spark, sample_tables):
    seen, expected = set(), []
    for doc_id, text in sorted(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    ):
        unique_lines = []
        for line in text.splitlines(keepends=True):
            if (words := tuple(line.casefold().split())) not in seen:
                unique_lines.append(line)
            seen.add(words)
        expected.append((doc_id, "".join(unique_lines).split()))
    result = remove_repeated_units(queries.read(spark, sample_tables, "documents"))
    assert_same_rows(
        [(row["doc_id"], row["text"].split()) for row in result.collect()], expected
    )


def test_query_empties_duplicate_documents_and_counts_removed_chars(
    spark, sample_tables
):
    result = {
        row["doc_id"]: row
        for row in queries.repeated_passages(spark, sample_tables).collect()
    }
    seen = set()
    for doc_id, text in sorted(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    ):
        assert len(result[doc_id]["text"]) + result[doc_id]["n_removed_chars"] == len(
            text
        )
        assert (
            result[doc_id]["text"] == "" or text not in seen or len(text.split()) < 20
        )
        seen.add(text)
    assert sum(row["has_repeats"] for row in result.values()) < 0.25 * len(result)


def test_units_are_normalised_and_offsets_count_code_points(spark, as_if_huge):
    docs = make_docs_df(
        spark,
        [
            (1, "Ｓtraße  one\n"),
            *((i, f"😀{i}\nSTRASSE one\n\nend {i}") for i in range(2, 10)),
        ],
    )
    expected = [(i, f"😀{i}\nend {i}", [(3, 16)], 13, True) for i in range(2, 10)]
    assert collect_sorted_rows(remove_repeated_units(docs)) == [
        (1, "Ｓtraße  one\n", [], 0, False),
        *expected,
    ]


def test_rank_determines_which_occurrence_is_kept(spark):
    assert deduplicate_texts(spark, ["a\nb\na", "b\nc"]) == ["a\nb\n", "c"]
    assert deduplicate_texts(spark, ["a\nb\na", "b\nc"], rank=-F.col("doc_id")) == [
        "a\n",
        "b\nc",
    ]
    assert sorted(deduplicate_texts(spark, ["same", "same"], rank=F.lit(0))) == [
        "",
        "same",
    ]


def test_paragraph_deduplication_requires_full_match(spark):
    assert deduplicate_texts(
        spark, ["a\nb\n\nc", "a\nb\n \na\nd"], unit="paragraph"
    ) == ["a\nb\n\nc", "a\nd"]


def test_sentence_deduplication_removes_inline_passage_and_keeps_short_phrases(spark):
    passage = make_text(1, 60)
    prefix = make_text(2, 30)
    suffix = make_text(3, 30)
    texts = [f"{passage} Thank you.", f"{prefix} {passage} {suffix} Thank you."]
    assert deduplicate_texts(spark, texts, unit="sentence", min_words=20) == [
        texts[0],
        f"{prefix} {suffix} Thank you.",
    ]


def test_detects_all_fifty_word_duplicates_and_preserves_surrounding_text(spark):
    def make_unpunctuated_text(seed, n_words):
        return make_text(seed, n_words).replace(".", "")

    passages = [make_unpunctuated_text(seed, 50) for seed in range(60)]
    source_texts = [
        f"{make_unpunctuated_text(100 + i, i)} {passage} {make_unpunctuated_text(200 + i, 7)}"
        for i, passage in enumerate(passages)
    ]
    contexts = [
        (
            f"😀\u3000{make_unpunctuated_text(300 + i, 9)} ",
            f" {make_unpunctuated_text(400 + i, i)}",
        )
        for i in range(60)
    ]
    rewrapped = [
        textwrap.fill(passage.upper(), 60).join(context)
        for passage, context in zip(passages, contexts)
    ]
    deduplicated = deduplicate_texts(
        spark, source_texts + rewrapped, unit="sentence", min_words=20, passage_words=50
    )
    assert deduplicated[:60] == source_texts
    for text, original, (prefix, suffix) in zip(
        deduplicated[60:], rewrapped, contexts, strict=True
    ):
        assert text.startswith(prefix) and text.endswith(suffix.lstrip())
        assert 25 <= len(original.split()) - len(text.split()) <= 50


def test_passage_deduplication_trims_only_repeated_word_in_edge_case_rows(spark):
    result = remove_repeated_units(
        make_docs_df(spark, EDGE_CASE_ROWS),
        unit="sentence",
        min_words=20,
        passage_words=50,
    )
    (repetitive_row,) = result.filter("has_repeats").collect()
    assert (
        repetitive_row["text"].startswith("la ")
        and len(repetitive_row["text"].split()) < 75
    )
    assert result.count() == len(EDGE_CASE_ROWS)
    assert deduplicate_texts(spark, [None, ""], passage_words=50) == ["", ""]


def test_handles_edge_case_rows(spark):
    result = remove_repeated_units(
        with_conflicting_columns(make_docs_df(spark, [*EDGE_CASE_ROWS, (None, "ONE")]))
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(result.select("doc_id", "text").collect(), [*expected, (None, "")])


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert deduplicate_texts(spark, []) == []
    with pytest.raises(ValueError, match="unit must be"):
        deduplicate_texts(spark, [], unit="page")
