"""Test that quality metrics match a Python reference and that line filters remove only low-quality lines."""

import random
import re
from collections import Counter

from tallyloom.llm import queries
from tallyloom.llm.quality import clean_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_metrics_match_reference_and_verdicts_match_labels(spark, sample_tables):
    result = queries.quality_verdicts(spark, sample_tables)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result))
    rows = result.collect()
    expected = [
        compute_expected_metrics(*row)
        for row in read_sample_rows(sample_tables, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    labels = dict(read_sample_rows(sample_tables, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_metrics_handle_edge_cases_and_overlapping_repeated_ngrams(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "a\r\n", "\n"], k=n))
        for n in range(0, 120, 2)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, "a " * 8, "a " * 9], 100)]
    result = clean_documents(with_conflicting_columns(make_docs_df(spark, rows)))
    assert_same_rows(
        [row[:7] for row in result.collect()],
        [compute_expected_metrics(*row) for row in rows],
    )
    assert clean_documents(make_docs_df(spark, [])).collect() == []


def test_each_rule_removes_matching_lines(spark):
    good_lines = [
        make_text(1, 60),
        "",
        'He said "stop."',
        make_text(2, 50) + " and it breaks off",
        "One | bar is no menu.",
    ]
    bad_lines = [
        "Home | News | About.",
        "Copyright. All Rights Reserved.",
        "Read more",
        "BUY!! NOW!! CHEAP!!",
        "a### b$$$.",
    ]
    text = "\n".join(line for pair in zip(good_lines, bad_lines) for line in pair)
    row = clean_documents(make_docs_df(spark, [(1, text)])).first()
    assert (
        row["clean_text"] == "\n".join(good_lines)
        and row["n_lost_chars"] == len("".join(bad_lines))
        and row["kept"]
    )
    assert (
        row["n_navigation_lines"],
        row["n_boilerplate_lines"],
        row["n_punctuation_lines"],
    ) == (1, 1, 3)


def test_keeps_document_when_at_most_half_its_characters_are_removed(spark):
    clean_text = make_text(1, 40)
    rows = [
        (extra, f"{clean_text}\n{'x' * (len(clean_text) + extra)}") for extra in (0, 1)
    ]
    assert collect_sorted_rows(
        clean_documents(make_docs_df(spark, rows)).select("doc_id", "kept")
    ) == [(0, True), (1, False)]
