"""Test MinHash near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import defaultdict

import pytest

from tallyloom.llm import queries, shingles
from tallyloom.llm.minhash import Banding, near_duplicates
from tallyloom.llm.shingles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + 5])
        for pos in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_deduplicate(rows):
    shingle_sets = [extract_shingles(text) for _, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    inverted_index = defaultdict(list)
    for index, ((doc_id, _), doc_shingles) in enumerate(zip(rows, shingle_sets)):
        if doc_id is None:
            continue
        for candidate in {
            candidate
            for shingle in doc_shingles
            for candidate in inverted_index[shingle]
        }:
            if 100 * len(doc_shingles & shingle_sets[candidate]) >= 75 * len(
                doc_shingles | shingle_sets[candidate]
            ):
                merged_group = groups[doc_id] | groups[rows[candidate][0]]
                groups.update(dict.fromkeys(merged_group, merged_group))
        for shingle in doc_shingles:
            inverted_index[shingle].append(index)
    return [
        (i, len(doc_shingles), min(groups[i]), i == min(groups[i]))
        for (i, _), doc_shingles in zip(rows, shingle_sets)
    ]


def perturb_text(text, n_changes, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


def test_sample_matches_brute_force(spark, sample_tables):
    expected = brute_force_deduplicate(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert sum(not is_canonical for *_, is_canonical in expected) > 73
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_tables).collect(), expected
    )


def test_handles_large_groups_chains_shared_passages_and_edge_cases_across_tiles(
    spark, as_if_huge
):
    rng = random.Random(1)
    chain_words = make_text(22, 400).split()
    texts = [
        perturb_text(make_text(20, 150), rng.randrange(7), rng) for _ in range(120)
    ]
    texts += [
        f"{make_text(21, 80)} {make_text(100 + index, rng.randrange(40))}"
        for index in range(80)
    ]
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 10)]
    texts += [make_text(23, 50)] * 40 + [
        make_text(23, 50).upper(),
        "One",
        "one two",
        "two one",
        "",
        None,
        make_text(7, 40),
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    result = near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows)),
        SimilarityConfig(tile_shingles=5000),
    )
    assert_same_rows(result.collect(), brute_force_deduplicate(rows))


def test_documents_sharing_only_a_template_are_not_compared_pairwise(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_spanning_pairs = shingles._spanning_pairs

    def spanning_pairs_spy(shingle_sets, n_probes, *args):
        comparison_count.add(n_probes * len(shingle_sets))
        return original_spanning_pairs(shingle_sets, n_probes, *args)

    monkeypatch.setattr(shingles, "_spanning_pairs", spanning_pairs_spy)
    monkeypatch.setattr(shingles, "_CROWDED_PARTS", 1)
    rows = [
        (index, f"{make_text(30, 100)} {make_text(1000 + index, 20)}")
        for index in range(600)
    ]
    rows += [(600 + index, f"{text} more") for index, text in rows[:5]]
    result = near_duplicates(
        make_docs_df(spark, rows), SimilarityConfig(tile_shingles=5000)
    )
    assert_same_rows(result.collect(), brute_force_deduplicate(rows))
    assert comparison_count.value < 20 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_empty_and_single_document_input(spark, rows):
    assert_same_rows(
        near_duplicates(make_docs_df(spark, rows)).collect(),
        brute_force_deduplicate(rows),
    )


def test_default_banding_has_low_false_negative_rate_at_threshold():
    assert Banding().miss_chance(0.75) < 1e-4
    assert Banding().miss_chance(0.1) > 0.999
