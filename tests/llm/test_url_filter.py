"""Tests that the trie lookup selects the same URL rule as a brute-force search."""

import random
from functools import partial

import pytest

from tallyloom.llm import queries, queries_sql
from tallyloom.llm.__main__ import main
from tallyloom.llm.url_filter import (
    Rule,
    judge_urls,
    classify_urls_by_table,
    parse_rules,
)
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import get_query_plan


def by_table(pages, rules, **options):
    rules_df = pages.sparkSession.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return classify_urls_by_table(pages, rules_df, **options)


@pytest.fixture(params=["list", "small table", "large table"])
def judge(request):
    classifiers = {
        "list": judge_urls,
        "small table": by_table,
        "large table": partial(by_table, max_rule_bytes=0),
    }
    if request.param == "large table":
        request.getfixturevalue("as_if_huge")
    return classifiers[request.param]


def get_url_verdicts(spark, urls, rules, classify=judge_urls, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "place int, url string")
    )
    result = classify(pages, rules, **options)
    assert result.columns == pages.columns
    return [
        tuple(row[1:])
        for row in sorted(result["place", "host", "path", "rule", "verdict"].collect())
    ]


def test_query_matches_sql_without_reading_html_or_shuffling(spark, sample_tables):
    result = queries.url_verdicts(spark, sample_tables)
    assert_matches_sql(result, sample_tables, queries_sql.URL_VERDICTS)
    assert "html" not in get_query_plan(result) and "Exchange" not in get_query_plan(
        result
    )


def test_handles_edge_case_urls(spark, judge):
    long_path = "/es/" + "a/" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?a=/es/", "example.org", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/en/1837#x",
            "www.example.org",
            "/en/1837",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://É.com/de/\nx?u=http://a.org/", "É.com", "/de/\nx", "com/de/", "block"),
        (
            "http://example.org" + long_path,
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ] * 2
    assert get_url_verdicts(
        spark, [case[0] for case in cases], queries.URL_RULES, judge
    ) == [case[1:] for case in cases]
    assert get_url_verdicts(spark, [], queries.URL_RULES, judge) == []
    assert get_url_verdicts(spark, ["x://a/"], [], judge) == [("a", "/", None, "allow")]


def test_matches_brute_force_on_random_rules(spark, judge):
    rng = random.Random(0)

    def generate_host_and_path(path_length_limit):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=path_length_limit)))[
                : rng.randrange(path_length_limit)
            ],
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path(6))
        for _ in range(80)
    ]
    urls = [generate_host_and_path(9) for _ in range(600)]
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule.host), len(rule.path), rule.verdict),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                *((best.host + best.path, best.verdict) if best else (None, "block")),
            )
        )
    assert (
        get_url_verdicts(
            spark,
            [f"x://{host}{path}" for host, path in urls],
            rules,
            judge,
            default="block",
        )
        == expected
    )


def test_rule_lists_are_parsed_and_validated(spark):
    rules = list(
        parse_rules(["# heading", "", "block a.test", "allow a.test/open/ # why"])
    )
    assert rules == [Rule("block", "a.test", ""), Rule("allow", "a.test", "/open/")]
    with pytest.raises(ValueError, match="max_rule_bytes"):
        get_url_verdicts(spark, [], rules, max_rule_bytes=20)
    with pytest.raises(ValueError, match="allow or block"):
        get_url_verdicts(spark, [], [Rule("deny", "a.test")])
    with pytest.raises(ValueError, match="allow or block"):
        get_url_verdicts(spark, [], [Rule(None, "a.test")], by_table)


def test_cli_writes_query_output(spark, sample_tables, tmp_path):
    main(["url_verdicts", sample_tables, str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        sample_tables,
        queries_sql.URL_VERDICTS,
    )
