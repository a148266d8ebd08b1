"""Tests for main text extraction, which uses per-site statistics when the markup does not identify the article."""

import html
import re

import pytest

from tallyloom.llm import queries
from tallyloom.llm.html_blocks import block_priors, parse_html
from tallyloom.llm.site_style import extract_main_text
from tests.llm.support import make_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def assert_extracted_text(spark, cases):
    """Check the extracted text for each (page_id, url, html, expected_text) case."""
    result = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, [case[:3] for case in cases]))
    )
    assert_same_rows(
        result.collect(),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def get_allowed_block_texts(page):
    nodes, blocks = parse_html(page)
    return [
        block.text
        for block, allowed in zip(blocks, block_priors(nodes, blocks))
        if allowed
    ]


def test_extracts_exact_article_text_from_sample(spark, sample_tables):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_tables, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, sample_tables).collect(), expected)


def test_entropy_removes_boilerplate_without_markup_hints(spark, as_if_huge):
    def make_page(index):
        return (
            f"<div>{make_text(100, 30)}</div><div><div><h2>{make_text(index, 5)}</h2><p>{make_text(index + 50, 80)}</p>"
            f"<p>The same last words.</p></div><div><p>{make_text(101 + index % 2, 120)}</p></div></div>Made by hand"
        )

    def make_article(index):
        return f"{make_text(index, 5)}\n\n{make_text(index + 50, 80)}\n\nThe same last words."

    cases = [
        (index, f"http://Site.test/{index}", make_page(index), make_article(index))
        for index in range(12)
    ]
    # Hosts are scored independently, so the same line is kept on another host where it is the only content.
    assert_extracted_text(
        spark,
        [
            *cases,
            (
                99,
                "http://other.test/",
                f"<div>{make_text(100, 30)}</div>",
                make_text(100, 30),
            ),
        ],
    )


def test_removes_low_entropy_subtree_with_timestamp_and_comments_outside_article(spark):
    def make_untitled_page(index):
        return f"<div>{make_text(index, 80)}</div><div><div>{make_text(100, 60)}</div><div>at {index}:00</div></div>"

    def make_titled_page(index):
        post = f"<div><div><h1>No. {index}</h1></div><div>{make_text(index, 80)}</div></div>"
        return f"<div><h1>Our site</h1></div>{post}<div><div>{make_text(index + 50, 20)}</div></div>"

    cases = [
        (index, "http://a.test/", make_untitled_page(index), make_text(index, 80))
        for index in range(6)
    ]
    cases += [
        (
            index,
            "http://b.test/",
            make_titled_page(index),
            f"No. {index}\n\n{make_text(index, 80)}",
        )
        for index in range(6, 12)
    ]
    assert_extracted_text(spark, cases)


def test_preserves_article_in_mirrors_and_near_duplicates(spark):
    body = f"<p>{make_text(1, 90)}</p><p>{make_text(2, 90)}</p>"
    text = f"{make_text(1, 90)}\n\n{make_text(2, 90)}"
    mirrors = [
        (index, "http://a.test/", f"<nav>{index}</nav><div>{body}</div>", text)
        for index in range(9)
    ]
    variants = [
        (i, "http://b.test/", f"<div>{body}<p>take {i}</div>", f"{text}\n\ntake {i}")
        for i in range(10, 14)
    ]
    assert_extracted_text(
        spark,
        [
            *mirrors,
            (9, "http://a.test/", "<nav></nav><div>Other</div>", "Other"),
            *variants,
        ],
    )


def test_table_cells_and_section_shared_by_two_articles_are_not_boilerplate(spark):
    def make_case(index):
        shared_sections = [make_text(99, 30)] * (index < 2)
        body = f"{make_text(index, 50)}<table><tr><td>Yes</table>" + "".join(
            f"<section>{text}" for text in shared_sections
        )
        return (
            index,
            "http://a.test/",
            f"<article>{body}</article>",
            "\n\n".join([make_text(index, 50), "Yes", *shared_sections]),
        )

    assert_extracted_text(spark, [make_case(index) for index in range(10)])


def test_handles_edge_case_rows(spark):
    long_text = make_text(3, 60_000)
    assert_extracted_text(
        spark,
        [
            (1, None, None, ""),
            (None, "no scheme", "", ""),
            (2, "http://a.test/", "<p>twice 😀", "twice 😀"),
            (2, "http://a.test/", "<p>twice 😀", "twice 😀"),
            (3, "http://b.test/", "<div>" * 5000 + long_text, long_text),
            (
                4,
                "http://c.test/",
                "<nav><a href=/>Home</a></nav><script>never closed <p>",
                "",
            ),
            (
                5,
                "http://d.test/",
                "1 < 2 &#" + "0" * 5000 + "65; " + "<a " * 20_000,
                "1 < 2 A",
            ),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_extracted_text(spark, [])


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#x41;&nbsp;\n c<br>d<p><b>e</b>f",
            ["a&b <i> A c d", "ef"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        (
            "<p hidden>a</p><div style='display: none'>b</div><svg/>c<button>d</button>",
            ["c"],
        ),
        (
            "<header>site</header><article><header><h1>t</h1></header>x<footer>f</footer></article>",
            ["t", "x"],
        ),
        (
            "<div>teaser</div><h1>t</h1><article>x</article><div id=comments><article>c</article></div>",
            ["t", "x"],
        ),
        (
            "<div class='page has-sidebar'><h1>title</h1><p>text<div class=sideBarAd>s</div></div>",
            ["title", "text"],
        ),
        (
            "<form><label>Name</label></form><p class=cookie-notice>c</p><p class=headline>x",
            ["x"],
        ),
    ],
)
def test_extracts_allowed_blocks_from_markup(page, blocks):
    assert get_allowed_block_texts(page) == blocks
