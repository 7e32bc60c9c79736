"""Tests for diff-based main text extraction, using synthetic HTML pages."""

from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchworks.llm.extraction import find_common_lines, extract_main_text
from pitchworks.llm.html_lines import extract_text_lines
from tests.llm.corpora import generate_text, add_conflicting_columns

LINES = st.lists(st.integers(0, 4), max_size=20)


def make_non_semantic_page(article: str, section: str = "news") -> str:
    """Build an HTML page with no semantic markup to identify the article."""
    return f"<div>Home of {section}</div><p>We use biscuits.</p><p>{article}</p><div>Imprint</div>"


def run_extraction(spark, pages: list[tuple], **options) -> list:
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    return sorted(
        extract_main_text(pages_df, **options).collect(),
        key=lambda row: row.page_id or 0,
    )


@given(left=LINES, right=LINES)
def test_common_lines_form_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if not (i and j):
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    indices = sorted(find_common_lines(left, right))
    remaining = iter(right)
    assert len(indices) == lcs_length(len(left), len(right)) and all(
        left[i] in remaining for i in indices
    )


def test_finds_common_lines_in_long_pages():
    lines = list(range(12_000))
    assert find_common_lines(lines, lines[5_000:] + lines[:5_000]) == set(lines[5_000:])


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f &amp;&#x41;&lt;p&gt;", ["a bc d e", "f &A<p>"]),
        ('<title>t</title><script>"</p>"</SCRIPT>a<!-- <p>x -->b<style>p{}', ["ab"]),
        (
            '<a title="1 > 0">1 < 2</a></div>3<ul><li>4<li>5</ul>',
            ["1 < 2", "3", "4", "5"],
        ),
        ("<p>a<svg><path/>x</svg><span hidden>y</span>b</p><p", ["ab"]),
        ("&#" + "0" * 5000 + "65; &#" + "9" * 5000, ["A \N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_one_line_per_html_block(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


def test_diffing_removes_boilerplate_regardless_of_partitioning(spark):
    sections = [("news", "shop", "help")[i % 3] for i in range(40)]
    sites = ["http://hot.example", "https://Hot.example:443"] * 17 + [
        "http://cold.example"
    ] * 6
    pages = [
        (
            i,
            f"{sites[i]}/{section}/{i}?x#y",
            make_non_semantic_page(generate_text(i, 9), section),
        )
        for i, section in enumerate(sections)
    ]
    baseline = run_extraction(spark, pages, slices=1)
    assert [row.text for row in baseline] == [generate_text(i, 9) for i in range(40)]
    assert all(
        sections[row.partner_id] == sections[row.page_id] and row.n_shared == 3
        for row in baseline
    )
    assert (
        run_extraction(spark, pages, slices=5)
        == run_extraction(spark, pages, slices=31)
        == baseline
    )


def test_does_not_pair_duplicate_pages(spark):
    article = generate_text(1, 30)
    pages = [(1, "//a.example/1", make_non_semantic_page(article))] * 2 + [
        (3, "//a.example/2", make_non_semantic_page("Other."))
    ]
    assert [(row.text, row.partner_id) for row in run_extraction(spark, pages)] == [
        (article, 3),
        (article, 3),
        ("Other.", 1),
    ]


def test_does_not_pair_pages_differing_only_in_comments(spark):
    articles = ["Our story.", "Our story.", "Another."]
    pages = [
        (
            i,
            f"//a.example/{i}",
            f'{make_non_semantic_page(article)}<div id="comments">{generate_text(i, 50)}</div>',
        )
        for i, article in enumerate(articles)
    ]
    assert [row.text for row in run_extraction(spark, pages)] == articles


def test_uses_semantic_markup_when_diffing_is_insufficient(spark):
    def make_page(i: int) -> str:
        return f"""<body class="nav-open"><form><header><h1>Site</h1></header><div class="top-ad">Buy {i}</div>
            <div class="has-sidebar"><article><header><h1>Story {i}</h1></header><p>Text {i}</p>
            <div>Tell a friend</div><p>Both articles say this.</p>
            <section id="comments"><article><p>Reply {i}</p></article></section></article>
            <aside>More {i}</aside></div></form>"""

    texts = [
        row.text
        for row in run_extraction(
            spark, [(i, f"http://a.example/{i}", make_page(i)) for i in (1, 2)]
        )
    ]
    assert texts == [
        f"Story {i}\n\nText {i}\n\nBoth articles say this." for i in (1, 2)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 50_000)
    pages = [
        (None, None, "<nav>x</nav>a"),
        (1, None, "a"),
        (2, "//a/", None),
        (3, "//a/", ""),
        (4, "?", long_text),
    ]
    assert [(row.text, row.partner_id) for row in run_extraction(spark, pages)] == [
        (text, None) for text in ("a", "a", "", "", long_text)
    ]
    assert run_extraction(spark, []) == []
