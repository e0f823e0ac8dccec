"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
from itertools import combinations
from random import Random

import pytest

from tests.builders import make_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_by_id,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from ticketrail.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_content_model,
)
from ticketrail.llm.queries import page_texts

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p>a{}</style><script>"</p>"<x</script></head>
<body class="has-sidebar"><form id="page"><header><a href="/">Logo</a></header>
<div class="cookie-notice"><p>We bake</div>
<main><div>Unmarked teaser text that goes on for quite a while before the story</div>
<ARTICLE data-x='a>b'><header><h1>Tom &amp; Jerry</h1></header><p>Un<b>believ</b>able&nbsp;
  news<br>caf&eacute; &#x1F600; 1 < 2<!-- <p>no</p> --><div class="adBox"><p>Buy<p>now</div><aside>Related</aside>
<ul><li>one<li><a href="x">two</a></ul><p hidden>Hidden<p>End.<section id="comments"><article>First!</article></section>
</article><article>Next story</article></main><footer>Imprint</footer></form></body></html>"""


def pages(spark, html_texts):
    return make_dataframe(
        spark, list(enumerate(html_texts)), "page_id long, html string"
    )


def make_plain_page(rng: Random, label_attr: str = "") -> tuple[str, str]:
    """Return the HTML and main text of a page with no landmark elements or descriptive class names."""

    def generate_phrase(min_words: int, max_words: int) -> str:
        return " ".join(words(rng, rng.randint(min_words, max_words)))

    links = "".join(
        f'<li><a href="/">{generate_phrase(1, 3)}</a></li>' for _ in range(6)
    )
    blocks = [generate_phrase(8, 40) for _ in range(rng.randint(1, 5))]
    content_html = "".join(f"<p>{block}</p>" for block in blocks)
    page = f"<div><ul>{links}</ul></div><div>{generate_phrase(5, 15)}</div><div {label_attr}>{content_html}</div><div>{generate_phrase(5, 15)}</div>"
    return page, " ".join(blocks)


def test_max_subarray_matches_brute_force():
    rng = Random(0)
    for size in list(range(12)) * 20:
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(
            [
                0,
                *(
                    sum(scores[start:end])
                    for start, end in combinations(range(size + 1), 2)
                ),
            ]
        )
        assert sum(scores[find_max_subarray(scores)]) == max_sum
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)


def test_removes_boilerplate_and_keeps_full_article(spark):
    page_df = pages(spark, [PAGE_WITH_BOILERPLATE])
    for model in ({}, fit_content_model(page_df)):
        assert (
            extract_main_text(page_df, model).first().text
            == "Tom & Jerry Unbelievable news café 😀 1 < 2 one two End."
        )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            '<div id="top">Hi</div><div class="post"><header><h1>A</h1></header><p class="ad">x<p>b c</div>',
            "A b c",
        ),
        (
            '<main><pre>x = 1 <span class="comment"># one</span></pre><h2 id="social">Ants</h2>',
            "x = 1 # one Ants",
        ),
        (
            "<header><h1>A very long site name</h1></header><article><table><td>a<td>b<tr><td>c</table>",
            "a b c",
        ),
    ],
)
def test_extracts_text_from_alternative_layouts(spark, page, expected):
    assert extract_main_text(pages(spark, [page]), {}).first().text == expected


def test_prefers_long_content_over_teaser_in_landmark_element(spark):
    rng = Random(3)
    blocks = [" ".join(words(rng, 50)) for _ in range(40)]
    main_text = " ".join(blocks)
    teaser = f"<article><p>{' '.join(words(rng, 10))}</p></article>"
    posts = [
        f'<div class="post">{inner_html}</div>'
        for inner_html in (main_text, "".join(f"<p>{block}</p>" for block in blocks))
    ]
    input_df = pages(
        spark, [page for post in posts for page in (post + teaser, teaser + post)]
    )
    typical_pages_df = pages(
        spark,
        [
            f"<div>{block}</div><article><p>{main_text}</p></article>"
            for block in blocks
        ],
    )
    for model in ({}, fit_content_model(input_df), fit_content_model(typical_pages_df)):
        assert [row.text for row in extract_main_text(input_df, model).collect()] == [
            main_text
        ] * 4


def test_model_generalises_from_labelled_to_unlabelled_pages(spark):
    rng = Random(1)
    model = fit_content_model(
        pages(spark, [make_plain_page(rng, "data-main-text")[0] for _ in range(40)])
    )
    held_out, expected = zip(*(make_plain_page(rng) for _ in range(100)))
    assert (
        tuple(
            row.text
            for row in collect_sorted_by_id(
                extract_main_text(pages(spark, held_out), model)
            )
        )
        == expected
    )


def test_sampling_prioritises_hand_labelled_pages_and_deduplicates(spark):
    rng = Random(2)
    labelled_pages = [make_plain_page(rng, "data-main-text")[0] for _ in range(10)]
    crawl_df = pages(
        spark, labelled_pages * 2 + [make_plain_page(rng)[0] for _ in range(500)]
    ).repartition(3)
    assert fit_content_model(crawl_df, sample_pages=20) == fit_content_model(
        pages(spark, labelled_pages)
    )


def test_handles_edge_cases_and_malformed_html(spark):
    expected = {
        text: " ".join((text or "").split()) for text in make_edge_case_texts()
    } | {
        "<nav>only a menu</nav>": "",
        "<article></article><div>beside it</div>": "beside it",
        "<p>cut off <a href=": "cut off",
        "<p>kept</p><script>never closed": "kept",
        "</div>stray</b> ends": "stray ends",
        "<div>" * 30_000 + "deep": "deep",
        "<a " * 30_000: "",
        f"&#{'9' * 5000};": "\ufffd",
    }
    input_df = with_conflicting_columns(pages(spark, [*expected] * 2))
    result_rows = collect_sorted_by_id(
        extract_main_text(input_df, fit_content_model(input_df))
    )
    assert [row.text for row in result_rows] == list(expected.values()) * 2
    assert_columns_preserved(result_rows)


def test_handles_empty_input(spark):
    assert fit_content_model(pages(spark, [])) == {}
    assert extract_main_text(pages(spark, []), {}).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    input_rows = collect_sorted_by_id(spark.read.parquet(f"{source_dir}/pages.parquet"))
    for page, row in zip(
        input_rows, collect_sorted_by_id(page_texts(spark, source_dir)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row == (page.page_id, page.url, expected, len(expected))
