import html
import math
import re
import time

import pytest

from heliosweep.llm import queries
from heliosweep.llm.html_tree import Element, parse
from heliosweep.llm.main_text import (
    ElementStats,
    composite_density,
    extract_main_text,
    main_text,
    compute_element_stats,
    score,
)
from tests.llm.support import sorted_rows, random_text, read

PARAGRAPHS = [
    random_text(seed, n_words) for seed, n_words in enumerate((60, 3, 45, 80))
]
ARTICLE_BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
FIRST, SECOND = (f"<p>{a}</p><p>{b}</p>" for a, b in (PARAGRAPHS[:2], PARAGRAPHS[2:]))
HEADLINE = "<h1>The headline</h1>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(10, 18))
    + "</ul>"
)
BLURB = random_text(20, 25)
REPLIES = "".join(
    f'<div><a href="/u">user</a><p>{random_text(n, 70)}</p></div>'
    for n in range(30, 42)
)
UNLINKED_REPLIES = "".join(
    f"<div><b>user</b><p>{random_text(n, 70)}</p></div>" for n in range(30, 34)
)
BOILERPLATE_DIVS = "".join(
    f'<div class="{name}"><p>{BLURB}</p></div>'
    for name in ("sidebar", "comments", "footer")
)

LAYOUTS = {
    "named inserts": f"""<article>{HEADLINE}<div class="cookie-notice"><p>{BLURB}</p></div>{FIRST}
        <div class="advert"><p>{BLURB}</p></div>{SECOND}<p class="ad">{BLURB}</p></article>""",
    "replies without links": f'<article>{HEADLINE}{ARTICLE_BODY}<section id="comments">{UNLINKED_REPLIES}</section></article>',
    "named neighbours": f"<nav>{LINKS}</nav><div>{HEADLINE}<div>{ARTICLE_BODY}</div>{BOILERPLATE_DIVS}</div>",
    "two parts": f'<nav>{LINKS}</nav><div class="a">{HEADLINE}{FIRST}</div><div class="b">{SECOND}</div>{BOILERPLATE_DIVS}',
    "parts far apart": f"""<div><div>{LINKS}</div><div>{HEADLINE}{FIRST}</div></div><div>{LINKS}</div>
        <div><div>{SECOND}</div></div><div><p>{BLURB}</p></div>""",
    "declared": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}</header>{FIRST}
        <aside>{BLURB}</aside><div class="adSlot">{BLURB}</div>{SECOND}<footer>{BLURB}</footer></article>
        <section id="comments"><article>{REPLIES}</article></section></main><footer>{BLURB}</footer>""",
    "unnamed boxes": f"""<div>{LINKS}</div><div>{BLURB}</div><div>{HEADLINE}{ARTICLE_BODY}</div><div>{REPLIES}</div>
        <div>{BLURB}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{ARTICLE_BODY}<td>{LINKS}{BLURB}<tr><td>{BLURB}</table>",
    "divided": f"""<div>{LINKS}</div><div>{HEADLINE}<div class="x">{FIRST}</div><div>{LINKS}</div>
        <div class="x">{SECOND}</div></div>""",
    "wrapped": f"""<form><div class="has-sidebar"><div class="sidebar">{BLURB}</div>
        <div>{HEADLINE}{ARTICLE_BODY}</div></div></form>""",
    "line breaks": f"<div>{LINKS}</div><div>{HEADLINE}{'<br> <br>'.join(PARAGRAPHS)}</div>",
    "links inside": f"""<article>{HEADLINE}{FIRST}{LINKS}<form><p>{BLURB}</p></form>
        <p hidden>{BLURB}</p>{SECOND}</article>""",
    "unclosed": f"""<title>Site</title><script>'</p>'</script><![if x]>{LINKS}
        <div>{HEADLINE}<p><b>{"<p>".join(PARAGRAPHS)}""",
    "headline apart": f"""<div>{LINKS}</div><div><div class="k1">{HEADLINE}</div><div class="k2">{ARTICLE_BODY}</div>
        <div class="k3">{BLURB}</div></div>""",
    "headline by title": f"""<title>The headline - Site</title><div><h1>Site</h1><p>{BLURB}</p></div>
        <div><h2>The headline</h2>{ARTICLE_BODY}</div><div><h2>Replies</h2>{REPLIES}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == ["The headline", *PARAGRAPHS]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "tag, name",
    [
        ("section", "discussion"),
        ("section", "related-work"),
        ("div", "side-effects"),
        ("div", "ads"),
    ],
)
def test_keeps_article_paragraphs_with_boilerplate_like_id(wrapper, tag, name):
    page = f'<nav>{LINKS}</nav><{wrapper}>{HEADLINE}{FIRST}<{tag} id="{name}">{SECOND}</{tag}></{wrapper}>'
    assert main_text(page).split("\n\n") == ["The headline", *PARAGRAPHS]


@pytest.mark.parametrize("top", ["", "<header><h1>Site</h1></header>"])
@pytest.mark.parametrize(
    "wrapper", ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
)
def test_extracts_wrapped_article_without_headline(wrapper, top):
    page = top + wrapper.format(
        f'<div>{LINKS}</div><div>{ARTICLE_BODY}</div><div class="sidebar">{BLURB}</div>'
    )
    assert main_text(page).split("\n\n") == PARAGRAPHS


@pytest.mark.parametrize("name", ["discussion", "related-work", "side-effects"])
def test_keeps_sibling_of_main_content_with_boilerplate_like_id(name):
    page = f'<nav>{LINKS}</nav><div>{HEADLINE}<div>{ARTICLE_BODY * 5}</div><div id="{name}">{SECOND}</div></div>'
    assert main_text(page).split("\n\n") == [
        "The headline",
        *PARAGRAPHS * 5,
        *PARAGRAPHS[2:],
    ]


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_prefers_article_over_long_comment_thread(wrapper):
    page = f'<{wrapper}>{HEADLINE}{ARTICLE_BODY}</{wrapper}><div id="comments"><h2>Replies</h2><div>{REPLIES * 40}</div></div>'
    assert main_text(page).split("\n\n") == ["The headline", *PARAGRAPHS]


def test_extracts_dense_text_outside_article_element():
    page = f"<nav>{LINKS}</nav><div><article>{HEADLINE}</article></div><div><div>{ARTICLE_BODY}</div>{LINKS}</div>"
    assert main_text(page).split("\n\n") == ["The headline", *PARAGRAPHS]


def test_merges_dense_blocks_with_different_classes():
    page = f'<div>{LINKS}</div><div class="lead">{FIRST}</div><div class="rest">{SECOND}</div>'
    assert main_text(page).split("\n\n") == PARAGRAPHS


def test_keeps_paragraph_that_is_mostly_one_link():
    page = f'<nav>{LINKS}</nav><article>{HEADLINE}{FIRST}<p>See <a href="/">{BLURB}</a></p>{SECOND}</article>'
    assert main_text(page).split("\n\n") == [
        "The headline",
        *PARAGRAPHS[:2],
        f"See {BLURB}",
        *PARAGRAPHS[2:],
    ]


def test_breaks_density_ties_by_document_order():
    page = "".join(
        f"<div><article>{f'<p>{letter * 300}' * 4}</article>{LINKS}</div>"
        for letter in "ab"
    )
    assert main_text(page).split() == ["a" * 300] * 4


@pytest.mark.parametrize(
    "opening, closing",
    [("<h2>x", ""), ("<h2><b>x", ""), ("<span>x", "</i>"), ("<div>x", "<li></li>")],
)
def test_malformed_html_takes_linear_time(opening, closing):
    def measure_cpu_seconds(count: int) -> float:
        start_time = time.process_time()
        main_text(f"<li><ul><i><div>{opening * count}{closing * count}")
        return time.process_time() - start_time

    assert measure_cpu_seconds(16_000) < 80 * measure_cpu_seconds(1_000) + 1


@pytest.mark.parametrize("layout", LAYOUTS)
def test_density_sums_match_recursive_reference(layout):
    def reference_stats(element: Element) -> ElementStats:
        child_stats = [
            (child.tag == "a", reference_stats(child)) for child in element.children()
        ]
        chars = count_direct_chars(element) + sum(
            stats.chars for _, stats in child_stats
        )
        link_chars = (
            chars
            if element.tag == "a"
            else sum(stats.link_chars for _, stats in child_stats)
        )
        tag_counts = sum(stats.tags + 1 for _, stats in child_stats), sum(
            stats.link_tags + is_link for is_link, stats in child_stats
        )
        return ElementStats(0, chars, link_chars, *tag_counts)

    def count_direct_chars(element: Element) -> int:
        return sum(
            len(part.strip()) for part in element.content if isinstance(part, str)
        )

    _, body = parse(LAYOUTS[layout])
    stats_by_element = compute_element_stats(body)
    link_share = reference_stats(body).link_share
    score(stats_by_element, link_share)
    for element, actual in stats_by_element.items():
        parts = [
            ElementStats(chars=count_direct_chars(element) * (element.tag != "a")),
            *map(reference_stats, element.children()),
        ]
        assert actual.density_sum == pytest.approx(
            sum(composite_density(part, link_share) for part in parts)
        )


def test_decodes_entities_and_normalises_whitespace():
    page = (
        '<div><p> A&nbsp;&amp;\n\tB<br>c<i>d</i> <a href="/">e</a>&#33; <!-- no --></p>'
    )
    page += "<ul><li>&lt;f&gt;<li>g</ul></div>"
    assert main_text(page) == "A & B cd e!\n\n<f>\n\ng"


def test_density_matches_published_formula():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    actual = composite_density(
        ElementStats(chars=200, link_chars=50, tags=8, link_tags=2), page_link_share=0.1
    )
    assert actual == pytest.approx(
        200 / 8 * math.log(200 / 50 * 8 / 2) / math.log(base)
    )


def test_extracts_article_element_text_from_sample_pages(sample):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read(sample, "pages")
    ]
    assert sorted_rows(
        queries.page_texts(sample.spark, sample.folder).collect()
    ) == sorted_rows(expected)


def test_handles_edge_case_pages(spark):
    long_text = random_text(0, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("😀", "😀"),
        ("😀", "😀"),
        ("<div>" * 5_000 + long_text, long_text),
    ]
    pages_df = spark.createDataFrame(
        [(None, None, page, "old") for page, _ in cases],
        "page_id long, url string, html string, text string",
    )
    actual = extract_main_text(pages_df, keep=["page_id", "url", "text"]).collect()
    assert sorted_rows(actual) == sorted_rows(
        (None, None, text, len(text)) for _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
