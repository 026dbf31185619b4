"""Tests for main-text extraction on synthetic pages and the sample dataset."""

from __future__ import annotations

import html
import re

import pytest

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import PAGES_SCHEMA, sample, with_conflicting_columns
from tickflow.llm import main_text, queries

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head>
<body class="sidebar-left"><header><h1>Site name</h1></header><ul class="main-menu"><li>Home</ul>
<div id="cookieNotice">We use cookies</div><div class="page has-sidebar"><main>
<article class="post tag-social"><header><h1 id="comments-on-x">Head<i>line</i></h1><p>By</header>
<p>One &amp; <a href="/a?x=1>2">two</a>
   three<br>four&#33;<script>let p = "<p>no</p>";</script><div class="ad-slot">Buy</div>
<ul><li>First<li>Second</ul><table><tr><td>A<td>B</table><!-- <p>no</p> --><p hidden>Hidden
<form><p>Sign up <button>Go</button></form><blockquote>1 < 2</blockquote>Tail
<section id="comments"><article><p>A reader's very long opinion on all this.</article></section>
</article></main><aside>More</aside></div><footer>Imprint</footer>"""
REPLIES_HTML = "<div><a>Someone</a> wrote a reply of some length</div>" * 4


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            BOILERPLATE_HTML,
            "Headline|One & two three four!|First|Second|A|B|1 < 2|Tail",
        ),
        ("", ""),
        ("just  text", "just text"),
        ("<nav>only furniture</nav>", ""),
        ("<ul><li><a>only</a><li><a>links</a></ul>", ""),
        (
            "<div class=content-sidebar-wrap><main>kept</main><div>aside</div></div>",
            "kept",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (
            f"<div id=content><p>{'story ' * 9}.</div><div>{REPLIES_HTML}</div>",
            f"{'story ' * 9}.",
        ),
        ("<article><p>the story</p><article>a reply</article></article>", "the story"),
        (f"<article><h2>T</h2>{'<div>' * 5}<div class=text>deep</article>", "T|deep"),
        ("<p>a<p><b>b<br><p>c</p></div></b>", "a|b|c"),
        ("<P>a</P><SCRIPT>never closed <p>b", "a"),
        ("<p>a</p><!-- never closed <p>b", "a"),
        ("<p>a<a href='torn", "a"),
        (
            "<form><div><p>in a page-wide form</p><p>too</p></div></form>",
            "in a page-wide form|too",
        ),
        (
            "<div><div><p>first part</div><div><p>second part</div></div>",
            "first part|second part",
        ),
        (
            "<article><h1>T</h1><div><div><p>nested body</div></div></article>",
            "T|nested body",
        ),
        ("<p>&lt;b&gt;&amp;amp; &#x1F642; &#" + "9" * 5000 + ";", "<b>&amp; 🙂 �"),
        ("<div>" * 20_000 + "deep" + "</div><p>x" * 9, "deep" + "|x" * 9),
        ("<p>" + "<b>x" * 50_000 + "</i>" * 50_000, "x" * 50_000),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, blocks):
    assert main_text.main_text(page) == blocks.replace("|", "\n\n")


def make_page_html(story: str, teasers: str, story_id: int) -> str:
    return f'<div class="story-{story_id}"><p>{story}</div><div class="more"><p>{teasers}</div>'


def test_host_content_path_overrides_page_heuristic_for_short_article(spark):
    teasers = ("many teasers " * 9).strip()
    story = ("long story " * 9).strip()
    typical_rows = [
        (n, f"http://WWW.a.test:80/{n}", make_page_html(story, "tease", n))
        for n in range(9)
    ]
    short_page = make_page_html("Brief.", teasers, 77)
    edge_case_rows = [
        (10, "https://a.test/short", short_page),
        (11, "https://b.test/short", short_page),
        (12, None, short_page),
        (13, "https://a.test/other", "<main>another layout</main>"),
        (14, "https://a.test/null", None),
        (None, "::not a url", "<p>kept"),
        (None, "::not a url", "<p>kept"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, typical_rows + edge_case_rows, PAGES_SCHEMA),
        "host",
        "paths",
        "text",
        "path",
    )
    actual = collect_tuples(
        main_text.extract(pages, main_text.host_paths(pages)), "page_id"
    )
    expected = [
        "kept",
        "kept",
        *[story] * 9,
        "Brief.",
        teasers,
        teasers,
        "another layout",
        "",
    ]
    assert [text for *_, text in actual] == expected


def test_extracts_articles_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        body = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<br?>", " ", b))
            for b in re.split("</?(?:p|h1)>", body)
        )
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = sample("pages", "sf0.01")
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]
    assert (
        sorted(collect_tuples(queries.page_texts(spark, data_dir("sf0.01"))))
        == expected
    )
