import html
import math
import random
import re
import time

import pytest

from tests.llm.corpus import read_sample_column, words
from turnout.llm.main_text import composite_density, parse_main_text
from turnout.llm.queries import page_texts

# All pages and comments are synthetic.
ONE, TWO, THREE, NOISE = (" ".join(words(60, seed)) + "." for seed in range(4))
ARTICLE_HTML = f"<h1>The title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
EXPECTED_TEXT = f"The title {ONE} Short. {TWO}"
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word} {word}</a></li>' for word in words(12, 9)
)
COMMENTS_HTML = (
    f'<div><a href="/reader">Reader</a> <i>today</i><p>{NOISE}</p></div>' * 12
)
ARTICLE_BODY_HTML = ARTICLE_HTML.removeprefix("<h1>The title</h1>")

ARTICLE_PAGES_BY_LAYOUT = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main>
        <article>{ARTICLE_HTML}</article><section>{NOISE}</section></main>
        <aside><p>{NOISE * 9}</p></aside><footer>{NOISE}</footer>""",
    "named divs": f"""<div id="siteHeader">{NOISE}</div><div class="cookie-notice">{NOISE * 5}</div>
        <div class="post has-comments tag-social">{ARTICLE_HTML}<div class="ad_slot">{NOISE}</div></div>
        <div id="comments"><article><p>{NOISE * 9}</p></article></div>""",
    "nameless divs": f"""<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div>
        <div><h3>Most read</h3><ul>{LINKS_HTML}</ul><p>Try our app today.</p></div></div>
        <div>All rights reserved. <a href="/terms">Terms</a></div>""",
    "nameless comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>{COMMENTS_HTML}</div></div>",
    "nameless prose around": f"""<div>{NOISE}</div><div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div>
        <div><h3>About us</h3><p>{NOISE}</p><p>{NOISE}</p></div><div><p>{NOISE}</p></div>""",
    "articles as comments": f"<div>{ARTICLE_HTML}</div><div><article><p>{NOISE[:200]}</p></article></div>",
    "comments within": f"<article>{ARTICLE_HTML}<article><p>{NOISE}</p></article></article>",
    "loose in the body": f"""<a href="/">Home</a> | <a href="/news">News</a><hr>{ARTICLE_HTML}
        <p><a href="/up">Top</a> | <a href="/terms">Terms</a></p><div>All rights reserved.</div>""",
    "header of the post": f"""<header><h1>Site</h1></header><div>
        <div class="entry-header"><h2><a href="/self">The title</a></h2></div><div>{ARTICLE_BODY_HTML}</div>""",
    "title before the article": f"<main><h1>The title</h1><article>{ARTICLE_BODY_HTML}</article></main>",
    "short named part": f"""<div class="story"><h1>The title</h1><p>{ONE}</p></div>
        <div class="ad">{NOISE}</div><div class="story">Short.</div><div class="story">{TWO}""",
    "layout table": f"""<table><tr><td colspan=2>Welcome to the site<tr><td><ul>{LINKS_HTML}</ul>
        <td>{ARTICLE_HTML}<td><a href="/buy">Buy this now</a></table>""",
    "rows of an inner table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><table><tr><td>The title
        <tr><td>{ONE}<tr><td>Short.<tr><td>{TWO}</table><tr><td>All rights reserved.</table>""",
    "form around all": f"<form><div class=menu>{NOISE}</div><div>{ARTICLE_HTML}</div></form>",
    "wrapper named like furniture": f"""<div class="sidebar-layout"><main>{ARTICLE_HTML}</main>
        <div class="sidebar">{NOISE}</div></div>""",
    "title outside": f"""<ul>{LINKS_HTML}</ul><div><h1>The title</h1></div>
        <div><p>{ONE}</p><p>Short.</p><p>{TWO}</p></div>""",
    "split in two": f"""<div><div><h1>The title</h1><p>{ONE}</p></div><div><ul>{LINKS_HTML}</ul></div>
        <div><p>Short.</p><p>{TWO}</p></div></div><div><ul>{LINKS_HTML}</ul></div>""",
    "sections": f"""<ul>{LINKS_HTML}</ul><div><h1>The title</h1><section><p>{ONE}</p></section>
        <section><h2>Short.</h2></section><section><p>{TWO}</p></section></div>""",
    "list beside a box": f"""<ul>{LINKS_HTML}</ul><div><h1>The title</h1><div><p>{ONE}</p><p>Short.</p>
        <p>{TWO.rpartition(" ")[0]}</p></div><ul><li>{TWO.rpartition(" ")[2]}</ul></div>""",
    "divs for paragraphs": f"""<ul>{LINKS_HTML}</ul><div><div>The title</div><div>{ONE}</div>
        <div>Short.</div><div>{TWO}</div></div>""",
    "line breaks": f"<ul>{LINKS_HTML}</ul><div><b>The title</b><br>{ONE}<br><br>Short.<br>{TWO}</div>",
    "furniture within": f"""<article><header><h1>The title</h1></header><p>{ONE}</p>
        <aside>{NOISE}</aside><script>document.write("</p>{NOISE}")</script><p hidden>{NOISE}</p>
        <p>Short.<span style="display: none">{NOISE}</span></p><ul>{LINKS_HTML}</ul><!-- {NOISE} -->
        <p>{TWO}</p><form><label>Mail</label><button>Send</button></form><footer>Tags</footer>""",
    "nothing closed": f"<title>Site</title><div><h1>The title</h2><p><b>{ONE}<p>Short.<p>{TWO}",
    "deeply nested": "<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000,
}


@pytest.mark.parametrize("layout", ARTICLE_PAGES_BY_LAYOUT)
def test_extracts_full_article_without_boilerplate(layout):
    assert parse_main_text(ARTICLE_PAGES_BY_LAYOUT[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("just text", "just text"),
        (f"<nav>{LINKS_HTML}</nav><footer>{NOISE}</footer>", ""),
        (f"<ul>{LINKS_HTML}</ul>", ""),
        (
            "<p>a &amp;lt; b&#33; &#x1F600; caf&eacute; 1 < 2</p>",
            "a &lt; b! 😀 café 1 < 2",
        ),
        ("<p> un<i>bro</i>ken \n\t words </p><p>apart</p>", "unbroken words apart"),
        ('<p>See <a href="/x">this page</a>, please.</p>', "See this page, please."),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e</article>",
            "a b c d e",
        ),
        (
            f"<div>{NOISE[:90]}</div><article><h1>Tiny</h1><p>Tiny note.",
            "Tiny Tiny note.",
        ),
    ],
)
def test_extracts_text_from_small_pages(page, expected):
    assert parse_main_text(page) == expected


def test_fuzzed_markup_does_not_raise():
    tags = (
        "div p h1 article main section li ul td table header b form script svg".split()
    )
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [
        "<a href=x>",
        "</a>",
        "<div class=post>",
        "<h1 hidden>",
        "some words ",
        "<p a='",
    ]
    fragments += (
        "<!-- --> <![CDATA[ <![ <? </ < > & &#0; &#xD800; &#99999999999;".split()
    )
    rng = random.Random(1)
    for size in range(5000):
        text = parse_main_text("".join(rng.choices(fragments, k=size % 25)))
        assert text.encode().decode() == " ".join(text.split())


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<![", '<a b="', "<script>", "<", "&#999"]
)
def test_parses_unterminated_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert parse_main_text("<p>Text " + opening * 100_000 + "9" * 5000).startswith(
        "Text"
    )
    assert time.process_time() - start_time < 5


def test_long_page_is_not_truncated():
    assert parse_main_text(f"<p>{THREE}</p>" * 10_000) == " ".join([THREE] * 10_000)


def test_density_decreases_with_more_tags_and_links():
    log_base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 4, 50, 2, 0.1) == pytest.approx(
        50 * math.log(8, log_base)
    )
    assert composite_density(200, 1, 0, 0, 0.1) > composite_density(200, 4, 0, 0, 0.1)
    assert (
        composite_density(200, 4, 200, 4, 0.1) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = map(
        extract_article_text, read_sample_column(sample_dir, "pages", "html")
    )
    rows = sorted(page_texts(spark, sample_dir).collect())
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]
