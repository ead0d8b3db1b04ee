"""Test main-text extraction on synthetic page layouts and on the sample data."""

import html
import re

from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, frame, collect_rows, get_sample_data_dir
from tickerloom.llm import queries
from tickerloom.llm.documents import read_table
from tickerloom.llm.main_text import extract_main_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 50)
NOISE = generate_text(3, 8)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.<p>{TWO}</p>"
TEXT = f"Title {ONE} Short. {TWO}"
LINKS = "<ul>" + f"<li><a href='/'>{NOISE}</a></li>" * 30 + "</ul>"
SECTIONS = (
    f"<section><h2>First</h2><p>{ONE}</section><section><h2>Next</h2><p>End.</section>"
)
SECTIONS_TEXT = f"First {ONE} Next End."

# Layout name -> (page HTML, expected main text).
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only links": (LINKS, ""),
    "only furniture": (f"<header><h1>Site</h1></header><footer>{ONE}</footer>", ""),
    "plain text": ("no  markup\n1 < 2", "no markup 1 < 2"),
    "references": (
        "<p>&lt;b&gt; &amp;amp; caf&eacute; &#65;&#x42;</p>",
        "<b> &amp; café AB",
    ),
    "inline markup": (
        "<P>un<B>bro</B>ken <a href=x>link</a>.<BR>next",
        "unbroken link. next",
    ),
    "scripts": (
        f"<title>t</title><script>a='</p><p>x'</script><style>p{{}}</style><!-- <p>c -->{BODY}",
        TEXT,
    ),
    "attribute with a bracket": ('<p title="a > b">kept</p><![broken]>', "kept"),
    "unmarked parts": (
        f"<div>{LINKS}</div><div>{NOISE}</div><div>{BODY}</div><div><p>{NOISE}</p></div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<p>{NOISE}<td>{BODY}<tr><td>{NOISE}</table>",
        TEXT,
    ),
    "two surges": (
        f"<div>{BODY}</div><div>{NOISE}</div><div>{BODY}</div>",
        f"{TEXT} {TEXT}",
    ),
    "wrapped paragraphs": (
        f"<div>{NOISE}</div><div><div><p>{ONE}</div><div><p>End.</div></div><div>{NOISE}</div>",
        f"{ONE} End.",
    ),
    "unmarked comments": (
        f"<title>Title | Site</title><div>{BODY}</div><div><p>{TWO}<p>{ONE}</div>",
        TEXT,
    ),
    "links in the middle": (
        f"<div><p>{ONE}</p>{LINKS}<p>End.</p></div>",
        f"{ONE} End.",
    ),
    "many links in the middle": (
        f"<div><p>{ONE}</p>{LINKS}<p>More.</p>{LINKS}<p>End.</p></div>",
        f"{ONE} More. End.",
    ),
    "sections of the main element": (
        f"<div>{NOISE}</div><main><h1>Title</h1>{SECTIONS}</main>",
        f"Title {SECTIONS_TEXT}",
    ),
    "sections under the headline": (
        f"<title>Title</title><div><h1>Title</h1>{SECTIONS}</div><div>{NOISE}</div>",
        f"Title {SECTIONS_TEXT}",
    ),
    "headline in the first section": (
        f"<title>First</title><main>{SECTIONS.replace('h2', 'h1')}</main><div>{NOISE}</div>",
        SECTIONS_TEXT,
    ),
    "empty main element": ("<main></main>", ""),
    "one link line": (f"<p>{ONE}<p><a href=x>cited</a><p>{TWO}", f"{ONE} cited {TWO}"),
    "long comments": (
        f"<main>{BODY}</main><section id=userComments><article><p>{ONE * 9}</article></section>",
        TEXT,
    ),
    "furniture inside": (
        f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad-slot'>{NOISE}</div>"
        f"<form><p>{NOISE}</form><p hidden>x<section><p>End.</section><footer>f</footer></article>",
        f"Title {ONE} End.",
    ),
    "tiny article": (f"<div>{ONE}</div><article>Hi.</article><div>{TWO}</div>", "Hi."),
    "teasers": (f"<article>{BODY}</article><article><p>{NOISE}</article>", TEXT),
    "descriptive class": (
        f"<div class='has-sidebar'>{BODY}</div><div>{NOISE}</div>",
        TEXT,
    ),
    "wrapped in a form": (f"<form><nav>{NOISE}</nav>{BODY}</form>", TEXT),
    "cut off": (f"<article>{BODY}<p><b>The en", f"{TEXT} The en"),
    "very long and deep": (
        "<article>" + "<div><b>word" * 30_000,
        " ".join(["word"] * 30_000),
    ),
    "very many parts": ("<div><p>word</div>" * 20_000, " ".join(["word"] * 20_000)),
}


def test_extracts_main_text_from_every_layout(spark):
    rows = [(None, name, page) for name, (page, _) in PAGES.items()]
    pages = frame(spark, [*rows, rows[-3]], "page_id long, url string, html string")
    pages = pages.withColumns({"text": F.lit(1), "lines": F.lit(2)})
    actual = collect_rows(extract_main_text(pages).select("url", "text"))
    assert len(actual) == len(PAGES) + 1
    assert [name for name, text in actual if text != PAGES[name][1]] == []
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_articles_from_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    expected = []
    for page_id, url, page in collect_rows(read_table(spark, data_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_extracts_most_sample_articles_without_semantic_markup(spark):
    pages = read_table(spark, get_sample_data_dir("sf0.1"), "pages")
    generic_html = F.regexp_replace("html", "<(/?)(?:article|footer|nav)>", "<$1div>")
    stripped_html = F.regexp_replace(
        generic_html, ' class="[^"]*"|<title>[^<]*</title>', ""
    )
    expected = set(collect_rows(extract_main_text(pages)))
    actual = set(
        collect_rows(extract_main_text(pages.withColumn("html", stripped_html)))
    )
    assert len(actual & expected) > 0.95 * len(expected)
