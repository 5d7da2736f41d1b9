import html
import re

import pytest

from chargelake.llm.html_extraction import extract_main_text, extract_page_text
from chargelake.llm.queries import page_main_text
from tests.llm.corpus import generate_prose, read_sample_rows, add_conflicting_columns
from tests.support import assert_rows, make_df

# All pages in this file are synthetic.
PARAGRAPHS = [generate_prose(n, 45) for n in range(5)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_prose(20 + n, 4)}</a>" for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div class='c7'><b>reader</b><p>{generate_prose(40 + n, 14)}</p></div>"
    for n in range(4)
)
NOTE = generate_prose(60, 18)

LAYOUTS = {
    "semantic tags": f"<header>{NOTE}</header><nav>{LINKS}</nav><main>{BODY}</main><aside><p>{NOTE}</p></aside>",
    "meaningless names": (
        f"<div class='c1'><div class='c2'>{LINKS}</div><div class='c3'>{NOTE}</div><div class='c4'>{BODY}</div>"
        f"<div class='c6'><h3>Said</h3>{COMMENTS_HTML}</div><div class='c8'><p>{NOTE}</p></div></div>"
    ),
    "no names": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><p>{NOTE}</p></div>",
    "text in the body": f"<div>{LINKS}</div>{BODY}<div><p>{NOTE}</p></div>",
    "table layout": f"<table><tr><td class='l'>{LINKS}{NOTE}<td class='m'>{BODY}<td class='r'><p>{NOTE}</table>",
    "line breaks": f"<div id='a'>{LINKS}</div><div id='b'>{'<br> <br>'.join(PARAGRAPHS)}</div><div id='c'>{NOTE}</div>",
    "longer comments": f"<div class='post'>{BODY}</div><section id='comments'><article>{BODY * 3}</article></section>",
    "form around all": f"<form><div class='with-sidebar sidebar-left'><article>{BODY}</article>{NOTE}</div></form>",
    "furniture inside": (
        f"<article class='tag-social'><div class='adSlot'><p>{NOTE}</p></div>{BODY}<div class='q'>{NOTE}</div>{LINKS}"
        f"<form><p>{NOTE}</p></form><p hidden>{NOTE}</p><footer>{NOTE}</footer></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Title</title><style>p {margin: 0}</style><script>w('<p>no, no.</p>')</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        ).split("\n\n")
        == PARAGRAPHS
    )


def test_short_blocks_inherit_article_score():
    short_blocks = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>so</p></blockquote><div><pre>x  = 1</pre></div>"
    page = f"<div class='a'><h1>Head</h1><div class='b'>{BODY}{short_blocks}<table><tr><td>1<td>2</table></div>{NOTE}</div>"
    assert extract_page_text(page).split("\n\n") == [
        "Head",
        *PARAGRAPHS,
        "Part",
        "one",
        "two",
        "so",
        "x = 1",
        "1",
        "2",
    ]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='a'>{}</div>",
        "<div class='comments-on'>{}</div>",
        "<article class='share'>{}</article>",
    ],
)
def test_detects_short_article_by_headline(wrapper):
    page = (
        wrapper.format(f"<h1>Head</h1><p>{PARAGRAPHS[0]}</p>")
        + f"<div class='b'>{COMMENTS_HTML * 6}</div>"
    )
    assert extract_page_text(
        f"{page}<div class='c'><p>{PARAGRAPHS[1]}</p></div>"
    ).split("\n\n") == ["Head", PARAGRAPHS[0]]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&nbsp;&amp;amp;\n\tb&#233;&#x1F600; <b>c</b><i>d</i><br>e </p>",
            "a &amp; bé😀 cd e",
        ),
        (
            "<p><b>one<p>two</i></div></p><p>see <a href=x>this</a>, too",
            "one\n\ntwo\n\nsee this, too",
        ),
        ("<p>1 < 2 &lt;p&gt;<!-- <p>hidden --><![bogus]></p>", "1 < 2 <p>"),
        ("<p>whole</p><p class='cut", "whole"),
        (f"<p>&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\N{REPLACEMENT CHARACTER}"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><div class='ad'>{NOTE}</div><article></article>", ""),
    ],
    ids=lambda text: text[:20],
)
def test_decodes_entities_and_tolerates_malformed_html(page, text):
    assert extract_page_text(page) == text


def test_headline_disambiguates_unnamed_containers():
    article = (
        f"<div><h1>Head</h1>{BODY}<div><p>{NOTE} <a href='/buy'>Buy</a></p></div></div>"
    )
    page = f"<div>{article}<div><div><p>{NOTE}</p></div></div><div><h3>More</h3><p>{NOTE}</p></div></div>"
    assert extract_page_text(page).split("\n\n") == ["Head", *PARAGRAPHS]


@pytest.mark.parametrize(
    "teaser",
    ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>"],
)
def test_teaser_in_semantic_tags_does_not_replace_main_text(teaser):
    page = f"<div class='a'><h2>Head</h2>{BODY}</div>" + teaser.format(f"<p>{NOTE}</p>")
    assert extract_page_text(page).split("\n\n") == ["Head", *PARAGRAPHS]


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert (
        extract_page_text(f"<article>{BODY * 4_000}</article>").count("\n\n")
        == 20_000 - 1
    )
    assert extract_page_text("<div>" * 20_000 + BODY).split("\n\n") == PARAGRAPHS


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(page_main_text(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>Hello.</p>"),
        (3, "<p>Twice.</p>"),
        (3, "<p>Twice.</p>"),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id long, html string", rows), "text"
    )
    expected = [(1, ""), (2, ""), (None, "Hello."), (3, "Twice."), (3, "Twice.")]
    assert_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
