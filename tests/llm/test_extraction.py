"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lipomix.llm import extraction, queries
from lipomix.llm.extraction import extract_main_text, host_consensus
from lipomix.sources.tables import create_local_table
from tests.llm.corpora import generate_text
from tests.support import collect_by_key, read_table, rows

MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Archive</a></ul>'


def extract_single_page(markup: str) -> str:
    return extraction.extract_page_text(markup, None, None)


def make_pages_df(spark, pages, n_partitions: int = 3):
    conflicting_fields = (
        "text string, host string, winners string, fixed string, path string"
    )
    records = [(*page, *"abcde") for page in pages]
    df = create_local_table(
        spark, records, f"page_id long, url string, html string, {conflicting_fields}"
    )
    return df.repartition(n_partitions)


def render_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def semantic_layout(title: str, body: list[str], noise) -> str:
    return f"""<html><head><title>{title}</title></head><body class="has-sidebar">
    <header><h1>The site</h1>{MENU}</header><div id="cookieBanner">{noise()}</div><main>
    <article><header><h1>{title}</h1><p>{noise()}</p></header>{render_paragraphs(body[:1])}
    <div class="ad-slot">{noise()}</div>{render_paragraphs(body[1:])}<footer>{noise()}</footer></article>
    <section id="comments"><article><p>{noise()}</p></article></section>
    <form><label>{noise()}</label><textarea>{noise()}</textarea></form></main>
    <aside><p>{noise()}</p></aside><footer>{noise()}</footer></body></html>"""


def named_layout(title: str, body: list[str], noise) -> str:
    body_html = "".join(f'<div class="entry-text"><p>{block}</div>' for block in body)
    return f"""<FORM id=page><DIV class=navbar>{MENU}</DIV><div class="content-sidebar-wrap">
    <div class="post post-{len(title)}"><h1>{title}</h1>{body_html}<p class=share>{noise()[:30]}</div>
    <div class="sidebar">{noise()}</div><ol class="comment-list"><li>{noise()}</ol></div></FORM>"""


def table_layout(title: str, body: list[str], noise) -> str:
    return f"""<table><tr><td>{MENU}<td><h1>{title}</h1>{"<br><br>".join(body)}
    <td>{noise()[:40]}<tr><td colspan=3>{noise()[:40]}</table>"""


def unnamed_layout(title: str, body: list[str], noise) -> str:
    return f"""<div class="q1">{MENU}</div><div class="q2"><div class="q3"><h1>{title}</h1>
    {render_paragraphs(body[:1])}<div class="q4">Our weekly letter is free.</div>{render_paragraphs(body[1:])}
    </div><div class="q5"><div class="q6">{noise()}</div><div class="q6">{noise()}</div></div>
    </div><div class="q7">All rights reserved.</div>"""


LAYOUTS = semantic_layout, named_layout, table_layout, unnamed_layout


def generate_site(n_pages: int, host_of) -> tuple[list[tuple], dict[int, str]]:
    rng, pages, articles = random.Random(0), [], {}
    for i in range(n_pages):
        title, *body = (
            generate_text(rng.randint(8, 60), rng.random())
            for _ in range(rng.randint(3, 6))
        )
        markup = LAYOUTS[i % 4](
            title, body, lambda: generate_text(rng.randint(5, 50), rng.random())
        )
        pages.append((i, f"https://{host_of(i)}.example.com/{i}", markup))
        articles[i] = "\n".join([title, *body])
    return pages, articles


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("no markup, 1 < 2 & 3 > 2", "no markup, 1 < 2 & 3 > 2"),
        ("<p> a\n\t b&nbsp;c </p><p></p><p>d<b>e</b> <i>f</i></p>", "a b c\nde f"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&eacute &bogus;</p>",
            "<p> &amp; é😀é &bogus;",
        ),
        (
            "<p>a<script>var t='</p><p>x';</script>b<!-- <p>x --></p><style>p{}</style>",
            "ab",
        ),
        (
            '<p title="a > b">c<span hidden>x<span>y</span>z</span><button>x</button>d',
            "cd",
        ),
        ('<p>a<div style="display: none"><p>x</div><p>b<svg/>c', "a\nbc"),
        ("<ul><li>one<li>two<ul><li>three</ul></ul>four", "one\ntwo\nthree\nfour"),
        (
            '<p>see <a href="/x">this</a></p><p><a href="/y">that</a></p>',
            "see this\nthat",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<p class="ad">buy<p>read', "read"),
        ('<div class="c3ad9f"><p>read</div>', "read"),
        (
            '<h1>Title</h1><div class="text"><p>a longer body</div>',
            "Title\na longer body",
        ),
        (f"<nav>{MENU}</nav><div>{MENU}</div><footer>Imprint</footer>", ""),
        ("<p>kept</p><!-- never closed <p>lost", "kept"),
        ('<p>kept</p><a href="never closed', "kept"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_single_page(markup) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b class=ad>", "<a href=x>", "</p>", '<a b="', "<!"]
)
def test_deep_nesting_and_malformed_markup_parse_in_linear_time(piece):
    assert extract_single_page("<p>start</p>" + piece * 30_000).startswith("start")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>|\S+", semantic_layout("t", ["a"], str)))
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_single_page(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "host_of", [lambda i: f"host{i % 4}", lambda i: f"mixed{i % 3}"]
)
def test_extracts_exact_article_text(spark, host_of):
    pages, articles = generate_site(120, host_of)
    actual = collect_by_key(extract_main_text(make_pages_df(spark, pages)), "page_id")
    assert {page_id: row["text"] for page_id, row in actual.items()} == articles


def test_skewed_host_is_split_when_consensus_is_not_broadcast(
    spark, without_broadcasts
):
    pages, articles = generate_site(80, lambda i: "hot" if i % 2 else f"host{i % 8}")
    actual = collect_by_key(
        extract_main_text(make_pages_df(spark, pages, 1)), "page_id"
    )
    assert {page_id: row["text"] for page_id, row in actual.items()} == articles


def test_host_consensus_selects_article_over_longer_comments(spark):
    def render_page(i: int, n_words: int, n_comment_words: int) -> str:
        return f"""<div class="k item-{i}"><p>{generate_text(n_words, i)}</div>
        <div class="m"><p>{generate_text(n_comment_words, -i)}</div><div class="n">Terms apply.</div>"""

    long_comments_html = render_page(9, 20, 150)
    pages = [(i, "http://WWW.a.example/", render_page(i, 200, 20)) for i in range(1, 5)]
    pages += [
        (9, "https://user@a.example:8080/x", long_comments_html),
        (10, "not a url", long_comments_html),
    ]
    pages_df = make_pages_df(spark, pages)
    consensus_df = host_consensus(pages_df)
    assert rows(consensus_df) == [
        {"host": "a.example", "winners": ["div.k", "div.m"], "fixed": ["div.n"]}
    ]
    actual = collect_by_key(
        extract_main_text(pages_df.filter("page_id >= 9"), consensus_df), "page_id"
    )
    assert (actual[9]["text"], actual[10]["text"]) == (
        generate_text(20, 9),
        generate_text(150, -9),
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    article = f'<div class="w"><article><h1>Title</h1><div>{generate_text(50, 0)}</div></article></div>'
    pages = [
        (i, "http://a.example/", f"{article}<div>{generate_text(5, i)}</div>")
        for i in range(5)
    ]
    texts = {
        row["text"] for row in rows(extract_main_text(make_pages_df(spark, pages)))
    }
    assert texts == {f"Title\n{generate_text(50, 0)}"}


def test_handles_nulls_duplicates_ties_and_long_pages(spark):
    blocks = [generate_text(100, seed) for seed in range(2000)]
    tied_html = '<div class="b">xx</div><div class="a">yy</div>'
    pages = [(1, None, None), (2, "http://a.example", ""), (None, None, "<p>no id")]
    pages += [(3, "http://b.example", tied_html)] * 2 + [
        (4, "", render_paragraphs(blocks))
    ]
    actual = [
        tuple(row.values())
        for row in rows(extract_main_text(make_pages_df(spark, pages)))
    ]
    texts = ["", "", "no id", "xx\nyy", "xx\nyy", "\n".join(blocks)]
    expected = [(*page[:2], text) for page, text in zip(pages, texts, strict=True)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(make_pages_df(spark, []))) == []


def test_main_texts_query_returns_article_element_content(spark, sample_dir):
    actual = collect_by_key(queries.main_texts(spark, sample_dir), "page_id")
    input_pages = read_table(sample_dir, "pages")
    assert len(actual) == len(input_pages)
    for page in input_pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert list(actual[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
