"""Tests for main text extraction. Pages are synthetic, and several are deliberately malformed."""

import html
import re
import time

import pytest

from dustline.llm.main_text import main_text, with_main_text
from dustline.llm.queries import page_articles, read_corpus_table
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents

FIRST_PARAGRAPH = "The first paragraph, which is long enough to count, says little but says it at length."
SECOND_PARAGRAPH = (
    "The second one, too, has commas, clauses, and enough words to earn a few points."
)
BOILERPLATE = "Buy this, then that, then the other, since offers like these, as you know, never last."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
LINKS = "".join(f"<li><a href='/{n}'>{BOILERPLATE}</a>" for n in range(6))


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{BOILERPLATE}</nav>",
        f"<header><p>{BOILERPLATE}</p></header>",
        f"<footer><p>{BOILERPLATE}</footer>",
        f"<aside><p>{BOILERPLATE * 9}</p></aside>",
        f"<form><p>{BOILERPLATE}</p><input name=q><button>Go</button></form>",
        f"<div class='top ad-slot'>{BOILERPLATE}</div>",
        f"<div id=cookieNotice>{BOILERPLATE}</div>",
        f"<div role='navigation'>{BOILERPLATE}</div>",
        f"<section class='comments'>{f'<article><p>{BOILERPLATE}</p></article>' * 9}</section>",
        f"<p hidden>{BOILERPLATE}</p><span style='display: none'>{BOILERPLATE}</span>",
        f"<ul>{LINKS}</ul>",
        f"<script>let a = '</p><p>{BOILERPLATE}';</script><STYLE>p {{}}</STYLE><!-- <p>{BOILERPLATE} -->",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_inside_and_outside_main_content(furniture, tag):
    assert main_text(f"<body>{furniture}<{tag}>{BODY}</{tag}>{furniture}") == TEXT
    assert (
        main_text(
            f"<{tag}><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{tag}>"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div>Call us</div><div>{BODY}</div><div><p>All rights reserved</p></div>",
            TEXT,
        ),
        (f"<div>{f'<p><a>{BOILERPLATE}</a> now</p>' * 9}</div><div>{BODY}</div>", TEXT),
        (
            f"<h1>Hi</h1><div>{BODY * 2}</div><div>{BODY}</div>",
            "Hi" + f"\n\n{TEXT}" * 3,
        ),
        (
            f"<article><section>{BODY * 3}</section><div>End.",
            f"{TEXT}\n\n" * 3 + "End.",
        ),
        (
            f"<article><header><h1>Title</h1>By me</header>{BODY}</article>",
            f"Title\n\n{TEXT}",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1>{BODY}</div></form>",
            f"Title\n\n{TEXT}",
        ),
        (f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}</table>", TEXT),
        (
            f"<article>{BODY}<p><a href='a>b'>Source</a></p></article>",
            f"{TEXT}\n\nSource",
        ),
        (
            "<article><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e",
            "\n\n".join("abcde"),
        ),
        ("<title>No</title><p><b> a\n\t<i>b</i>c<br>d <p>e</p>f", "a bc d\n\ne\n\nf"),
        (
            "<p>1 < 2 &amp;amp; &lt;b&gt;&nbsp; &#x41;&#66; &am</p>",
            "1 < 2 &amp; <b> AB &am",
        ),
        ("\ufeffjust text</div></p>", "just text"),
        (f"<p>a &#{'9' * 5000};</p><a href='cut", "a \ufffd"),
        (f"<nav>{BOILERPLATE}</nav><ul>{LINKS}</ul>", ""),
        (f"<div>{FIRST_PARAGRAPH}<br/> <br>{SECOND_PARAGRAPH}</div>", TEXT),
    ],
    ids=range(15),
)
def test_extracts_top_scoring_container_and_siblings(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize("named", [True, False])
def test_extracts_article_without_semantic_markup(named):
    def wrap_in_div(index, content):
        return f"<div{f' class=c{index}' * named}>{content}</div>"

    comments = wrap_in_div(9, f"<a href='/me'>me</a><p>{BOILERPLATE}</p>") * 12
    sections = [
        f"<ul>{LINKS}</ul>",
        f"<h1>Title</h1>{BODY * 3}",
        comments,
        f"<p>{BOILERPLATE}</p>",
    ]
    page = wrap_in_div(
        8, "".join(wrap_in_div(i, section) for i, section in enumerate(sections))
    )
    assert main_text(page) == "Title" + f"\n\n{TEXT}" * 3


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<a href='", "<!--", "<script>", "<p>x"]
)
def test_runs_in_linear_time_on_pathological_html(piece):
    start_time = time.process_time()
    assert main_text(f"<p>{FIRST_PARAGRAPH}</p>{piece * 50_000}").startswith(
        FIRST_PARAGRAPH
    )
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, BODY), (4, BODY), (4, BODY), (5, BODY * 5000)]
    extracted_df = with_main_text(
        make_documents(spark, rows, "text", names=("page_id", "html"))
    )
    assert collect_sorted(extracted_df, "page_id", "text") == [
        (None, TEXT),
        (1, ""),
        (2, ""),
        (4, TEXT),
        (4, TEXT),
        (5, "\n\n".join([TEXT] * 5000)),
    ]
    assert (
        with_main_text(make_documents(spark, [], names=("page_id", "html"))).collect()
        == []
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages")
    for page in (
        page_articles(spark, sample_dir)
        .join(pages, ["page_id", "url"], "full")
        .collect()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page.text == "\n\n".join(filter(None, texts)) and page.n_chars == len(
            page.text
        )
