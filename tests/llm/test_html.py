"""Tests for HTML main-text extraction. All pages are synthetic."""

import numpy as np
import pytest

from earshot.llm.html.extraction import (
    select_best_subtrees,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from earshot.llm.html.layouts import random_page
from tests.helpers import rows, table

FIRST_PARAGRAPH = "The council met on Tuesday to discuss the new bridge, which floods have delayed twice."
SECOND_PARAGRAPH = (
    "Engineers now expect the work to end in May, if the river stays as low as it is."
)
READER_COMMENT = (
    "I have lived here for forty years and do not believe a word of what they promise."
)
ARTICLE_TEXT = f"Bridge delayed\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = (
    f"<h1>Bridge delayed</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">World news</a><li><a href="/b">Sport</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><div>The Daily</div><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id="comments"><h3>Comments</h3><article><p>{READER_COMMENT}</p></article>
        </section></main><aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "class names": f"""<div id="cookieNotice">We use cookies to improve this site.</div>
        <div class="menu">{NAV_LINKS_HTML}</div><div class="post-body"><h1>Bridge delayed</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy the best boots in town today.</div><p>{SECOND_PARAGRAPH}</p></div>
        <div class="comment-list"><div class="comment"><p>{READER_COMMENT} {READER_COMMENT} {READER_COMMENT}</p></div></div>
        <form><p>Get our letter every week.</p><input><button>Send</button></form>""",
    "no hints": f"{NAV_LINKS_HTML}<div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© 2024</div>",
    "bare": ARTICLE_HTML,
    "compound names": f"""<div id="mainnav">{NAV_LINKS_HTML}</div><div id="maincontent">{ARTICLE_HTML}
        <div class="cookiebar"><p>{READER_COMMENT}</p></div><div class="adbox">{READER_COMMENT}</div></div>
        <div class="commentlist"><p>{READER_COMMENT * 3}<p>{READER_COMMENT}</div><div id="sitefooter">{READER_COMMENT}""",
    "long thread inside": f"""<article>{ARTICLE_HTML}
        <section class="comments">{f"<p>{READER_COMMENT * 4}</p>" * 30}</section></article>""",
    "layout table": f"""<table><tr><td class="menu">{NAV_LINKS_HTML}<td class="content">{ARTICLE_HTML}
        <td class="sidebar"><p>{READER_COMMENT}</table>""",
    "deep wrappers": f"""{"<div>" * 15}<nav>{NAV_LINKS_HTML}</nav><div class="entry">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{READER_COMMENT * 9}</p></div>""",
    "roles": f"""<div role="banner"><h1>The Daily</h1><p>{READER_COMMENT}</p></div>
        <div role="main">{ARTICLE_HTML}</div><div role="dialog"><p>{READER_COMMENT}</p></div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(table("html string, main_text string"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


def test_high_precision_and_recall_on_unseen_random_layouts(model):
    pages, expected = zip(*map(random_page, range(10_000, 10_300)))
    predicted = predict_main_texts(pages, model)
    matching_lines = [
        {*prediction.split("\n")} & {*label.split("\n")}
        for prediction, label in zip(predicted, expected)
    ]
    correct_chars = sum(len(line) for lines in matching_lines for line in lines)
    assert correct_chars > 0.95 * max(len("".join(predicted)), len("".join(expected)))
    assert predicted[:20] == [
        predict_main_texts([page], model)[0] for page in pages[:20]
    ]


def test_strips_markup_decodes_entities_and_normalizes_whitespace(model):
    page = f"""<title>No</title><style>p {{}}</style><article><h1>Fish &amp; <i>chi</i>ps</h1>
        <script>var end = "</p>";</script><!-- <p>no</p> -->
        <p><b>{FIRST_PARAGRAPH}<br>caf&eacute;&nbsp;&#x1F3B5;
        <span hidden><span>no</span> no</span>
        <p>  {SECOND_PARAGRAPH}\n\t&lt;b&gt; <![if old]></div></article>"""
    assert predict_main_texts([page], model) == [
        f"Fish & chips\n{FIRST_PARAGRAPH} café 🎵\n{SECOND_PARAGRAPH} <b>"
    ]


def test_excludes_descendants_of_pruned_nodes():
    parents = np.array([-1, 0, 1, 1, 0, 4])
    keep_mask = select_best_subtrees(
        parents, np.array([1.0, -1.0, 3.0, -2.0, -4.0, 3.0])
    )
    assert keep_mask.tolist() == [True, True, True, False, False, False]


def test_handles_edge_case_pages(model):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    html_inputs = [
        None,
        "",
        "< &#" + "9" * 5_000,
        "<div>" * 20_000,
        "<script>never closed",
        ARTICLE_HTML,
        long_page,
    ]
    records = [
        (page_id, None, html, "extra") for page_id, html in enumerate(html_inputs)
    ]
    pages = table(
        "page_id long, url string, html string, text string", *records, records[5]
    )
    text_by_id = dict(
        result_rows := rows(extract_main_text(pages, model), "page_id", "text")
    )
    assert [text_by_id[page_id] for page_id in (0, 1, 3, 4, 5)] == [
        "",
        "",
        "",
        "",
        ARTICLE_TEXT,
    ]
    assert (
        text_by_id[6] == "\n".join([FIRST_PARAGRAPH] * 20_000) and len(result_rows) == 8
    )
    assert rows(extract_main_text(pages.limit(0), model)) == []
