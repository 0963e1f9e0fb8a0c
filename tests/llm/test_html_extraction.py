"""Tests for main-text extraction on synthetic pages with layouts not seen in training."""

import random

import pytest

from loginlens.llm.html_blocks import compute_block_features, extract_text_blocks
from loginlens.llm.html_examples import generate_labelled_pages
from loginlens.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    train_block_classifier,
)
from tests.llm.corpus import prose, to_sorted_tuples, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_HTML = '<ul><li><a href="/a">Start</a><li><a href="/b">All topics</a><li><a href="/c">Help</a></ul>'
LAYOUTS = [
    """<!DOCTYPE html><head><title>{noise}</title><style>p{{margin:0}}</style>
    <script>var t="</p>";</script></head><body><nav>{menu}</nav><!-- {noise} -->
    <div class="ad">{noise}</div><article>{article}</article><footer>&copy; {noise}</footer>""",
    """<body class="has-sidebar"><header><h1>{noise}</h1></header><div class="wrap with-sidebar">
    <div class="main-content">{article}</div><div id="sidebar"><p>{noise}</p></div></div>
    <section class="comments"><article class="comment"><p>{noise}</p></article></section>""",
    """<form id="page"><div role="navigation">{menu}</div><main><article>{article}
    <form><label>{noise}</label><button>Send</button></form><aside>{noise}</aside>
    <p hidden>{noise}</p></article></main><div class="cookie-banner"><p>{noise}</p></div></form>""",
    """<div class="x1">{menu}</div><div class="x2"><p>{noise}</p></div><article>{article}</article>
    <div class="x3"><h3>Readers say</h3><p>{noise}</p><p>{noise}</p></div>""",
    """<div id="header">{noise}</div><div>{menu}</div><div>{article}</div>
    <div id="pageFooter">{noise}</div>""",
]


def extract_texts(spark, html_pages, classifier=None):
    pages = spark.createDataFrame(
        [(i, None, html) for i, html in enumerate(html_pages)], PAGE_SCHEMA
    )
    return [
        row.text
        for row in sorted(extract_main_text(pages.coalesce(2), classifier).collect())
    ]


def test_extracts_full_articles_without_boilerplate(spark):
    rng = random.Random(19)
    html_pages = []
    expected = []
    for layout in LAYOUTS * 30:
        title = prose(rng, rng.randint(1, 14))
        body = [
            prose(rng, rng.choice([1, 2, 9, 40, 300])) for _ in range(rng.randint(1, 7))
        ]
        article = f"<h1>{title}</h1>" + "".join(f"<p>{text}" for text in body) + "</p>"
        noise = prose(rng, rng.randint(1, 60))
        html_pages.append(layout.format(article=article, menu=MENU_HTML, noise=noise))
        expected.append(" ".join(" ".join([title, *body]).split()))
    assert extract_texts(spark, html_pages) == expected


def test_uses_link_density_and_word_counts_without_semantic_markup(spark):
    body = " ".join(prose(random.Random(20), 90).split())
    html = f"""<div>Daily Example</div><div>{MENU_HTML}</div><h1>A headline</h1><div>{body}</div>
    <p>As <a href="/x">reported</a> before, nothing happened.</p>{MENU_HTML}<div>Imprint</div>"""
    assert extract_texts(spark, [html]) == [
        f"A headline {body} As reported before, nothing happened."
    ]


def test_classifies_held_out_page_blocks_accurately():
    pages = generate_labelled_pages()
    classifier = fit_block_classifier(
        [page for index, page in enumerate(pages) if index % 3]
    )
    is_correct = []
    for html, content in pages[::3]:
        blocks = extract_text_blocks(html)
        labels = [block.text in content for block in blocks]
        is_correct += list(classifier.predict(compute_block_features(blocks)) == labels)
    assert sum(is_correct) / len(is_correct) >= 0.97


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#xE9;&eacute; &amp;amp;</p>",
            ["a&b <i> ééé &amp;"],
        ),
        (
            "<p> un<b>bro</b>ken \n\t line<br>break&nbsp;end ",
            ["unbroken line break end"],
        ),
        ("<p><b>open<p>next</div></b>more<hr>last", ["open", "next", "more", "last"]),
        ('<p title="a>b">1 < 2<![if x]><![bogus[ y ]]><?php z ?></p>', ["1 < 2"]),
        ("<P>seen<SCRIPT>never closed <p>text", ["seen"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "white space", "unclosed", "stray brackets", "script", "deep"],
)
def test_flattens_markup_into_text_blocks(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_training_labels_determine_extracted_blocks(spark):
    html = f"<h1>Title</h1><p>Some text.</p>{MENU_HTML}"
    labelled_pages = spark.createDataFrame(
        [(html, ["Start", "All topics", "Help"]), (None, [])],
        "html string, content array<string>",
    )
    assert extract_texts(spark, [html], train_block_classifier(labelled_pages)) == [
        "Start All topics Help"
    ]


def test_handles_empty_long_and_duplicate_pages_with_extra_columns(spark):
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav>", ""),
        (
            4,
            "u",
            "<article>" + "<p>word word</p>" * 30_000,
            " ".join(["word"] * 60_000),
        ),
        *[(None, "u", "<article>twice</article>", "twice")] * 2,
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(cases, f"{PAGE_SCHEMA}, text string")
    )
    actual = extract_main_text(pages).select("page_id", "url", "text").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, url, text) for i, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
