"""All pages in these tests, including the malformed ones, are synthetic."""

import time

import pytest

from ovenlog.llm.html_blocks import split_blocks
from ovenlog.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    NO_PROSE,
    SHORT,
    BlockRules,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tests.llm.support import to_multiset, create_pages_df, generate_prose

FIRST, SECOND, OTHER = (generate_prose(seed, 90) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About"))
    + "</ul>"
)
KEYWORDS = " ".join(f"keyword{n}" for n in range(30))


def test_classifies_blocks_by_links_length_and_stop_words():
    texts = [FIRST, FIRST[:150], "Short.", KEYWORDS, f'<a href="/">{FIRST}</a>']
    blocks = split_blocks("".join(f"<p>{text}" for text in texts))
    assert [classify_block(block, BlockRules()) for block in blocks] == [
        GOOD,
        NEAR_GOOD,
        SHORT,
        NO_PROSE,
        BAD,
    ]


def test_classifies_short_blocks_by_context_without_semantic_markup():
    page = (
        f"<div>Site name</div>{MENU}<div>Log in</div>{MENU}"
        f"<div><h2>Title</h2><p>Opening.<p>{FIRST}<p>Between.<p>{SECOND}<p>Closing.</div>"
        f"<div>Tags</div><div><div>{KEYWORDS}</div></div><div>All rights reserved.</div>"
    )
    assert extract_page_text(page).split("\n") == [
        "Title",
        "Opening.",
        FIRST,
        "Between.",
        SECOND,
        "Closing.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{OTHER}</{tag}>"
            for tag in ("nav", "aside", "footer", "form", "script", "style", "noscript")
        ),
        *(
            f"<div {attr}><p>{OTHER}</div>"
            for attr in ("class='x ad'", "id=cookieNotice", 'role="banner"', "hidden")
        ),
        f'<section class="comments"><h3>Replies</h3><article><p>{OTHER * 9}</p></article></section>',
        f"<h3>Read on</h3>{MENU}",
        f"<!-- <p>{OTHER}</p> -->",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_even_if_it_contains_prose(furniture, tag):
    article = f"<{tag}><h1>Title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}</p></{tag}>"
    page = f"<title>Tab</title><header><h1>Site</h1></header>{furniture}{article}{furniture}"
    assert extract_page_text(page).split("\n") == ["Title", FIRST, SECOND]


def test_extracts_only_article_element_including_short_text_and_tables():
    page = f"<p>{OTHER}<article><header><h1>Hi</h1></header><table><tr><td>1<td>2</table><pre>{KEYWORDS}</article>"
    assert extract_page_text(page).split("\n") == ["Hi", "1", "2", KEYWORDS]


def test_extracts_content_from_wrapper_resembling_boilerplate():
    article = f'<div class="post-header"><h1>Title</h1></div><p>{FIRST}'
    assert (
        extract_page_text(f'<form><div class="sidebar-left">{article}</div></form>')
        == f"Title\n{FIRST}"
    )
    assert (
        extract_page_text(
            f'<div class="has-comments">{article}</div><div id=comments>{OTHER * 9}'
        )
        == f"Title\n{FIRST}"
    )


def test_decodes_entities_and_normalizes_whitespace_per_block():
    page = (
        '<ARTICLE><P title="a>b"> Fish&nbsp;&amp;\n\t<b>ch</b>ips<br>&lt;b&gt; &amp;lt; 1 < 2 &#x1F950;&eacute;'
        '<span class="ad">Buy!</span><br> <br>Next<script>var end = "</p>";</script> one'
    )
    assert (
        extract_page_text(page) == "Fish & chips <b> &lt; 1 < 2 \U0001f950é\nNext one"
    )


@pytest.mark.parametrize(
    "fragment",
    ["<a ", "<!--", "<div>", "</p>", "<b>x", "<![", "<script ", "<p a='", "&#99", "9"],
)
def test_parses_malformed_html_in_linear_time(fragment):
    start_time = time.process_time()
    assert extract_page_text(f"<p>{FIRST}</p><nav>&#1" + fragment * 50_000) == FIRST
    assert time.process_time() - start_time < 10


def test_extracts_full_page_text_for_every_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", MENU),
        *[(3, "u", f"<p>{FIRST}" * 3000)] * 2,
    ]
    full_text = "\n".join([FIRST] * 3000)
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "u", ""),
        (3, "u", full_text),
        (3, "u", full_text),
    ]
    assert to_multiset(extract_main_text(create_pages_df(spark, rows))) == to_multiset(
        expected
    )
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
