"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import plans
from millrace.llm.html_blocks import split_blocks
from millrace.llm.main_text import BAD, GOOD, NEARLY_GOOD, SHORT, BlockRules, main_text
from tests.llm.texts import prose
from tests.support import collect_tuples

FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News of the day</a></ul>"
KEYWORDS = "cheap flights hotels deals " * 10


def test_first_pass_classifies_blocks_by_links_length_and_stop_words():
    page = f"<p>{FIRST}<p>{prose(4, 20)}<p>Brief.<p>{KEYWORDS}<p><a href=x>{SECOND}</a>"
    labels = [
        BlockRules().classify(block, in_article=False) for block in split_blocks(page)
    ]
    assert labels == [GOOD, NEARLY_GOOD, SHORT, BAD, BAD]


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    page = (
        f"<div>Welcome</div>{MENU}<div>Today</div><h1>Title</h1>"
        f"<div><p>{FIRST}</p><p>Indeed.</p><p>{SECOND}</p><p>The end.</p></div>"
        f"<div>Print this</div>{MENU}<div>{prose(5, 20)}</div>{MENU}<div>Imprint</div>"
    )
    assert main_text(page).split("\n") == [
        "Title",
        FIRST,
        "Indeed.",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize("wrapper", ["div", "main", "article"])
def test_removes_boilerplate_even_if_it_contains_prose(wrapper):
    page = f"""<html><head><title>{OTHER}</title><style>p > a {{}}</style></head>
        <body class="sidebar"><header><p>{OTHER}</header><div id="cookie-notice">{OTHER}</div>
        <{wrapper} class="has-comments"><h2 id="comments">Title</h2><p>{FIRST}<button>Like</button>
        <div class="ad top"><p>{OTHER}</div><script>say("</p>{OTHER}")</script><!-- <p>{OTHER} -->
        <p hidden>{OTHER}<p>{SECOND}<form><p>{OTHER}</form>
        <section class="comments"><article>{OTHER}</article></section></{wrapper}>
        <aside>{OTHER}</aside><footer>{OTHER}"""
    assert main_text(page).split("\n") == ["Title", FIRST, SECOND]


def test_article_element_keeps_non_prose_text_but_drops_link_lists():
    page = (
        f"<p>{OTHER}<article><p>Hi<p>{KEYWORDS}<p>{FIRST}{MENU}<p>More{MENU}</article>"
    )
    assert main_text(page).split("\n") == ["Hi", KEYWORDS.strip(), FIRST]


def test_teaser_in_article_element_does_not_override_main_content():
    page = f"<div><p>{FIRST}<p>{SECOND}</div>{MENU}<article>Read also this</article>"
    assert main_text(page).split("\n") == [FIRST, SECOND]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page>",
        "<div class=content-sidebar-wrap>",
        "<article class='post tag-social'>",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    page = f"{wrapper}{MENU}<h1>Title</h1><p>{FIRST}<div class=sidebar><p>{OTHER}</div>"
    assert main_text(page).split("\n") == ["Title", FIRST]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<div class=banner><h1>Site</h1></div><div class=notice>{OTHER}</div>"
        )
        == ""
    )


@pytest.mark.parametrize("name", ["cookieBanner", "CommentList", "sideBar"])
def test_detects_camel_case_boilerplate_classes_and_ignores_generated_classes(name):
    page = f"<div class='css-1ad3f kAdXy hasSidebar'><p>{FIRST}</div><div class={name}>{OTHER}"
    assert main_text(page) == FIRST


@pytest.mark.parametrize(
    "opening", ["<main><header>", "<div><header class=entry-header>"]
)
def test_keeps_article_header(opening):
    page = f"<header><h1>Site</h1></header>{opening}<h1>Title</h1></header><p>{FIRST}"
    assert main_text(page).split("\n") == ["Title", FIRST]


@pytest.mark.parametrize("wrapper", ["div", "article"])
def test_detects_unmarked_comment_section_by_heading(wrapper):
    comments = (
        f"<div><h3>2 Comments</h3><div><p>{OTHER}</div><div><p>Thanks!</div></div>"
    )
    page = (
        f"<{wrapper}><h1>Title</h1><p>{FIRST}</p>{comments}<p>{SECOND}</p></{wrapper}>"
    )
    assert main_text(page).split("\n") == ["Title", FIRST, SECOND]


def test_drops_unmarked_prose_far_from_headline_but_keeps_later_sections():
    article = f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><div><h2>More</h2><p>{FIRST}</div>"
    page = f"<div>{OTHER}</div>{MENU}{article}{MENU}<div><p>{OTHER}</div>"
    assert main_text(page).split("\n") == ["Title", FIRST, SECOND, "More", FIRST]


def test_language_without_stop_words_falls_back_to_length_and_links():
    paragraph = ("погода хорошая и дети играют в саду " * 8).strip()
    page = f"<div>Вход</div>{MENU}<div><p>{paragraph}<p>Да.<p>{paragraph}</div>{MENU}"
    assert main_text(page).split("\n") == [paragraph, "Да.", paragraph]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (MENU, ""),
        ("plain  text", "plain text"),
        ("<P>a&amp;lt;b &#233;&#x1F600; 1 < 2", "a&lt;b é😀 1 < 2"),
        ("<p title='a>b'>un<b>bro</i>ken\n\t line", "unbroken line"),
        ("same<br>block<br> <br>next", "same block\nnext"),
        ("<![if x]><p>cut off<a href='", "cut off"),
        ("<p>a<!-- never closed <p>b", "a"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
    ],
    ids=range(9),
)
def test_decodes_entities_and_handles_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "part", "<div>|<a |<a b='|</x>|<!--|<script |<p>a|<|<h1>a".split("|")
)
def test_pathological_pages_parse_in_linear_time(part):
    start_time = time.process_time()
    main_text(part * 50_000)
    assert time.process_time() - start_time < 20


@given(st.lists(st.text(min_size=1)))
def test_article_paragraphs_round_trip(paragraphs):
    body = "".join(f"<p>{html.escape(paragraph)}" for paragraph in paragraphs)
    expected = [
        " ".join(paragraph.split()) for paragraph in paragraphs if paragraph.split()
    ]
    assert main_text(f"{MENU}<article>{body}</article><footer>Imprint") == "\n".join(
        expected
    )


def test_report_contains_full_text_of_each_sample_article(spark, sample_dir):
    pages = collect_tuples(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    extracted = collect_tuples(
        plans.page_text(spark, sample_dir), "page_id", "text", "n_chars"
    )
    for (_, page), (_, text, n_chars) in zip(pages, extracted, strict=True):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        assert html.unescape(article).split() == text.split() and len(text) == n_chars
