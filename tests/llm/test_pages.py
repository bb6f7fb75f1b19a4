"""Main text of small pages that the tests make up."""

import time

import pytest

from shopstream.llm.html_extraction import main_text
from tests.llm.test_operators import prose

INTRO, BODY, MORE, END = prose(1, 40), prose(2, 70), prose(3, 70), prose(4, 40)


@pytest.mark.parametrize("part", ["blockquote", "section", "div", "ul"])
def test_text_around_the_largest_part_stays(part):
    inner = f"<li>{BODY}</li><li>{MORE}</li>" if part == "ul" else f"<p>{BODY}</p><p>{MORE}</p>"
    page = f"<body><nav><a>menu</a></nav><div><p>{INTRO}</p><{part}>{inner}</{part}><p>{END}</p></div><footer>f</footer></body>"
    assert main_text(page) == f"{INTRO} {BODY} {MORE} {END}"


@pytest.mark.parametrize(
    "start, end",
    [
        ('<div class="site has-sidebar"><article>', "</article></div>"),
        ('<article class="post tag-social">', "</article>"),
        ('<div id="search-page"><div class="post notice">', "</div></div>"),
        ("<form><div>", "</div></form>"),
    ],
)
def test_names_around_the_content_do_not_drop_it(start, end):
    page = f'<body><p>A shop</p>{start}<p>{BODY}</p><p>{MORE}</p><div class="share">share this</div>{end}<div class="sidebar"><a>x</a><a>y</a></div></body>'
    assert main_text(page).removeprefix("A shop ") == f"{BODY} {MORE}"


def test_long_comments_stay_out():
    page = f'<body><article><p>{INTRO}</p></article><div class="comments">{"".join(f"<p>{prose(i, 90)}</p>" for i in range(9))}</div></body>'
    assert main_text(page) == INTRO


@pytest.mark.parametrize(
    "title",
    ["<article><header><h1>Title</h1></header>{}</article>", '<article><div class="entry-header"><h1>Title</h1></div>{}</article>', '<div><h1>Title</h1></div><div class="text">{}</div>', '<div class="post-header"><h1>Title</h1></div><div>{}</div>'],
)
def test_titles_stay(title):
    page = f"<body><header><h1>Shop</h1></header><nav><a>menu</a></nav>{title.format(f'<p>{BODY}</p><p>{MORE}</p>')}<footer>f</footer></body>"
    assert main_text(page) == f"Title {BODY} {MORE}"


def test_paragraphs_beside_the_largest_part_stay():
    page = f'<body><div><a>Home</a> <a>About</a></div><div><p>{BODY}</p><p>{MORE}</p></div><p>The end.</p><p><a>Next</a> | <a>Last</a></p><p>© A shop</p></body>'
    assert main_text(page) == f"{BODY} {MORE} The end."


def test_names_of_paragraphs_count_by_their_last_word():
    page = f'<body><article><p>{BODY}</p><p class="notice-period">Three months.</p><p class="cookie-notice">We use cookies.</p><p class="ad-text">Buy!</p></article></body>'
    assert main_text(page) == f"{BODY} Three months."


@pytest.mark.parametrize("tags", ["<div>", "<b>", "<div>x", '<span class="ad">', "</div>", '<b><span class="ad"><p>', "<div></b></p>x", '<div class="menu">x', "<ul><li>x"])
def test_time_grows_with_the_page(tags):
    """Open tags without end are read in one pass; quadratic work would take minutes."""
    start = time.process_time()
    main_text("<article><p>text</p>" + tags * 100_000)
    assert time.process_time() - start < 20
