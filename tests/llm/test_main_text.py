"""Main text of small pages that the tests write."""

from __future__ import annotations

import pytest

from ferrolink.llm.main_text import extract_pages, main_text, second_pass

LONG = "The train to the coast is late because of the storm that came over the hills in the night."


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (None, ""),
        ("", ""),
        ("<p>Short.", "Short."),
        ("plain &amp; simple &#8212; text", "plain & simple — text"),
        (f"<nav><a href=x>Home</a></nav><article><h1>Late  train</h1><p>{LONG}<p>Of.</p></article><footer>&copy; us</footer>", f"Late train\n{LONG}\nOf."),
        (f"<header><h1>Site</h1></header><main><header><h2>Title</h2></header><p>{LONG}</p><aside>{LONG}</aside></main>", f"Title\n{LONG}"),
        (f"<div class='cookie-notice'>{LONG}</div><div id=content><p>{LONG}</p><p>Then.</p></div><div class='comments'><p>{LONG}</p></div>", f"{LONG}\nThen."),
        (f"<article><p>{LONG}</p></article><article class=comment><p>{LONG}</p></article>", LONG),
        (f"<ul><li><a href=a>One link</a><li><a href=b>Another link</a></ul><p>{LONG}</p><script>var p = '<p>no</p>';</script><form><p>{LONG}</p></form>", LONG),
        (f"<article><p>a | b | c {'x | ' * 40}</p><p><b>{LONG}<br>more</p><p hidden>{LONG}</p></article>", f"a | b | c {'x | ' * 40}".strip() + f"\n{LONG} more"),
        ("<article><div class=ad>Buy the best of the best</div></article></div></p></article>", ""),
    ],
)
def test_article_is_kept_and_the_rest_goes(html, want):
    assert main_text(html) == want


def test_open_blocks_take_the_nearest_label():
    assert second_pass([None, True, None, None, False, None]) == [True, True, True, False, False, False]
    assert second_pass([False, None, True]) == [False, True, True]
    assert second_pass([None, None]) == [True, True] and second_pass([]) == []


def test_every_row_gives_a_row(spark):
    rows = [(1, "u", "<p>Été</p>", "x"), (1, "u", "<p>Été</p>", "x"), (None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in extract_pages(pages).collect()]
    assert got == [(1, "u", "Été", 3), (1, "u", "Été", 3), (None, None, "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "side",
    [
        f"<select>{'<option>Land' * 300}</select>",
        f"<aside><table>{'<tr><td>a<td>b' * 200}</table></aside>",
        f"<aside><dl>{'<dt>a<dd>b' * 200}</dl></aside>",
        f"<aside>{'<span>a' * 300}</aside>",
    ],
)
def test_end_tags_are_heard_after_many_open_elements(side):
    assert main_text(f"{side}<p>{LONG}</p>") == LONG


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (f"<div id='content-sidebar-wrap'><main><p>{LONG}</p></main><div class=sidebar><p>{LONG[:80]}</p></div></div>", LONG),
        (f"<div class='post has-sidebar'><p>{LONG}</p><p>{LONG}</p></div><div class=promo>{LONG}</div>", f"{LONG}\n{LONG}"),
        (f"<div class='elementor-widget'><p>{LONG}</p></div>" * 3, f"{LONG}\n{LONG}\n{LONG}"),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><article><a href=x>Teaser of a story</a></article>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p></article><div class=comments>{f'<p>{LONG}</p>' * 4}</div><p>Imprint</p>", LONG),
    ],
)
def test_names_and_teasers_do_not_hide_the_text(html, want):
    assert main_text(html) == want


@pytest.mark.parametrize(
    "text",
    [
        "Pociąg nad morze jest opóźniony z powodu burzy, która nadeszła nocą znad wzgórz i zerwała przewody.",
        "Поезд к морю опаздывает из-за бури, которая пришла ночью с холмов и оборвала провода над путями.",
        "开往海边的列车因暴风雨而晚点，" * 6,
    ],
)
def test_languages_without_function_words_keep_their_text(text):
    menu = "<ul><li><a href=a>Menu</a><li><a href=b>Kontakt</a></ul>"
    assert main_text(f"{menu}<div><p>{text}</p><p>{text}</p></div>{menu}") == f"{text}\n{text}"


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (f"<p>{LONG}</p><![foo[bar]]><![[x<p>Then.</p>", f"{LONG}\nThen."),
        (f"<body><form action=x><div><p>{LONG}</p><p>Then.</p></div><button>Go</button></form></body>", f"{LONG}\nThen."),
        (f"<article><p>{LONG}</p><p><a href=x>His widow said so in a letter</a></p><p>He was 84.</p></article>", f"{LONG}\nHis widow said so in a letter\nHe was 84."),
        (f"<div class='site-header'><p>{LONG}</p></div><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>", f"Title\n{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p></article><section id=responses><p>{LONG}</p></section>", LONG),
        (f"<article><p style='display: none'>{LONG}</p><p>{LONG}</p></article>", LONG),
        (f"<div class=ad><p>{LONG} {LONG}</p></div><article><h1>Short</h1><p>One line.</p></article>", "Short\nOne line."),
        (f"<article><h1>Short</h1><div class='sponsored box'><p>{LONG} {LONG}</p></div><p>One line.</p></article>", "Short\nOne line."),
        (f"<div class='ad free'><article><h1>Short</h1><p>{LONG}</p></article></div>", f"Short\n{LONG}"),
    ],
)
def test_damaged_markup_forms_and_adverts(html, want):
    assert main_text(html) == want
