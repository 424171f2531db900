"""Main texts of made-up pages: by role, by a site's template, and odd markup."""

from __future__ import annotations

import pytest

from curbside.llm import html_text
from curbside.llm.html_text import extract_text, main_text, parsed

PAGE = """<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{}</style></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- ad --><div class="top ad">Buy!</div>
<article><h1>Tea &amp;  coffee</h1><p>One<b>two</b> three<br>four<p>a &lt; b &#233; &am
<form><input value="x">Search</form><script>var t="</p>";</script><div id="comments">First!</div>last</article>
<footer>&copy; me</footer>"""


def test_roles_and_markup():
    assert main_text(PAGE, set()) == "Tea & coffee Onetwo three four a < b é &am last"
    assert main_text(None, set()) == main_text("", set()) == main_text("<p>", set()) == ""
    assert main_text("plain &amp", set()) == "plain &"
    assert main_text("<div>" * 3000 + "deep", set()) == "deep"


def build(spark, rows):
    return spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, text string")


@pytest.mark.parametrize("broadcast", [html_text.BROADCAST_BYTES, -1])
def test_branches_that_repeat_over_a_site_go(spark, monkeypatch, broadcast):
    """The same unnamed box on all pages is template; so it is not on another
    host, and a repeated article stays."""
    monkeypatch.setattr(html_text, "BROADCAST_BYTES", broadcast)
    box = '<div class="x1">Call us today</div>'
    rows = [(i, f"http://A.example/{i}", f"<body>{box}<div class=x2>Story {i}{'<p>more' * (i % 7)}</div>") for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", f"{box}<article>Copied story</article>") for i in range(30)]
    rows += [(200, "http://c.example/", box), (201, "not a url", "x"), (202, None, None), (202, None, None)]
    found = extract_text(build(spark, rows)).select("page.page_id", "page.text", "text").collect()
    texts = {r[0]: r[2] for r in found}
    assert len(found) == len(rows) and {r[1] for r in found} == {"mine"}
    for i in range(30):
        assert texts[i] == " ".join([f"Story {i}", *["more"] * (i % 7)])
        assert texts[100 + i] == "Copied story"
    assert (texts[200], texts[201], texts[202]) == ("Call us today", "x", "")


def test_copies_of_a_page_do_not_make_a_site_template(spark):
    """Half of the pages are copies of one, and none has an article element."""
    story = lambda i: f"<html><body><div class=x2>Story {i}</div></body></html>"
    rows = [(i, f"http://a.example/{i}", story(max(i, 499))) for i in range(1000)]
    found = extract_text(build(spark, rows)).select("page.page_id", "text").collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {max(i, 499)}" for i in range(1000)}


def test_a_branch_with_text_of_its_own_inside_stays():
    page = parsed("<div class=x1>Lead<div class=x2>Story</div><div class=x3>Call us</div></div>")
    outer, _, box = [branch.path for branch in page.branches[1:]]
    assert main_text("<div class=x1>Lead<div class=x2>Story</div><div class=x3>Call us</div></div>", {outer, box}) == "Lead Story"


@pytest.mark.parametrize("element", [
    '<p class="share-price">{}</p>', '<section id="related-work">{}</section>', '<p id="ad-hoc">{}</p>',
    '<h2 id="notice-period">{}</h2>', '<h2 id="menu">{}</h2>', '<div class="entry-header"><h1>{}</h1></div>',
    '<div class="page has-sidebar">{}</div>', '<div class="post_header x">{}</div>'])
def test_names_that_only_hold_such_a_word_keep_their_text(element):
    assert main_text(f"<article>{element.format('Kept')}<p>Story</p></article>", set()) == "Kept Story"


@pytest.mark.parametrize("name", ["ad", "comment-list", "x ad-slot", "site-header", "sidebar_left", "cookie-notice",
                                  "related-posts", "share-buttons", "main-nav", "Comments"])
def test_names_of_other_parts_go(name):
    assert main_text(f"<article><p>Story</p><div class='{name}'>Gone</div></article>", set()) == "Story"
    assert main_text(f"<article><p>Story</p><section id='{name}'>Gone</section></article>", set()) == "Story"


def test_elements_around_an_article_lose_only_their_other_parts():
    article = "<article><h1>Tea</h1><form>Search</form>Story</article>"
    for start, end in [('<div class="page has-sidebar">', "</div>"), ("<form>", "</form>"), ("<form><div id=header>", "</div></form>")]:
        assert main_text(f"<body>{start}<nav>Home</nav>Menu<div>{article}</div><aside>More</aside>{end}", set()) == "Tea Story"
        assert main_text(f"<body>{start}<nav>Home</nav><main>{article}</main>{end}", set()) == "Tea Story"
    comment = "<div id=comments><article class=comment-body>First!</article></div>"
    assert main_text(f"<form>{article}{comment}</form><template>{article}</template>", set()) == "Tea Story"
    assert main_text("<body><form><nav>Home</nav><h1>Tea</h1><div>Story</div></form>", set()) == "Tea Story"
    assert main_text("<body><nav><div>Home</div></nav><div class=ad>Buy!</div>", set()) == ""


def test_a_site_of_few_pages_is_judged_too(spark):
    box = "<div class=x1>Call us</div>"
    rows = [(i, f"http://{n}.example/{i}", f"{box}<div class=x2>Story {i}</div>") for n in (2, 3, 9) for i in range(10 * n, 11 * n)]
    assert {(r[0], r[1]) for r in extract_text(build(spark, rows)).select("page.page_id", "text").collect()} == {
        (i, f"Story {i}") for i, _, _ in rows}


def test_no_pages(spark):
    assert extract_text(build(spark, [])).count() == 0
