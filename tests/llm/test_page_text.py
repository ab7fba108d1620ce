"""Article text of web pages whose templates differ in how much they tell. All pages are made up for the tests."""

import random

import pytest

from podtrail.llm import wrappers

SCHEMA = "page_id long, url string, html string, host int, frame int"


def prose(seed, n=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def texts(spark, pages):
    rows = [(k, url, html, 1, 2) for k, (url, html) in enumerate(pages)]
    got = wrappers.extracted(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(pages)
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


@pytest.mark.parametrize("html, text", [
    ("<form id=f><nav>menu</nav><article><h1>T</h1><p>%s</article><div>legal</div></form>", "T %s"),
    ("<div class='layout has-sidebar'><div class=sidebar>links</div><article>%s</article></div><div>legal</div>", "%s"),
    ("<form><div class=has-sidebar><ul class=menu><li>q</ul><main><p>%s<p>b</main></div></form>", "%s b"),
    ("<div class='page has-sidebar'><div class=sidebar>links</div><p>%s</div>", "%s"),
    ("<p>%s</p><div class=comments><article>nice</article></div>", "%s"),
    ("<article>%s</article><article>b<span class=share>!</span>c</article>", "%s bc"),
    ("<article></article><div class=ad>%s</div>", ""),
    ("<div class=ad>%s</div>", ""),
])
def test_names_are_evidence_only(html, text):
    words = prose(1)
    assert wrappers.main_text(html.replace("%s", words)) == text.replace("%s", words)


def test_two_templates_of_one_host(spark):
    first = "<div class=top>My site</div><div class=box><p>%s<p>%s</div><div>All rights</div>"
    rare = "<table><tr><td>Old menu<td><h2>%s</h2>%s<tr><td>Old legal line</table>"
    pages = [("http://a.example/", (rare if k % 7 == 0 else first) % (prose(k), prose(k + 500))) for k in range(60)]
    assert texts(spark, pages) == [f"{prose(k)} {prose(k + 500)}" for k in range(60)]


def test_menu_that_changes_is_frame(spark):
    topics = ["News", "Sport", "Travel", "Music", "Films", "Books"]
    menu = ["<ul>" + "".join(f"<li>{t}" for t in random.Random(k).sample(topics, 3)) + "</ul>" for k in range(30)]
    assert texts(spark, [("http://m.example", f"{m}<p>{prose(k)}") for k, m in enumerate(menu)]) == [prose(k) for k in range(30)]


def test_copies_keep_their_text(spark):
    page = "<div>Menu</div><h1>Title</h1><p>%s</p>"
    pages = [("http://copies.example", page % prose(1))] * 5 + [("http://single.example", page % prose(2))]
    assert texts(spark, pages) == [f"Menu Title {prose(1)}"] * 5 + [f"Menu Title {prose(2)}"]


def test_long_odd_and_no_pages(spark):
    long = " ".join(f"w{k}" for k in range(200_000))
    pages = [(f"http://long.example/{k}", f"<div>Menu</div><p>{k} {long}</p>") for k in range(3)]
    pages += [(None, None), ("", ""), ("?", "<p unclosed"), ("http://deep.example", "<div>" * 50_000 + "x"), ("http://ends.example", "</b>" * 50_000 + "y")]
    assert texts(spark, pages) == [*(f"{k} {long}" for k in range(3)), "", "", "<p unclosed", "x", "y"]
    assert wrappers.extracted(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrapper_of_a_host(spark):
    pages = [(k, "http://a.example", f"<h1>Site</h1>{'<h2>Note</h2>' * (k % 2)}<p>{prose(k)}<p>{prose(k + 50)}", 1, 2) for k in range(8)]
    found = {(r.pages, r.optional, r.repeated, r.frame, len(r.fixed)) for r in wrappers.host_wrappers(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert found == {(8, False, False, True, 1), (4, True, False, True, 1), (8, False, True, False, 0)}
