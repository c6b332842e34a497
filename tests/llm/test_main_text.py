"""Made-up pages, and the pages of the test data, whose only article element is their main text."""

import html
import os
import re

from driftload.llm.main_text import extract_main_text, main_text


def test_pages_give_their_article(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    expected = {}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", article)
        expected[row.page_id] = " ".join(" ".join(html.unescape(re.sub("<[^>]*>", "", b)) for b in blocks).split())
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == expected


def test_pages_without_article_element():
    story = "<p>One long sentence, with commas, tells a story here.</p><p>A second one follows; it is <b>bo</b>ld &amp; short.</p>"
    page = f'<body><ul class="menu"><li><a>Home</a><li><a>News</a></ul><div id="x"><h2>Title</h2>{story}</div><div class="comments"><p>Nice story, really, I liked it a lot, thanks.</p></div><form>Your name, please, and your address.</form></body>'
    assert main_text(page) == "Title One long sentence, with commas, tells a story here. A second one follows; it is bold & short."


def test_all_parts_of_an_article_are_kept():
    story = "<p>One long sentence, with commas, tells a story here, and goes on for a while.</p>" * 3
    text = " ".join(["One long sentence, with commas, tells a story here, and goes on for a while."] * 3)
    for part in ("div", "section", "td"):
        for around in ("article", "main"):
            page = f"<body><div><p>Other news.</p></div><{around}><h1>Title</h1><p>Lead.</p><{part}>{story}</{part}></{around}></body>"
            assert main_text(page) == f"Title Lead. {text}"


def test_names_of_the_page_and_article_do_not_hide_them():
    inner = '<p>A story, told here.</p><figure><img><figcaption>A picture.</figcaption></figure><div class="share">Send it</div>'
    for page in (f'<html class="search"><body class="has-sidebar"><article class="post share">{inner}</article></body></html>', f'<body><main id="comments" role="banner">{inner}</main></body>'):
        assert main_text(page) == "A story, told here. A picture."


def test_layout_names_do_not_hide_content():
    story = "<p>A story, told here at some length, with all its parts.</p>"
    text = "A story, told here at some length, with all its parts."
    assert main_text(f'<body><div class="content with-sidebar">{story}</div><div class="sidebar">More, and more, of it.</div></body>') == text
    assert main_text(f'<article><h1>Title</h1><div class="entry-content has-social">{story}</div><div class="social-links">Send, or share.</div></article>') == f"Title {text}"
    assert main_text(f'<body><div id="share">{story}</div></body>') == text


def test_other_articles_are_left_out():
    story = "<p>A story, told here at some length, with all its parts.</p>" * 2
    text = " ".join(["A story, told here at some length, with all its parts."] * 2)
    long = "<p>I have read it, twice, and liked it, though my sister, who reads more, did not.</p>" * 9
    for other in (f'<article class="comment">{long}</article>', f'<article class="teaser related">{long}</article>', "<article><p>Another story, in short.</p></article>"):
        assert main_text(f"<body><main><article>{story}</article>{other}</main></body>") == text


def test_scores_find_a_menu_without_a_name():
    """Containers of one article without names: only what their paths hold tells them apart."""
    story = "<p>A story, told here at some length, with <a>all its parts</a>, and an end.</p>" * 3
    page = f"<article><h1>Title</h1><div>{story}</div><section><p><a>Home</a></p><p><a>News</a></p></section></article>"
    assert main_text(page).endswith("and an end.")
    links = "<a>A long account, in a link of its own, of how it all began, and when.</a>"
    assert main_text(f"<article>{story}<section>{links}</section></article>").endswith("and when.")


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain text"), (4, "u", "<p"), (5, "u", "<script>if (a<b) x()</script>"), (6, "u", "<p>" * 20_000 + "end")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "", 2: "", 3: "plain text", 4: "", 5: "", 6: "end"}
    assert extract_main_text(pages.filter("false")).count() == 0
