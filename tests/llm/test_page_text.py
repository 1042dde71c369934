"""Main texts of pages written for these tests."""

import time

from lendwise.llm.page_text import Page, page_texts

PAGES = "page_id long, url string, html string, host string, text int"


def text(html):
    return Page(html).main_text()


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/a">A</a></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy</div><article><header><h1>Title&amp;&nbsp;more</h1></header>
    <p><b>One\n two.<br><p>Thr<i>ee</i> &lt;b&gt; &#233;<br>four</p><aside>Side</aside><form><input><p>Mail</form>
    <ul><li>x<li>y</ul><img title="a > b"><p>1 < 2</p><div id=comments><article><p>Nice!</p></article></div>
    </article></div><div class='cookie-notice'>OK?</div><footer>&copy; me</footer><p cla"""
    assert text(html).split("\n\n") == ["Title& more", "One two.", "Three <b> é four", "x", "y", "1 < 2"]


def test_pages_without_an_article_or_well_formed_tags():
    assert text("<div><p>a</div><nav>b<p>c") == "a"
    assert text("plain &amp; simple") == "plain & simple"
    assert text("<form class=page-with-menu><main><p>kept</main><p>gone</form>") == "kept"
    assert text("<aside><article>teaser</article></aside><p>text") == "text"
    assert text("a</b></div>b<br/>c<script>x") == "a\n\nb c"
    assert text("<p title='it>x</p><p>y</p>") == "x\n\ny"
    assert text("") == text("<!-- ") == text("<p") == ""


def test_odd_pages_take_time_in_proportion():
    began = time.process_time()
    for piece in ("<div>", "<b>", "</div>", "<p", "<!--", "<a title='", "&amp;", "<p><b>", "<script>", "<td>x"):
        text(piece * 50_000)
    assert time.process_time() - began < 60


def test_templates_are_what_recurs_on_a_host(spark):
    shared = "<p>All rights reserved by the authors of this text.</p>"
    rows = []
    for i in range(40):
        body = f"<h1>Story {i}</h1>" + "".join(f"<p>Words {i} {j} of a story told once.</p>" for j in range(5))
        rows.append((i, "http://One.example/%d" % i, f"<div>Top of the site</div><div>{body}</div><div><p>Call us</p></div>"))
        rows.append((100 + i, "http://two.example:80/%d" % i,
                     f"<article>{body}{shared}<div>Read our <b>letter</b></div></article>"))
        rows.append((200 + i, "http://three.example/%d" % i, f"<div>{i}</div><div>One long story under many addresses</div>"))
    rows += [(300, "http://four.example/", "<div>Top of the site</div><p>x</p>"), (301, None, "<p>x"), (302, "nowhere", None),
             (None, "http://one.example/", ""), (303, "http://one.example/b", "<div>Top of the site</div>")]
    frame = spark.createDataFrame([(*r, "h", 1) for r in rows], PAGES).repartition(4)
    got = {r.page_id: r.text for r in page_texts(frame).collect()}
    story = lambda i: "\n\n".join([f"Story {i}", *[f"Words {i} {j} of a story told once." for j in range(5)]])
    for i in range(40):
        assert got[i] == story(i)
        assert got[100 + i] == story(i) + "\n\nAll rights reserved by the authors of this text."
        assert got[200 + i] == f"{i}\n\nOne long story under many addresses"
    assert [got[i] for i in (300, 301, 302, None, 303)] == ["Top of the site\n\nx", "x", "", "", "Top of the site"]
    assert page_texts(frame.limit(0)).count() == 0
