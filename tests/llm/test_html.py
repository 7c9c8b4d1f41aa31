from keyflow.llm.html import extract

ARTICLE = "<h1>Bread &amp; fish</h1><p>The  market <b>opens</b>\nat dawn.<p>Two<br>lines &eacute; &#x41;</p><ul><li>one</li><li>two</ul>"
TEXT = "Bread & fish\nThe market opens at dawn.\nTwo lines é A\none\ntwo"


def page(main, tail="</body></html>"):
    return ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header>"
            '<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>'
            f'<script>var t="</p><article>no";</script><!-- <p>hidden</p> -->{main}<aside>Side</aside>'
            '<div id="comments"><p>A reader says a great many words about this article, more than it has itself, on and on and on.</p></div>'
            f"<form><p>Search</p></form><footer>Foot</footer>{tail}")


def texts(spark, rows):
    return {r.page_id: r for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}


def test_main_text_without_surroundings(spark):
    article = page(f'<div class="wrap12"><article class="post-7">{ARTICLE}</article></div>')
    got = texts(spark, [(1, "http://a.example/1", article, "x"), (2, "https://A.example:80/2", page(f'<div class="wrap3"><article class="post-8">{ARTICLE}'), "x"),
                        (3, None, None, "x"), (4, "not a url", "", "x"), (5, "http://b.example", "just text < 5 &amp; more", "x"), (5, "http://b.example", "<p>", None)])
    assert got[1].text == got[2].text == TEXT and got[1].n_chars == len(TEXT)
    assert got[3].text == got[4].text == ""


def test_pages_of_a_host_settle_where_a_short_article_is(spark):
    body = lambda main, teaser: page(f'<div class="main"><p>{main}</p></div><div class="teaser"><p>{teaser}</p></div>')
    long, short = "A long story about the sea and its ships. " * 5, "Brief."
    rows = [(i, "http://c.example/x", body(long, "Read on"), None) for i in range(5)] + [(9, "http://c.example/y", body(short, "Our greatest stories of the year"), None)]
    assert texts(spark, rows)[9].text == short


def test_plain_text_without_markup(spark):
    assert texts(spark, [(1, None, "a &lt; b\n c", None)])[1].text == "a < b c"


def test_wrappers_named_like_boilerplate_keep_their_article(spark):
    story = "A long story about the sea and its ships. " * 5
    side = '<div class="sidebar"><p>Latest news and more of it</p></div>'
    pages = [
        f'<div class="content-sidebar-wrap"><main><p>{story}</p></main>{side}</div>',
        f'<div class="page has-sidebar"><div class="text"><p>{story}</p></div>{side}</div>',
        f'<form id="aspnetForm"><div class="content-sidebar-wrap"><div class="text"><p>{story}</p></div>{side}</div></form>',
        f'<form><article><p>{story}</p></article>{side}</form>',
    ]
    rows = [(i, f"http://{i}.example/", page(main), None) for i, main in enumerate(pages)]
    assert {i: r.text for i, r in texts(spark, rows).items()} == dict.fromkeys(range(4), story.strip())
