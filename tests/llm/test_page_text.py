"""Main text of pages that the tests write."""

import pytest

from verdant.llm.page_text import extract_texts, main_text

AROUND = ("<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t='</p><p>x';</script></head><body>"
          "<header class='masthead'><h1>Site</h1></header><nav><ul><li><a href='/a'>A long menu entry</a></li></ul></nav>"
          "<div class='ad'>Buy this now, it is much longer than the article is.</div>{}"
          "<aside>Other news of the day</aside><div id='comments'><p>First! I read this all.</p></div>"
          "<form><p>Your address</p><input></form><footer>&copy; Site &middot; About</footer></body></html>")

PAGES = {
    "<article><h1>Title</h1><p>One &amp; two\n three.</p><p>Four&nbsp;five &lt;b&gt;</p></article>":
        "Title\n\nOne & two three.\n\nFour five <b>",
    # Unclosed and wrongly nested elements.
    "<article><h1>Title</h1><p><b>One<br>two<p>Three</b> four</p></div></article>": "Title\n\nOne two\n\nThree four",
    "<article><h1>Hi</h1><p>Yo</article>": "Hi\n\nYo",
    "<article><header><h1>Title</h1></header><p>Text <a href='x'>with a link</a>.</p><ul><li>a<li>b</ul></article>":
        "Title\n\nText with a link.\n\na\n\nb",
    "<main><h1>A title of some length</h1><div><p>" + "First words here. " * 9 + "</p><p>" + "More of them. " * 9 + "</p></div></main>":
        "A title of some length\n\n" + " ".join(["First words here."] * 9) + "\n\n" + " ".join(["More of them."] * 9),
    "<article></article>": "",
}


@pytest.mark.parametrize("article", PAGES)
def test_article_alone_is_left(article):
    assert main_text(AROUND.replace("{}", article)) == PAGES[article]


def test_pages_that_end_early():
    assert main_text("<body><article><p>One</p><p>Two &am") == "One\n\nTwo &am"
    assert main_text("<body><article><p>One</p><p>Two <a hre") == "One\n\nTwo"
    assert main_text("<body><article><p>One</p><!-- never ends") == "One"
    assert main_text("a < b and no markup") == "a < b and no markup"


def test_links_lower_the_density():
    links = "".join(f"<li><a href='{i}'>Another story of the day {i}</a></li>" for i in range(30))
    text = "".join(f"<p>{'Plain words of a story. ' * 5}</p>" for _ in range(4))
    assert main_text(f"<body><div><ul>{links}</ul></div><div>{text}</div></body>").count("story") == 20


def test_odd_rows(spark):
    long = "<p>" + "word " * 300_000 + "</p>" + "<div>" * 3000 + "deep"
    rows = [(1, "u", None, "x"), (1, "u", "", "x"), (None, None, "<p>a</p>", "x"), (2, "v", long, "x"), (2, "v", long, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = sorted(extract_texts(pages).collect(), key=repr)
    assert [(r.page_id, r.url, len(r.text)) for r in got] == [(1, "u", 0)] * 2 + [(2, "v", 1_500_005)] * 2 + [(None, None, 1)]
    assert extract_texts(pages.limit(0)).count() == 0
